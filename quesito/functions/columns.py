"""Column expressions used by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python worker.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quesito.spec import (AGE_EDGES, AGE_LABELS, ANSWER_CODES, AREA_CODES, EDUCATION_CODES, NO,
                          SEX_CODES, STATE_CODES, SYMPTOM_COLUMNS, YES)

# Patterns that find the period in a landing path: four digits after the first
# "ano=" that has them, one or two digits after the first "mes=" that has one.
YEAR_PATTERN = r"ano=([0-9]{4})"
MONTH_PATTERN = r"mes=([0-9]{1,2})"

# A lenient number: optional spaces, optional sign, digits with an optional
# decimal point and fraction, optional spaces.
LENIENT_NUMBER = r"^ *[+-]?[0-9]+(\.[0-9]*)? *\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_year(path: str | Column) -> Column:
    """Survey year from a landing path; NULL when the path has none."""
    return F.regexp_extract(_col(path), YEAR_PATTERN, 1).try_cast("int")


def period_month(path: str | Column) -> Column:
    """Survey month from a landing path ('mes=07' and 'mes=7' give 7); NULL when absent."""
    return F.regexp_extract(_col(path), MONTH_PATTERN, 1).try_cast("int")


def period_from_path(path: str | Column) -> tuple[Column, Column]:
    """(ano, mes) columns taken from a file path."""
    return period_year(path).alias("ano"), period_month(path).alias("mes")


def with_period(df: DataFrame, path_col: str = "source_file") -> DataFrame:
    """``df`` plus integer ``ano`` and ``mes`` taken from each row's file path."""
    return df.withColumn("ano", period_year(path_col)).withColumn("mes", period_month(path_col))


def month_index(ano: str | Column = "ano", mes: str | Column = "mes") -> Column:
    """Months since year 0, so that consecutive calendar months differ by one."""
    return _col(ano) * 12 + (_col(mes) - 1)


def codebook_map(codes: Mapping[str, str]) -> Column:
    """A literal map column holding a codebook; Catalyst folds it to one constant."""
    pairs: list[Column] = []
    for code, label in codes.items():
        pairs += [F.lit(code), F.lit(label)]
    return F.create_map(*pairs)


def decode(value: str | Column, codes: Mapping[str, str]) -> Column:
    """Label of the exact code; unknown codes and NULL give NULL.

    Matching compares strings exactly: ' 1', '01' and '1.0' are not '1'.
    """
    return F.try_element_at(codebook_map(codes), _col(value).cast("string"))


def decode_state(value: str | Column) -> Column:
    """Two-letter state abbreviation of a numeric state code ('26' -> 'PE')."""
    return decode(value, STATE_CODES)


def decode_area(value: str | Column) -> Column:
    """'Urbano' or 'Rural'."""
    return decode(value, AREA_CODES)


def decode_sex(value: str | Column) -> Column:
    """'Masculino' or 'Feminino'."""
    return decode(value, SEX_CODES)


def decode_education(value: str | Column) -> Column:
    """One of the seven education levels."""
    return decode(value, EDUCATION_CODES)


def decode_answer(value: str | Column) -> Column:
    """'Sim', 'Não', 'Não sabe' or 'Ignorado' for a yes/no question's code."""
    return decode(value, ANSWER_CODES)


def lenient_int(value: str | Column) -> Column:
    """Integer from text such as '007', ' 35', '-1' or '14.9' (truncated toward zero).

    Text that is not a plain decimal number ('abc', 'NA', '1e1') and numbers
    outside the 32-bit range give NULL.
    """
    v = _col(value).cast("string")
    whole = F.regexp_extract(v, r"^ *([+-]?[0-9]+)", 1)
    return F.when(v.rlike(LENIENT_NUMBER), whole.try_cast("int"))


def age_band(age: str | Column, edges: Iterable[int] = AGE_EDGES,
             labels: Iterable[str] = AGE_LABELS) -> Column:
    """Left-closed age bands with an open top band; NULL age stays NULL."""
    a = _col(age)
    edges, labels = list(edges), list(labels)
    if len(labels) != len(edges) + 1:
        raise ValueError("age bands need one more label than edges")
    expr = F.when(a.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels):
        expr = expr.when(a < edge, label)
    return expr.otherwise(labels[-1])


def is_yes(label: str | Column) -> Column:
    """True when the label is exactly 'Sim'; never NULL."""
    return _col(label).eqNullSafe(YES)


def is_no(label: str | Column) -> Column:
    """True when the label is exactly 'Não'; never NULL."""
    return _col(label).eqNullSafe(NO)


def any_yes(columns: Iterable[str | Column]) -> Column:
    """True when at least one of the columns is 'Sim'; never NULL."""
    cols = [is_yes(c) for c in columns]
    out = cols[0]
    for c in cols[1:]:
        out = out | c
    return out


def all_no(columns: Iterable[str | Column]) -> Column:
    """True when every column is exactly 'Não'; never NULL."""
    cols = [is_no(c) for c in columns]
    out = cols[0]
    for c in cols[1:]:
        out = out & c
    return out


def any_answered(columns: Iterable[str], code: str) -> Column:
    """True when at least one raw answer is exactly ``code``; never NULL."""
    return reduce(or_, [F.col(c).eqNullSafe(code) for c in columns])


def all_answered(columns: Iterable[str], code: str) -> Column:
    """True when every raw answer is exactly ``code``; never NULL."""
    return reduce(and_, [F.col(c).eqNullSafe(code) for c in columns])


def symptomatic(columns: Iterable[str | Column] = SYMPTOM_COLUMNS) -> Column:
    """A response is symptomatic when any of the five symptoms is 'Sim'."""
    return any_yes(columns)


def rate(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def char_length(value: str | Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(_col(value))


def period_end_seconds(ano: str | Column = "ano", mes: str | Column = "mes") -> Column:
    """Epoch seconds of 00:00 UTC on the first day of the month after (ano, mes)."""
    nxt = month_index(ano, mes) + 1
    year = F.floor(nxt / 12).cast("int")
    month = (nxt - year * 12 + 1).cast("int")
    return F.unix_timestamp(
        F.make_timestamp(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    )


def lag_days(ts: str | Column, ano: str | Column = "ano", mes: str | Column = "mes") -> Column:
    """Whole days from the end of the survey period to ``ts``, rounded down."""
    return F.floor((F.unix_timestamp(_col(ts)) - period_end_seconds(ano, mes)) / 86400).cast("int")
