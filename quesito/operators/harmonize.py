"""Coded rows to labelled rows, one for one.

``harmonize`` is the heart of the curation job: a single projection that
takes the period from the file path, decodes every coded answer through its
codebook, parses and bands the age, and emits the curated columns in order.
It is one ``Project`` in the physical plan: no shuffle and no Python.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quesito.functions.columns import (age_band, decode, decode_answer, lenient_int, period_month,
                                       period_year)
from quesito.spec import SURVEY, SurveySpec


# Parsed age, computed once in its own projection: the band's CASE tests it in
# every branch, and Catalyst keeps a non-trivial expression used many times
# in the projection below instead of inlining it.
AGE = "__age"

PERIOD_ERROR = (
    "a row has no survey period: its file path lacks ano=YYYY/mes=MM; nothing was written"
)


def label_columns(df: DataFrame, spec: SurveySpec = SURVEY) -> list[Column]:
    """Label expressions for every curated label column, in store order.

    A source column absent from ``df`` gives a NULL label.
    """
    present = set(df.columns)
    by_target: dict[str, Column] = {}
    for variable, (target, codes) in spec.codebooks.items():
        if variable in present:
            by_target[target] = decode(F.col(f"`{variable}`"), codes)
        else:
            by_target[target] = F.lit(None).cast("string")
    if AGE in present:
        by_target[spec.age_target] = age_band(F.col(AGE), spec.age_edges, spec.age_labels)
    elif spec.age_source in present:
        by_target[spec.age_target] = age_band(
            lenient_int(F.col(f"`{spec.age_source}`")), spec.age_edges, spec.age_labels
        )
    else:
        by_target[spec.age_target] = F.lit(None).cast("string")
    return [by_target.get(c, F.lit(None).cast("string")).alias(c)
            for c in ["uf_sigla", *spec.label_columns]]


def guarded_period(path: Column) -> tuple[Column, Column]:
    """(ano, mes) from the path; a row without a period fails its task.

    The check runs inside the write itself, so there is no separate scan, and
    because curated writes commit only when every task succeeds, a failure
    leaves the store untouched.
    """
    ano, mes = period_year(path), period_month(path)
    bad = ano.isNull() | mes.isNull()
    return (
        F.when(bad, F.raise_error(F.lit(PERIOD_ERROR))).otherwise(ano).cast("int").alias("ano"),
        F.when(bad, F.raise_error(F.lit(PERIOD_ERROR))).otherwise(mes).cast("int").alias("mes"),
    )


def harmonize(raw: DataFrame, path_col: str = "source_file", spec: SurveySpec = SURVEY,
              keep: tuple[str, ...] = (), require_period: bool = True) -> DataFrame:
    """Curated rows from coded raw rows.

    ``raw`` carries the source columns (any subset of ``spec.wanted``; missing
    ones give NULL labels) and a column with each row's file path.  ``keep``
    lists extra columns to carry in front (for example file_id and line_no).
    With ``require_period`` a row whose path has no period raises instead of
    producing a NULL period.
    """
    if spec.age_source in raw.columns:
        raw = raw.withColumn(AGE, lenient_int(F.col(f"`{spec.age_source}`")))
    path = F.col(path_col)
    if require_period:
        ano, mes = guarded_period(path)
    else:
        ano, mes = period_year(path).alias("ano"), period_month(path).alias("mes")
    return raw.select(*keep, ano, mes, *label_columns(raw, spec))


def decode_answers(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """``df`` with each yes/no question column decoded and renamed (source -> target).

    A source column that is absent gives a NULL target column.  All decodes
    happen in one projection.
    """
    present = set(df.columns)
    decoded = [
        (decode_answer(F.col(f"`{src}`")) if src in present else F.lit(None).cast("string")).alias(dst)
        for src, dst in renames.items()
    ]
    return df.select(*[c for c in df.columns if c not in renames], *decoded)


def decode_labels(raw: DataFrame, spec: SurveySpec = SURVEY, keep: tuple[str, ...] = ()) -> DataFrame:
    """Only the labels (state and the label columns), without the period."""
    if spec.age_source in raw.columns:
        raw = raw.withColumn(AGE, lenient_int(F.col(f"`{spec.age_source}`")))
    return raw.select(*keep, *label_columns(raw, spec))
