"""Data-quality checks and audits.

Each check is an aggregation or a filter that runs as part of a normal Spark
job; results that decide whether a load may go ahead are small (one row per
column or per period) and only those reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quesito.functions.columns import char_length, rate
from quesito.spec import SERVING_COLUMNS, SERVING_WIDTHS

PERIOD = ("ano", "mes")


# ---------------------------------------------------------------- guards


def has_rows(df: DataFrame) -> bool:
    """Whether ``df`` has at least one row (stops at the first row found)."""
    return not df.isEmpty()


def require_period(df: DataFrame) -> DataFrame:
    """Raise before anything is written when a row lacks ano or mes; otherwise return ``df``.

    A standalone check costs one extra pass (stopping at the first bad row).
    The curation job instead fuses the same guard into its write
    (``harmonize.guarded_period``), where it costs nothing extra.
    """
    if has_rows(df.filter(F.col("ano").isNull() | F.col("mes").isNull())):
        raise ValueError("rows without ano or mes: their file paths lack ano=YYYY/mes=MM")
    return df


# ---------------------------------------------------------------- audits


def count_by_period(df: DataFrame) -> DataFrame:
    """Rows per (ano, mes)."""
    return df.groupBy(*PERIOD).agg(F.count("*").alias("rows"))


def count_total(df: DataFrame) -> DataFrame:
    """One row with the total row count (0 for an empty table)."""
    return df.agg(F.count("*").alias("rows"))


def first_periods(counts: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` period counts in ascending (ano, mes) order (a top-N, not a full sort)."""
    return counts.orderBy(F.col("ano").asc_nulls_first(), F.col("mes").asc_nulls_first()).limit(n)


def load_audit(df: DataFrame, n: int = 50) -> DataFrame:
    """Pre-load audit: the first ``n`` period counts, plus a total row.

    Period rows have ``is_total`` false; the total row has NULL ano and mes,
    ``is_total`` true and exists even for an empty table.  Periods and total
    come from one aggregation (its exchange is reused), so the input is
    scanned once.
    """
    periods = count_by_period(df)
    total = periods.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"))
    return (
        first_periods(periods, n).select(*PERIOD, "rows", F.lit(False).alias("is_total"))
        .unionByName(total.select(F.lit(None).cast("int").alias("ano"), F.lit(None).cast("int").alias("mes"),
                                  "rows", F.lit(True).alias("is_total")))
    )


def format_audit(rows: Sequence) -> str:
    """Text of an audit for job logs."""
    lines = ["rows per (ano, mes):"]
    total = 0
    for r in rows:
        if r["is_total"]:
            total = r["rows"]
        else:
            lines.append(f"  {r['ano']}-{r['mes']:02d}: {r['rows']}" if r["mes"] is not None
                         else f"  {r['ano']}-?: {r['rows']}")
    lines.append(f"total: {total}")
    return "\n".join(lines)


def reconcile_counts(left: DataFrame, right: DataFrame, left_name: str = "curated_rows",
                     right_name: str = "serving_rows") -> DataFrame:
    """Per period present in either table: both row counts, their difference and a status.

    status is 'match' (equal), 'missing' (nothing on the right), 'extra'
    (more on the right, e.g. a doubled load) or 'partial'.  NULL periods match
    each other.
    """
    lc = count_by_period(left).withColumnRenamed("rows", left_name)
    rc = count_by_period(right).select(F.col("ano").alias("r_ano"), F.col("mes").alias("r_mes"),
                                       F.col("rows").alias(right_name))
    cond = lc["ano"].eqNullSafe(rc["r_ano"]) & lc["mes"].eqNullSafe(rc["r_mes"])
    j = lc.join(rc, cond, "full_outer")
    l_n = F.coalesce(F.col(left_name), F.lit(0)).cast("bigint")
    r_n = F.coalesce(F.col(right_name), F.lit(0)).cast("bigint")
    diff = r_n - l_n
    status = (F.when(diff == 0, "match").when(r_n == 0, "missing")
              .when(r_n > l_n, "extra").otherwise("partial"))
    return j.select(
        F.coalesce("ano", "r_ano").alias("ano"), F.coalesce("mes", "r_mes").alias("mes"),
        l_n.alias(left_name), r_n.alias(right_name), diff.alias("difference"), status.alias("status"),
    )


def content_diff(left: DataFrame, right: DataFrame, columns: Sequence[str] = SERVING_COLUMNS,
                 left_name: str = "curated_copies", right_name: str = "serving_copies") -> DataFrame:
    """Combinations of ``columns`` that occur a different number of times in the two tables, with both numbers.

    Text compares exactly and NULL equals NULL.  One aggregation over both
    tables, so a combination that very many rows share is counted within
    tasks first, and no join is needed.
    """
    both = left.select(*columns, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*columns, F.lit(0).alias("_l"), F.lit(1).alias("_r")))
    counts = both.groupBy(*columns).agg(F.sum("_l").alias(left_name), F.sum("_r").alias(right_name))
    return counts.where(F.col(left_name) != F.col(right_name))


# ---------------------------------------------------------------- widths


def check_widths(df: DataFrame, widths: Mapping[str, int] = SERVING_WIDTHS) -> DataFrame:
    """Per bounded text column: its width, how many values exceed it, and the longest value.

    Lengths are in characters (code points).  NULL is never too long.  All
    columns are listed, clean or not; one aggregation covers them all.
    """
    names = list(widths)
    aggs = []
    for i, c in enumerate(names):
        length = char_length(c)
        aggs += [F.count_if(length > widths[c]).alias(f"_t{i}"), F.max(length).alias(f"_l{i}")]
    grouped = df.agg(*aggs)
    items = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(widths[c]).alias("max_chars"),
                 F.col(f"_t{i}").alias("too_long"), F.col(f"_l{i}").alias("longest"))
        for i, c in enumerate(names)
    ])
    return grouped.select(F.inline(items)).select(
        "column_name", F.col("max_chars").cast("int"), F.col("too_long").cast("bigint"),
        F.col("longest").cast("int"),
    )


def first_over_width(widths: Mapping[str, int] = SERVING_WIDTHS,
                     order: Sequence[str] = SERVING_COLUMNS) -> Column:
    """Name of the first column (in ``order``) whose value is too long, else NULL."""
    expr = None
    for c in order:
        if c not in widths:
            continue
        cond = F.coalesce(char_length(c) > widths[c], F.lit(False))
        expr = F.when(cond, F.lit(c)) if expr is None else expr.when(cond, F.lit(c))
    return expr.otherwise(F.lit(None).cast("string"))


def split_by_width(df: DataFrame, widths: Mapping[str, int] = SERVING_WIDTHS,
                   order: Sequence[str] = SERVING_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """(rows that fit, quarantined rows with ``failed_column``) - one predicate, no join."""
    tagged = df.withColumn("failed_column", first_over_width(widths, order))
    fits = tagged.filter(F.col("failed_column").isNull()).drop("failed_column")
    quarantined = tagged.filter(F.col("failed_column").isNotNull())
    return fits, quarantined


def over_width_rows(df: DataFrame, widths: Mapping[str, int] = SERVING_WIDTHS,
                    order: Sequence[str] = SERVING_COLUMNS) -> DataFrame:
    """Rows that cannot enter the serving table, in serving order, with the first offending column."""
    return split_by_width(df.select(*order), widths, order)[1]


# ---------------------------------------------------------------- codes


def value_counts(raw: DataFrame, variables: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Rows per (variable, raw value) for the given raw columns, NULL values included; ``by`` names further keys.

    The unpivot is generated row by row inside the scan's stage and is
    followed at once by a partial aggregation, so only one row per distinct
    value and task is shuffled.
    """
    items = F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(f"`{v}`").cast("string").alias("raw_value"))
        for v in variables
    ])
    return (
        raw.select(*by, F.inline(items))
        .groupBy(*by, "variable", "raw_value").agg(F.count("*").alias("rows"))
    )


def unmapped_code_profile(raw: DataFrame, codebook: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Per codebook variable: non-NULL raw values that equal none of its codes exactly.

    Each row gives the value's count and its share of all raw rows.  The total
    is the sum of one variable's value counts (NULL included), so no second
    scan or join is needed for it.
    """
    present = [v for v in variables if v in raw.columns]
    counts = value_counts(raw, present)
    totals = counts.groupBy("variable").agg(F.sum("rows").alias("_total"))
    codes = codebook.select("variable", F.col("code").alias("raw_value"))
    known = codebook.select("variable").distinct()
    return (
        counts.filter(F.col("raw_value").isNotNull())
        .join(known, "variable", "left_semi")
        .join(codes, ["variable", "raw_value"], "left_anti")
        .join(F.broadcast(totals), "variable")  # one row for each of ``variables``
        .select("variable", "raw_value", F.col("rows").cast("bigint"), rate("rows", "_total").alias("share"))
    )
