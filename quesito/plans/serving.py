"""Job 2: from the curated store to the serving table.

Steps: read the store and check that all 20 curated columns exist (on the
schema, before any scan); conform to serving order and types; audit row
counts per period and the total, together with the number of rows too wide
for the serving columns (one scan, small result); create the serving table
with bounded text columns if needed; then append, replace, or upsert by
period.  Rows with a value longer than its column are never sent to the
database: they go to a quarantine output instead.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quesito.operators.conform import conform_serving, require_columns
from quesito.operators.quality import first_over_width, format_audit
from quesito.sinks.serving import ParquetTarget
from quesito.spec import SURVEY, SurveySpec
from quesito.storage import broadcast_if_small, discard, fresh_dir, stage


@dataclass
class LoadReport:
    """What a load did: the audit text, rows loaded and rows quarantined."""

    audit: str
    loaded: int
    quarantined: int
    quarantine_path: str | None


def prepare(curated: DataFrame, spec: SurveySpec = SURVEY) -> DataFrame:
    """Check and conform the curated rows, tagging each with its first over-width column."""
    require_columns(curated, spec.curated_columns, "curated store")
    return conform_serving(curated, spec).withColumn("failed_column", first_over_width())


def audit(tagged: DataFrame, n: int = 50) -> tuple[str, int, int]:
    """(audit text, total rows, over-width rows) from one aggregation over the tagged rows."""
    per = tagged.groupBy("ano", "mes").agg(
        F.count("*").alias("rows"), F.count_if(F.col("failed_column").isNotNull()).alias("bad")
    )
    rows = per.collect()  # one row per period: a few hundred at most
    total = sum(r["rows"] for r in rows)
    bad = sum(r["bad"] for r in rows)
    ordered = sorted(rows, key=lambda r: (r["ano"] is not None, r["ano"] or 0,
                                          r["mes"] is not None, r["mes"] or 0))[:n]
    listing = [{"ano": r["ano"], "mes": r["mes"], "rows": r["rows"], "is_total": False} for r in ordered]
    listing.append({"ano": None, "mes": None, "rows": total, "is_total": True})
    return format_audit(listing), total, bad


def _quarantine(path: str, rows: DataFrame, mode: str, periods: DataFrame) -> None:
    """Keep over-width ``rows`` under ``path``, with the same periods replaced there as in the table."""
    place = ParquetTarget(path, rows.schema)
    if mode == "append":
        place.append(rows)
        return
    spark = rows.sparkSession
    if mode == "replace" and place.exists(spark):
        held = place.read(spark).select(*periods.columns).distinct().collect()  # survey months
        periods = periods.unionByName(spark.createDataFrame(held, periods.schema))
    place.replace_periods(rows, periods)


def curated_to_serving(curated: DataFrame, target, mode: str = "append",
                       quarantine_path: str | None = None, log: Callable[[str], None] = print,
                       spec: SurveySpec = SURVEY, periods: DataFrame | None = None) -> LoadReport:
    """Load the curated rows into ``target`` (a JDBC or Parquet serving target).

    ``mode``: 'append' (default; a rerun loads the rows again), 'replace'
    (empty the table keeping its definition, then load) or 'upsert' (replace
    only the periods present in the curated rows, or all of ``periods``).
    Widths are checked before the table is touched; over-width rows are
    written to ``quarantine_path`` (by default a new folder under the shared
    one) instead of being loaded.  The quarantine follows the table: an append
    adds to it, the other modes replace the same periods there, so rows that
    were corrected since leave it.
    """
    if mode not in ("append", "replace", "upsert"):
        raise ValueError(f"unknown load mode {mode!r}")
    tagged = prepare(curated, spec)
    text, total, bad = audit(tagged)
    log(text)
    touched = (tagged if periods is None else periods).select("ano", "mes")
    fits = tagged.filter(F.col("failed_column").isNull()).drop("failed_column")
    if bad or quarantine_path:
        quarantine_path = quarantine_path or fresh_dir(curated.sparkSession, "over-width")
        _quarantine(quarantine_path, tagged.filter(F.col("failed_column").isNotNull()), mode, touched)
        log(f"{bad} rows exceed a serving column width and are quarantined in {quarantine_path}")
    target.create(fits)
    if mode == "append":
        target.append(fits)
    elif mode == "replace":
        target.replace(fits)
    else:
        upsert_by_period(fits.sparkSession, target, fits, spec, log, periods=touched)
    return LoadReport(text, total - bad, bad, quarantine_path if bad else None)


def upsert_rows(current: DataFrame, updates: DataFrame, keys=("ano", "mes"),
                max_broadcast_keys: int = 100_000, replaced: DataFrame | None = None) -> DataFrame:
    """Rows of ``current`` whose key is absent from ``replaced`` (default ``updates``), plus all of ``updates``.

    Keys compare NULL-safely.  The distinct update keys (one row per period)
    are broadcast after a size check; otherwise the anti join shuffles.
    """
    ukeys = (updates if replaced is None else replaced).select(*keys).distinct()
    ukeys = broadcast_if_small(ukeys.select(*[F.col(k).alias(f"_u_{k}") for k in keys]), max_broadcast_keys)
    cond = None
    for k in keys:
        c = current[k].eqNullSafe(ukeys[f"_u_{k}"])
        cond = c if cond is None else cond & c
    kept = current.join(ukeys, cond, "left_anti")
    return kept.unionByName(updates.select(*current.columns))


def upsert_by_period(spark: SparkSession, target, updates: DataFrame, spec: SurveySpec = SURVEY,
                     log: Callable[[str], None] = print, periods: DataFrame | None = None) -> None:
    """Replace the target's rows of every period in ``periods`` (default ``updates``); keep its other periods.

    A period that has no row in ``updates`` ends empty.  A Parquet table has a
    folder for each period, and only those of the replaced periods are
    written.  For a database table the new contents are computed and written
    to the shared folder first, and the table is replaced from that copy, so
    it is never emptied while a plan still reads it.  The staged copy's
    location is logged: if the replacement fails midway, loading that copy
    again repairs the table.  After success the copy is deleted.
    """
    if isinstance(target, ParquetTarget):
        target.replace_periods(updates, updates if periods is None else periods)
        return
    new = upsert_rows(target.read(spark).select(*spec.serving_columns), updates, replaced=periods)
    path = fresh_dir(spark, "serving-upsert")
    staged = stage(new, path)
    log(f"new serving contents staged at {path}")
    target.replace(staged)
    discard(spark, path)
