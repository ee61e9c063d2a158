"""Job 1: raw coded answers to the labelled, partitioned curated store.

The whole curation is one projection (``harmonize``) followed by one
partitioned write.  The period guard is fused into that projection, so the
input is scanned once; the write commits atomically, so a failed guard leaves
the store as it was.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quesito.operators.conform import MissingColumnsError, conform_curated
from quesito.operators.harmonize import harmonize
from quesito.plans.panel import deduplicate
from quesito.sinks.files import append_partitions, overwrite_partitions
from quesito.sources import legacy, tables
from quesito.sources.csv import SOURCE_FILE, read_raw
from quesito.spec import SURVEY, WANTED_COLUMNS, SurveySpec
from quesito.storage import broadcast_if_small, fresh_dir, stage
from quesito.functions.columns import period_month, period_year, with_period


#: Longest time between a file's landing and its entry in the manifest.
OVERLAP = dt.timedelta(days=1)


def curate(raw: DataFrame, path_col: str = SOURCE_FILE, spec: SurveySpec = SURVEY,
           require_period: bool = True) -> DataFrame:
    """The curated columns for every raw row (no row is dropped or merged)."""
    return conform_curated(harmonize(raw, path_col, spec, require_period=require_period), spec)


def write_curated(curated: DataFrame, dst: str, spec: SurveySpec = SURVEY, append: bool = False) -> None:
    """Write curated rows to the store, replacing only the partitions they touch (or appending)."""
    if append:
        append_partitions(curated, dst, spec.partition_columns)
    else:
        overwrite_partitions(curated, dst, spec.partition_columns)


def raw_to_curated(spark: SparkSession, src: str | Sequence[str], dst: str, sep: str = ",",
                   header: bool = True, strict: bool = False,
                   positions: Mapping[str, int] | None = None, spec: SurveySpec = SURVEY,
                   mixed_headers: bool = False) -> str:
    """Curate every landed CSV file under ``src`` into the store at ``dst``.

    ``sep`` is the delimiter (used as given, so a tab works), ``header`` says
    whether files carry a header, ``strict`` makes missing wanted columns
    fatal, ``positions`` maps column names to 1-based positions for headerless
    files, ``mixed_headers`` reads months whose files differ in their columns
    or the order of them.  Partitions of ``dst`` that the batch does not produce are left
    intact.  Raises (and writes nothing) when a row's path has no period.
    """
    raw = read_raw(spark, src, sep, header, strict, positions, spec.wanted, mixed_headers)
    write_curated(curate(raw, SOURCE_FILE, spec), dst, spec)
    return dst


def keep_latest(raw: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One raw row per ``keys`` and period: the greatest in ``order_by``.

    Opt-in deduplication for raw rows that carry identifiers (for example the
    respondent key, with arrival time, file and line as the order), applied
    before curation drops the identifiers.  Rows are never merged otherwise:
    identical curated rows are different people.
    """
    # Raw files carry their own "Ano" column; names resolve case-insensitively,
    # so the period is keyed under names that cannot collide with it.
    keyed = (raw.withColumn("_period_year", period_year(SOURCE_FILE))
             .withColumn("_period_month", period_month(SOURCE_FILE)))
    return deduplicate(keyed, [*keys, "_period_year", "_period_month"], order_by).select(*raw.columns)


def curate_raw_table(raw: DataFrame, dst: str, spec: SurveySpec = SURVEY, strict: bool = False,
                     keep_latest_by: Sequence[str] | None = None,
                     order_by: Sequence[str] = ("arrived_at", "file_id", "line_no")) -> str:
    """Curate an already parsed raw table (strings plus a ``source_file`` column) into ``dst``.

    With ``keep_latest_by`` (for example the respondent key), only the latest
    row per key and period (by ``order_by``) is curated.
    """
    missing = [c for c in spec.wanted if c not in raw.columns]
    if strict and missing:
        raise MissingColumnsError("source", missing)
    if keep_latest_by:
        raw = keep_latest(raw, keep_latest_by, order_by)
    write_curated(curate(raw, SOURCE_FILE, spec), dst, spec)
    return dst


def run_raw_to_curated(spark: SparkSession, root: str) -> DataFrame:
    """The curated store produced from a warehouse folder's raw answers, read back."""
    dst = fresh_dir(spark, "curated")
    curate_raw_table(tables.raw_answers(spark, root), dst)
    return conform_curated(tables.read_curated(spark, dst))


# ---------------------------------------------------------------- older files


def legacy_to_curated(spark: SparkSession, lines: DataFrame, files: DataFrame, dst: str | None = None,
                      strict: bool = False, spec: SurveySpec = SURVEY) -> DataFrame:
    """Curate older irregular files: parse each line by its file's layout, then label it.

    Returns the labelled rows keyed by file_id and line_no.  With ``dst`` they
    are also appended to the curated store there (without the keys), from a
    copy in the shared checkpoint folder, which the returned frame reads.
    """
    if strict:
        missing = legacy.missing_columns(lines, files, spec.wanted)
        # At most one row per wanted column reaches the driver.
        names = sorted(r["column_name"] for r in missing.select("column_name").distinct().collect())
        if names:
            raise MissingColumnsError("older files", names)
    parsed = legacy.parse_lines(lines, files, spec.wanted)
    labelled = harmonize(parsed, SOURCE_FILE, spec, keep=("file_id", "line_no"),
                         require_period=dst is not None)
    labelled = labelled.select("file_id", "line_no", *spec.curated_columns)
    if dst is None:
        return labelled
    labelled = stage(labelled, fresh_dir(spark, "legacy-labelled"))
    write_curated(labelled.drop("file_id", "line_no"), dst, spec, append=True)
    return labelled


def run_legacy_files_to_curated(spark: SparkSession, root: str) -> DataFrame:
    dst = fresh_dir(spark, "curated-legacy")
    return legacy_to_curated(
        spark, tables.raw_lines(spark, root), tables.landed_files(spark, root), dst
    )


def run_parse_legacy_lines(spark: SparkSession, root: str) -> DataFrame:
    parsed = legacy.parse_lines(tables.raw_lines(spark, root), tables.landed_files(spark, root))
    return parsed.drop("source_file")


def run_csv_shape_report(spark: SparkSession, root: str) -> DataFrame:
    return legacy.shape_report(tables.raw_lines(spark, root), tables.landed_files(spark, root))


def run_missing_source_columns(spark: SparkSession, root: str) -> DataFrame:
    return legacy.missing_columns(tables.raw_lines(spark, root), tables.landed_files(spark, root))


# ---------------------------------------------------------------- reruns


def rerun_period(raw: DataFrame, store: str, ano: int, mes: int, spec: SurveySpec = SURVEY) -> str:
    """Re-curate one period from its raw rows and replace only the partitions it produces.

    A state of that month absent from the batch keeps its old rows; other
    months are untouched.  Running it twice leaves the same store.
    """
    batch = raw.filter((period_year(SOURCE_FILE) == ano) & (period_month(SOURCE_FILE) == mes))
    write_curated(curate(batch, SOURCE_FILE, spec), store, spec)
    return store


def read_last_run(spark: SparkSession, state_path: str, default: dt.datetime) -> dt.datetime:
    """The recorded time of the last successful run, or ``default`` when none is recorded."""
    try:
        row = spark.read.json(state_path).agg(F.max("last_run")).first()
    except AnalysisException:  # nothing recorded yet: the path does not exist
        return default
    if row is None or row[0] is None:
        return default
    return dt.datetime.fromisoformat(row[0])


def record_last_run(spark: SparkSession, state_path: str, when: dt.datetime) -> None:
    spark.createDataFrame([(when.isoformat(),)], "last_run string").coalesce(1) \
        .write.mode("overwrite").json(state_path)


def next_cut_off(spark: SparkSession, state_path: str, since: dt.datetime, overlap: dt.timedelta = OVERLAP) -> dt.datetime:
    """Landing time from which the next run takes files: ``since``, or the last run less ``overlap``.

    A file may enter the manifest some time after it landed, when a run has
    just read the manifest.  The overlap makes the next run find it.
    """
    last = read_last_run(spark, state_path, since)
    return last if last == since else max(since, last - overlap)


def touched_periods(files: DataFrame, since: dt.datetime) -> DataFrame:
    """Distinct (ano, mes) of the files landed at or after ``since``."""
    return (
        files.filter(F.col("landed_at") >= F.lit(since))
        .select(period_year("source_file").alias("ano"), period_month("source_file").alias("mes"))
        .dropna().distinct()
    )


def recurate(spark: SparkSession, raw: DataFrame, touched: DataFrame, store: str, spec: SurveySpec = SURVEY,
             lines: DataFrame | None = None, files: DataFrame | None = None) -> None:
    """Rebuild the ``touched`` periods (ano, mes) of the store from all their raw rows, and from older files' ``lines``.

    Only partitions that get rows are replaced.
    """
    periods = broadcast_if_small(touched, 100_000)
    batch = curate(with_period(raw).join(periods, ["ano", "mes"], "left_semi").drop("ano", "mes"), SOURCE_FILE, spec)
    if lines is not None:
        theirs = with_period(files).join(periods, ["ano", "mes"], "left_semi").drop("ano", "mes")
        old = lines.join(broadcast_if_small(theirs.select("file_id"), 1_000_000), "file_id", "left_semi")
        batch = batch.unionByName(legacy_to_curated(spark, old, theirs, spec=spec).drop("file_id", "line_no"))
    write_curated(batch, store, spec)


def recurate_late_periods(spark: SparkSession, raw: DataFrame, files: DataFrame, store: str,
                          state_path: str, since: dt.datetime, spec: SurveySpec = SURVEY,
                          overlap: dt.timedelta = OVERLAP) -> str:
    """Re-curate in full every period touched by files landed since the last run.

    The last successful run time is read from ``state_path`` (``since`` when
    nothing is recorded) and written back only after the store's commit, so a
    run stopped midway is simply repeated.  Each touched period is rebuilt
    from all its raw rows, old files and new, and only the partitions the
    batch produces are replaced.  So it does no harm that files landed up to
    ``overlap`` before the last run are taken again; set it to the longest
    time a file needs to enter the manifest.
    """
    started = dt.datetime.now(dt.timezone.utc)
    recurate(spark, raw, touched_periods(files, next_cut_off(spark, state_path, since, overlap)), store, spec)
    record_last_run(spark, state_path, started)
    return store


# ---------------------------------------------------------------- smallest slice


def fever_by_month_state_age(raw: DataFrame, spec: SurveySpec = SURVEY) -> DataFrame:
    """Responses and fever cases per month, state and age band, straight from raw rows.

    Labels are those of the curated job; NULL state and band are groups of
    their own.  One aggregation with map-side partial counts.
    """
    cur = harmonize(raw, SOURCE_FILE, spec, require_period=False)
    return cur.groupBy("ano", "mes", "uf_sigla", "faixa_idade").agg(
        F.count("*").alias("responses"),
        F.count_if(F.col("febre").eqNullSafe("Sim")).alias("fever"),
    )


def run_fever_by_month_state_age(spark: SparkSession, root: str) -> DataFrame:
    return fever_by_month_state_age(tables.raw_answers(spark, root))


__all__ = [
    "curate", "write_curated", "raw_to_curated", "curate_raw_table", "legacy_to_curated",
    "rerun_period", "recurate_late_periods", "fever_by_month_state_age", "WANTED_COLUMNS",
]
