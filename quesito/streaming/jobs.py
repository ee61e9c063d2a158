"""Structured Streaming versions of the ingestion jobs.

Raw answer rows are read as a stream of Parquet files dropped into a landing
folder (rows of one file arrive together, files in arrival order).  Every job
keeps its progress in a checkpoint folder, so a stopped job restarts where it
left off: a committed micro-batch is never processed again and an
uncommitted one is replayed with the same input.

Exactly-once output comes from the sink:

* the curated store, which batch jobs share, gets the partitions that a batch
  touches from a copy of their new contents: a replay uses the same copy;
* file sinks (line dedup, late-row alerts) record each committed batch in the
  sink's ``_spark_metadata`` log, and readers of the sink see only committed
  files;
* aggregations (period counts, daily arrivals) have small results.  Each batch
  writes the whole result over the one before last, and readers take the newest
  (``latest_snapshot``).

Files may land in any order: no job drops a row for arriving late.  State
size: period counts keep one row per (year, month), daily windows one per day
and period.  Line dedup keeps one small entry per line seen, unless the caller
sets a ``delay`` after which lines may be forgotten; ``run_to_end`` then fails
if Spark dropped a row that came later than that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quesito import storage
from quesito.functions.columns import lag_days, with_period
from quesito.operators.conform import conform_curated
from quesito.operators.harmonize import harmonize
from quesito.sinks.files import overwrite_partitions
from quesito.sources import tables
from quesito.spec import SURVEY, WANTED_COLUMNS, SurveySpec

AVAILABLE_NOW = {"availableNow": True}


def read_raw_stream(spark: SparkSession, path: str, schema: T.StructType,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw answer rows as a stream from Parquet files landing under ``path``."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def _start(writer, trigger: dict | None) -> StreamingQuery:
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def curate_stream(raw: DataFrame, store: str, checkpoint: str, trigger: dict | None = None,
                  spec: SurveySpec = SURVEY) -> StreamingQuery:
    """Curate raw rows as they arrive, adding them to the partitioned curated store.

    Stateless: one projection per micro-batch.  Late rows go to their own
    period's partition.  A row without a period fails the batch before
    anything is added.  ``store`` is the one that batch jobs use: they may fill
    it before, and rebuild its periods afterwards.  A store that keeps a
    stream's own file log is refused, since its readers would see no other file.

    The partitions that a batch touches are written to the checkpoint folder
    as they shall be, old rows and new, and then replaced in the store.  A
    batch that stopped anywhere in between replaces them again from that copy.
    So let a stopped stream finish its batch before another job changes the
    store.  Give each batch many files (a daily run, say), since it rewrites
    the partitions it adds to.
    """
    spark = raw.sparkSession
    if storage.has_files(spark, f"{store.rstrip('/')}/_spark_metadata"):
        raise ValueError(f"{store} keeps a stream's file log, which hides files written otherwise; copy it to a new store")
    curated = conform_curated(harmonize(raw, "source_file", spec), spec)
    by = list(spec.partition_columns)

    def add(batch: DataFrame, batch_id: int) -> None:
        copy = f"{checkpoint.rstrip('/')}/partitions/turn={batch_id % 2}"
        if not (storage.is_finished(spark, copy) and spark.read.parquet(copy).where(F.col("batch_id") == batch_id).head(1)):
            touched = batch.select(*by).distinct().collect()  # survey months times states at the most
            rows = batch
            if storage.has_files(spark, store):
                rows = rows.unionByName(conform_curated(tables.read_curated(spark, store).where(tables.in_partitions(touched)), spec))
            rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(copy)
        overwrite_partitions(spark.read.parquet(copy).drop("batch_id"), store, by)

    return _start(curated.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add), trigger)


def _snapshot_writer(path: str):
    """foreachBatch function that writes the whole result to one of two folders in turn.

    While one is being written, the other holds the result of the batch before.
    The result, one row per group, is shuffled into one file, so that the
    state is still updated by as many tasks as it has partitions.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).repartition(1).write.mode("overwrite").parquet(f"{path}/turn={batch_id % 2}")

    return write


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Current result of an aggregation that ``_snapshot_writer`` keeps at ``path``."""
    kept = spark.read.parquet(path)
    newest = kept.agg(F.max("batch_id")).first()[0]
    return kept.where(F.col("batch_id") == newest).drop("batch_id", "turn")


def period_counts_stream(raw: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running row counts per survey period, counting every row once, however late.

    No watermark: a correction arriving months later still updates its
    period.  State holds one row per period.
    """
    counts = with_period(raw).groupBy("ano", "mes").agg(F.count("*").alias("rows"))
    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(_snapshot_writer(sink)))
    return _start(writer, trigger)


def read_period_counts(spark: SparkSession, sink: str) -> DataFrame:
    return latest_snapshot(spark, sink).select("ano", "mes", "rows")


def daily_arrivals_stream(raw: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Rows landing per UTC day and survey period, as one-day tumbling windows of arrival time.

    No watermark: a file that lands after newer ones still counts for its own
    day.  Windows start at 00:00 UTC whatever the session time zone.
    """
    counts = (
        with_period(raw).groupBy(F.window("arrived_at", "1 day"), "ano", "mes")
        .agg(F.count("*").alias("rows"))
        .select(F.col("window.start").alias("window_start"), "ano", "mes", "rows")
    )
    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(_snapshot_writer(sink)))
    return _start(writer, trigger)


def read_daily_arrivals(spark: SparkSession, sink: str) -> DataFrame:
    return latest_snapshot(spark, sink).select("window_start", "ano", "mes", "rows")


DEDUP_COLUMNS = ["file_id", "line_no", "source_file", "arrived_at", *WANTED_COLUMNS]


def dedup_lines_stream(raw: DataFrame, sink: str, checkpoint: str, delay: str | None = None,
                       trigger: dict | None = None) -> StreamingQuery:
    """Each (file_id, line_no) exactly once, even when a line was ingested twice.

    By default every line seen stays in the checkpointed state, so copies are
    found however late they land.  With ``delay`` (such as "7 days") lines are
    forgotten once arrivals are that much newer, which bounds the state.  Set
    it only if no file lands later than that: Spark drops rows behind it.
    """
    lines = raw.select(*DEDUP_COLUMNS)
    if delay is None:
        lines = lines.dropDuplicates(["file_id", "line_no"])
    else:
        lines = lines.withWatermark("arrived_at", delay).dropDuplicatesWithinWatermark(["file_id", "line_no"])
    writer = (lines.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    return _start(writer, trigger)


ALERT_COLUMNS = ["file_id", "line_no", "source_file", "arrived_at", "ano", "mes", "lag_days"]


def late_row_alerts_stream(raw: DataFrame, sink: str, checkpoint: str, max_lag_days: int = 60,
                           trigger: dict | None = None) -> StreamingQuery:
    """Raw rows arriving more than ``max_lag_days`` after their period ended (stateless filter)."""
    alerts = (
        with_period(raw).withColumn("lag_days", lag_days("arrived_at"))
        .filter(F.col("lag_days") > max_lag_days).select(*ALERT_COLUMNS)
    )
    writer = (alerts.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    return _start(writer, trigger)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now run to finish; re-raise its failure, and fail if late rows were dropped."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    late = sum(op["numRowsDroppedByWatermark"] for p in query.recentProgress for op in p["stateOperators"])
    if late:
        raise RuntimeError(f"{late} rows landed later than the stream's delay allows and were dropped")
