"""Merge the many small files that streams and reruns leave in the curated store."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quesito import storage
from quesito.sources import tables
from quesito.spec import SURVEY, SurveySpec

FILE_BYTES = 128 << 20
FILE = "_target_file"


def partition_files(spark: SparkSession, store: str, spec: SurveySpec = SURVEY) -> DataFrame:
    """Per partition of the store: ``rows``, ``files`` with rows in them, and their ``bytes``."""
    per_file = tables.read_curated(spark, store, spec).groupBy(
        *spec.partition_columns, F.col("_metadata.file_path").alias("file")).agg(
        F.count("*").alias("rows"), F.first("_metadata.file_size").alias("bytes"))
    return per_file.groupBy(*spec.partition_columns).agg(
        F.sum("rows").alias("rows"), F.count("*").alias("files"), F.sum("bytes").alias("bytes"))


def _publish(spark: SparkSession, copy: str, store: str, spec: SurveySpec) -> None:
    """Replace the partitions that ``copy`` holds, one file for each target file number."""
    rows = spark.read.parquet(copy)
    last = rows.agg(F.max(FILE)).first()[0]
    if last is not None:
        (rows.repartitionById(last + 1, F.col(FILE)).drop(FILE).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*spec.partition_columns).parquet(store))


def compact(spark: SparkSession, store: str, file_bytes: int = FILE_BYTES, spec: SurveySpec = SURVEY) -> int:
    """Rewrite each partition that has more files than one for every started ``file_bytes``; return how many those were.

    Partitions with as few files as that are left alone, so a second run
    changes nothing.  The rows of all others are first copied to the shared
    checkpoint folder, to a place that depends on the store only.  A run that
    was stopped while it replaced partitions leaves that copy, and the next
    one begins with it.  So run it again before other jobs change the store,
    and let no other job write while it runs.
    """
    name = hashlib.sha256(storage.qualified(spark, store).encode()).hexdigest()[:24]
    copy, done = f"{storage.shared_dir(spark)}/compact-{name}", 0
    unfinished = storage.is_finished(spark, copy)
    if unfinished:
        _publish(spark, copy, store, spec)
    while True:
        wanted = F.ceil(F.col("bytes") / file_bytes)
        # one row for each partition to rewrite: survey months times states at the most
        many = partition_files(spark, store, spec).withColumn("wanted", wanted).where("files > wanted").collect()
        if not many and not (unfinished or done):
            return 0
        first, plan = 0, []
        for p in many:
            plan.append((*[p[c] for c in spec.partition_columns], first, p["wanted"]))
            first += p["wanted"]
        rows = tables.read_curated(spark, store, spec)
        chosen = [type(p)(**{c: p[c] for c in spec.partition_columns}) for p in many]
        types = ", ".join(f"_{c} {rows.schema[c].dataType.simpleString()}" for c in spec.partition_columns)
        targets = F.broadcast(spark.createDataFrame(plan, f"{types}, _first long, _wanted long"))
        same = F.lit(True)
        for c in spec.partition_columns:
            same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
        share = F.pmod(F.xxhash64("_metadata.file_path", "_metadata.row_index"), F.col("_wanted"))
        (rows.where(tables.in_partitions(chosen)).join(targets, same)
         .select(*rows.columns, (F.col("_first") + share).cast("int").alias(FILE)).write.mode("overwrite").parquet(copy))
        if not many:  # the copy is this run's own now, and empty
            storage.discard(spark, copy)
            return done
        _publish(spark, copy, store, spec)
        done += len(many)
