"""Erase people who withdraw their consent, from the raw rows to the serving table.

Only raw rows say whose they are.  So the partitions of the curated store that
hold rows of erased people are curated anew from the raw rows that remain, and
the serving table takes over these months.  The raw store comes last: as long
as it still has the people's rows, a run that stopped can simply be repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quesito import storage
from quesito.functions.columns import period_month, period_year
from quesito.plans.curation import curate
from quesito.plans.panel import KEY
from quesito.plans.serving import curated_to_serving, prepare
from quesito.sinks.serving import ParquetTarget
from quesito.sources import tables
from quesito.spec import SURVEY, SurveySpec

#: Folder column of the raw store: year and month of the survey as one number, such as 202007.
MONTH = "survey_month"
ERASED = "store string, ano int, mes int, rows long"


def append_raw(raw: DataFrame, path: str) -> ParquetTarget:
    """Add raw rows to the raw store at ``path``, which has a folder for each survey month."""
    rows = raw.withColumn(MONTH, period_year("source_file") * 100 + period_month("source_file"))
    place = ParquetTarget(path, rows.schema, (MONTH,))
    place.append(rows)
    return place


def _publish(spark: SparkSession, copy: str, raw: ParquetTarget) -> None:
    """Replace the months of the raw store that ``copy`` lists by the rows it holds."""
    raw.replace_periods(spark.read.parquet(f"{copy}/rows"), spark.read.parquet(f"{copy}/months"))


def erase_respondents(spark: SparkSession, people: DataFrame, raw: ParquetTarget, store: str, target,
                      quarantine_path: str | None = None, log: Callable[[str], None] = print,
                      older: DataFrame | None = None, spec: SurveySpec = SURVEY) -> DataFrame:
    """Remove every row of ``people`` (UPA, V1008, A001) from the three stores; return the erased ``rows`` per store and month.

    ``raw`` is a store as ``append_raw`` makes it.  ``older`` holds curated rows
    of files that name no respondents, if the store has such.  Of equal
    curated rows only as many go as were erased.  Partitions without rows of
    these people keep their files.  Raw rows with a missing part of the key
    belong to nobody and stay.

    Repeat a run that stopped, with the same people, before other jobs change
    the stores; it reports what was still left to erase.  A run after a
    complete one changes nothing.  What remains of the touched months is
    picked out once, into a copy in the shared checkpoint folder from which all
    three stores are replaced; neither this copy nor any other holds erased
    rows.  The list of its months is written when only the raw store is left.
    """
    copy = f"{storage.shared_dir(spark)}/erase-{hashlib.sha256(storage.qualified(spark, raw.path).encode()).hexdigest()[:24]}"
    stopped = storage.is_finished(spark, f"{copy}/months")
    if stopped:
        _publish(spark, copy, raw)
    people = storage.broadcast_if_small(people.select(*KEY).dropna().distinct())
    theirs = prepare(curate(raw.read(spark).join(people, KEY, "left_semi"), spec=spec, require_period=False), spec)
    # one row for each partition with their rows: survey months times states at the most
    parts = theirs.groupBy(*spec.partition_columns).agg(
        F.count("*").alias("rows"), F.count_if(F.col("failed_column").isNull()).alias("served")).collect()
    if not (parts or stopped):
        return spark.createDataFrame([], ERASED)
    spark.createDataFrame([], f"{MONTH} int").write.mode("overwrite").parquet(copy)  # in place of what a stopped run left
    if parts:
        log(f"{sum(p['rows'] for p in parts)} rows to erase, in {len(parts)} partitions of the curated store")
        months = sorted({(p["ano"], p["mes"]) for p in parts}, key=str)
        marks = spark.createDataFrame([(None if None in m else m[0] * 100 + m[1],) for m in months], f"{MONTH} int")
        touched = raw.read(spark).where(tables.in_partitions(marks.collect()))
        rest = storage.stage(touched.join(people, KEY, "left_anti").select(*raw.schema.names), f"{copy}/rows")
        places = theirs.select(*spec.partition_columns).schema
        chosen = spark.createDataFrame([tuple(p[c] for c in spec.partition_columns) for p in parts], places)
        curated = curate(rest, spec=spec, require_period=False)
        if older is not None:
            curated = curated.unionByName(older.select(*curated.columns))
        # a join works out each row's partition once, a filter once for every partition it names
        wanted = chosen.select(*[F.col(c).alias(f"_{c}") for c in chosen.columns])
        here = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in chosen.columns])
        remade = storage.stage(curated.join(F.broadcast(wanted), here, "left_semi"), f"{copy}/curated")
        ParquetTarget(store, spec.curated_schema(), tuple(spec.partition_columns)).replace_periods(remade, chosen)
        periods = spark.createDataFrame(months, "ano int, mes int")
        changed = tables.read_curated(spark, store, spec).where(tables.in_partitions(periods.collect()))
        curated_to_serving(changed, target, "upsert", quarantine_path, log, spec, periods)
        marks.write.parquet(f"{copy}/months")
        _publish(spark, copy, raw)
    storage.discard(spark, copy)
    erased = [(name, p["ano"], p["mes"], p[n]) for p in parts for name, n in (("raw", "rows"), ("curated", "rows"), ("serving", "served"))]
    return spark.createDataFrame(erased, ERASED).groupBy("store", "ano", "mes").agg(F.sum("rows").alias("rows"))
