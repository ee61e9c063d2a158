"""Incremental refresh: new landed files all the way to the serving table.

The two jobs chained for the periods that changed: periods touched by files
landed since the last run are curated again in full, then exactly those
periods are replaced in the serving table, reading only their partitions of
the store.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quesito.operators.quality import reconcile_counts
from quesito.plans.curation import OVERLAP, next_cut_off, record_last_run, recurate, touched_periods
from quesito.plans.serving import curated_to_serving
from quesito.sources import tables


def refresh(spark: SparkSession, raw: DataFrame, files: DataFrame, store: str, state_path: str,
            target, since: dt.datetime, quarantine_path: str | None = None,
            log: Callable[[str], None] = print, lines: DataFrame | None = None,
            overlap: dt.timedelta = OVERLAP) -> DataFrame:
    """Curate the periods touched since the last run and replace them in ``target``.

    ``lines`` are those of older, irregular files; ``files`` is the manifest of
    both kinds.  A touched period without rows that fit ends empty in the
    table.  The run's time is recorded only after store and table are written:
    a run that stopped before takes the same periods again, and both writes
    replace whole partitions or periods.  Returns per-period counts of store
    against serving table (see ``reconcile_counts``).
    """
    started = dt.datetime.now(dt.timezone.utc)
    # fixed before anything is written, since files may enter the manifest meanwhile; one row for each survey month
    rows = touched_periods(files, next_cut_off(spark, state_path, since, overlap)).collect()
    if rows:
        touched = spark.createDataFrame(rows, "ano int, mes int")
        recurate(spark, raw, touched, store, lines=lines, files=files)
        changed = tables.read_curated(spark, store).where(tables.in_partitions(rows))
        curated_to_serving(changed, target, "upsert", quarantine_path, log, periods=touched)
    else:
        log("no files landed since the last run")
    record_last_run(spark, state_path, started)
    return reconcile_counts(tables.read_curated(spark, store), target.read(spark))
