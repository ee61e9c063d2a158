"""Incremental refresh: touched periods re-curated and upserted, the rest left alone."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quesito.operators.conform import conform_serving
from quesito.operators.quality import over_width_rows
from quesito.plans import curation
from quesito.plans.refresh import refresh
from quesito.plans.serving import curated_to_serving
from quesito.sinks.files import append_partitions
from quesito.sinks.serving import ParquetTarget
from quesito.sources import tables
from quesito.spec import SERVING_COLUMNS, SERVING_WIDTHS


def test_refresh_upserts_touched_periods_only(spark, sf001, tmp):
    store, state = f"{tmp}/store", f"{tmp}/state"
    append_partitions(tables.curated_answers(spark, sf001), store)
    target = ParquetTarget(f"{tmp}/serving")
    target.append(tables.serving_rows(spark, sf001))
    before = {(r["ano"], r["mes"]): r["count"] for r in target.read(spark).groupBy("ano", "mes").count().collect()}
    since = dt.datetime(2020, 12, 1, tzinfo=dt.timezone.utc)
    raw, files = tables.raw_answers(spark, sf001), tables.landed_files(spark, sf001)
    touched = {(r["ano"], r["mes"]) for r in curation.touched_periods(files, since).collect()}
    assert touched
    report = {(r["ano"], r["mes"]): r for r in refresh(spark, raw, files, store, state, target, since,
                                                        log=lambda _: None).collect()}
    curated = tables.read_curated(spark, store)
    after = {(r["ano"], r["mes"]): r["count"] for r in target.read(spark).groupBy("ano", "mes").count().collect()}
    for period in touched:
        fits = curated.filter((F.col("ano") == period[0]) & (F.col("mes") == period[1]))
        bad = over_width_rows(fits.select(*SERVING_COLUMNS)).count()
        assert after[period] == fits.count() - bad
        assert report[period]["serving_rows"] == after[period]
    for period, n in before.items():
        if period not in touched:
            assert after[period] == n
    # a second run finds nothing new and changes nothing
    refresh(spark, raw, files, store, state, target, since, log=lambda _: None)
    again = {(r["ano"], r["mes"]): r["count"] for r in target.read(spark).groupBy("ano", "mes").count().collect()}
    assert again == after


def rows_of(frame):
    return Counter(map(tuple, frame.select(*SERVING_COLUMNS).collect()))


def fitting(row):
    return all(v is None or c not in SERVING_WIDTHS or len(v) <= SERVING_WIDTHS[c] for c, v in zip(SERVING_COLUMNS, row, strict=True))


@pytest.mark.parametrize("stopped", ["", "store", "table"])
def test_refresh_takes_regular_and_older_files(spark, odd, tmp, monkeypatch, stopped):
    since, quarantine = dt.datetime(2020, 12, 1, tzinfo=dt.timezone.utc), f"{tmp}/quarantine"
    raw, files, lines = tables.raw_answers(spark, odd), tables.landed_files(spark, odd), tables.raw_lines(spark, odd)
    old, served = tables.curated_answers(spark, odd), tables.serving_rows(spark, odd)
    append_partitions(old, f"{tmp}/store")
    target = ParquetTarget(f"{tmp}/serving")
    target.append(served)

    touched = {tuple(r) for r in curation.touched_periods(files, since).collect()}
    legacy = curation.legacy_to_curated(spark, lines, files)
    batch = Counter({r: n for r, n in (rows_of(curation.curate(raw, require_period=False)) + rows_of(legacy)).items() if r[-3:-1] in touched})
    replaced = {r[-3:] for r in batch}
    store = Counter({r: n for r, n in rows_of(old).items() if r[-3:] not in replaced}) + batch
    wanted = Counter({r: n for r, n in rows_of(served).items() if r[-3:-1] not in touched})
    wanted += Counter({r: n for r, n in store.items() if r[-3:-1] in touched and fitting(r)})
    wide = Counter({r: n for r, n in store.items() if r[-3:-1] in touched and not fitting(r)})

    def run():
        refresh(spark, raw, files, f"{tmp}/store", f"{tmp}/state", target, since, quarantine, lambda _: None, lines)

    if stopped:
        place = {"store": "curated_to_serving", "table": "record_last_run"}[stopped]
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(f"quesito.plans.refresh.{place}", lambda *a, **k: (_ for _ in ()).throw(KeyboardInterrupt))
            run()
    run()
    assert rows_of(tables.read_curated(spark, f"{tmp}/store")) == store
    assert rows_of(target.read(spark)) == wanted
    assert rows_of(spark.read.parquet(quarantine)) == wide


@pytest.mark.parametrize("mode", ["replace", "upsert"])
def test_corrected_rows_leave_the_quarantine(spark, odd, tmp, mode):
    curated = tables.curated_answers(spark, odd)
    target = ParquetTarget(f"{tmp}/serving")
    first = curated_to_serving(curated, target, mode, f"{tmp}/quarantine", lambda _: None)
    assert spark.read.parquet(f"{tmp}/quarantine").count() == first.quarantined > 1
    bad = over_width_rows(conform_serving(curated)).select("mes").distinct().collect()[0]["mes"]
    fixed = curated.withColumns({c: F.when(F.col("mes") == bad, F.substring(c, 1, n)).otherwise(F.col(c)) for c, n in SERVING_WIDTHS.items()})
    second = curated_to_serving(fixed, target, mode, f"{tmp}/quarantine", lambda _: None)
    kept = spark.read.parquet(f"{tmp}/quarantine")
    assert kept.count() == second.quarantined < first.quarantined and kept.where(F.col("mes") == bad).isEmpty()
