"""Erasing respondents: exact in all stores, also after a stop at any step."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quesito import storage
from quesito.operators.conform import conform_curated
from quesito.plans import curation, erasure
from quesito.plans.panel import KEY
from quesito.plans.serving import curated_to_serving
from quesito.sinks.serving import ParquetTarget
from quesito.sources import tables
from quesito.spec import CURATED_COLUMNS


def quiet(_):
    pass


def rows_of(frame, columns=CURATED_COLUMNS):
    return Counter(map(tuple, frame.select(*columns).collect()))


def files(folder):
    return {str(f): f.stat().st_mtime_ns for f in Path(folder).rglob("*.parquet")}


@pytest.fixture()
def stores(spark, odd, tmp):
    given = tables.raw_answers(spark, odd).where("UF IN ('35', '33', '14') OR UF IS NULL")
    raw = erasure.append_raw(given, f"{tmp}/raw")
    curation.curate_raw_table(given, f"{tmp}/store")
    target = ParquetTarget(f"{tmp}/serving")
    curated_to_serving(tables.read_curated(spark, f"{tmp}/store"), target, quarantine_path=f"{tmp}/quarantine", log=quiet)
    return given, raw, f"{tmp}/store", target, f"{tmp}/quarantine"


@pytest.mark.parametrize("stopped", ["", "curated", "serving", "raw"])
def test_erases_exactly_these_people(spark, stores, monkeypatch, stopped):
    given, raw, store, target, quarantine = stores
    # everyone in the smallest state, so that its partitions end empty, and a few others
    people = given.where("UF = '14' OR UPA LIKE '35%' AND A001 = '02' AND UPA < '3502'").select(*KEY).unionByName(
        spark.createDataFrame([(None, "01", "01")], "UPA string, V1008 string, A001 string"))
    gone = {tuple(p) for p in people.dropna().collect()}
    theirs = given.join(people.dropna().distinct(), KEY, "left_semi")
    touched = {tuple(p) for p in curation.curate(theirs).select("ano", "mes", "uf_sigla").distinct().collect()}
    before, everyone = files(store), given.count()
    assert 0 < len(gone) and 0 < theirs.count() < everyone

    def stop(*_, **__):
        raise KeyboardInterrupt

    run = lambda: erasure.erase_respondents(spark, people, raw, store, target, quarantine, quiet)
    if stopped:
        place = {"curated": (erasure, "curated_to_serving"), "serving": (erasure, "_publish"), "raw": (storage, "discard")}[stopped]
        monkeypatch.setattr(*place, stop)
        with pytest.raises(KeyboardInterrupt):
            run()
        monkeypatch.undo()
    if stopped == "curated":  # what remains was picked out before, once for all three stores
        copy, = Path(storage.shared_dir(spark)).glob("erase-*/rows")
        remaining = spark.read.parquet(str(copy))
        assert not remaining.isEmpty() and remaining.join(people.dropna(), KEY, "left_semi").isEmpty()
    report = run()
    if stopped in ("", "curated"):  # else the stopped run had come to the end and only the raw store was left to replace
        counts = {r["store"]: r["n"] for r in report.groupBy("store").agg(F.sum("rows").alias("n")).collect()}
        assert counts["raw"] == counts["curated"] == theirs.count() >= counts["serving"] > 0
    rest = given.join(people.dropna().distinct(), KEY, "left_anti")
    assert rows_of(raw.read(spark), given.columns) == rows_of(rest, given.columns)
    want = rows_of(curation.curate(rest))
    assert rows_of(conform_curated(tables.read_curated(spark, store))) == want
    wide = ParquetTarget(quarantine, target.schema).read(spark) if Path(quarantine).exists() else target.read(spark).limit(0)
    assert rows_of(target.read(spark)) + rows_of(wide) == want
    # partitions without their rows keep their files
    kept = {f: t for f, t in before.items() if not any(
        f"/ano={a}/mes={m}/uf_sigla={u or '__HIVE_DEFAULT_PARTITION__'}/" in f for a, m, u in touched)}
    assert kept and kept.items() <= files(store).items()
    assert not list(Path(storage.shared_dir(spark)).glob("erase-*"))
    again = files(store), files(raw.path), files(target.path)
    assert run().count() == 0
    assert (files(store), files(raw.path), files(target.path)) == again
