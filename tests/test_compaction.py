"""Compaction merges small files, changes no row, and picks up where a stopped run left off."""

from __future__ import annotations

from pathlib import Path

import pytest

from quesito import storage
from quesito.operators.conform import conform_curated
from quesito.plans import compaction
from quesito.sinks.files import append_partitions
from quesito.sources import tables


def contents(spark, store):
    return sorted(map(str, conform_curated(tables.read_curated(spark, store)).collect()))


def files(store):
    return {str(f): f.stat().st_mtime_ns for f in Path(store).rglob("*.parquet")}


@pytest.fixture()
def store(spark, odd, tmp):
    rows = tables.curated_answers(spark, odd)
    for part in rows.randomSplit([1.0] * 4, seed=3):
        append_partitions(part, f"{tmp}/store")
    return f"{tmp}/store"


def test_small_files_are_merged_once(spark, odd, store):
    before = contents(spark, store)
    assert len(files(store)) > 2 * compaction.partition_files(spark, store).count()
    assert compaction.compact(spark, store) > 0
    assert contents(spark, store) == before
    made = compaction.partition_files(spark, store).collect()
    assert {p["files"] for p in made} == {1} and len(files(store)) == len(made)
    untouched = files(store)
    assert compaction.compact(spark, store) == 0
    assert files(store) == untouched


def test_large_partitions_get_several_files(spark, store):
    before = contents(spark, store)
    compaction.compact(spark, store, file_bytes=9_000)
    made = compaction.partition_files(spark, store).collect()
    assert all(p["files"] <= -(-p["bytes"] // 9_000) for p in made) and max(p["files"] for p in made) > 1
    assert contents(spark, store) == before


def test_a_stopped_run_is_finished_by_the_next(spark, store, monkeypatch):
    before, publish = contents(spark, store), compaction._publish

    def stop(spark, copy, path, spec):
        """Replace the partitions but lose one of them, as a stop between deleting and moving does."""
        publish(spark, copy, path, spec)
        lost = next(Path(path).glob("ano=*/mes=*/uf_sigla=SP"))
        lost.rename(Path(path).parent / "lost")
        raise KeyboardInterrupt

    monkeypatch.setattr(compaction, "_publish", stop)
    with pytest.raises(KeyboardInterrupt):
        compaction.compact(spark, store)
    monkeypatch.undo()
    assert contents(spark, store) != before
    compaction.compact(spark, store)
    assert contents(spark, store) == before
    assert not list(Path(storage.shared_dir(spark)).glob("compact-*"))
