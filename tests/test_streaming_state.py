"""Streams lose no late file, and deduplication forgets lines only when told to."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from quesito.functions.columns import with_period
from quesito.plans import curation
from quesito.sinks.files import append_partitions
from quesito.sources import tables
from quesito.spec import SYMPTOM_QUESTIONS
from quesito.streaming import jobs, rates


def test_dedup_state_is_evicted_behind_the_watermark(spark, small, tmp):
    raw = tables.raw_answers(spark, small)
    cut = raw.agg({"arrived_at": "max"}).first()[0] - dt.timedelta(days=30)
    last = None
    for i, wave in enumerate([raw.filter(raw.arrived_at < cut), raw.filter(raw.arrived_at >= cut)]):
        wave.write.parquet(f"{tmp}/landing/w{i}")
        query = jobs.dedup_lines_stream(jobs.read_raw_stream(spark, f"{tmp}/landing", raw.schema),
                                        f"{tmp}/sink", f"{tmp}/ck", delay="7 days")
        jobs.run_to_end(query)
        last = query.recentProgress[-1]
    kept_state = last["stateOperators"][0]["numRowsTotal"]
    recent = raw.filter(raw.arrived_at >= raw.agg({"arrived_at": "max"}).first()[0] - dt.timedelta(days=7))
    assert kept_state <= recent.select("file_id", "line_no").distinct().count()
    assert kept_state < raw.select("file_id", "line_no").distinct().count()
    assert spark.read.parquet(f"{tmp}/sink").count() == raw.select("file_id", "line_no").distinct().count()


def newest_first(spark, root, tmp, start):
    """Run a stream over the newest rows, stop it, and go on after the oldest have landed."""
    raw = tables.raw_answers(spark, root)
    cut = raw.agg(F.percentile_approx("arrived_at", 0.5)).first()[0]
    for i, wave in enumerate([raw.filter(raw.arrived_at >= cut), raw.filter(raw.arrived_at < cut)]):
        wave.write.parquet(f"{tmp}/landing/w{i}")
        jobs.run_to_end(start(jobs.read_raw_stream(spark, f"{tmp}/landing", raw.schema)))
    return raw


def test_old_files_that_land_last_are_kept(spark, small, tmp):
    raw = newest_first(spark, small, f"{tmp}/a", lambda s: jobs.dedup_lines_stream(s, f"{tmp}/lines", f"{tmp}/ck1"))
    lines = spark.read.parquet(f"{tmp}/lines")
    assert lines.count() == raw.select("file_id", "line_no").distinct().count() == lines.select("file_id", "line_no").distinct().count()
    newest_first(spark, small, f"{tmp}/b", lambda s: jobs.daily_arrivals_stream(s, f"{tmp}/days", f"{tmp}/ck2"))
    assert jobs.read_daily_arrivals(spark, f"{tmp}/days").agg(F.sum("rows")).first()[0] == raw.count()


def test_rows_behind_a_chosen_delay_raise(spark, small, tmp):
    with pytest.raises(RuntimeError, match="landed later"):
        newest_first(spark, small, tmp, lambda s: jobs.dedup_lines_stream(s, f"{tmp}/lines", f"{tmp}/ck", delay="1 day"))


def test_stream_and_batch_jobs_share_a_store(spark, small, tmp):
    store, raw = f"{tmp}/store", tables.raw_answers(spark, small)
    append_partitions(tables.curated_answers(spark, small), store)
    before = tables.read_curated(spark, store).count()
    raw.write.parquet(f"{tmp}/landing")

    def stream() -> int:
        jobs.run_to_end(jobs.curate_stream(jobs.read_raw_stream(spark, f"{tmp}/landing", raw.schema), store, f"{tmp}/ck"))
        return tables.read_curated(spark, store).count()

    assert stream() == before + raw.count()
    # a batch whose end was never recorded runs again, and adds nothing, even if it stopped while partitions were replaced
    for file in Path(f"{tmp}/ck/commits").iterdir():
        file.unlink()
    next(Path(store).glob("ano=*/mes=*/uf_sigla=SP")).rename(f"{tmp}/lost")
    assert stream() == before + raw.count()
    batch = curation.curate(raw).where("ano = 2020 AND mes = 7")
    kept = tables.read_curated(spark, store).where("ano = 2020 AND mes = 7").join(
        batch.select("uf_sigla").distinct().withColumnRenamed("uf_sigla", "state"), F.expr("uf_sigla <=> state"), "left_anti").count()
    for _ in range(2):
        curation.rerun_period(raw, store, 2020, 7)
        assert tables.read_curated(spark, store).where("ano = 2020 AND mes = 7").count() == kept + batch.count()


def test_a_store_with_a_stream_log_is_refused(spark, small, tmp):
    raw = tables.raw_answers(spark, small)
    raw.limit(3).write.parquet(f"{tmp}/landing")
    stream = jobs.read_raw_stream(spark, f"{tmp}/landing", raw.schema)
    jobs.run_to_end(jobs.late_row_alerts_stream(stream, f"{tmp}/store", f"{tmp}/ck1"))
    with pytest.raises(ValueError, match="file log"):
        jobs.curate_stream(stream, f"{tmp}/store", f"{tmp}/ck2")


def test_a_snapshot_is_worked_out_in_as_many_tasks_as_the_state_has(spark, tmp):
    task = F.udf(lambda n: TaskContext.get().partitionId(), "int")
    write = jobs._snapshot_writer(f"{tmp}/sink")
    for batch_id in range(2):
        write(spark.range(batch_id, 40, 1, 4).withColumn("task", task("id")), batch_id)
    rows = jobs.latest_snapshot(spark, f"{tmp}/sink").collect()
    assert sorted(r["id"] for r in rows) == list(range(1, 40)) and {r["task"] for r in rows} == {0, 1, 2, 3}
    assert len(list(Path(f"{tmp}/sink/turn=1").glob("*.parquet"))) == 1


def plain_rates(raw, codebook):
    """Rates from each respondent's latest row, counted in plain Python."""
    labels = {r["code"]: r["label"] for r in codebook.where("variable = 'UF'").collect()}
    latest, counts = {}, {}
    for r in with_period(raw).collect():
        key = (r["UPA"], r["V1008"], r["A001"], r["ano"], r["mes"])
        at = (r["arrived_at"], r["file_id"], r["line_no"])
        if None not in key[:3] and (key not in latest or at > latest[key][0]):
            latest[key] = at, labels.get(r["UF"]), [r[c] for c in SYMPTOM_QUESTIONS]
    for (*_, ano, mes), (_, state, answers) in latest.items():
        n = counts.setdefault((ano, mes, state), [0, 0, 0])
        n[0] += 1
        n[1] += "1" in answers
        n[2] += all(a == "2" for a in answers)
    return {k: (*n, n[1] / (n[1] + n[2]) if n[1] + n[2] else None) for k, n in counts.items()}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_rates_take_corrected_answers_back(spark, request, tmp, folder):
    root = request.getfixturevalue(folder)
    start = lambda s: rates.symptom_rates_stream(s, f"{tmp}/ck")
    raw = newest_first(spark, root, tmp, start)
    wanted = plain_rates(raw, tables.codebook(spark, root))
    read = lambda: {(r["ano"], r["mes"], r["uf_sigla"]): tuple(r)[3:] for r in rates.read_symptom_rates(spark, f"{tmp}/ck", tables.codebook(spark, root)).collect()}
    assert read() == wanted
    # the last batch runs again after a stop, and changes nothing
    last = max(Path(f"{tmp}/ck/commits").glob("[0-9]*"), key=lambda f: int(f.name))
    last.unlink()
    Path(f"{tmp}/ck/commits/.{last.name}.crc").unlink()
    jobs.run_to_end(start(jobs.read_raw_stream(spark, f"{tmp}/landing", raw.schema)))
    assert read() == wanted
