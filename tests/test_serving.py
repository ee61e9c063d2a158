"""Serving loads: append, replace and upsert semantics, checks and JDBC options."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quesito.operators.conform import MissingColumnsError
from quesito.operators.quality import check_widths, load_audit, over_width_rows, reconcile_counts
from quesito.plans.serving import curated_to_serving, upsert_rows
from quesito.sinks.serving import ParquetTarget, column_types, jdbc_options
from quesito.sources import tables
from quesito.spec import SERVING_COLUMNS


def load(spark, root, tmp, mode, times=1):
    target = ParquetTarget(f"{tmp}/serving")
    logs = []
    for _ in range(times):
        curated_to_serving(tables.curated_answers(spark, root), target, mode, log=logs.append)
    return target.read(spark), logs


def fitting(spark, root):
    return over_width_rows(tables.curated_answers(spark, root).select(*SERVING_COLUMNS))


def test_append_twice_loads_the_rows_twice(spark, small, tmp):
    out, logs = load(spark, small, tmp, "append", times=2)
    cur = tables.curated_answers(spark, small)
    bad = over_width_rows(cur.select(*SERVING_COLUMNS)).count()
    assert out.count() == 2 * (cur.count() - bad)
    assert out.columns == SERVING_COLUMNS
    assert any("total:" in line for line in logs)


def test_replace_and_upsert_are_idempotent(spark, small, tmp):
    once, _ = load(spark, small, f"{tmp}/a", "replace")
    twice, _ = load(spark, small, f"{tmp}/b", "replace", times=2)
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))
    target = ParquetTarget(f"{tmp}/c/serving")
    target.append(tables.serving_rows(spark, small))
    for _ in range(2):
        curated_to_serving(tables.curated_answers(spark, small), target, "upsert", log=lambda _: None)
    after = target.read(spark)
    periods = {(r[0], r[1]) for r in tables.curated_answers(spark, small).select("ano", "mes").distinct().collect()}
    counts = reconcile_counts(tables.curated_answers(spark, small), after).collect()
    for r in counts:
        if (r["ano"], r["mes"]) in periods:
            assert r["serving_rows"] == r["curated_rows"] - over_width_rows(
                tables.curated_answers(spark, small).filter((F.col("ano") == r["ano"]) & (F.col("mes") == r["mes"]))
                .select(*SERVING_COLUMNS)).count()


def test_missing_curated_column_is_named(spark, small, tmp):
    cur = tables.curated_answers(spark, small).drop("febre")
    with pytest.raises(MissingColumnsError, match="febre"):
        curated_to_serving(cur, ParquetTarget(f"{tmp}/s"), "append", log=lambda _: None)


def test_over_width_rows_are_quarantined_not_loaded(spark, tmp):
    cols = ", ".join(f"{c} string" if c not in ("ano", "mes") else f"{c} int" for c in SERVING_COLUMNS)
    # Made-up labels: one longer than its serving column, one state code of three letters.
    good = tuple(["Urbano"] + [None] * 16 + [2020, 7, "SP"])
    long_band = tuple(["Urbano", None, None, "60 anos ou mais"] + [None] * 13 + [2020, 7, "SP"])
    long_state = tuple(["Urbano"] + [None] * 16 + [2020, 7, "SPX"])
    df = spark.createDataFrame([good, long_band, long_state], cols)
    bad = {r["failed_column"] for r in over_width_rows(df).collect()}
    assert bad == {"faixa_idade", "uf_sigla"}
    widths = {r["column_name"]: r for r in check_widths(df).collect()}
    assert len(widths) == 18 and widths["uf_sigla"]["too_long"] == 1 and widths["uf_sigla"]["longest"] == 3
    assert widths["febre"]["longest"] is None and widths["febre"]["too_long"] == 0
    target = ParquetTarget(f"{tmp}/serving")
    report = curated_to_serving(df, target, "append", quarantine_path=f"{tmp}/q", log=lambda _: None)
    assert (report.loaded, report.quarantined) == (1, 2)
    assert target.read(spark).count() == 1 and spark.read.parquet(f"{tmp}/q").count() == 2


def test_load_audit_has_a_total_even_when_empty(spark, small):
    empty = tables.curated_answers(spark, small).limit(0)
    rows = load_audit(empty).collect()
    assert [(r["ano"], r["mes"], r["rows"], r["is_total"]) for r in rows] == [(None, None, 0, True)]


def test_upsert_rows_matches_null_periods(spark):
    current = spark.createDataFrame([(None, 1, "a"), (2020, 7, "b"), (2020, 8, "c")], "ano int, mes int, v string")
    updates = spark.createDataFrame([(None, 1, "x"), (2020, 7, "y")], "ano int, mes int, v string")
    got = sorted(r["v"] for r in upsert_rows(current, updates).collect())
    assert got == ["c", "x", "y"]


def test_jdbc_options_and_column_types():
    # Made-up connection details and credentials for the test; nothing connects.
    opts = jdbc_options("jdbc:postgresql://db/x", "survey.curated", {"user": "u", "password": "p"},
                        batch_size=20000, extra={"truncate": "true"})
    assert opts["batchsize"] == "20000" and opts["truncate"] == "true" and opts["dbtable"] == "survey.curated"
    assert opts["isolationLevel"] == "READ_COMMITTED"
    assert (opts["ssl"], opts["sslmode"]) == ("true", "require")
    assert jdbc_options("jdbc:x", "t", {"sslmode": "verify-full"})["sslmode"] == "verify-full"
    types = column_types()
    assert "uf_sigla VARCHAR(2)" in types and "escolaridade VARCHAR(40)" in types
    assert types.count("VARCHAR") == 18


def test_jdbc_reads_can_be_split_by_month():
    from quesito.sinks.serving import JdbcTarget

    # Made-up connection details for the test; nothing connects.
    one = JdbcTarget("jdbc:postgresql://db/x", "survey.curated", {"user": "u"}).read_options()
    assert "partitionColumn" not in one and one["user"] == "u"
    split = JdbcTarget("jdbc:postgresql://db/x", "survey.curated", read_partitions=12).read_options()
    assert (split["partitionColumn"], split["lowerBound"], split["upperBound"], split["numPartitions"]) == \
        ("mes", "1", "13", "12")


def test_rollup_has_an_overall_row_for_an_empty_store(spark, small):
    from quesito.plans.reports import counts_rollup_state_month

    rows = counts_rollup_state_month(tables.curated_answers(spark, small).limit(0)).collect()
    assert [(r["level"], r["ano"], r["mes"], r["uf_sigla"], r["responses"]) for r in rows] == \
        [("all", None, None, None, 0)]


def test_rollup_levels_add_up(spark, odd):
    from quesito.plans.reports import counts_rollup_state_month

    rows = counts_rollup_state_month(tables.curated_answers(spark, odd)).collect()
    total = [r["responses"] for r in rows if r["level"] == "all"]
    months = {(r["ano"], r["mes"]): r["responses"] for r in rows if r["level"] == "month"}
    states = {}
    for r in rows:
        if r["level"] == "state":
            states[(r["ano"], r["mes"])] = states.get((r["ano"], r["mes"]), 0) + r["responses"]
    assert states == months and total == [sum(months.values())]


def test_a_period_of_over_width_rows_ends_empty_and_is_quarantined_once(spark, tmp):
    cols = ", ".join(f"{c} string" if c not in ("ano", "mes") else f"{c} int" for c in SERVING_COLUMNS)
    # Made-up rows: month 7 comes again with a state code that is too long.
    row = lambda month, state: tuple(["Urbano"] + [None] * 16 + [2020, month, state])
    target = ParquetTarget(f"{tmp}/serving")
    curated_to_serving(spark.createDataFrame([row(7, "SP"), row(8, "SP")], cols), target, log=lambda _: None)
    wide = spark.createDataFrame([row(7, "SPX")], cols)
    untouched = {p.name for p in Path(f"{tmp}/serving/ano=2020/mes=8").iterdir()}
    for _ in range(2):
        curated_to_serving(wide, target, "upsert", quarantine_path=f"{tmp}/q", log=lambda _: None)
    assert [r["mes"] for r in target.read(spark).collect()] == [8]
    assert {p.name for p in Path(f"{tmp}/serving/ano=2020/mes=8").iterdir()} == untouched
    assert spark.read.parquet(f"{tmp}/q").count() == 1
    report = curated_to_serving(wide, target, log=lambda _: None)  # without a path the rows are kept all the same
    assert spark.read.parquet(report.quarantine_path).count() == 1


def test_a_table_is_the_same_however_its_path_is_written(spark, small, tmp):
    store = f"{tmp}/store"
    tables.curated_answers(spark, small).write.partitionBy("ano", "mes", "uf_sigla").parquet(store)
    for path in (store, f"file:{store}", f"file://{store}", f"{store}/"):
        assert tables.register_table(spark, "written_in_many_ways", path).count() > 0
    with pytest.raises(ValueError, match="already registered"):
        tables.register_table(spark, "written_in_many_ways", f"{tmp}/other")
    spark.sql("DROP TABLE written_in_many_ways")
