"""Calibrated weights, outbreaks, the anonymous release and file drift, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quesito.functions.binomial import upper_tail
from quesito.plans import drift, release, weights
from quesito.sources import tables
from quesito.spec import CURATED_COLUMNS


@given(st.lists(st.tuples(st.integers(1, 60), st.integers(0, 60), st.floats(0, 1)), min_size=1, max_size=5))
@settings(max_examples=60, deadline=None)
def test_binomial_tail_equals_the_plain_sum(cases):
    cases = [(min(k, n), n, r) for n, k, r in cases]
    got = upper_tail(*[np.array(c) for c in zip(*cases, strict=True)])
    for (k, n, r), p in zip(cases, got, strict=True):
        want = 1.0 if k == 0 or r in (0, 1) else math.fsum(math.comb(n, i) * r**i * (1 - r) ** (n - i) for i in range(k, n + 1))
        assert math.isclose(p, want, rel_tol=1e-9, abs_tol=1e-300)


def test_binomial_tail_of_a_large_unit():
    assert math.isclose(upper_tail([500_000], [1_000_000], [0.5])[0], 0.5 + math.comb(1_000_000, 500_000) / 2**1_000_001, rel_tol=1e-7)


@given(st.integers(0, 2**32 - 1), st.floats(0, 0.8))
@settings(max_examples=60, deadline=None)
def test_scaling_reaches_the_sums_of_any_scaled_table(seed, holes):
    rng = np.random.default_rng(seed)
    table = rng.exponential(size=(6, 4)) * (rng.random((6, 4)) >= holes)
    table = table[table.any(1)][:, table.any(0)]
    if table.size:
        other = table * rng.uniform(0.2, 5, (len(table), 1)) * rng.uniform(0.2, 5, table.shape[1])
        assert np.allclose(table * weights.scaling(table, other.sum(1), other.sum(0)), other, rtol=1e-6)


@pytest.mark.parametrize(("table", "rows", "columns"), [
    ([[1, 0], [0, 1]], [2, 1], [1, 2]),  # two separate parts of unequal size
    ([[1, 0], [1, 1]], [2, 1], [1, 2]),  # the first row needs more than its only column holds
    ([[1, 0], [1, 1]], [1, 1], [1, 1]),  # could only be met with an empty cell
])
def test_sums_out_of_reach(table, rows, columns):
    assert weights.scaling(np.array(table, float), np.array(rows, float), np.array(columns, float)) is None


def test_weights_follow_all_months(spark):
    fields = ["UPA", "V1008", "A001", "source_file", "V1032", "UF", "A003", "A002", "arrived_at", "file_id", "line_no"]
    day = dt.datetime(2020, 9, 1)

    def person(n, mes, weight, uf, sex, age="30"):
        return (str(n), "1", "1", f"/x/ano=2020/mes={mes}/f.csv", weight, uf, sex, age, day, 1, n)

    rows = [person(1, 7, "1", "35", "1"), person(2, 7, "1", "35", "2"), person(3, 7, "1", "33", "1"), person(4, 7, "1.0", "33", "2"),
            person(5, 8, "4", "35", "1"), person(6, 8, "2", "35", "2"), person(7, 8, "1", "33", "1"), person(8, 8, "1", "33", "2"),
            # September has men in one state and women in the other only
            person(9, 9, "1", "35", "1"), person(10, 9, "2", "33", "2"),
            person(11, 7, "0", "35", "1"), person(12, 7, "1e3", "35", "1"), person(13, 7, None, "35", "1"), person(14, 7, "1", "99", "1"),
            person(15, 7, "1", "35", "1", "abc")]
    frame = spark.createDataFrame(rows, ", ".join(f"{f} {dict(arrived_at='timestamp', file_id='long', line_no='long').get(f, 'string')}" for f in fields))
    got = {int(r["UPA"]): r for r in weights.calibrated_weights(frame).collect()}
    assert sorted(got) == list(range(1, 11)) and got[9]["weight"] is None and got[10]["weight"] is None
    state, men = 9 / 15, 8 / 15  # shares of state 35 and of men in all months' base weights
    for first, total in ((1, 4), (5, 8)):
        w = [got[n]["weight"] for n in range(first, first + 4)]
        assert math.isclose(sum(w), total) and math.isclose(w[0] + w[1], total * state) and math.isclose(w[0] + w[2], total * men)
        base = [got[n]["base_weight"] for n in range(first, first + 4)]
        assert math.isclose(w[0] * w[3] / (w[1] * w[2]), base[0] * base[3] / (base[1] * base[2]))


def test_only_needed_columns_are_sorted_for_weights(spark, small):
    plan = weights.calibrated_weights(tables.raw_answers(spark, small))._jdf.queryExecution().optimizedPlan().toString()
    latest = [line for line in plan.splitlines() if "Aggregate" in line and "max(struct(" in line]
    assert latest and not any(c in line for line in latest for c in ("source_file", "V1022", "B0011", "D0051"))


def test_release_gives_up_traits_in_order(spark, tmp):
    def row(n, mes=7, **traits):
        both = {"ano": 2020, "mes": mes, "uf_sigla": "SP", "escolaridade": "a", "situacao_domicilio": "Urbana", "faixa_idade": "60+", "sexo": "F"}
        return [tuple({**both, **traits}.get(c) for c in CURATED_COLUMNS)] * n

    schema = ", ".join(f"{c} {'int' if c in ('ano', 'mes') else 'string'}" for c in CURATED_COLUMNS)
    rows = row(5) + row(3, escolaridade="b") + row(2, escolaridade="c") + row(4, mes=8) + row(1, escolaridade=None, sexo="M")
    frame = spark.createDataFrame(rows, schema)
    report = {r["mes"]: tuple(r)[2:] for r in release.publish_release(frame, f"{tmp}/out").collect()}
    assert report == {7: (11, 5, 1), 8: (4, 0, 4)}
    out = spark.read.parquet(f"{tmp}/out").groupBy("escolaridade", "sexo").count().collect()
    assert {tuple(r) for r in out} == {("a", "F", 5), (None, "F", 5)}
    nothing = release.publish_release(frame.limit(0), f"{tmp}/none")
    assert nothing.count() == 0


def test_swapped_columns_stand_out(spark):
    files = spark.createDataFrame([(n, f"/x/ano=2020/mes={8 if n == 4 else 7}/{n}.csv") for n in range(1, 6)], "file_id long, source_file string")
    rows = [(n, line, *(("35", "1") if n < 3 else ("1", "35")), None) for n in range(1, 5) for line in range(1, 4)]
    rows += [rows[0], (1, 9, None, "1", None)]
    got = {(r["file_id"], r["variable"]): r for r in drift.file_answer_drift(
        spark.createDataFrame(rows, "file_id long, line_no long, UF string, A003 string, B002 string"), files, ["UF", "A003", "B002"]).collect()}
    assert len(got) == 12 and got[3, "UF"]["distance"] == got[3, "A003"]["distance"] == 1
    assert (got[1, "UF"]["rows"], got[1, "UF"]["nulls"], got[1, "B002"]["distance"], got[4, "UF"]["distance"]) == (4, 1, 0, None)
    assert math.isclose(got[1, "UF"]["distance"], 0.5)  # three of four rows against three of six, and a value of its own
