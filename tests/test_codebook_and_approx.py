"""Codebook joins, approximate reports and the stratified sample."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quesito.functions.columns import lenient_int
from quesito.operators.codebook import DuplicateCodeError, decode_from_table
from quesito.operators.harmonize import decode_labels
from quesito.plans import raw_reports, reports
from quesito.sources import tables
from quesito.spec import SURVEY


def test_codebook_join_equals_literal_decode(spark, odd):
    raw = tables.raw_answers(spark, odd)
    joined = decode_from_table(raw, tables.codebook(spark, odd), keep=("file_id", "line_no"))
    literal = decode_labels(raw, keep=("file_id", "line_no")).drop("faixa_idade")
    assert Counter(map(tuple, joined.collect())) == Counter(map(tuple, literal.select(*joined.columns).collect()))


@pytest.mark.parametrize("broadcast_bytes", [64 << 20, 0])
def test_large_codebooks_give_the_same_labels(spark, small, broadcast_bytes):
    raw, book = tables.raw_answers(spark, small), tables.codebook(spark, small)
    more = spark.range(10_000).select(F.lit("UF").alias("variable"), F.format_string("x%d", "id").alias("code"), F.lit("XX").alias("label"),
                                      F.lit("uf_sigla").alias("target_column"))
    a = decode_from_table(raw, book, keep=("file_id", "line_no"))
    b = decode_from_table(raw, book.unionByName(more), keep=("file_id", "line_no"), broadcast_bytes=broadcast_bytes)
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


def test_duplicate_codes_fail(spark, small):
    book = tables.codebook(spark, small)
    doubled = book.unionByName(book.filter("variable = 'UF' AND code = '26'").withColumn("label", F.lit("XX")))
    with pytest.raises(DuplicateCodeError):
        decode_from_table(tables.raw_answers(spark, small), doubled)


def test_missing_codebook_variable_gives_null(spark, small):
    book = tables.codebook(spark, small).filter("variable <> 'A003'")
    out = decode_from_table(tables.raw_answers(spark, small), book)
    assert out.filter(F.col("sexo").isNotNull()).count() == 0
    assert out.count() == tables.raw_answers(spark, small).count()


def test_approx_distinct_within_five_percent(spark, sf001):
    raw = tables.raw_answers(spark, sf001)
    got = {(r["ano"], r["mes"]): (r["respondents"], r["rows"])
           for r in raw_reports.approx_distinct_respondents(raw).collect()}
    exact = (raw_reports.with_period(raw).filter("UPA IS NOT NULL AND V1008 IS NOT NULL AND A001 IS NOT NULL")
             .groupBy("ano", "mes").agg(F.count_distinct("UPA", "V1008", "A001").alias("n")).collect())
    rows = {(r["ano"], r["mes"]): r["count"] for r in raw_reports.with_period(raw).groupBy("ano", "mes").count().collect()}
    for r in exact:
        est, n_rows = got[(r["ano"], r["mes"])]
        assert abs(est - r["n"]) <= 0.05 * r["n"]
        assert n_rows == rows[(r["ano"], r["mes"])]


def test_age_quantiles_within_rank_tolerance(spark, odd):
    raw, book = tables.raw_answers(spark, odd), tables.codebook(spark, odd)
    got = {r["uf_sigla"]: r for r in raw_reports.approx_age_quantiles(raw, book).collect()}
    states = {r["code"]: r["label"] for r in book.filter("variable = 'UF'").collect()}
    ages = {}
    for r in raw.select("UF", lenient_int("A002").alias("age")).collect():
        if r["age"] is not None:
            ages.setdefault(states.get(r["UF"]), []).append(r["age"])
    assert set(got) == set(ages)
    for state, values in ages.items():
        values.sort()
        n = len(values)
        assert got[state]["ages"] == n
        for p, col in ((0.5, "median_age"), (0.9, "p90_age")):
            target, v = math.ceil(p * n), got[state][col]
            lo, hi = values.index(v) + 1, n - values[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_stratified_sample_is_reproducible_with_a_seed(spark, small):
    cur = tables.curated_answers(spark, small)
    a = sorted(map(str, reports.stratified_sample(cur, seed=5).collect()))
    assert a == sorted(map(str, reports.stratified_sample(cur, seed=5).collect()))


def test_stratified_sample_laws(spark, sf001):
    # A fresh sample may miss the bound of 4 standard deviations by chance, so the seed is fixed.
    cur = tables.curated_answers(spark, sf001)
    sample = reports.stratified_sample(cur, seed=5).cache()
    assert sample.columns == cur.columns
    have = Counter(map(tuple, cur.collect()))
    kept = Counter(map(tuple, sample.collect()))
    assert all(have[row] >= k for row, k in kept.items())
    n_by = Counter(r[2] for r in have.elements())
    k_by = Counter(r[2] for r in kept.elements())
    for state, n in n_by.items():
        assert abs(k_by[state] - 0.1 * n) <= 4 * math.sqrt(n * 0.09)


def test_spec_targets_cover_the_label_columns():
    assert set(SURVEY.targets.values()) | {"faixa_idade"} == set(SURVEY.label_columns) | {"uf_sigla"}
