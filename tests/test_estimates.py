"""Population estimates and household reports on small rows made up for the tests, worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

from quesito.operators.quality import content_diff
from quesito.plans import estimates, households
from quesito.spec import LABEL_COLUMNS, SYMPTOM_COLUMNS, SYMPTOM_QUESTIONS

FIELDS = ["UPA", "V1008", "A001", "source_file", "arrived_at", "file_id", "line_no", "UF", "Estrato", "V1032", "C01012", "D0051", *SYMPTOM_QUESTIONS]
UTC = dt.timezone.utc


def raw(spark, rows):
    """Raw answers; each row is a dict with ``ill`` for the symptom answers ('1' or '2' for all, None for none)."""
    out = []
    for n, r in enumerate(rows):
        base = {"UPA": "u", "V1008": "1", "A001": "1", "arrived_at": dt.datetime(2020, 8, 5, tzinfo=UTC), "file_id": 1, "line_no": n,
                "source_file": f"/x/ano=2020/mes={r.pop('mes', 7)}/f.csv", "UF": "35", **dict.fromkeys(SYMPTOM_QUESTIONS, r.pop("ill", "2"))}
        out.append(tuple({**dict.fromkeys(FIELDS), **base, **r}[f] for f in FIELDS))
    kinds = {"arrived_at": "timestamp", "file_id": "long", "line_no": "long"}
    return spark.createDataFrame(out, ", ".join(f"{f} {kinds.get(f, 'string')}" for f in FIELDS))


def book(spark):
    return spark.createDataFrame([("UF", "35", "SP", "uf_sigla"), ("UF", "33", "RJ", "uf_sigla")], "variable string, code string, label string, target_column string")


def test_sampling_error(spark):
    # SP: one stratum of two units, one ill (weight 3) and one well (weight 1); RJ: a lone unit; unknown state: nobody represented
    rows = [{"UPA": "a", "Estrato": "s", "V1032": "3", "ill": "1"}, {"UPA": "b", "Estrato": "s", "V1032": "1"},
            {"UPA": "c", "Estrato": "t", "V1032": "2.5", "UF": "33"}, {"UPA": "d", "Estrato": "t", "V1032": "0", "UF": "99"},
            {"UPA": "e", "Estrato": None, "V1032": "9"}, {"UPA": "f", "Estrato": "s", "V1032": "1e3"}, {"UPA": "g", "Estrato": "s", "V1032": "1", "ill": None}]
    got = {r["uf_sigla"]: tuple(r)[3:] for r in estimates.weighted_symptom_prevalence(raw(spark, rows), book(spark)).collect()}
    z = 3 * (1 - 0.75) / 4  # the other unit has the opposite value, so the mean is 0
    assert got["SP"][:4] == (2, 4.0, 3.0, 0.75) and math.isclose(got["SP"][4], math.sqrt(2 * 2 * z * z))
    assert got["RJ"] == (1, 2.5, 0.0, 0.0, None) and got[None] == (1, 0.0, 0.0, None, None)


def test_missing_cells_lower_coverage(spark):
    def person(state, sex, ill):
        answers = dict.fromkeys(SYMPTOM_COLUMNS, "Sim" if ill else "Não")
        return (2020, 7, state, *[{"sexo": sex, "faixa_idade": "60+", **answers}.get(c) for c in LABEL_COLUMNS])

    rows = [person("SP", "F", True), person("SP", "M", False), person("RJ", "F", False), person(None, "F", True), person("RJ", None, True)]
    frame = spark.createDataFrame(rows, "ano int, mes int, uf_sigla string, " + ", ".join(f"{c} string" for c in LABEL_COLUMNS))
    got = {r["uf_sigla"]: tuple(r)[3:] for r in estimates.age_standardised_state_rates(frame).collect()}
    assert got == {"SP": (2, 0.5, 0.75, 1.0), "RJ": (1, 0.0, 0.0, 0.75), None: (1, 1.0, 1.0, 0.75)}


def test_revisions_follow_arrivals(spark):
    day = lambda m, d: dt.datetime(2020, m, d, tzinfo=UTC)
    rows = [{"arrived_at": day(8, 1)}, {"A001": "2", "arrived_at": day(8, 31)}, {"arrived_at": day(10, 2), "ill": "1"},
            {"A001": None, "arrived_at": day(11, 5)}]
    got = [tuple(r) for r in estimates.symptom_rate_revisions(raw(spark, rows)).orderBy("cutoff").collect()]
    assert got == [(dt.date(2020, 9, 1), 2020, 7, 2, 0, 2, 0.0, None), (dt.date(2020, 10, 1), 2020, 7, 2, 0, 2, 0.0, 0.0),
                   (dt.date(2020, 11, 1), 2020, 7, 2, 1, 1, 0.5, 0.5), (dt.date(2020, 12, 1), 2020, 7, 2, 1, 1, 0.5, 0.0)]


def test_spread_within_households(spark):
    # home 1: one ill, one well who falls ill; home 2: lives alone and stays well; home 3: an unclear housemate, falls ill
    homes = [("1", "1", "1", "1"), ("1", "2", "2", "1"), ("2", "1", "2", "2"), ("3", "1", "2", "1"), ("3", "2", None, "2"), ("4", "1", "2", None)]
    rows = [{"V1008": h, "A001": a, "ill": ill, "mes": m} for h, a, *both in homes for m, ill in zip((7, 8), both, strict=True)]
    assert [tuple(r) for r in households.household_symptom_spread(raw(spark, rows)).collect()] == [(2020, 7, 1, 1, 2, 1, 2.0)]


def test_equal_incomes_share_a_fifth(spark):
    incomes = ["0", None, "abc", "100", "100", "100", "100", "900", "901", "12345678901234567"]
    rows = [{"V1008": str(n), "C01012": i, "D0051": "1" if n % 2 else "2"} for n, i in enumerate(incomes)] + [{"V1008": "7", "A001": "2"}]
    got = sorted(tuple(r)[2:] for r in households.aid_by_income_fifth(raw(spark, rows)).collect())
    # four households without income come first, then four with 100 a head, 450 a head (two members) and 901
    assert got == [(1, 4, 0.0, 2, 2, 0.5), (3, 4, 100.0, 2, 2, 0.5), (5, 2, 901.0, 1, 1, 0.5)]


def test_tables_compare_as_multisets(spark):
    left = spark.createDataFrame([("a", None), ("a", None), ("b", 1), ("c", 2)], "x string, n int")
    right = spark.createDataFrame([("a", None), ("b", 1), ("C", 2)], "x string, n int")
    got = {(r["x"], r["n"]): tuple(r)[2:] for r in content_diff(left, right, ["x", "n"]).collect()}
    assert got == {("a", None): (2, 1), ("c", 2): (1, 0), ("C", 2): (0, 1)}
    assert content_diff(left, left, ["x", "n"]).count() == 0
