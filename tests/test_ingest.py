"""Landed CSV files to the curated store: readers, guards and partition replacement."""

from __future__ import annotations

import os

import pytest

from quesito.operators.conform import MissingColumnsError, conform_curated
from quesito.plans import curation
from quesito.sources import tables
from quesito.sources.csv import read_raw
from quesito.spec import WANTED_COLUMNS

HEADER = ["Ano", "UF", "V1022", "A003", "A005", "A002", "B0011", "B0012", "B0014", "B00111", "B0019",
          "B002", "B0043", "B0046", "B005", "B006", "D0051", "D0061", "D0031", "C001"]
# Made-up coded answers, including dirty codes, an empty field, a short row and a long row.
ROWS = [
    ["2020", "26", "1", "2", "7", "34", "1", "2", "2", "2", "2", "1", "1", "", "2", "2", "1", "2", "2", "x"],
    ["2020", "35", "2", "1", "8", "14.9", "2", "2", "2", "2", "2", "", "", "", "", "", "2", "2", "1", "x"],
    ["2020", "99", "1", "1", "05", "abc", "01", "1.0", "3", "9", "0", "", "", "", "", "", "9", "3", "2", "x"],
    ["2020", "26", "1", "2", "1", "60"],
    ["2020", "53", "2", "2", "3", "-1", "2", "2", "2", "2", "2", "2", "", "", "", "", "1", "2", "2", "x", "extra"],
]


def write_csv(folder, name, header, rows, sep=","):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        if header:
            f.write(sep.join(header) + "\n")
        for r in rows:
            f.write(sep.join(r) + "\n")


def curated_rows(spark, path):
    df = conform_curated(tables.read_curated(spark, path))
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_header_and_headerless_input_agree(spark, tmp):
    write_csv(f"{tmp}/h/ano=2020/mes=07", "a.csv", HEADER, ROWS)
    write_csv(f"{tmp}/n/ano=2020/mes=7", "a.csv", None, ROWS, sep="\t")
    positions = {name: HEADER.index(name) + 1 for name in WANTED_COLUMNS}
    curation.raw_to_curated(spark, f"{tmp}/h", f"{tmp}/out_h")
    curation.raw_to_curated(spark, f"{tmp}/n", f"{tmp}/out_n", sep="\t", header=False, positions=positions)
    got_h, got_n = curated_rows(spark, f"{tmp}/out_h"), curated_rows(spark, f"{tmp}/out_n")
    assert got_h == got_n
    assert len(got_h) == len(ROWS)
    by_state = {r[2]: r for r in got_h}
    pe_first = [r for r in got_h if r[2] == "PE" and r[6] == "25-39"][0]
    assert pe_first[:8] == (2020, 7, "PE", "Urbano", "Feminino", "Superior completo", "25-39", "Sim")
    assert by_state["SP"][5] is None and by_state["SP"][6] == "0-14"
    unknown = [r for r in got_h if r[2] is None][0]
    assert unknown[5] is None and unknown[6] is None and unknown[7] is None and unknown[8] is None
    assert unknown[9] == "Não sabe" and unknown[10] == "Ignorado" and unknown[11] is None
    short = [r for r in got_h if r[6] == "60+"][0]
    assert short[7:] == (None,) * 13


def test_missing_column_is_null_or_fatal_in_strict_mode(spark, tmp):
    header = [("a005" if h == "A005" else h) for h in HEADER]
    write_csv(f"{tmp}/src/ano=2020/mes=08", "a.csv", header, ROWS[:2])
    curation.raw_to_curated(spark, f"{tmp}/src", f"{tmp}/out")
    assert all(r[5] is None for r in curated_rows(spark, f"{tmp}/out"))
    with pytest.raises(MissingColumnsError, match="A005"):
        curation.raw_to_curated(spark, f"{tmp}/src", f"{tmp}/out2", strict=True)


def test_position_map_errors(spark, tmp):
    write_csv(f"{tmp}/src/ano=2020/mes=08", "a.csv", None, ROWS[:2])
    with pytest.raises(ValueError):
        read_raw(spark, f"{tmp}/src", header=False, positions={})
    with pytest.raises(MissingColumnsError, match="V1022"):
        read_raw(spark, f"{tmp}/src", header=False, positions={"UF": 2}, strict=True)
    with pytest.raises(ValueError, match="outside"):
        read_raw(spark, f"{tmp}/src", header=False, positions={"UF": 99})


def test_rows_without_period_fail_and_write_nothing(spark, tmp):
    write_csv(f"{tmp}/ok/ano=2020/mes=07", "a.csv", HEADER, ROWS[:2])
    curation.raw_to_curated(spark, f"{tmp}/ok", f"{tmp}/store")
    before = curated_rows(spark, f"{tmp}/store")
    write_csv(f"{tmp}/bad/ano=2020/mes=07", "a.csv", HEADER, ROWS[2:3])
    write_csv(f"{tmp}/bad/ano=2020/sem_mes", "b.csv", HEADER, ROWS[:1])
    with pytest.raises(Exception, match="no survey period"):
        curation.raw_to_curated(spark, f"{tmp}/bad", f"{tmp}/store")
    assert curated_rows(spark, f"{tmp}/store") == before


def test_rerun_replaces_only_partitions_in_the_batch(spark, tmp):
    pe_sp = [r for r in ROWS if r[1] in ("26", "35")]
    write_csv(f"{tmp}/jul/ano=2020/mes=07", "a.csv", HEADER, pe_sp)
    write_csv(f"{tmp}/aug/ano=2020/mes=08", "a.csv", HEADER, pe_sp)
    curation.raw_to_curated(spark, [f"{tmp}/jul", f"{tmp}/aug"], f"{tmp}/store")
    write_csv(f"{tmp}/rerun/ano=2020/mes=07", "a.csv", HEADER, [ROWS[0]])
    curation.raw_to_curated(spark, f"{tmp}/rerun", f"{tmp}/store")
    df = tables.read_curated(spark, f"{tmp}/store")
    counts = {(r["mes"], r["uf_sigla"]): r["count"] for r in df.groupBy("mes", "uf_sigla").count().collect()}
    assert counts == {(7, "PE"): 1, (7, "SP"): 1, (8, "PE"): 2, (8, "SP"): 1}
    curation.raw_to_curated(spark, f"{tmp}/rerun", f"{tmp}/store")
    assert tables.read_curated(spark, f"{tmp}/store").count() == 5


def test_identical_rows_are_kept(spark, tmp):
    write_csv(f"{tmp}/src/ano=2020/mes=07", "a.csv", HEADER, [ROWS[0], ROWS[0]])
    curation.raw_to_curated(spark, f"{tmp}/src", f"{tmp}/out")
    rows = curated_rows(spark, f"{tmp}/out")
    assert len(rows) == 2 and rows[0] == rows[1]


def test_reordered_header_is_rejected(spark, tmp):
    write_csv(f"{tmp}/src/ano=2020/mes=07", "a.csv", HEADER, ROWS[:1])
    swapped = HEADER[:]
    swapped[1], swapped[2] = swapped[2], swapped[1]
    write_csv(f"{tmp}/src/ano=2020/mes=08", "b.csv", swapped, ROWS[:1])
    with pytest.raises(Exception):
        curation.raw_to_curated(spark, f"{tmp}/src", f"{tmp}/out")


def test_curation_plan_has_no_python_and_no_shuffle(spark, small):
    plan = curation.curate(tables.raw_answers(spark, small))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_opt_in_dedup_keeps_the_latest_row_per_respondent_and_period(spark, small, tmp):
    raw = tables.raw_answers(spark, small)
    curation.curate_raw_table(raw, f"{tmp}/all")
    curation.curate_raw_table(raw, f"{tmp}/kept", keep_latest_by=["UPA", "V1008", "A001"])
    from quesito.plans import panel

    expected = panel.deduplicate_respondents(raw).count()
    assert tables.read_curated(spark, f"{tmp}/kept").count() == expected
    assert tables.read_curated(spark, f"{tmp}/all").count() == raw.count() > expected


def test_permissive_reader_pads_and_cuts(spark, tmp):
    from quesito.sources.csv import read_csv_permissive

    write_csv(f"{tmp}/src/ano=2020/mes=07", "a.csv", ["UF", "A002"], [["26"], ["35", "40", "extra"], ["", "1"]])
    rows = sorted(((r["UF"], r["A002"]) for r in read_csv_permissive(spark, f"{tmp}/src").collect()), key=str)
    assert rows == sorted([("26", None), ("35", "40"), (None, "1")], key=str)


def test_opt_in_dedup_returns_raw_rows_unchanged(spark, small):
    raw = tables.raw_answers(spark, small)
    kept = curation.keep_latest(raw, ["UPA", "V1008", "A001"], ["arrived_at", "file_id", "line_no"])
    assert kept.schema == raw.schema
    assert kept.subtract(raw).count() == 0


def test_months_with_different_headers_in_one_run(spark, tmp):
    import pytest

    from quesito.operators.conform import MissingColumnsError
    from quesito.plans.curation import raw_to_curated
    from quesito.sources.csv import read_csv_mixed

    # Made-up files: the second month has other columns first and lacks one.
    for month, text in ((7, "UF,A002,D0061\n35,20,1\n35,30,2\n"), (8, "x,D0051,UF,A002\n9,1,26,70\n")):
        spark.createDataFrame([(text.rstrip("\n"),)], "value string").coalesce(1).write.text(f"{tmp}/in/ano=2020/mes={month}")
    raw_to_curated(spark, f"{tmp}/in", f"{tmp}/store", mixed_headers=True)
    rows = spark.read.parquet(f"{tmp}/store").select("mes", "uf_sigla", "faixa_idade", "seguro_desemprego", "auxilio_emergencial")
    assert sorted(map(tuple, rows.collect()), key=str) == [
        (7, "SP", "15-24", "Sim", None), (7, "SP", "25-39", "Não", None), (8, "PE", "60+", None, "Sim")]
    with pytest.raises(MissingColumnsError, match="mes=8.*D0061"):
        read_csv_mixed(spark, f"{tmp}/in/ano=2020/mes=8", strict=True, wanted=["UF", "D0061"])
