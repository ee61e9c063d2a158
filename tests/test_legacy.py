"""Older irregular files: the Spark line parser against a plain Python CSV parser."""

from __future__ import annotations

import csv
import json
from collections import Counter

import pytest

from quesito.plans import curation
from quesito.sources import legacy, tables
from quesito.spec import WANTED_COLUMNS


def header_flag(v):
    return v is None or v.strip().lower() in ("", "true")


def py_fields(text, sep):
    return next(csv.reader([text], delimiter=sep, quotechar='"')) if text else [""]


def py_layout(files):
    out = {}
    for f in files:
        try:
            pos = json.loads(f["index_map"]) if f["index_map"] is not None else None
        except ValueError:
            pos = None
        if not isinstance(pos, dict) or not all(isinstance(v, int) for v in pos.values()):
            pos = None
        out[f["file_id"]] = (f["delimiter"] or ",", header_flag(f["has_header"]), pos)
    return out


def py_parse(lines, files):
    layout = py_layout(files)
    by_file = {}
    for r in lines:
        by_file.setdefault(r["file_id"], []).append((r["line_no"], r["line"]))
    rows = []
    for fid, items in by_file.items():
        sep, header, pos = layout[fid]
        items.sort()
        texts = {}
        for no, line in items:
            t = line[:-1] if line.endswith("\r") else line
            if no == 1:
                t = t.lstrip("\ufeff")
            texts[no] = t
        if header:
            names = py_fields(texts.get(1, ""), sep)
            mapping = {}
            for n in WANTED_COLUMNS:
                if n in names:
                    mapping[n] = names.index(n) + 1
        else:
            if not pos:
                continue
            mapping = pos
        for no, t in texts.items():
            if t == "" or (header and no == 1):
                continue
            fields = py_fields(t, sep)
            vals = []
            for n in WANTED_COLUMNS:
                p = mapping.get(n)
                v = fields[p - 1] if p is not None and 1 <= p <= len(fields) else None
                vals.append(v if v != "" else None)
            rows.append((fid, no, *vals))
    return rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_parse_lines_matches_python_parser(spark, request, which):
    root = request.getfixturevalue(which)
    lines, files = tables.raw_lines(spark, root), tables.landed_files(spark, root)
    got = Counter(tuple(r) for r in legacy.parse_lines(lines, files).drop("source_file").collect())
    want = Counter(py_parse(lines.collect(), files.collect()))
    assert got == want


def test_invented_layouts(spark):
    # Made-up lines covering a BOM, CR endings, quotes, blank, short and long rows.
    files = spark.createDataFrame(
        [(1, "/l/ano=2020/mes=05/a.csv", ";", " TRUE", "{}"),
         (2, "/l/ano=2020/mes=06/b.csv", "\t", "false", '{"UF": 2, "A002": 1}'),
         (3, "/l/ano=2020/mes=07/c.csv", None, "false", "{'UF': 1}"),
         (4, "/l/ano=2020/mes=08/d.csv", "|", None, "{}")],
        "file_id long, source_file string, delimiter string, has_header string, index_map string")
    lines = spark.createDataFrame(
        [(1, 1, "\ufeffUF;A002;B0011\r"), (1, 2, '"26";" 35";1\r'), (1, 3, "\r"), (1, 4, "35"),
         (1, 5, '"a;b";7;2;9;9'),
         (2, 1, "40\t43\tx"), (2, 2, ""), (2, 3, "12"),
         (3, 1, "26,1"), (4, 1, "a005|UF"), (4, 2, "5|53")],
        "file_id long, line_no long, line string")
    got = {(r["file_id"], r["line_no"]): r for r in legacy.parse_lines(lines, files).collect()}
    assert set(got) == {(1, 2), (1, 4), (1, 5), (2, 1), (2, 3), (4, 2)}
    assert (got[(1, 2)]["UF"], got[(1, 2)]["A002"], got[(1, 2)]["B0011"]) == ("26", " 35", "1")
    assert (got[(1, 4)]["UF"], got[(1, 4)]["A002"]) == ("35", None)
    assert (got[(1, 5)]["UF"], got[(1, 5)]["A002"]) == ("a;b", "7")
    assert (got[(2, 1)]["UF"], got[(2, 1)]["A002"]) == ("43", "40")
    assert (got[(2, 3)]["UF"], got[(2, 3)]["A002"]) == (None, "12")
    assert (got[(4, 2)]["UF"], got[(4, 2)]["A005"]) == ("53", None)

    shape = {r["file_id"]: r.asDict() for r in legacy.shape_report(lines, files).collect()}
    assert shape[1] == {"file_id": 1, "header": True, "expected_fields": 3, "data_lines": 3,
                        "blank_lines": 1, "short_lines": 1, "long_lines": 1}
    assert shape[2]["expected_fields"] == 3 and shape[2]["short_lines"] == 1 and shape[2]["blank_lines"] == 1
    missing = {(r["file_id"], r["column_name"]) for r in legacy.missing_columns(lines, files).collect()}
    assert (3, "UF") in missing and (2, "UF") not in missing and (4, "A005") in missing
    assert len([m for m in missing if m[0] == 1]) == 15


def test_legacy_job_appends_to_the_store_and_strict_mode_names_columns(spark, sf001, tmp):
    lines, files = tables.raw_lines(spark, sf001), tables.landed_files(spark, sf001)
    labelled = curation.legacy_to_curated(spark, lines, files, f"{tmp}/store")
    store = tables.read_curated(spark, f"{tmp}/store")
    assert store.count() == labelled.count() == legacy.parse_lines(lines, files).count()
    assert "file_id" not in store.columns
    with pytest.raises(ValueError, match="A005"):
        curation.legacy_to_curated(spark, lines, files, f"{tmp}/store2", strict=True)


def py_shape(lines, files):
    layout = py_layout(files)
    per = {}
    for r in lines:
        per.setdefault(r["file_id"], []).append((r["line_no"], r["line"]))
    out = {}
    for fid, items in per.items():
        sep, header, _ = layout[fid]
        counts = []
        for no, line in sorted(items):
            t = line[:-1] if line.endswith("\r") else line
            if no == 1:
                t = t.lstrip("\ufeff")
            counts.append((no, t == "", len(py_fields(t, sep))))
        if header:
            expected = next((n for no, _, n in counts if no == 1), None)
        else:
            hist = Counter(n for _, blank, n in counts if not blank)
            expected = max(hist.items(), key=lambda kv: (kv[1], kv[0]))[0] if hist else None
        data = [(no, n) for no, blank, n in counts if not blank and not (header and no == 1)]
        out[fid] = (header, expected, len(data), sum(1 for _, b, _ in counts if b),
                    sum(1 for _, n in data if n < expected), sum(1 for _, n in data if n > expected))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_shape_report_and_missing_columns_match_python(spark, request, which):
    root = request.getfixturevalue(which)
    lines, files = tables.raw_lines(spark, root), tables.landed_files(spark, root)
    got = {r["file_id"]: (r["header"], r["expected_fields"], r["data_lines"], r["blank_lines"],
                          r["short_lines"], r["long_lines"])
           for r in legacy.shape_report(lines, files).collect()}
    line_rows, file_rows = lines.collect(), files.collect()
    assert got == py_shape(line_rows, file_rows)

    layout = py_layout(file_rows)
    firsts = {r["file_id"]: r["line"] for r in line_rows if r["line_no"] == 1}
    want = set()
    for fid in {r["file_id"] for r in line_rows}:
        sep, header, pos = layout[fid]
        if header:
            t = firsts.get(fid, "")
            t = (t[:-1] if t.endswith("\r") else t).lstrip("\ufeff")
            found = set(py_fields(t, sep))
        else:
            found = set(pos or {})
        want |= {(fid, c) for c in WANTED_COLUMNS if c not in found}
    got_missing = {(r["file_id"], r["column_name"]) for r in legacy.missing_columns(lines, files).collect()}
    assert got_missing == want


def test_legacy_labels_match_python(spark, odd):
    from quesito.spec import AGE_EDGES, AGE_LABELS, SURVEY

    import re

    lines, files = tables.raw_lines(spark, odd), tables.landed_files(spark, odd)
    got = Counter(tuple(r) for r in curation.legacy_to_curated(spark, lines, files).collect())
    sources = {r["file_id"]: r["source_file"] for r in files.collect()}
    order = list(WANTED_COLUMNS)

    def age(v):
        if v is None or not re.match(r"^ *[+-]?[0-9]+(\.[0-9]*)? *$", v):
            return None
        n = int(re.match(r"^ *([+-]?[0-9]+)", v).group(1))
        return n if -(2 ** 31) <= n < 2 ** 31 else None

    def band(a):
        if a is None:
            return None
        return next((lab for edge, lab in zip(AGE_EDGES, AGE_LABELS) if a < edge), AGE_LABELS[-1])

    want = Counter()
    for fid, no, *vals in py_parse(lines.collect(), files.collect()):
        raw = dict(zip(order, vals))
        path = sources[fid]
        y, m = re.search(r"ano=([0-9]{4})", path), re.search(r"mes=([0-9]{1,2})", path)
        labels = {t: codes.get(raw[v]) for v, (t, codes) in SURVEY.codebooks.items()}
        labels["faixa_idade"] = band(age(raw["A002"]))
        want[(fid, no, int(y.group(1)) if y else None, int(m.group(1)) if m else None,
              *[labels[c] for c in SURVEY.curated_columns[2:]])] += 1
    assert got == want


def test_quotes_that_are_stray_doubled_around_delimiters_or_very_many(spark):
    from pyspark.sql import functions as F

    from quesito.sources.legacy import split_fields

    # Made-up lines.
    cases = {'26;35;5" x;1': ["26", "35", '5" x', "1"], '"a;b";"c ""d""";': ["a;b", 'c "d"', ""], '"open;1': ['"open', "1"], '"";x': ["", "x"],
             '"' * 40_000 + ";1": ['"' * 19_999, "1"]}
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    for r in df.select("line", split_fields(F.col("line"), F.lit(";")).alias("f")).collect():
        assert r["f"] == cases[r["line"]], r["line"][:40]
