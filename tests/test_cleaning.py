"""The cleaned store against plain Python over whole tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from quesito.functions.columns import age_band, lenient_int, with_period
from quesito.plans import cleaning
from quesito.sources import tables
from quesito.spec import CURATED_COLUMNS, SURVEY


def plain_store(raw):
    rows = [r.asDict() for r in with_period(raw).withColumn("band", age_band(lenient_int("A002"))).collect()]
    latest, lines = {}, {}
    for r in rows:
        key = (r["UPA"], r["V1008"], r["A001"])
        at = (r["arrived_at"], r["file_id"], r["line_no"])
        if None in key:
            lines[at[1:]] = r
        elif (key, r["ano"], r["mes"]) not in latest or at > latest[key, r["ano"], r["mes"]][0]:
            latest[key, r["ano"], r["mes"]] = at, r

    def labelled(r):
        out = {"ano": r["ano"], "mes": r["mes"], "faixa_idade": r["band"]}
        for variable, (target, codes) in SURVEY.codebooks.items():
            code = re.sub(r"\.0+$", "", (r[variable] or "").strip(" ")).lstrip("0")
            out[target] = codes.get(code)
        return out

    people = defaultdict(list)
    for (key, _, _), (_, r) in latest.items():
        people[key].append(labelled(r))
    out = [labelled(r) for r in lines.values()]
    for months in people.values():
        place = lambda m: m["ano"] * 12 + m["mes"]
        for m in months:
            new = dict(m)
            for trait in cleaning.TRAITS:
                known = [o for o in months if o[trait] is not None]
                if m[trait] is None and known:
                    new[trait] = min(known, key=lambda o: (abs(place(o) - place(m)), place(o)))[trait]
            out.append(new)
    return Counter(tuple(r[c] for c in CURATED_COLUMNS) for r in out)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_clean_store(spark, request, folder):
    root = request.getfixturevalue(folder)
    raw = tables.raw_answers(spark, root)
    wanted = plain_store(raw)
    assert Counter(map(tuple, cleaning.run_clean_respondent_store(spark, root).select(*CURATED_COLUMNS).collect())) == wanted
    # rows that are ingested again change nothing
    assert Counter(map(tuple, cleaning.clean_responses(raw.unionByName(raw)).select(*CURATED_COLUMNS).collect())) == wanted
