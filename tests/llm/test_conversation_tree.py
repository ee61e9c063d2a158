"""The tree of conversation beginnings, and repaired conversations, against plain Python. All turns are made up."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from quesito.llm import repair, trie
from quesito.llm.digests import joined_sha256

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain_nodes(convs):
    members = defaultdict(list)
    for c, said in convs.items():
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(c)
    out = []
    for node, held in members.items():
        below = [n for n in members if n[:len(node)] == node]
        out.append((min(held), len(node), min(members[node[:-1]]) if node else None, len(held),
                    sum(len(n) == len(node) + 1 for n in below),
                    sum(not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in members) for n in below),
                    sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)))
    return sorted(out, key=str)


def tree(frame, ids=None, block=3):
    nodes = trie.conversation_tree(frame, ids, block).nodes
    return sorted(map(tuple, nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars").collect()), key=str)


@pytest.mark.parametrize("seed", range(3))
def test_tree_counts_every_beginning(spark, seed):
    draw = random.Random(seed)
    convs = {c: [(draw.choice("ua"), draw.choice(["", "hi", "yes?"])) for _ in range(draw.choice([1, 2, 3, 4, 7, 9]))] for c in range(30)}
    convs |= {c: convs[3] for c in range(30, 40)}
    rows = [(c, n, r, t, "x") for c, said in convs.items() for n, (r, t) in enumerate(said)]
    draw.shuffle(rows)
    silent = spark.createDataFrame([(77,), (3,), (None,)], "conv_id long")
    assert tree(spark.createDataFrame(rows, TURNS), silent) == plain_nodes(convs | {77: []})


def test_tree_of_odd_rows(spark):
    """Null turns come first, null texts are empty, rows without a conversation don't count."""
    rows = [(1, None, "user", "first", ""), (1, 5, None, None, ""), (2, 0, "user", "first", ""), (2, 1, "", "", ""), (None, 0, "user", "lost", "")]
    assert tree(spark.createDataFrame(rows, TURNS)) == plain_nodes({c: [("user", "first"), ("", "")] for c in (1, 2)})
    assert tree(spark.createDataFrame([], TURNS)) == []
    assert tree(spark.createDataFrame([], TURNS), spark.createDataFrame([(4,), (9,)], "conv_id long")) == [(4, 0, None, 2, 0, 1, 0)]


def test_ends_name_nodes(spark):
    rows = [(c, n, "user", t, "") for c, said in {1: "ab", 2: "ab", 3: "abc", 4: "x"}.items() for n, t in enumerate(said)]
    made = trie.conversation_tree(spark.createDataFrame(rows, TURNS))
    found = made.ends.withColumnRenamed("conv_id", "c").join(made.nodes, "node").select("c", "conv_id", "depth").collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2), (2, 1, 2), (3, 3, 3), (4, 4, 1)]


def all_repairs(codes):
    """Cheapest (cost, audit), by trying every edit at every state of the grammar."""
    go = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
    best = {0: (0, "")}
    for code in [*codes, None]:
        for _ in range(3):
            for r in "ua":
                for state, (cost, audit) in list(best.items()):
                    if state in go[r]:
                        best[go[r][state]] = min(best.get(go[r][state], (1 << 30, "")), (cost + 2, audit + "I"))
        if code is None:
            return min(v for s, v in best.items() if s in (0, 3))
        after = {}
        for state, (cost, audit) in best.items():
            steps = [(state, (cost + 3, audit + "D"))]
            for r in "sua" if code != "-" else "":
                if state in go[r] and (code.lower() == r or r != "s"):
                    same = code.lower() == r
                    steps.append((go[r][state], (cost + 2 * (not same) + code.isupper(), audit + ("K" if same else "R"))))
            for to, new in steps:
                after[to] = min(after.get(to, new), new)
        best = after


def test_cheapest_edits_match_a_full_search():
    draw = random.Random(5)
    for n in [*range(8)] * 40 + [30, 70, 150]:
        codes = "".join(draw.choice("suauauaUA-xS") for _ in range(n))
        cost, edits = repair.cheapest_edits(codes)
        assert (cost, re.sub("[a-z]", "", "".join(edits))) == all_repairs(codes), codes
        assert len(edits) == n + 1


def test_repair_of_small_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind.", ""), (1, 1, "user", "Why?", ""), (1, 1, "user", "Why?", ""), (1, 4, "assistant", "Because", ""),
        (2, None, "assistant", "Hello.", ""), (2, 7, None, None, ""),
        (3, 1, "user", " \t", ""),
        (None, 1, "user", "Nobody.", ""),
    ]
    marked = repair.mark_faults(spark.createDataFrame(rows, TURNS))
    plans = repair.plan_edits(marked)
    got = {r["conv_id"]: tuple(r)[1:-1] for r in plans.collect()}
    assert got == {1: (2, 0, 1, 1, 1, 4, "KKDK"), 2: (0, 1, 0, 0, 1, 5, "DIK"[1:] + "D"), 3: (0, 1, 0, 0, 0, 3, "D")}
    said = [tuple(r) for r in repair.apply_edits(marked, plans).orderBy("conv_id", "place", "step").select("conv_id", "role", "text").collect()]
    assert said == [(1, "system", "Be kind."), (1, "user", "Why?"), (1, "assistant", "Because"), (2, "user", ""), (2, "assistant", "Hello.")]
    assert repair.plan_edits(repair.mark_faults(spark.createDataFrame([], TURNS))).count() == 0


def test_joined_digest(spark):
    import hashlib

    rows = [("a", i, str(i)) for i in range(25_000)] + [("b", 1, None), ("b", 2, "é"), (None, 0, "x")]
    got = joined_sha256(spark.createDataFrame(rows, "k string, n int, t string"), ["k"], ["n"], "t", ",").collect()
    texts = {"a": ",".join(map(str, range(25_000))), "b": ",é", None: "x"}
    assert {r["k"]: r["sha256"] for r in got} == {k: hashlib.sha256(t.encode()).hexdigest() for k, t in texts.items()}
