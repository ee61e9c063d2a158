"""Text operators against brute force, round trips and held-out accuracy, on small rows made up for the tests."""

from __future__ import annotations

import json
import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from quesito.llm import bpe, chats, components, language, leaks, likelihood, pages, passages, recurrent, rules, simhash, trees
from quesito.llm.labeller import Labeller
from quesito.llm.recurrent import WIDTH, Network

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, hash string"
WORDS = {"en": "the and of with that house river green walk over under many stones bright morning".split(),
         "de": "der und von mit dass haus fluss wald gehen ueber unter viele steine heller morgen".split()}


def sentence(chosen: random.Random, lang: str = "en", n: int = 30) -> str:
    return " ".join(chosen.choice(WORDS[lang]) for _ in range(n))


def frame(spark, rows):
    """Documents with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, lang, src, len(t or ""), "x", "y") for i, t, lang, src in rows], DOCS)


@pytest.fixture(scope="module")
def odd_docs(spark):
    chosen = random.Random(4)
    rows = [(i, "\n".join(sentence(chosen, "en" if i % 3 else "de") for _ in range(4)), "en" if i % 3 else "de", f"s{i % 4}") for i in range(40)]
    rows += [(100, None, None, None), (101, "", "en", "s1"), (102, " \n\t ", "de", None), (103, "a " * 20_000, "en", "s1"),
             (5, rows[5][1], "en", "s1"), (104, rows[7][1], "en", "s2"), (None, rows[8][1], "en", "s3"), (105, "???? 123 !!", "en", "s1")]
    return frame(spark, rows)


@pytest.fixture(scope="module")
def vocabulary() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k.json"


def test_language_follows_text_and_other_evidence(spark, odd_docs):
    told = language.identify_language(odd_docs, F.col("text"), declared=F.col("lang"), host=F.col("source"), result="hash")
    assert told.columns == [*odd_docs.columns, "hash_"] and told.count() == odd_docs.count()
    found = {r["doc_id"]: r["hash_"] for r in told.collect()}
    assert all(found[i]["code"] == ("en" if i % 3 else "de") and found[i]["accepted"] for i in range(40))
    assert not any(found[i]["accepted"] for i in (100, 101, 102))
    wrong = frame(spark, [(r["doc_id"], r["text"], "de" if r["doc_id"] == 1 else r["lang"], r["source"]) for r in odd_docs.where("doc_id < 40").collect()])
    told = language.identify_language(wrong, F.col("text"), declared=F.col("lang"), host=F.col("source"))
    assert told.where("doc_id = 1").first()["language"]["code"] == "en"  # the text outweighs a wrong declaration


def test_short_texts_leave_their_neighbours_alone():
    model = language.TextModel(["x"], np.random.default_rng(4).random((language.BUCKETS + 1, 2)) * [[1, 1]])
    model.weights[-1] = 0
    texts = ["some words", "ab", "c", "", "more words here", "z"]
    together, seen = model.evidence(pa.array(texts))
    single = [model.evidence(pa.array([t])) for t in texts]
    assert np.allclose(together, np.concatenate([a for a, _ in single])) and seen.tolist() == [int(n[0]) for _, n in single]


def most_held(work) -> int:
    """Bytes that ``work()`` holds at the most."""
    tracemalloc.start()
    work()
    held = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return held


def test_many_texts_need_little_memory_at_once():
    chosen = random.Random(21)
    texts = pa.array([sentence(chosen, n=2000) for _ in range(250)])  # 3 MB
    model = language.TextModel(list("abcdefgh"), np.zeros((language.BUCKETS + 1, 9), np.float32))
    assert most_held(lambda: model.evidence(texts)) < 25 << 20
    pairs = bpe.BytePairs({"model": {"vocab": bpe.byte_letters() | {"th": 256}, "merges": ["t h"]}, "added_tokens": []})
    assert most_held(lambda: [len(ids) for ids in bpe._encoded(pairs, texts)]) < 25 << 20


def test_rare_language_is_learned_in_a_large_table(spark):
    chosen = random.Random(15)
    rare = [(-i, sentence(chosen, "de"), "de") for i in range(1, 9)]
    common = spark.range(200_000).select(F.col("id").alias("doc_id"), F.lit("over the green river").alias("text"), F.lit("en").alias("lang"))
    docs = common.unionByName(spark.createDataFrame(rare, "doc_id long, text string, lang string"))
    model = language.learn_text_model(docs, F.col("text"), F.col("lang"), ["de", "en"])
    likely, _ = model.evidence(pa.array([t for _, t, _ in rare]))
    assert (likely.argmax(axis=1) == 0).all()


def test_language_of_empty_and_undeclared_tables(spark, odd_docs):
    for docs in (odd_docs.limit(0), odd_docs.withColumn("lang", F.lit(None).cast("string"))):
        told = language.identify_language(docs, F.col("text"), declared=F.col("lang"))
        assert {r["language"]["code"] for r in told.collect()} <= {"und"}


def test_byte_pairs_equal_the_library(spark, vocabulary, odd_docs):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(vocabulary)
    chosen = random.Random(1)
    texts = ["", "a<|endoftext|>b", "aaaaaaa aaa", "  x \n\n y\t ", "I'll can't", "\x1c\x85\xa0", "é漢字🙂 ñ"]
    texts += ["".join(chosen.choice("abethin  \n'sé0123!=") for _ in range(chosen.randrange(300))) for _ in range(300)]
    with open(vocabulary, encoding="utf-8") as f:
        pairs = bpe.BytePairs(json.load(f))
    for text, ids in zip(texts, pairs.encode(texts), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert pairs.decode(ids.tolist()) == text
    coded = odd_docs.select("text", bpe.token_ids(spark, F.col("text"), vocabulary).alias("ids"), bpe.round_trip_digest(spark, F.col("text"), vocabulary).alias("d"))
    for r in coded.withColumn("back", bpe.token_text(spark, F.col("ids"), vocabulary)).collect():
        assert r["back"] == (r["text"] or "") and r["d"]["n_tokens"] == len(r["ids"])


def brute_measures(text: str | None) -> tuple:
    words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if x.strip()]
    return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)


def test_quality_measures_and_common_lines(spark, odd_docs):
    chosen = random.Random(2)
    notice = "all rights reserved by the owner of this site"
    rows = [(i, f"{sentence(chosen)}\n{notice}", "en", "s") for i in range(200, 230)] + [(230, f"{notice}\n{notice.upper()}\nshort end", "en", "s")]
    rows.append((231, "one two three four five six one two three four five six seven\nx $# y\nx $# y", "en", "t"))
    docs = odd_docs.unionByName(frame(spark, rows))
    texts = Counter((r["doc_id"], brute_measures(r["text"])) for r in docs.collect())
    judged = rules.judge_documents(docs).collect()
    assert Counter((r["doc_id"], (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"])) for r in judged) == texts
    kept = {r["doc_id"]: r["kept"] for r in judged}
    assert all(kept[i] for i in range(200, 230)) and not kept[230] and not kept[100] and kept[104]
    assert rules.judge_documents(docs.limit(0)).count() == 0


def test_documents_with_few_own_lines_count_singly(spark):
    chosen = random.Random(14)
    letters = lambda n: " ".join("".join(chosen.choice("abdeghilmnorstu") for _ in range(6)) for _ in range(n))
    menu = "\n".join(letters(4) for _ in range(8))
    copied = f"{letters(12)}\n{letters(12)}"
    rows = [(i, f"{menu}\n{letters(3)}", "en", "s") for i in range(40)] + [(i, copied, "en", "t") for i in range(40, 80)]
    kept = {r["doc_id"]: r["kept"] for r in rules.judge_documents(frame(spark, rows)).collect()}
    assert not any(kept[i] for i in range(40)) and all(kept[i] for i in range(40, 80))


def test_later_copies_of_three_lines_go(spark):
    a, b, c, d, e = (f"line {x} of words" for x in "abcde")
    docs = frame(spark, [(1, "\n".join([a, b, c, d]), "", ""), (2, "\n".join([e, a, "", b, c, "end"]), "", ""), (3, f"{a}\n{b}", "", ""),
                         (4, "\n".join([b, c, d]), "", ""), (5, "\n".join(["x"] * 9), "", ""), (6, None, "", ""), (None, "\n".join([a, b, c]), "", "")])
    out = {r["doc_id"]: (r["text"], r["gone"]) for r in passages.drop_repeated_passages(docs, removed="gone").collect()}
    # the row without an id sorts first and keeps its text
    assert out[None] == (f"{a}\n{b}\n{c}", 0) and out[1] == (d, 3)
    assert out[2] == (f"{e}\nend", 4)
    assert out[3] == (f"{a}\n{b}", 0) and out[4] == ("", 3) and out[5] == ("x", 8) and out[6] == (None, 0)
    assert passages.drop_repeated_passages(docs.limit(0)).columns == docs.columns


def test_passages_inside_long_lines_go(spark):
    chosen = random.Random(12)
    prose = lambda n: " ".join("".join(chosen.choice("abdeghilmnorstu") for _ in range(chosen.randint(2, 8))) for _ in range(n))
    passage, phrase = prose(55), prose(12)
    texts = [f"{prose(40)} {passage} {prose(40)}", f"{prose(33)} {passage} {prose(21)}\n{prose(20)}", f"{prose(30)} {phrase} {prose(9)}",
             f"{prose(17)} {phrase} {prose(30)}", passage, f"  {prose(90)} \n\n", "of " * 500]
    docs = frame(spark, [(i, t, "", "") for i, t in enumerate(texts)])
    pieces = docs.select("text", passages._lines(F.col("text")).alias("lines")).collect()
    assert all("".join(r["lines"]) == r["text"] for r in pieces)
    out = {r["doc_id"]: r["text"] for r in passages.drop_repeated_passages(docs).collect()}
    assert all(out[i] == texts[i] for i in (0, 2, 3, 5, 6))
    first, last = texts[1].split(passage)
    assert out[1].startswith(first) and out[1].endswith(last) and len(out[1].split()) < 74 + 25 and len(out[4].split()) < 25


def test_only_maximal_conversations_are_rendered(spark):
    # made-up chat turns
    talks = {1: ["hi", "hello"], 2: ["hi", "hello", "bye"], 3: ["hi", "hello", "bye"], 4: ["hi", "other"], 5: ["hello", "hi"], 6: [None]}
    rows = [(k, i, "user" if i % 2 == 0 else "bot", t, "z") for k, ts in talks.items() for i, t in enumerate(ts)]
    turns = spark.createDataFrame([*rows, rows[0], (None, 0, "user", "lost", "z")], "conv_id long, turn int, role string, text string, prefix string")
    out = {r["conv_id"]: r for r in chats.render_conversations(turns, "[{role}] ", "\n").collect()}
    assert set(out) == {2, 4, 5, 6}
    assert out[2]["text"] == "[user] hi\n[bot] hello\n[user] bye\n" and out[2]["n_copies"] == 2 and out[6]["text"] == "[user] \n"
    assert chats.render_conversations(turns.limit(0)).count() == 0


def test_turns_without_a_number_all_stay(spark):
    # made-up chat turns
    rows = [(1, None, "user", "b"), (1, None, "user", "a"), (1, None, "user", "a"), (1, 0, "bot", "c"), (2, None, "user", "a"), (3, None, "user", "b")]
    out = {r["conv_id"]: r["text"] for r in chats.render_conversations(
        spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), "", "|").collect()}
    assert out == {1: "a|b|c|", 3: "b|"}  # conversation 2 is the beginning of 1


def brute_fingerprint(text: str) -> int:
    words = text.split()
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark, odd_docs):
    rows = [(r["doc_id"], r["text"] or "") for r in odd_docs.collect()]
    prints = [brute_fingerprint(t.lower()) for _, t in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(rows))]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    want = Counter((rows[i][0], f"{prints[i]:016x}", least[group[i]]) for i in range(len(rows)))
    assert Counter(map(tuple, simhash.near_duplicates(odd_docs, F.col("doc_id"), F.col("text")).collect())) == want
    kept = simhash.keep_one_of_each(odd_docs)
    assert sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == sorted({x for x in least.values() if x is not None})
    assert simhash.near_duplicates(odd_docs.limit(0), F.col("doc_id"), F.col("text")).count() == 0


def test_texts_under_one_id_are_not_lost(spark):
    chosen = random.Random(8)
    a, b = sentence(chosen, "en"), sentence(chosen, "de")
    docs = frame(spark, [(1, a, "", ""), (1, b, "", ""), (1, a, "", ""), (2, a, "", "")])
    assert sorted(r["text"] for r in simhash.keep_one_of_each(docs).collect()) == sorted([a, b])


def test_gray_index_finds_all_near_pairs(spark):
    chosen = np.random.default_rng(3)
    x = chosen.integers(0, 2**63, 600, dtype=np.uint64)
    x = np.unique(np.concatenate([x, x ^ (np.uint64(1) << chosen.integers(0, 64, 600, dtype=np.uint64)), np.arange(40, dtype=np.uint64)]))
    index = simhash.GrayIndex(x)
    got = {(a, b) for i, j in index.near(index, 2) for a, b in zip(i.tolist(), j.tolist(), strict=True)}
    apart = np.bitwise_count(index.values[:, None] ^ index.values[None])
    assert got == {(a, b) for a, b in zip(*map(np.ndarray.tolist, np.nonzero(apart <= 2)), strict=True) if a <= b}
    # cut into many blocks, the same fingerprints hang together
    distinct = spark.createDataFrame([(int(v),) for v in x.view(np.int64)], "fp long")
    whole, cut = (components.smallest_reachable(simhash.link_fingerprints(distinct, 2, block)) for block in (10_000, 50))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, cut.collect()))


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (3, 2)]
    found = {r["node"]: r["root"] for r in components.smallest_reachable(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


def test_leaks_within_the_edit_budget(spark, odd_docs):
    item = "which of these rivers crosses the old stone bridge before it meets the wide green sea at noon"
    near = item.replace("rivers", "river").replace("wide", "wyde")
    far = " ".join(item.split()[::-1])
    docs = odd_docs.unionByName(frame(spark, [(300, f"Before. {item.upper()} after", "", ""), (301, f"x {near}\n y", "", ""), (302, far, "", "")]))
    items = spark.createDataFrame([(1, item), (2, "short"), (3, None), (4, ""), (None, item)], "item_id long, text string")
    assert Counter(map(tuple, leaks.find_leaks(docs, items).collect())) == {(300, 1, 0): 1, (301, 1, 2): 1}
    blocks = leaks.find_leaks(docs, items, block_chars=40)  # several passes, the same result
    assert blocks.count() == 2 and leaks.drop_leaks(docs, items).count() == docs.count() - 2
    assert leaks.find_leaks(docs, items.limit(0)).count() == 0 and leaks.find_leaks(docs.limit(0), items).count() == 0


def test_short_items_are_found_as_whole_words(spark):
    docs = frame(spark, [(1, "Q: Who wrote  Faust? A: Goethe", "", ""), (2, "who wrote faust?ian", "", ""), (3, "他问日本的首都是哪里然后走了", "", ""),
                         (4, "a cartwheel", "", ""), (5, "the cart, wheel", "", ""), (6, "who wrote fausd?", "", "")])
    items = spark.createDataFrame([(1, "who wrote Faust?"), (2, "日本的首都是哪里"), (3, "cart"), (4, " "), (5, "")], "item_id long, text string")
    assert sorted(map(tuple, leaks.find_leaks(docs, items).collect())) == [(1, 1, 0), (2, 1, 0), (3, 2, 0), (5, 3, 0)]


def test_items_may_have_text_ids(spark):
    docs = frame(spark, [(1, "the quick brown fox jumps over the lazy dog", "", ""), (2, "nothing", "", "")])
    items = spark.createDataFrame([("fox-1", "quick brown fox jumps over the lazy"), (None, "nothing")], "item_id string, text string")
    assert [tuple(r) for r in leaks.find_leaks(docs, items).collect()] == [(1, "fox-1", 0)] and leaks.drop_leaks(docs, items).count() == 1


def test_bit_parallel_distance_equals_the_table():
    chosen = random.Random(8)
    for _ in range(200):
        a, b = ("".join(chosen.choice("abc") for _ in range(chosen.randint(1, 80))) for _ in range(2))
        row = list(range(len(a) + 1))
        best = row[-1]
        for c in b:
            new = [0]
            for i, x in enumerate(a, 1):
                new.append(min(new[-1] + 1, row[i] + 1, row[i - 1] + (x != c)))
            row, best = new, min(best, new[-1])
        assert leaks.closest(leaks.edit_masks(a), len(a), b) == best


def numeric(model, loss, key: str, at: tuple) -> float:
    value, out = model.p[key][at], []
    for shift in (1e-5, -1e-5):
        model.p[key][at] = value + shift
        out.append(loss())
    model.p[key][at] = value
    return (out[0] - out[1]) / 2e-5


def test_gradients_of_both_networks():
    chosen = np.random.default_rng(0)
    words = Network(np.array([5.0, 4, 3, 2, 2, 1, 1, 1]), 3)
    words.p = {k: v.astype(np.float64) for k, v in words.p.items()}
    given = np.zeros((4, WIDTH)), chosen.integers(0, 8, (5, 4)), chosen.integers(0, 8, (5, 4))
    labels = Labeller(5)
    labels.p = {k: v.astype(np.float64) for k, v in labels.p.items()}
    x, y = [chosen.standard_normal((n, 5)) for n in (3, 6, 1)], [np.ones(3), np.arange(6) % 2.0, np.zeros(1)]
    for model, loss, gradients in ((words, lambda: words._window(*given)[0], words._window(*given)[1]),
                                   (labels, lambda: labels.gradients(x, y)[0], labels.gradients(x, y)[1])):
        for key, g in gradients.items():
            at = np.unravel_index(np.abs(g).argmax(), g.shape)
            assert numeric(model, loss, key, at) == pytest.approx(float(g[at]), rel=0.02, abs=1e-4), key


def test_likelihood_against_direct_counts(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(likelihood, "TABLE", 12)  # rarer words take the way by the join
    rows = [(r["doc_id"], (r["text"] or "").lower().split()) for r in odd_docs.collect()]
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 10 == 0
    counts = Counter(w for i, ws in rows if not held(i) for w in ws)
    ends = sum(not held(i) for i, _ in rows)
    total, kinds = sum(counts.values()) + ends, len(counts) + 1
    log = lambda c: np.log10((c + 0.1) / (total + 0.1 * (kinds + 1)))
    want = sorted((i or -1, held(i), len(ws) + 1, sum(w in counts for w in ws) + 1, total, round(sum(log(counts[w]) for w in ws) + log(ends), 5)) for i, ws in rows)
    scored = likelihood.score_documents(odd_docs).collect()
    assert sorted((r["doc_id"] or -1, r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 5)) for r in scored) == want
    assert all(np.isfinite(r["score"]) and r["score"] < 0 for r in scored)
    assert likelihood.score_documents(odd_docs.limit(0)).count() == 0


def test_word_order_is_learned_from_all_documents(spark):
    chosen = random.Random(13)
    row = WORDS["en"]
    texts = [" ".join(row[(i + k) % len(row)] for k in range(14)) for i in range(9000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)))
    # the third with the smallest hashes has no order; the rest must still teach the network
    mixed = [(r["doc_id"], " ".join(chosen.sample(r["text"].split(), 14)) if r["part"] < (1 << 30) / 3 else r["text"]) for r in docs.collect()]
    scored = likelihood.score_documents(spark.createDataFrame(mixed, "doc_id long, text string")).where("held_out")
    in_order = scored.join(docs.where(F.col("part") >= (1 << 30) / 3), "doc_id").agg(F.sum("score"), F.sum("base_score")).first()
    assert in_order[0] > 0.7 * in_order[1]


def test_texts_are_cut_into_words_twice_at_most(spark, odd_docs):
    """Once to count the words and once to number them, however often the network passes over them."""
    read = spark.sparkContext.accumulator(0)
    told = F.udf(lambda t: read.add(1) or t, "string")
    n = likelihood.score_documents(odd_docs.select("doc_id", told("text").alias("text"))).count()
    assert n == odd_docs.count() and n < read.value <= 2 * n


def test_texts_score_alike_in_any_group(monkeypatch):
    chosen = np.random.default_rng(2)
    model = Network(np.arange(30.0, 0, -1), 4)
    texts = [chosen.integers(1, 30, n) for n in (5, 0, 40, 7, 7, 1)]
    together = model.score(texts)
    monkeypatch.setattr(recurrent, "TOGETHER", 2)
    monkeypatch.setattr(recurrent, "AT_ONCE", 8)
    assert np.allclose(model.score(texts), together, rtol=1e-5)


def test_network_learns_context_and_carries_state():
    model = Network(np.array([10.0, 10, 10, 10, 10]), 2)
    texts = [np.array([1 + (i + k) % 4 for i in range(30)]) for k in range(200)]
    before = model.score(texts[:5]).sum()
    model.fit(texts, rounds=8)
    assert model.score(texts[:5]).sum() > before / 3
    mixed = [texts[0], texts[1][:7], texts[2][:0]]
    assert np.allclose(model.score(mixed), [model.score([t])[0] for t in mixed], atol=1e-3)


def test_statistics_tell_similar_words_apart():
    """Words with equal ends and length count separately."""
    alike, same = (dict(zip(trees.STATISTICS, trees.statistics(t), strict=True)) for t in (b"international interpersonal", b"interpersonal interpersonal"))
    assert (alike["distinct_words"], same["distinct_words"]) == (1.0, 0.5) and (alike["commonest_word"], same["commonest_word"]) == (0.5, 1.0)


def test_trees_tell_junk_from_prose(spark):
    chosen = random.Random(6)
    rows = [(i, sentence(chosen, n=40) if i % 3 else " ".join(["BUY!!"] * 30), "en", "s") for i in range(300)] + [(900, None, None, None), (901, "", "", "")]
    docs = frame(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(900, None)], "doc_id long, quality int")
    scored = trees.score_quality(docs, labels).collect()
    assert len(scored) == len(rows) and all(0 <= r["score"] <= 1 for r in scored)
    assert all(r["predicted"] == int(r["doc_id"] % 3 > 0) for r in scored if r["held_out"] and r["doc_id"] < 300)
    assert {r["score"] for r in trees.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_main_text_of_marked_and_unmarked_pages(spark):
    chosen = random.Random(9)
    body = lambda: "".join(f"<p>{sentence(chosen).capitalize()}.</p>" for _ in range(3))
    page = "<html><head><title>t</title><script>if (a<b) x('</p>')</script></head><body><nav><ul><li><a href=x>Home</a></ul></nav>{}<footer>(c) me</footer>"
    articles = [body() for _ in range(60)]
    rows = [(i, page.format(f"<article><h1>News &amp; more</h1>{a}</article>"), "x") for i, a in enumerate(articles)]
    rows += [(100, None, "x"), (101, "", "x"), (102, page.format(f'<div class="post content">{articles[0]}</div><div class=comments><p>Nice one, thanks!</p></div>'), "x"),
             (103, "<p unclosed", "x")]
    out = pages.extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string"))
    found = {r["page_id"]: r["text_"] for r in out.collect()}
    plain = lambda a: a.replace("<p>", "").replace("</p>", "\n").strip()
    assert all(found[i] == f"News & more\n{plain(a)}" for i, a in enumerate(articles))
    assert found[100] == found[101] == found[103] == "" and found[102] == plain(articles[0])
    assert pages.extract_main_text(out.drop("text_").limit(0)).count() == 0


@pytest.mark.parametrize("html,texts", [
    ("<html><head><title>T</title><p>One.</p><p>Two.</p>", ["One.", "Two."]),
    ("<head><meta charset=utf-8><script>x</script>Just text<p>More", ["Just text", "More"]),
    ("<p>Before <svg/> after.</p><p>Next.</p>", ["Before after.", "Next."]),
    ("<p>An <svg class=i><path d='M0'/><text>no</text></svg> icon, a <script>if (a<b) {}</script>script and <x-tip>a tip</x-tip>.</p>", ["An icon, a script and a tip."]),
    ("<x-card>One</x-card><x-card><p>Two</p></x-card>", ["One", "Two"]),
    ("<div>A<div/>B</div>", ["A", "B"]),
])
def test_blocks_of_valid_pages(html, texts):
    """Made-up pages that leave tags out, or hold other elements within a line."""
    assert [b.text for b in pages.blocks(html)] == texts


def test_pipeline_stages_keep_the_columns(spark, odd_docs, vocabulary, tmp):
    import corpus_pipeline

    docs = odd_docs.select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(f"{tmp}/documents.parquet")
    first = docs.where("doc_id = 3").first()["text"]
    spark.createDataFrame([(1, first.split("\n")[0])], "item_id long, text string").write.parquet(f"{tmp}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, tmp).columns == docs.columns, name
    out = {r["doc_id"]: r for r in corpus_pipeline.run(spark, tmp).collect()}
    assert all(r["round_trip"] for r in out.values())
    assert {3, 100, 101, 102, 104}.isdisjoint(out) and {1, 2, 4, 6}.issubset(out)
