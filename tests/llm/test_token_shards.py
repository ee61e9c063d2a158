"""Token files: encoding against the tokenizers library, and what is read back or looked up against plain lists."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quesito.llm.token_shards import WaveletMatrix, WordIds, find_token, read_documents, write_shards

VOCABULARY = f"{os.environ.get('TOKENIZER_DIR', '')}/word_bpe_49k.json"
#: Made-up texts with unusual spaces, capitals, accents written as marks, special tokens and other scripts.
ODD = ["", None, "   ", "Don't  stop.\n\n I'll go <|endoftext|>x", "<|ENDOFTEXT|> word-word a/b C++ 100%sure", "ÇA É straße ΑΣ İstanbul ½ éa",
       "a b　 x\x1cy \x85z 12ab3 don't!!! µm ﬁ", "naïve?!.. A.B.C ,, 'S we'Re ＡＢ́ 日本語 ,'s", "́ x ́.", "Ωmega K Å", "$$$ a$$$b &&"]


def expected(texts, end):
    library = Tokenizer.from_file(VOCABULARY)
    return [library.encode(t or "", add_special_tokens=False).ids + [end] for t in texts]


@pytest.mark.parametrize("size,bits", [(0, 4), (1, 1), (511, 9), (512, 9), (513, 9), (3000, 17)])
def test_wavelet_matrix(size, bits):
    numbers = np.random.default_rng(size).integers(0, min(1 << bits, 200), size)
    made = WaveletMatrix.build(numbers, bits)
    matrix = WaveletMatrix.from_bytes(size, bits, made.to_bytes())
    assert (matrix.numbers() == numbers).all()
    assert (matrix.access(np.arange(size)) == numbers).all()
    for n in {*numbers[:20].tolist(), 0, (1 << bits) - 1, 1 << bits}:
        assert matrix.places(n).tolist() == np.flatnonzero(numbers == n).tolist()
        assert matrix.count(n, size // 3, size // 2) == (numbers[size // 3:size // 2] == n).sum()


def test_encoding_equals_the_library():
    ids, lengths = WordIds(VOCABULARY).encode(pa.array(ODD, pa.string()), 2)
    assert [x.tolist() for x in np.split(ids, lengths.cumsum()[:-1])] == expected(ODD, 2)


@pytest.mark.parametrize("shard", [7, 60, 1000])
def test_round_trip(spark, tmp, shard):
    texts = [*ODD, "long " * 80, "same", "same"]
    keys = [*range(len(texts) - 2, 0, -1), None, 3]
    docs = spark.createDataFrame([(k, t, 1) for k, t in zip(keys, texts, strict=True)], "doc_id long, text string, part int")
    write_shards(docs, f"{tmp}/ids", VOCABULARY, 2, shard=shard)
    got = read_documents(spark, f"{tmp}/ids", "ids array<int>", lambda ids: ids.tolist()).orderBy("start").collect()
    ids = expected(texts, 2)
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], r["ids"]) for r in got) == sorted(
        (-1 if k is None else k, i) for k, i in zip(keys, ids, strict=True))
    assert [r["doc_id"] for r in got] == sorted(keys, key=lambda k: -1 if k is None else k)
    assert [r["start"] for r in got] == np.cumsum([0, *[r["n_tokens"] for r in got]])[:-1].tolist()
    wanted = ids[-1][0]
    found = find_token(spark, f"{tmp}/ids", [wanted, 2]).collect()
    assert sorted((r["token"], -1 if r["doc_id"] is None else r["doc_id"], r["place"]) for r in found) == sorted(
        (t, -1 if k is None else k, n) for k, i in zip(keys, ids, strict=True) for n, t in enumerate(i) if t in (wanted, 2))


def test_empty_table(spark, tmp):
    write_shards(spark.createDataFrame([], "doc_id long, text string"), f"{tmp}/ids", VOCABULARY, 2)
    assert read_documents(spark, f"{tmp}/ids", "n long", len).count() == 0
