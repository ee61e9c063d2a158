"""Byte-pair encoding and decoding with a published vocabulary, in batches of words.

A text is cut into words by the vocabulary's split pattern.  Each word is
encoded once and remembered.  Words not seen before are encoded together:
their symbols lie in one flat array, and every round finds the lowest-ranked
pair of each word by binary search over the sorted pair keys and merges it,
until no word holds a known pair.

Scale: a pure map over the documents.  Memory per task is the word memory
(``REMEMBER`` words) and one slice of texts.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from quesito.llm.frames import release_batches, spans

#: Unicode white space, and the split pattern that goes with the vocabulary.
BLANK = r"\p{White_Space}"
SPLIT = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{BLANK}\p{{L}}\p{{N}}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+")
REMEMBER = 300_000
#: Bytes of text cut into words at once. Remembered words lie among those that go, so larger slices leave more memory in use.
SLICE = 1 << 19
NEVER = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairs:
    """Encoder and decoder of one vocabulary file (JSON of the tokenizers library, byte level)."""

    def __init__(self, spec: dict) -> None:
        vocabulary, letters = spec["model"]["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces: list[bytes] = [b""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for token, i in vocabulary.items():
            self.pieces[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.pieces[i] = token.encode()
        self.first = np.zeros(256, np.int64)
        for letter, b in letters.items():
            self.first[b] = vocabulary[letter]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)[order]
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, np.int64)
        self.ends = np.zeros(1, np.int64)

    def encode_words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and the number of ids of each; words are not empty."""
        raw = [w.encode() for w in words]
        symbols = self.first[np.frombuffer(b"".join(raw), np.uint8)]
        word = np.repeat(np.arange(len(raw)), [len(b) for b in raw])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            same = np.append(word[1:] == word[:-1], False)
            key = symbols << 32 | np.append(symbols[1:], 0)
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.where(same & (self.keys[at] == key), self.ranks[at], NEVER)
            starts = np.flatnonzero(np.append(True, ~same[:-1]))
            lengths = np.diff(np.append(starts, len(symbols)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            ended = lowest == NEVER
            done.append((word[ended], symbols[ended]))
            merge = (rank == lowest) & ~ended
            # in a run of one repeated symbol only every other pair is free
            place = np.arange(len(merge))
            run = place - np.maximum.accumulate(np.where(merge, -1, place))
            merge &= run % 2 == 1
            symbols = np.where(merge, self.merged[at], symbols)
            keep = ~ended & ~np.append(False, merge[:-1])
            symbols, word = symbols[keep], word[keep]
        if not done:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        owner = np.concatenate([w for w, _ in done])
        order = np.argsort(owner, kind="stable")
        return np.concatenate([s for _, s in done])[order], np.bincount(owner, minlength=len(raw))

    def _words(self, text: str) -> Iterator[str]:
        if self.special_split is None:
            return SPLIT.findall(text)
        if not any(s in text for s in self.special):
            return SPLIT.findall(text)
        return [w for part in self.special_split.split(text) for w in ([part] if part in self.special else SPLIT.findall(part))]

    def _learn(self, words: set[str]) -> None:
        new = sorted(words - self.known.keys())
        if not new:
            return
        plain = [w for w in new if w not in self.special]
        ids, counts = self.encode_words(plain)
        marks = [w for w in new if w in self.special]
        ids = np.concatenate([self.ids, ids, np.array([self.special[w] for w in marks], np.int64)])
        ends = np.concatenate([counts, np.ones(len(marks), np.int64)]).cumsum() + self.ends[-1]
        self.known.update(zip(plain + marks, range(len(self.known), len(self.known) + len(new)), strict=True))
        self.ids, self.ends = ids, np.concatenate([self.ends, ends])

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Token ids of every text; no special tokens are added, those written in the text are recognised."""
        split = [self._words(t) for t in texts]
        if len(self.known) > REMEMBER:
            self._forget()
        self._learn({w for words in split for w in words})
        out = []
        for words in split:
            at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
            first, count = self.ends[at], self.ends[at + 1] - self.ends[at]
            shift = np.repeat(first - np.append(0, count.cumsum()[:-1]), count)
            out.append(self.ids[shift + np.arange(len(shift))])
        return out

    def decode(self, ids: Sequence[int]) -> str:
        """The text behind ``ids``; bytes that are no valid UTF-8 become replacement characters."""
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


_LOADED: dict[str, BytePairs] = {}


def _loaded(name: str) -> BytePairs:
    """This worker's encoder; its word memory serves all tasks that the worker runs."""
    if name not in _LOADED:
        with open(SparkFiles.get(name), encoding="utf-8") as f:
            _LOADED[name] = BytePairs(json.load(f))
    return _LOADED[name]


def _ship(spark: SparkSession, vocabulary: str) -> str:
    """Give every executor the vocabulary file and return the name it has there."""
    spark.sparkContext.addFile(vocabulary)
    return vocabulary.rstrip("/").rpartition("/")[2]


def token_ids(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """Array of token ids of ``text``; null and empty text give an empty array."""
    name = _ship(spark, vocabulary)

    def run(texts: pa.Array) -> pa.Array:
        pairs, parts = _loaded(name), []
        for ids in _encoded(pairs, texts):
            ends = np.cumsum([0, *map(len, ids)])
            parts.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids), pa.int32())))
        whole = pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))
        parts.clear()
        release_batches()
        return whole

    return F.arrow_udf(run, "array<int>")(text)


def token_text(spark: SparkSession, ids: Column, vocabulary: str) -> Column:
    """The text behind an array of token ids; a null array gives null."""
    name = _ship(spark, vocabulary)

    def run(arrays: pa.Array) -> pa.Array:
        pairs = _loaded(name)
        decoded = pa.array([pairs.decode(x.values.to_pylist()) if x.is_valid else None for x in arrays], pa.string())
        release_batches()
        return decoded

    return F.arrow_udf(run, "string")(ids)


def round_trip_digest(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """Struct of ``n_tokens`` and the SHA-256 of the ids (decimal, joined by commas) and of the decoded text.

    Encodes and decodes in one pass, so no array of ids leaves the task.
    """
    name = _ship(spark, vocabulary)

    def run(texts: pa.Array) -> pa.Array:
        pairs, rows = _loaded(name), []
        for ids in chain.from_iterable(_encoded(pairs, texts)):
            plain = ids.tolist()
            rows.append((len(plain), hashlib.sha256(",".join(map(str, plain)).encode()).hexdigest(),
                         hashlib.sha256(pairs.decode(plain).encode()).hexdigest()))
        release_batches()
        n, one, two = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(one, pa.string()), pa.array(two, pa.string())],
                                          ["n_tokens", "ids_sha256", "decoded_sha256"])

    return F.arrow_udf(run, "n_tokens long, ids_sha256 string, decoded_sha256 string")(text)


def _encoded(pairs: BytePairs, texts: pa.Array) -> Iterator[list[np.ndarray]]:
    """Token ids of all texts, a slice of texts at a time; null counts as empty."""
    for a, b in spans(pa.compute.binary_length(texts).fill_null(0).to_pylist(), SLICE):
        yield pairs.encode(texts[a:b].fill_null("").to_pylist())
