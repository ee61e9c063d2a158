"""Token ids of a corpus in compressed files that can be searched without unpacking them.

Documents are sorted, encoded and cut into shards of about ``SHARD`` ids.  A
shard is a wavelet matrix: one plane of bits for each bit of an id, from the
highest on, where each plane holds the ids in the order that the planes above
sorted them into (zeros first).  With counts of ones every 512 bits, the id at
a place, the number of times an id occurs and the places where it does all
take a few steps a plane.

Each shard is one file of the dataset that Spark writes, so a lost executor's
shards are simply written again.  A document never spans two shards.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from quesito.llm.bpe import byte_letters
from quesito.llm.frames import spans

SHARD = 2_000_000
REMEMBER = 1_500_000
SLICE = 16 << 20
#: Words of lower-case Latin letters, which are tokenized as they stand.
PLAIN = re.compile(r"[a-zß-öø-ÿ]+\Z")
#: A letter and the mark after it, between which a space changes nothing.
MARKS = r"([A-Za-zÀ-ÖØ-öø-ÿ])([.,;:!?#$%&*()+=/-])"
LINE = 512


class WaveletMatrix:
    """Numbers below ``2 ** len(planes)`` as planes of bits, with access, counting and lookup."""

    def __init__(self, size: int, planes: list[np.ndarray]) -> None:
        self.size, self.planes = size, planes
        self.ones = [np.append(0, np.bitwise_count(p).reshape(-1, LINE // 64).sum(1, dtype=np.int64).cumsum()) for p in planes]
        self.zeros = [size - int(o[-1]) for o in self.ones]

    @classmethod
    def build(cls, numbers: np.ndarray, bits: int) -> WaveletMatrix:
        left, planes = numbers.astype(np.uint16 if bits <= 16 else np.uint32), []
        for level in reversed(range(bits)):
            one = (left >> level & 1).astype(bool)
            packed = np.zeros(-(-len(left) // LINE) * LINE // 8, np.uint8)
            packed[:-(-len(left) // 8)] = np.packbits(one, bitorder="little")
            planes.append(packed.view("<u8"))
            left = np.concatenate([np.compress(~one, left), np.compress(one, left)])
        return cls(len(numbers), planes)

    def to_bytes(self) -> bytes:
        return b"".join(p.tobytes() for p in self.planes)

    @classmethod
    def from_bytes(cls, size: int, bits: int, data: bytes) -> WaveletMatrix:
        return cls(size, list(np.frombuffer(data, "<u8").reshape(bits, -1)))

    def rank(self, level: int, places: np.ndarray) -> np.ndarray:
        """How many ones of a plane stand before each of ``places``."""
        line, rest = places // LINE, places % LINE
        words = np.arange(LINE // 64)
        plane = np.append(self.planes[level].reshape(-1, LINE // 64), np.zeros((1, LINE // 64), np.uint64), 0)
        taken = np.clip(rest[:, None] - words * 64, 0, 64).astype(np.uint64)
        mask = np.where(taken == 64, ~np.uint64(0), (np.uint64(1) << (taken & np.uint64(63))) - np.uint64(1))
        return self.ones[level][line] + np.bitwise_count(plane[line] & mask).sum(1, dtype=np.int64)

    def select(self, level: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Places of the ones (or zeros) of a plane that have ``ranks`` others before them."""
        lines = np.arange(len(self.ones[level]))
        before = self.ones[level] if bit else lines * LINE - self.ones[level]
        line = np.searchsorted(before, ranks, "right") - 1
        out = np.empty(len(ranks), np.int64)
        for a in range(0, len(ranks), 4096):  # a line of bits for each rank is unpacked
            at = line[a:a + 4096]
            held = np.unpackbits(self.planes[level].reshape(-1, LINE // 64)[at].view(np.uint8), axis=1, bitorder="little") == bit
            wanted = (ranks[a:a + 4096] - before[at] + 1)[:, None]
            out[a:a + 4096] = at * LINE + (held.cumsum(1, dtype=np.int64) < wanted).sum(1)
        return out

    def access(self, places: np.ndarray) -> np.ndarray:
        """The numbers at ``places``."""
        places, found = np.asarray(places, np.int64), np.zeros(len(places), np.int64)
        for level, plane in enumerate(self.planes):
            one = (plane[places // 64] >> (places % 64).astype(np.uint64) & np.uint64(1)).astype(bool)
            ones = self.rank(level, places)
            places = np.where(one, self.zeros[level] + ones, places - ones)
            found = found << 1 | one
        return found

    def _range(self, number: int, start: int, end: int) -> tuple[int, int]:
        """Where the last plane's order keeps ``number`` among places ``start`` to ``end``."""
        edge = np.array([start, end])
        for level in range(len(self.planes)):
            ones = self.rank(level, edge)
            edge = self.zeros[level] + ones if number >> len(self.planes) - 1 - level & 1 else edge - ones
        return int(edge[0]), int(edge[1])

    def count(self, number: int, start: int = 0, end: int | None = None) -> int:
        """How often ``number`` stands in places ``start`` to ``end`` (not included)."""
        if number >> len(self.planes):
            return 0
        a, b = self._range(number, start, self.size if end is None else end)
        return b - a

    def places(self, number: int) -> np.ndarray:
        """All places of ``number``, ascending."""
        if number >> len(self.planes):
            return np.zeros(0, np.int64)
        at = np.arange(*self._range(number, 0, self.size))
        for level in reversed(range(len(self.planes))):
            bit = number >> len(self.planes) - 1 - level & 1
            at = self.select(level, bit, at - self.zeros[level] if bit else at)
        return at

    def numbers(self) -> np.ndarray:
        """All numbers in order, joined from the last plane up."""
        found = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in reversed(range(len(self.planes))):
            one = np.unpackbits(self.planes[level].view(np.uint8), count=self.size, bitorder="little").view(bool)
            above = np.empty_like(found)
            above[~one] = found[:self.zeros[level]]
            above[one] = found[self.zeros[level]:] | found.dtype.type(1 << len(self.planes) - 1 - level)
            found = above
        return found


class WordIds:
    """Encodes texts with a vocabulary of the ``tokenizers`` library that drops white space.

    No token crosses white space there, nor the border between a letter and a
    punctuation mark, and case is ignored.  So texts are cut into lower-case
    words, and each different word is encoded once.  The library's model
    encodes plain words directly; whatever else occurs goes through the whole
    library.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.bits = max(self.library.get_vocab_size() - 1, 2).bit_length()
        self.letters = {b: letter for letter, b in byte_letters().items()}
        self._forget()

    def _forget(self) -> None:
        self.words: dict[str, int] = {"": 0}
        self.ids = pa.array([[]], pa.list_(pa.int32()))

    def _learn(self, new: list[str]) -> None:
        plain, rest = [], []
        for word in new:
            (plain if PLAIN.match(word) else rest).append(word)
        ids: list[int] = []
        ends = [0]
        for word in plain:
            spelled = word if word.isascii() else "".join(map(self.letters.__getitem__, word.encode()))
            ids.extend([t.id for t in self.library.model.tokenize(spelled)])
            ends.append(len(ids))
        for coded in self.library.encode_batch(rest, add_special_tokens=False):
            ids.extend(coded.ids)
            ends.append(len(ids))
        self.words.update(zip(plain + rest, range(len(self.words), len(self.words) + len(new)), strict=True))
        self.ids = pa.concat_arrays([self.ids, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))])

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end``, and the number of ids of each text."""
        texts = texts.fill_null("")
        # the vocabulary's special tokens are written with "<|" and in exact case
        lower = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(lower, MARKS, r"\1 \2"))
        coded = split.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.words) > REMEMBER:
            self._forget()
        at = [self.words.get(w, -1) for w in distinct]
        if -1 in at:
            self._learn([w for w, i in zip(distinct, at, strict=True) if i < 0])
            at = list(map(self.words.__getitem__, distinct))
        known = pa.concat_arrays([self.ids.take(pa.array(at, pa.int32())), pa.array([[end]], pa.list_(pa.int32()))])
        closes = pc.list_value_length(split).to_numpy().cumsum()
        order = np.insert(coded.indices.to_numpy(), closes, len(distinct))
        found = known.take(pa.array(order))
        ends = found.offsets.to_numpy()[closes + np.arange(1, len(closes) + 1)]
        return found.flatten().to_numpy(), np.diff(ends, prepend=0)


_LOADED: dict[str, WordIds] = {}


def _encoder(name: str) -> WordIds:
    """This worker's encoder; its word memory serves all tasks that the worker runs."""
    if name not in _LOADED:
        _LOADED[name] = WordIds(SparkFiles.get(name))
    return _LOADED[name]


SHARD_COLUMNS = "part int, shard int, n_ids long, bits int, docs array<long>, lengths array<int>, planes binary"


def write_shards(docs: DataFrame, path: str, vocabulary: str, end: int, key: Column | None = None,
                 text: Column | None = None, shard: int = SHARD) -> None:
    """Encode every document and write the ids to ``path`` in ascending order of ``key`` (default ``doc_id``).

    ``end`` is put after each document.  A null or empty text is that id
    alone.  Null keys come first; documents with equal keys all stay, in an
    order that their texts decide.  A document of over ``shard`` ids has a file
    of its own.  ``vocabulary`` is a JSON file of the ``tokenizers`` library
    that drops white space.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(vocabulary)
    name = vocabulary.rstrip("/").rpartition("/")[2]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, n = _encoder(name), TaskContext.get().partitionId(), 0
        keys: list[int | None] = []
        ids, lengths = [], []

        def full() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(ids), coder.bits)
            row = {"part": part, "shard": n, "n_ids": matrix.size, "bits": coder.bits, "docs": list(keys),
                   "lengths": np.concatenate(lengths), "planes": matrix.to_bytes()}
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types, strict=True)], list(row))

        for batch in batches:
            sizes = pc.binary_length(batch.column(1)).fill_null(0).to_pylist()
            for a, b in spans(sizes, SLICE):
                found, counts = coder.encode(batch.column(1)[a:b], end)
                names, done = batch.column(0)[a:b].to_pylist(), 0
                for c, d in spans(counts.tolist(), shard):
                    size = int(counts[c:d].sum())
                    if keys and sum(map(len, ids)) + size > shard:
                        yield full()
                        n, keys, ids, lengths = n + 1, [], [], []
                    keys += names[c:d]
                    ids.append(found[done:done + size])
                    lengths.append(counts[c:d])
                    done += size
        if keys:
            yield full()

    rows = docs.select((F.col("doc_id") if key is None else key).cast("long").alias("key"),
                       (F.col("text") if text is None else text).alias("text"))
    by = [F.col("key").asc_nulls_first(), F.xxhash64("text")]
    packed = rows.repartitionByRange(*by).sortWithinPartitions(*by).mapInArrow(pack, SHARD_COLUMNS)
    packed.write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def _starts(shards: DataFrame) -> DataFrame:
    """``part``, ``shard`` and ``start``, the number of ids in all shards before; summed by part first."""
    sizes = shards.groupBy("part", "shard").agg(F.sum("n_ids").alias("n_ids"))
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    earlier = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    inside = F.sum("n_ids").over(Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    offsets = parts.select("part", F.coalesce(earlier, F.lit(0)).alias("offset"))
    return sizes.select("part", "shard", F.coalesce(inside, F.lit(0)).alias("inside")).join(offsets, "part").select(
        "part", "shard", (F.col("offset") + F.col("inside")).alias("start"))


def read_documents(spark: SparkSession, path: str, result: str, measure: Callable[[np.ndarray], object]) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``result`` of every stored document.

    ``result`` names and types the last column (such as ``"ids array<int>"``),
    which ``measure`` computes from the document's ids where they are read.
    """
    shards = spark.read.parquet(path)
    field = T.StructType.fromDDL(result)[0]
    kind = to_arrow_type(field.dataType)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                one = {c: batch.column(i)[row] for i, c in enumerate(batch.schema.names)}
                ids = WaveletMatrix.from_bytes(one["n_ids"].as_py(), one["bits"].as_py(), one["planes"].as_buffer()).numbers()
                lengths = one["lengths"].values.to_numpy()
                ends = lengths.cumsum(dtype=np.int64)
                values = pa.array([measure(ids[a:b]) for a, b in zip(ends - lengths, ends, strict=True)], kind)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([one[c].as_py()] * len(ends), pa.int32()) for c in ("part", "shard")]
                    + [one["docs"].values, pa.array(ends - lengths), pa.array(lengths, pa.int64()), values],
                    ["part", "shard", "doc_id", "inside", "n_tokens", field.name])

    found = shards.mapInArrow(unpack, f"part int, shard int, doc_id long, inside long, n_tokens long, {result}")
    return found.join(_starts(shards), ["part", "shard"]).select(
        "doc_id", (F.col("start") + F.col("inside")).alias("start"), "n_tokens", field.name)


def find_token(spark: SparkSession, path: str, tokens: Sequence[int]) -> DataFrame:
    """``token``, ``doc_id`` and ``place`` (from 0) of every occurrence of ``tokens``, looked up in the shards."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                one = {c: batch.column(i)[row] for i, c in enumerate(batch.schema.names)}
                matrix = WaveletMatrix.from_bytes(one["n_ids"].as_py(), one["bits"].as_py(), one["planes"].as_buffer())
                lengths = one["lengths"].values.to_numpy()
                ends = lengths.cumsum(dtype=np.int64)
                for token in tokens:
                    places = matrix.places(token)
                    doc = np.searchsorted(ends, places, "right")
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(places), token), pa.int32()), one["docs"].values.take(pa.array(doc)),
                         pa.array(places - (ends - lengths)[doc])], ["token", "doc_id", "place"])

    return spark.read.parquet(path).mapInArrow(search, "token int, doc_id long, place long")
