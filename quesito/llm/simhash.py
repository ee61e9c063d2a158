"""Near-duplicate documents by SimHash fingerprints, searched with a Gray-order hierarchical index.

A document's 64-bit fingerprint holds, bit by bit, what the majority of its
word shingles' hashes hold.  Documents whose fingerprints differ in few bits
are near duplicates.

The search runs over distinct fingerprints only, so that copies cost nothing:

1. Fingerprints are sorted by Gray rank: neighbours in that order differ in
   few bits, also across the borders of power-of-two blocks.
2. Runs of neighbours form the leaves of an index; the bits that all members
   of a run share (a mask and a pattern) move up into the node above, and
   from there into its parent.
3. Two nodes are compared by the differing bits among those that both share.
   Once these exceed the limit, the whole pair of groups is dropped.

Spark cuts the Gray order into blocks, compares the blocks' root patterns and
brings only blocks together that may hold near fingerprints.  Number and size
of the blocks grow with the square root of the input, so neither the table of
roots nor a block outgrows a task.  Each pair of blocks returns a forest of
links, not all links, and connected components are found over those.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quesito import storage
from quesito.llm.components import smallest_reachable
from quesito.llm.frames import free_name, release_batches

SEED = 42
FAN = 8
BLOCK = 4096
FRONT = 1 << 18


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text's word shingles (ASCII letters in lower case); 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    votes, total = np.zeros(64, np.int64), max(1, len(words) - shingle + 1)
    for at in range(0, total, 1 << 14):
        part = words[at : at + (1 << 14) + shingle - 1]
        runs = zip(*(part[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(r), SEED) for r in runs], np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > total, bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, shingle: int) -> Column:
    """The fingerprint of ``text`` as a signed 64-bit number; null text has fingerprint 0."""

    def run(texts: pa.Array) -> pa.Array:
        values = (fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle) for t in texts)
        prints = pa.array(np.fromiter(values, np.uint64, len(texts)).view(np.int64), pa.int64())
        release_batches()
        return prints

    return F.arrow_udf(run, "long")(text)


def gray_rank(x: np.ndarray) -> np.ndarray:
    """Position of each 64-bit pattern in the Gray code order."""
    x = x.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        x ^= x >> np.uint64(shift)
    return x


class GrayIndex:
    """Fingerprints in Gray order; ``levels`` holds the shared ones and shared zeros of every node, leaves first."""

    def __init__(self, values: np.ndarray) -> None:
        values = values.astype(np.uint64, copy=False)
        self.values = values[np.argsort(gray_rank(values), kind="stable")]
        self.levels = [(self.values, ~self.values)]
        while len(self.levels[-1][0]) > 1:
            ones, zeros = self.levels[-1]
            starts = np.arange(0, len(ones), FAN)
            self.levels.append((np.bitwise_and.reduceat(ones, starts), np.bitwise_and.reduceat(zeros, starts)))

    def near(self, other: GrayIndex, bits: int):
        """Batches of index pairs (into both ``values``) whose fingerprints differ in at most ``bits`` bits."""
        top = max(len(self.levels), len(other.levels)) - 1
        todo = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while todo:
            level, i, j = todo.pop()
            if len(i) > FRONT:  # the rest waits, so the front stays small
                todo.append((level, i[FRONT:], j[FRONT:]))
                i, j = i[:FRONT], j[:FRONT]
            (ones, zeros), (ones2, zeros2) = (x.levels[min(level, len(x.levels) - 1)] for x in (self, other))
            apart = np.bitwise_count((ones[i] & zeros2[j]) | (zeros[i] & ones2[j]))
            i, j = i[apart <= bits], j[apart <= bits]
            if self is other:
                i, j = i[i <= j], j[i <= j]
            if not len(i):
                continue
            if level == 0:
                yield i, j
                continue
            i, j = self._below(level, i, j)
            j, i = other._below(level, j, i)
            todo.append((level - 1, i, j))

    def _below(self, level: int, nodes: np.ndarray, partners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nodes' children, each with its parent's partner."""
        if level >= len(self.levels):
            return nodes, partners
        children = (nodes[:, None] * FAN + np.arange(FAN)).ravel()
        partners = np.repeat(partners, FAN)
        there = children < len(self.levels[level - 1][0])
        return children[there], partners[there]


def _forest(links, size: int) -> np.ndarray:
    """The smallest index that each of ``size`` nodes reaches over batches of links."""
    root = np.arange(size)
    for i, j in links:
        while True:
            a, b = root[i], root[j]
            apart = a != b
            if not apart.any():
                break
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
    return root


def near_links(a: np.ndarray, b: np.ndarray | None, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between distinct fingerprints that connect whatever the near pairs of ``a`` (and ``b``) connect."""
    first = GrayIndex(a)
    if b is None:
        every, links = first.values, first.near(first, bits)
    else:
        second = GrayIndex(b)
        every = np.concatenate([first.values, second.values])
        links = ((i, j + len(first.values)) for i, j in first.near(second, bits))
    root = _forest(links, len(every))
    linked = np.flatnonzero(root != np.arange(len(every)))
    return every[linked].view(np.int64), every[root[linked]].view(np.int64)


def _gray(column: Column) -> Column:
    """Gray rank as a signed number in rank order (the top bit is flipped)."""
    for shift in (1, 2, 4, 8, 16, 32):
        column = column.bitwiseXOR(F.shiftrightunsigned(column, shift))
    return column.bitwiseXOR(F.lit(-(1 << 63)))


def link_fingerprints(distinct: DataFrame, bits: int, block: int = BLOCK) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints (column ``fp``, no value twice) within ``bits`` bits.

    The fingerprints are cut by Gray rank into blocks of about ``block``, or
    of the square root of their number where that is more.
    """
    spark = distinct.sparkSession
    ranked = distinct.select("fp", _gray(F.col("fp")).alias("rank"))
    total = distinct.count()
    blocks = max(1, min(-(-total // block), int(4 * total**0.5)))
    cuts = ranked.agg(F.percentile_approx("rank", [i / blocks for i in range(1, blocks)], 20 * blocks)).first()[0] if blocks > 1 else []
    limits = np.unique(np.array(cuts, np.int64))

    def number(ranks: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(limits, ranks.to_numpy(zero_copy_only=False)), pa.int64())

    whole = storage.stage(
        ranked.select(F.arrow_udf(number, "long")("rank").alias("block"), "fp").groupBy("block").agg(F.collect_list("fp").alias("fps"),
                      F.bit_and("fp").alias("ones"), F.bit_and(F.bitwise_not("fp")).alias("zeros")),
        storage.fresh_dir(spark, "fingerprint-blocks"))
    one = whole.select(F.col("block").alias("i"), F.col("ones").alias("ones_i"), F.col("zeros").alias("zeros_i"))
    two = whole.select(F.col("block").alias("j"), F.col("ones").alias("ones_j"), F.col("zeros").alias("zeros_j"))
    apart = F.bit_count(F.col("ones_i").bitwiseAND(F.col("zeros_j")).bitwiseOR(F.col("zeros_i").bitwiseAND(F.col("ones_j"))))
    # at most 4 * sqrt(n) roots of 24 bytes on either side
    pairs = one.join(F.broadcast(two), (F.col("i") <= F.col("j")) & (apart <= bits)).select("i", "j")
    content = whole.select("block", "fps")
    tasks = (pairs.repartition(max(1, min(4 * blocks, 20_000)), "i", "j")
             .join(content.select(F.col("block").alias("i"), F.col("fps").alias("left")), "i")
             .join(content.select(F.col("block").alias("j"), F.col("fps").alias("right")), "j"))

    def search(batches):
        for batch in batches:
            for i, j, left, right in zip(*(batch.column(k) for k in range(4)), strict=True):
                a, b = (x.values.to_numpy().view(np.uint64) for x in (left, right))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in near_links(a, None if i == j else b, bits)], ["a", "b"])

    return tasks.select("i", "j", "left", "right").mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: Column, text: Column, *, shingle: int = 3, bits: int = 2) -> DataFrame:
    """Per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id it reaches.

    Documents are linked when their fingerprints differ in at most ``bits``
    bits, and components follow links over any number of steps.  Null, empty
    and blank texts have fingerprint zero and are linked like others.
    Repeated rows each give a row.  A null id never names a component unless
    all its members have null ids.
    """
    spark = docs.sparkSession
    marked = storage.stage(docs.select(doc_id.alias("doc_id"), fingerprints(text, shingle).alias("fp")),
                           storage.fresh_dir(spark, "fingerprints"))
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = smallest_reachable(link_fingerprints(distinct.select("fp"), bits))
    # components are of fingerprints; each takes the smallest document id among its members
    named = distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        "fp", F.coalesce("root", "fp").alias("root"), "first_id")
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = named.join(smallest, "root").select("fp", "component_id")
    return marked.join(members, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *, shingle: int = 3,
                     bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Rows with a null id can't be told apart by id and stay.  Of several rows
    with the same id and text one stays; other texts under the id stay with it.
    """
    found = near_duplicates(docs, F.col(id_column), F.col(text_column), shingle=shingle, bits=bits)
    kept = free_name(docs, "kept_id")
    heads = found.where("doc_id = component_id").select(F.col("doc_id").alias(kept)).distinct()
    named = docs.where(F.col(id_column).isNotNull()).join(heads, F.col(id_column) == F.col(kept), "left_semi")
    return named.dropDuplicates([id_column, text_column]).unionByName(docs.where(F.col(id_column).isNull()))
