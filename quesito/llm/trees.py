"""Document quality scores from gradient-boosted trees over document statistics.

Every document is reduced to a few dozen numbers (length, kinds of
characters, word lengths, repetition).  Trees are grown on histograms: each
number is cut into at most 64 bins, and the best split of a node is read off
the summed gradients per bin.  The finished trees lie in flat arrays, and all
rows walk down all trees together, one level per step.

Scale: statistics are a map over the documents, written once as a small
table.  Trees are fitted to a bounded sample of labelled rows; scoring is a
map over the statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quesito import storage
from quesito.llm.frames import hashed_sample

STATISTICS = [
    "log_bytes", "log_words", "log_lines", "mean_word", "longest_word", "spaces", "upper", "digits", "other_letters",
    "sentence_ends", "commas", "brackets_quotes", "symbols", "other_marks", "distinct_words", "commonest_word",
    "repeated_pairs", "repeated_lines", "capital_words", "short_words", "long_words", "marked_words", "words_per_line",
    "ended_lines", "byte_entropy",
]


def _kinds() -> np.ndarray:
    """Kind of each byte: 0 small letter, 1 space, 2 capital, 3 digit, 4 beyond ASCII, then marks by use."""
    kinds = np.full(256, 8, np.int64)
    for n, group in ((0, range(97, 123)), (1, (9, 10, 11, 12, 13, 32)), (2, range(65, 91)), (3, range(48, 58)), (4, range(128, 256)),
                     (5, b".!?"), (6, b",;:"), (7, b"()[]{}\"'"), (9, b"#*$%&|<>")):
        kinds[list(group)] = n
    return kinds


KINDS = _kinds()


def statistics(text: bytes) -> list[float]:
    """The numbers named in STATISTICS for one text; all are defined for an empty text."""
    data = np.frombuffer(text, np.uint8)
    used = np.bincount(data, minlength=256)
    kinds = np.bincount(KINDS, used, minlength=10)
    size = max(1, len(data))
    share = used[used > 0] / size
    words = text.split()
    n = max(1, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    counts = np.unique(codes, return_counts=True)[1] if len(words) else np.zeros(1)
    pairs = codes[1:] * np.uint64(1_000_003) ^ codes[:-1]
    lines = [x for x in text.split(b"\n") if x.strip()]
    rows = max(1, len(lines))
    return [
        np.log1p(len(data)), np.log1p(len(words)), np.log1p(len(lines)), lengths.sum() / n, float(lengths.max(initial=0)),
        kinds[1] / size, kinds[2] / size, kinds[3] / size, kinds[4] / size, kinds[5] / n, kinds[6] / n, kinds[7] / n, kinds[9] / n,
        kinds[8] / n, len(counts) / n, counts.max() / n, 1 - len(np.unique(pairs)) / max(1, len(pairs)), 1 - len(set(lines)) / rows,
        sum(w[:1].isupper() for w in words) / n, (lengths <= 3).sum() / n, (lengths >= 12).sum() / n,
        sum(not w[-1:].isalnum() and w[-1] < 128 for w in words) / n, len(words) / rows,
        sum(x.rstrip()[-1:] in (b".", b"!", b"?") for x in lines) / rows, float(-(share * np.log2(share)).sum()),
    ]


def text_statistics(text: Column) -> Column:
    """Array of the document statistics of ``text``; null counts as empty."""

    def run(texts: pa.Array) -> pa.Array:
        rows = [statistics(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in texts]
        flat = np.array(rows, np.float64).ravel()
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * len(STATISTICS), pa.int32()), pa.array(flat))

    return F.arrow_udf(run, "array<double>")(text)


@dataclass
class Trees:
    """Boosted trees as arrays ``[tree, node]``; the children of node ``i`` are ``2i + 1`` and ``2i + 2``."""

    cuts: list[np.ndarray]
    feature: np.ndarray
    below: np.ndarray
    value: np.ndarray
    depth: int
    start: float

    def bins(self, x: np.ndarray) -> np.ndarray:
        """Each number replaced by its bin."""
        return np.stack([np.searchsorted(c, x[:, k], side="left") for k, c in enumerate(self.cuts)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of ``x``."""
        binned, total = self.bins(x), np.full(len(x), self.start)
        trees, rows = np.arange(len(self.feature))[None, :], np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(self.feature)), np.int64)
        for _ in range(self.depth):
            right = binned[rows, self.feature[trees, node]] > self.below[trees, node]
            node = 2 * node + 1 + right
        total += self.value[trees, node].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, *, rounds: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64,
              smooth: float = 2.0, least_weight: float = 1.0) -> Trees:
    """Boost ``rounds`` trees of ``depth`` levels on rows ``x`` and labels ``y`` (0 or 1) with log loss."""
    cuts = [np.unique(np.quantile(x[:, k], np.arange(1, bins) / bins)) if len(x) else np.zeros(0) for k in range(x.shape[1])]
    chance = (y.sum() + 1) / (len(y) + 2)
    nodes = 2 ** (depth + 1) - 1
    model = Trees(cuts, np.zeros((rounds, nodes), np.int64), np.full((rounds, nodes), bins, np.int64), np.zeros((rounds, nodes)),
                  depth, float(np.log(chance / (1 - chance))))
    binned, total = model.bins(x), np.full(len(x), model.start)
    columns = x.shape[1]
    place = binned + np.arange(columns) * bins
    for t in range(rounds):
        p = 1 / (1 + np.exp(-total))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(len(x), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            at = ((node - first)[:, None] * columns * bins + place).ravel()
            size = width * columns * bins
            g, h = (np.bincount(at, np.repeat(v, columns), size).reshape(width, columns, bins).cumsum(axis=2) for v in (slope, bend))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + smooth) + (all_g - g) ** 2 / (all_h - h + smooth) - all_g**2 / (all_h + smooth)
            gain[(h < least_weight) | (all_h - h < least_weight)] = 0
            best = gain.reshape(width, -1).argmax(axis=1)
            useful = gain.reshape(width, -1).max(axis=1) > 1e-6
            model.feature[t, first : first + width] = np.where(useful, best // bins, 0)
            model.below[t, first : first + width] = np.where(useful, best % bins, bins)
            node = 2 * node + 1 + (binned[np.arange(len(x)), model.feature[t, node]] > model.below[t, node])
        g, h = np.bincount(node, slope, nodes), np.bincount(node, bend, nodes)
        model.value[t] = rate * g / (h + smooth)
        total += model.value[t, node]
    return model


def score_quality(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
                  folds: int = 5, threshold: float = 0.3, sample_rows: int = 200_000) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` (chance of label 1) and ``predicted``.

    Rows whose CRC-32 of the id is a multiple of ``folds`` are held out: their
    labels are never read.  Trees learn from at most about ``sample_rows``
    other labelled rows.  Null and empty texts are scored by their statistics
    like any other; null labels are left out.  Without any label to learn
    from every score is 0.5.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False))
    numbers = storage.stage(docs.select(F.col(doc_id).alias("doc_id"), text_statistics(F.col(text)).alias("x")),
                            storage.fresh_dir(docs.sparkSession, "text-statistics"))
    marked = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("y")).where(F.col("y").isin(0, 1) & ~held_out)
    sample = hashed_sample(marked, F.col("doc_id"), sample_rows)
    rows = sample.join(numbers, "doc_id").select("doc_id", "y", "x").toArrow()
    x = rows["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
    order = np.lexsort((x[:, 0], rows["doc_id"].to_numpy())) if len(x) else np.zeros(0, np.int64)
    model = fit_trees(x[order], rows["y"].to_numpy()[order].astype(np.float64))

    def run(batch: pa.Array) -> pa.Array:
        return pa.array(model.score(batch.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))))

    scored = numbers.select("doc_id", held_out.alias("held_out"), F.arrow_udf(run, "double")("x").alias("score"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
