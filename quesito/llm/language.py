"""Language identification that weighs several kinds of evidence by Bayes' rule.

For each document four sources are added up as log probabilities:

- **text**: how likely its letter triples are in each language.  The counts
  are learned from all documents that declare a language;
- **declaration**: the language the markup (or a metadata column) declares,
  right with a stated reliability;
- **address suffix**: a country suffix such as ``.de`` speaks for the
  languages of that country;
- **host**: which languages the host usually declares, counted by a grouped
  aggregation and smoothed towards its suffix, and that towards all hosts,
  so that a host with few documents follows the wider group.

Text that fits no language better than independent letters do is labelled
``und`` and is not accepted, nor is text without any letter.

Scale: the host table is one small row per host.  It is broadcast only below
a checked number of rows; beyond it Spark joins by shuffle and splits skewed
hosts.  The texts are read once and never grouped.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quesito.llm.frames import free_name, release_batches

UNKNOWN = "und"
BUCKETS = 1 << 15
PIECE = 1 << 20
#: Triples looked up together; with eight languages each takes about 100 bytes meanwhile.
LOOKED_UP = 1 << 17
#: Share of letter triples in any text that may belong to no language: codes, names, keys, addresses.
FOREIGN = 0.1

#: Main language of the countries behind common address suffixes.
SUFFIX_LANGUAGES = {
    "at": "de", "de": "de",
    "au": "en", "ie": "en", "nz": "en", "uk": "en", "us": "en",
    "ar": "es", "cl": "es", "co": "es", "es": "es", "mx": "es", "pe": "es",
    "fr": "fr", "sn": "fr",
    "br": "pt", "pt": "pt",
    "it": "it", "nl": "nl", "pl": "pl", "ru": "ru", "jp": "ja", "cn": "zh", "kr": "ko", "tr": "tr",
}


def _letters() -> np.ndarray:
    """Byte table: ASCII letters in lower case, bytes of other scripts as they are, the rest a space."""
    table = np.full(256, 32, np.uint8)
    table[128:] = np.arange(128, 256)
    table[97:123] = np.arange(97, 123)
    table[65:91] = np.arange(97, 123)
    return table


LETTERS = _letters()


def _bucket(a, b, c):
    return ((a.astype(np.uint32) * 961 + b * np.uint32(31) + c) * np.uint32(40503) >> 4) % np.uint32(BUCKETS)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each starts; null counts as empty."""
    filled = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset : filled.offset + len(filled) + 1]
    raw = filled.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    return data, offsets


def _pieces(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of pieces of at most LOOKED_UP triples; neighbouring pieces of a row share two bytes."""
    rows, starts, ends = [], [], []
    for row, (lo, hi) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        for at in range(lo, max(hi - 2, lo), LOOKED_UP):
            rows.append(row)
            starts.append(at)
            ends.append(min(at + LOOKED_UP + 2, hi))
    return np.array(rows, np.int64), np.array(starts, np.int64), np.array(ends, np.int64)


def _triples(data: np.ndarray, start: int, end: int) -> np.ndarray:
    """Bucket of each letter triple in a byte range; BUCKETS where a triple holds no letter."""
    x = LETTERS[data[start:end]]
    a, b, c = x[:-2], x[1:-1], x[2:]
    codes = _bucket(a, b, c)
    codes[(a == 32) & (b == 32) & (c == 32)] = BUCKETS
    return codes


@dataclass
class TextModel:
    """Log probability of each triple bucket per language; the last column is independent letters."""

    languages: list[str]
    weights: np.ndarray

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Log likelihood of each text per language (and of no language), and its number of triples."""
        data, offsets = text_bytes(texts)
        out = np.zeros((len(texts), self.weights.shape[1]))
        seen = np.zeros(len(texts), np.int64)
        rows, starts, ends = _pieces(offsets)
        at = 0
        while at < len(rows):  # short neighbours are looked up together, if no text without triples lies between
            to = at + 1
            while to < len(rows) and starts[to] <= ends[to - 1] and ends[to] - starts[at] <= LOOKED_UP:
                to += 1
            codes = _triples(data, starts[at], ends[to - 1])
            first = starts[at:to] - starts[at]
            for cut in (ends[at:to] - starts[at] - 2, ends[at:to] - starts[at] - 1):
                codes[cut[cut < len(codes)]] = BUCKETS  # triples across two texts
            np.add.at(out, rows[at:to], np.add.reduceat(self.weights[codes], first, axis=0, dtype=np.float64))
            np.add.at(seen, rows[at:to], np.add.reduceat((codes != BUCKETS).astype(np.int64), first))
            at = to
        return out / 3, seen  # each letter stands in three triples


def declared_code(value: Column) -> Column:
    """Main part of a declared language in lower case (``en-US`` gives ``en``), NULL when it is no such code."""
    code = F.regexp_extract(F.lower(F.trim(value.cast("string"))), r"^([a-z]{2,3})(?:[-_].*)?$", 1)
    return F.nullif(code, F.lit(""))


def learn_text_model(docs: DataFrame, text: Column, declared: Column, languages: list[str]) -> TextModel:
    """Count letter triples per declared language over all documents that declare one of ``languages``."""
    labelled = docs.select(text.alias("t"), declared.alias("l")).where(F.col("l").isin(languages))

    def count(batches):
        total = np.zeros((len(languages), BUCKETS + 1), np.int64)
        singles = np.zeros(256, np.int64)
        waiting: dict[str, list[np.ndarray]] = {}
        held = 0

        def add_up():
            for name, codes in waiting.items():
                total[languages.index(name)] += np.bincount(np.concatenate(codes), minlength=BUCKETS + 1)
            waiting.clear()

        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            for i, name in enumerate(batch.column(1).to_pylist()):
                for lo in range(offsets[i], max(offsets[i + 1] - 2, offsets[i]), PIECE):
                    hi = min(lo + PIECE + 2, offsets[i + 1])
                    waiting.setdefault(name, []).append(_triples(data, lo, hi))
                    singles += np.bincount(LETTERS[data[lo:hi]], minlength=256)
                    held += hi - lo
                    if held > PIECE:
                        add_up()
                        held = 0
        add_up()
        release_batches()
        total = np.vstack([total[:, :BUCKETS], np.pad(singles, (0, BUCKETS - 256))])
        row, bucket = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(row, pa.int64()), pa.array(bucket, pa.int64()), pa.array(total[row, bucket], pa.int64())],
            ["row", "bucket", "n"])

    counted = labelled.mapInArrow(count, "row long, bucket long, n long").groupBy("row", "bucket").agg(F.sum("n").alias("n"))
    table = np.zeros((len(languages) + 1, BUCKETS))
    found = counted.toArrow()  # at most BUCKETS rows for each language
    table[found["row"].to_numpy(), found["bucket"].to_numpy()] = found["n"].to_numpy()
    singles = table[-1, :256] + 1e-9
    used = np.flatnonzero(table[-1, :256]).astype(np.uint8)
    share = singles[used] / singles[used].sum()
    alone = np.zeros(BUCKETS)
    if len(used):
        a, b, c = np.meshgrid(used, used, used, indexing="ij")
        p = share[:, None, None] * share[None, :, None] * share[None, None, :]
        alone = np.bincount(_bucket(a.ravel(), b.ravel(), c.ravel()), p.ravel(), BUCKETS)
    counts = table[:-1] + 0.5
    alone = (alone + 1e-7) / (alone + 1e-7).sum()
    weights = np.log(np.vstack([(1 - FOREIGN) * counts / counts.sum(axis=1, keepdims=True) + FOREIGN * alone, alone]))
    return TextModel(languages, np.ascontiguousarray(np.hstack([weights, np.zeros((len(weights), 1))]).T, np.float32))


def _smoothed(counts: list[str], parent: list[Column], weight: float) -> Column:
    total = sum((F.col(c) for c in counts), F.lit(0.0))
    return F.array(*[(F.col(c) + F.lit(weight) * p) / (total + F.lit(weight)) for c, p in zip(counts, parent, strict=True)])


def host_priors(docs: DataFrame, host: Column, suffix: Column, declared: Column, languages: list[str],
                overall: list[float], weight: float = 20.0) -> DataFrame:
    """One row per host: ``host`` and ``prior``, its languages' shares smoothed by suffix and overall shares."""
    names = [f"n{i}" for i in range(len(languages))]
    sums = [F.sum(F.col("n") * (F.col("l") == x).cast("double")).alias(c) for x, c in zip(languages, names, strict=True)]
    counts = (docs.select(host.alias("host"), F.coalesce(suffix, F.lit("")).alias("suffix"), declared.alias("l"))
              .where(F.col("l").isin(languages) & F.col("host").isNotNull())
              .groupBy("host", "suffix", "l").agg(F.count("*").cast("double").alias("n")))
    suffixes = counts.groupBy("suffix").agg(*sums).select(
        "suffix", _smoothed(names, [F.lit(p) for p in overall], weight).alias("wider"))
    by_host = counts.groupBy("host", "suffix").agg(*sums).join(suffixes, "suffix")
    parents = [F.get("wider", i) for i in range(len(languages))]
    priors = by_host.select("host", _smoothed(names, parents, weight).alias("prior"))
    return priors.groupBy("host").agg(F.max("prior").alias("prior"))  # a host has one suffix; if not, one row stays


def identify_language(
    docs: DataFrame, text: Column, *, declared: Column | None = None, host: Column | None = None,
    suffix: Column | None = None, result: str = "language", reliability: float = 0.9, suffix_reliability: float = 0.7,
    unknown_prior: float = 1e-3, min_documents: int = 5, broadcast_hosts: int = 100_000,
) -> DataFrame:
    """``docs`` with a struct column ``result``: ``code``, ``confidence`` and ``accepted``.

    Languages are those that at least ``min_documents`` documents declare.
    Null or empty text follows the other evidence but is not accepted.  With
    no declared language in the whole table every document gets ``und``.
    ``docs`` keeps its rows and columns; if it has a column named ``result``,
    the new one gets a trailing underscore.
    """
    none = F.lit(None).cast("string")
    declared = declared_code(declared if declared is not None else none)
    host = host.cast("string") if host is not None else none
    suffix = F.lower(suffix.cast("string")) if suffix is not None else none
    shares = sorted((r["l"], r["n"]) for r in docs.groupBy(declared.alias("l")).agg(F.count("*").alias("n"))
                    .where(F.col("l").isNotNull() & (F.col("n") >= min_documents)).collect())
    languages = [name for name, _ in shares]
    name = free_name(docs, result)
    if not languages:
        return docs.withColumn(name, F.struct(F.lit(UNKNOWN).alias("code"), F.lit(0.0).alias("confidence"),
                                              F.lit(False).alias("accepted")))
    total = sum(n for _, n in shares)
    overall = [n / total for _, n in shares]
    model = learn_text_model(docs, text, declared, languages)
    priors = host_priors(docs, host, suffix, declared, languages, overall)
    if priors.limit(broadcast_hosts + 1).count() <= broadcast_hosts:
        priors = F.broadcast(priors)

    def fuse(texts: pa.Array, said: pa.Array, ends: pa.Array, prior: pa.Array) -> pa.Array:
        score, seen = model.evidence(texts)
        n = len(languages)
        score[:, :n] += np.log(prior.flatten().to_numpy(zero_copy_only=False).reshape(-1, n))
        score[:, n] += np.log(unknown_prior)
        for values, right, means in ((said, reliability, dict(zip(languages, languages, strict=True))),
                                     (ends, suffix_reliability, SUFFIX_LANGUAGES)):
            column = {x: i for i, x in enumerate(languages)}
            at = np.array([column.get(means.get(v), -1) for v in values.to_pylist()])
            rows = np.flatnonzero(at >= 0)
            score[rows] += np.log((1 - right) / n)
            score[rows, at[rows]] += np.log(right) - np.log((1 - right) / n)
        chance = np.exp(score - score.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        best = chance.argmax(axis=1)
        release_batches()
        return pa.StructArray.from_arrays(
            [pa.array([(languages + [UNKNOWN])[i] for i in best], pa.string()),
             pa.array(chance[np.arange(len(best)), best], pa.float64()), pa.array((best < n) & (seen > 0), pa.bool_())],
            ["code", "confidence", "accepted"])

    told = F.arrow_udf(fuse, "code string, confidence double, accepted boolean")
    key_name, prior_name = free_name(docs, "host_key"), free_name(docs, "host_prior")
    joined = docs.withColumn(key_name, host).join(
        priors.select(F.col("host").alias(key_name), F.col("prior").alias(prior_name)), key_name, "left")
    known = F.coalesce(F.col(prior_name), F.array(*[F.lit(p) for p in overall]))
    return joined.select(*[docs[c] for c in docs.columns], told(text, declared, suffix, known).alias(name))
