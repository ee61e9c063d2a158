"""Log-likelihood of whole documents under a language model learned from the corpus.

Word counts cover every training document.  The most frequent words are the
vocabulary of a gated recurrent network (see ``recurrent``); all others share
one of its entries and are told apart by their counts.  So every word has a
chance, and all chances add up to one.  A unigram score from the same counts
serves as the base to compare with.

Scale: tasks add up counts before the shuffle.  The frequent words travel to
the tasks in a table of bounded size; counts of rarer words are joined by
hash.  Texts are cut into words once and kept as the words' numbers, from which
the network learns and scores.  It learns from every training document, in the
tasks that read them: each task goes on from common weights, and after every
round only the weights travel, to be averaged.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quesito import storage
from quesito.llm.frames import spans
from quesito.llm.recurrent import Network

#: Words of the network, after the entry for the end of a text and the one for all other words.
VOCABULARY = 8192
TABLE = 200_000
SLICE = 16 << 20
#: Words that a task counts before it hands their counts on.
COUNTED = 8_000_000
LEAST = 0.1
#: Times that the weights are averaged; each round learns from its own share of the documents.
ROUNDS = 4
RATE = 0.06
#: Words that a task learns from at once, and parts in which its weights travel.
LEARNED = 2_000_000
PARTS = 64
#: Tasks whose weights are averaged first, before those averages are.
GROUPS = 256


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``batches`` in slices that hold about ``SLICE`` bytes in their last column."""
    for batch in batches:
        for a, b in spans(pa.compute.binary_length(batch.columns[-1]).fill_null(0).to_pylist(), SLICE):
            yield batch.slice(a, b - a)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all ``texts`` in lower case (ASCII letters), and how many each text has."""
    split = [t.as_buffer().to_pybytes().lower().split() if t.is_valid else [] for t in texts]
    return pa.array(list(chain.from_iterable(split)), pa.binary()), np.fromiter(map(len, split), np.int64, len(split))


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` over the only column of ``texts``, in lower case (ASCII letters)."""

    def told(held):
        found = pa.compute.value_counts(pa.chunked_array(held, pa.binary()))
        return pa.RecordBatch.from_arrays([found.field("values").cast(pa.string()), found.field("counts")], ["word", "n"])

    def count(batches):
        held = []
        for part in _slices(batches):
            held.append(_words(part.column(0))[0])
            if sum(map(len, held)) >= COUNTED:
                yield told(held)
                held = []
        yield told(held)

    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> DataFrame:
    """The words of ``counts`` from some frequency on, at most ``most`` of them.

    The frequency is read off a small histogram, so nothing is sorted.
    """
    step = F.floor(8 * F.log2("n")).cast("int")
    chosen, least = 0, None
    for level, n in sorted(counts.groupBy(step.alias("level")).count().collect(), reverse=True):  # a few hundred levels
        if chosen + n > most:
            break
        chosen, least = chosen + n, level
    return counts.where(F.lit(False) if least is None else step >= least)


class WordTable:
    """The frequent words, by falling count."""

    def __init__(self, words: pa.Array, counts: np.ndarray) -> None:
        self.words = words.cast(pa.binary())
        self.logs = np.append(np.log10(counts + LEAST), 0)  # the last for words that aren't in the table

    def measures(self, texts: pa.Array) -> list[pa.Array]:
        """Columns of ``MEASURES`` for ``texts``."""
        words, n = _words(texts)
        places = pa.compute.index_in(words, value_set=self.words).fill_null(-1).to_numpy()
        inside = (places >= 0) & (places < VOCABULARY)
        owner, logs = np.repeat(np.arange(len(n)), n), self.logs[places]
        each = lambda x: np.bincount(owner, x, len(n))
        unknown = [xxhash.xxh64_intdigest(w, 42) for w in words.filter(pa.array(places < 0)).to_pylist()]
        seen = each(places >= 0).astype(np.int64)
        up_to = lambda x: pa.array(np.concatenate([[0], x.cumsum()]), pa.int32())
        entries = np.where(inside, places + 2, 1).astype(np.int16)
        return [pa.array(n), pa.array(seen), pa.array(n - each(inside).astype(np.int64)), pa.array(each(np.where(inside, 0, logs))), pa.array(each(logs)),
                pa.ListArray.from_arrays(up_to(n - seen), pa.array(np.array(unknown, np.uint64).view(np.int64))),
                pa.Array.from_buffers(pa.binary(), len(n), [None, up_to(2 * n).buffers()[1], pa.py_buffer(entries)])]


#: Per text: its words, those in the table, those beyond the network's vocabulary, their summed log counts and those of all
#: words (as far as in the table), hashes of words not in the table, and the words as the network's entries, where 1 stands
#: for all words beyond its vocabulary.
MEASURES = "n long, seen long, rare long, rare_logs double, logs double, unknown array<long>, entries binary"


def _entries(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), np.int16) for x in column]


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], int]]:
    """The texts in portions of about ``LEARNED`` words, and the words of each portion."""
    held, n = [], 0
    for batch in batches:
        for text in _entries(batch.column(0)):
            held.append(text)
            n += len(text) + 1
            if n >= LEARNED:
                yield held, n
                held, n = [], 0
    if held:
        yield held, n


WEIGHTS = "part int, task int, n long, weights binary"


def _average(table: pa.Table) -> pa.Table:
    """One part of the weights, averaged over the tasks by the ``n`` words they learned from."""
    table = table.sort_by("task")
    total = sum(np.frombuffer(v.as_py(), np.float32) * np.float64(n.as_py()) for v, n in zip(table["weights"], table["n"], strict=True))
    n = int(table["n"].to_numpy().sum())
    return table.slice(0, 1).set_column(2, "n", pa.array([n], pa.int64())).set_column(
        3, "weights", pa.array([(total / n).astype(np.float32).tobytes()], pa.binary()))


def fit_network(network: Network, training: DataFrame) -> None:
    """Let ``network`` learn from the ``entries`` of every row of ``training`` once, in the round that its ``turn`` says."""
    context = training.sparkSession.sparkContext
    for turn in range(ROUNDS):
        common = context.broadcast(network)
        rates = [RATE * (1 - x / ROUNDS) for x in (turn, turn + 1)]

        def learn(batches, common=common, rates=rates):
            own, total = copy.deepcopy(common.value), 0
            for texts, n in _portions(batches):
                own.fit(texts, lanes=min(512, max(128, n // 2048)), rate=rates[0], last_rate=rates[1])
                total += n
            if total:
                parts = [x.tobytes() for x in np.array_split(own.weights(), PARTS)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(PARTS), pa.int32()), pa.array([TaskContext.get().partitionId()] * PARTS, pa.int32()),
                     pa.array([total] * PARTS, pa.int64()), pa.array(parts, pa.binary())], ["part", "task", "n", "weights"])

        learned = training.where(F.col("turn") == turn).select("entries").mapInArrow(learn, WEIGHTS)
        grouped = learned.groupBy("part", F.col("task") % GROUPS).applyInArrow(lambda _, t: _average(t), WEIGHTS)
        parts = grouped.groupBy("part").applyInArrow(_average, WEIGHTS).select("part", "weights").collect()  # PARTS rows
        if parts:
            network.set_weights(np.concatenate([np.frombuffer(r["weights"], np.float32) for r in sorted(parts)]))
        common.destroy()


def score_documents(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", folds: int = 10) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    Tokens are the words and one end.  Documents whose CRC-32 of the id is a
    multiple of ``folds`` are held out: nothing is learned from them.
    ``base_score`` is the unigram log10 probability, ``score`` the model's.
    A null or empty text has one token, its end.  The network's weights, and
    so ``score``, depend a little on how the rows are dealt out to tasks.
    """
    spark = docs.sparkSession
    folder = storage.fresh_dir(spark, "likelihood")
    held_out = F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 0, F.lit(False))
    training = docs.where(~held_out)
    counts = storage.stage(count_words(training.select(text)), f"{folder}/counts")
    ends = training.count()
    n_words, n_kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = frequent_words(counts, TABLE).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    words, top_counts = top["word"].combine_chunks(), top["n"].to_numpy()
    in_network = int(top_counts[:VOCABULARY].sum())
    table = spark.sparkContext.broadcast(WordTable(words, top_counts))

    def measure(batches):
        for part in _slices(batches):
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *table.value.measures(part.columns[-1])], names)

    kind = docs.schema[doc_id].dataType.simpleString()
    columns = f"doc_id {kind}, held_out boolean, turn int, {MEASURES}"
    names = [c.split()[0] for c in columns.split(", ")]
    turn = F.pmod(F.xxhash64(doc_id, F.lit("round")), F.lit(ROUNDS)).cast("int")
    coded = docs.select(F.col(doc_id).alias("doc_id"), held_out.alias("held_out"), turn.alias("turn"), F.col(text).alias("t")).mapInArrow(measure, columns)
    coded = storage.stage(coded, f"{folder}/coded")

    network = Network(np.concatenate([[ends, n_words - in_network], top_counts[:VOCABULARY]]).astype(np.float64))
    fit_network(network, coded.where(~F.col("held_out")))
    ready = spark.sparkContext.broadcast(network)

    def score(batches):
        for part in _slices(batches):
            chances = ready.value.score(_entries(part.columns[-1])) / np.log(10)
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(chances)], [*names[:-1], "chance"])

    parts = coded.mapInArrow(score, columns.replace("entries binary", "chance double"))
    parts = storage.stage(parts.withColumn("row", F.monotonically_increasing_id()), f"{folder}/parts")
    other = parts.select("row", F.explode("unknown").alias("h")).groupBy("row", "h").agg(F.count("*").alias("times"))
    listed = counts.select(F.xxhash64("word").alias("h"), "n")
    joined = other.join(listed, "h", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + LEAST)).alias("more_logs"),
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("more_seen"))
    return _finished(parts.join(joined, "row", "left"), n_words, n_kinds, ends, in_network, min(VOCABULARY, len(words)))


def _finished(parts: DataFrame, n_words: int, n_kinds: int, ends: int, in_network: int, vocabulary: int) -> DataFrame:
    """Both scores from the sums per document and the corpus totals."""
    known_end = int(ends > 0)
    total, kinds = n_words + ends, n_kinds + known_end
    more: Column = F.coalesce("more_logs", F.lit(0.0))
    tokens = F.col("n") + 1
    base = F.col("logs") + more + float(np.log10(ends + LEAST)) - tokens * float(np.log10(total + LEAST * (kinds + 1)))
    others = n_words - in_network + LEAST * (n_kinds - vocabulary + 1)
    score = F.col("chance") + F.col("rare_logs") + more - F.col("rare") * float(np.log10(others))
    return parts.select(
        "doc_id", "held_out", tokens.alias("n_tokens"), (F.col("seen") + F.coalesce("more_seen", F.lit(0)) + known_end).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), score.alias("score"))
