"""Quality rules for documents, the main one over lines that many documents of a host share.

Menus, notices and other boilerplate repeat line by line across a site.  Each
line is normalised and hashed, and the distinct documents per host that hold
it are counted.  Lines above the limits are taken out, and a document that
keeps too little of its own text is rejected.  Measures within the document
(number of words, symbols, repeated lines and repeated five-word windows)
give a first verdict.

Copies of one document would make all its lines look common.  So documents
are told apart by the hash of all their normalised lines: exact copies count as
one.

Scale: DataFrame functions only.  Lines travel as hashes, are made distinct
within tasks first, and only lines above the limits are joined back, in a
join that Spark can split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quesito import storage
from quesito.llm.frames import WORD_BREAK, let

SYMBOLS = "[#*$%&|<>]"
RUN = 5
#: Low bits that hold a window's place in the document; the high bits hold its hash.
PLACE_BITS = 26


def words(text: Column) -> Column:
    """Array of the words of ``text``; null and blank text have none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), lambda w: w != "")


def repeated_words(tokens: Column) -> Column:
    """Number of words that lie in five-word windows found at least twice in ``tokens``."""
    def counted(h: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(h) - RUN)
        return let(F.transform(places, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(RUN)])), repeats)

    def repeats(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(let(_sorted(windows), lambda s: covered(windows, s)))

    def covered(windows: Column, keys: Column) -> Column:
        n = F.size(keys)
        place = lambda x: x.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")
        full = let(F.transform(keys, lambda x: F.get(windows, place(x))), lambda sorted_hashes: F.filter(
            F.transform(keys, lambda x, i: F.when(
                (F.get(sorted_hashes, i) == F.coalesce(F.get(sorted_hashes, F.greatest(i - 1, F.lit(0))), F.lit(0))) & (i > 0)
                | (i < n - 1) & (F.get(sorted_hashes, i) == F.get(sorted_hashes, F.least(i + 1, n - 1))), place(x))),
            lambda p: p.isNotNull()))
        return let(F.sort_array(full), lambda starts: F.aggregate(
            F.zip_with(starts, F.slice(starts, 2, F.greatest(F.size(starts), F.lit(1))), lambda a, b: F.least(F.coalesce(b - a, F.lit(RUN)), F.lit(RUN))),
            F.lit(0), lambda total, x: total + x))

    def _sorted(windows: Column) -> Column:
        return F.sort_array(F.transform(windows, lambda h, i: F.shiftleft(F.shiftright(h, PLACE_BITS), PLACE_BITS).bitwiseOR(i.cast("long"))))

    hashes = F.transform(tokens, lambda w: F.xxhash64(w))
    return F.when(F.size(tokens) < RUN + 1, F.lit(0)).otherwise(let(hashes, counted)).cast("long")


def repeated_line_count(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long")


def text_measures(text: Column) -> Column:
    """Struct of the measures within one document."""
    counted = let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).alias("n_repeat_words")))
    symbols = F.regexp_count(F.coalesce(text, F.lit("")), F.lit(SYMBOLS)).cast("long")
    return let(counted, lambda m: F.struct(
        m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"), symbols.alias("n_symbols"),
        repeated_line_count(text).alias("n_dup_lines"), m["n_repeat_words"].alias("n_repeat_words")))


def line_hashes(text: Column) -> Column:
    """Array of ``hash`` and ``n`` (words) for each line with words; case, digits and spacing make no difference."""
    normal = lambda x: F.regexp_replace(F.regexp_replace(F.lower(x), "[0-9]+", "0"), WORD_BREAK, " ")
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.trim(normal(x)))
    return F.transform(F.filter(lines, lambda x: x != ""), lambda x: F.struct(
        F.xxhash64(x).alias("hash"), (F.length(x) - F.length(F.replace(x, F.lit(" "))) + 1).cast("long").alias("n")))


def judge_documents(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", host: str = "source", min_documents: int = 10,
    min_share: float = 0.05, least_words: int = 5, least_share: float = 0.3,
) -> DataFrame:
    """One row per row of ``docs``: its measures, ``base_failed``, ``n_common_words`` and ``kept``.

    A line is common when at least ``min_documents`` and ``min_share`` of its
    host's documents hold it.  A document is kept when it passes the measures
    and, without its common lines, has ``least_words`` words and
    ``least_share`` of its own words left.  Null and empty texts fail.
    Documents with a null host form one group.
    """
    whole = F.col(text)
    measures = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("id"),
        F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), line_hashes(whole).alias("lines"), text_measures(whole).alias("m"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    staged = storage.stage(measures.select("row", "id", "host", "lines", "m.*").withColumn("base_failed", failed),
                           storage.fresh_dir(docs.sparkSession, "document-measures"))
    content = F.when(F.size("lines") > 0, F.xxhash64("lines.hash"))
    held = staged.select("row", "host", content.alias("content"), F.inline("lines"))
    common = held.groupBy("host", "hash").agg(F.count_distinct("content").alias("n_documents")).where(F.col("n_documents") >= min_documents)
    hosts = staged.select("host", content.alias("content")).groupBy("host").agg(F.count_distinct("content").alias("n_host"))
    common = common.join(hosts, "host").where(F.col("n_documents") >= min_share * F.col("n_host")).select("host", "hash")
    taken = held.join(common, ["host", "hash"]).groupBy("row").agg(F.sum("n").alias("n_common_words"))
    rest = F.col("n_words") - F.col("n_common_words")
    judged = staged.drop("lines", "host").join(taken, "row", "left").withColumn("n_common_words", F.coalesce("n_common_words", F.lit(0).cast("long")))
    return judged.select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (rest >= least_words) & (rest >= least_share * F.col("n_words"))).alias("kept"), "n_common_words")
