"""Remove passages that stood in an earlier document, found by windows of three lines.

Every run of three lines with words is hashed.  A window that occurs more
than once in the whole table stays where it occurs first (smallest document
id, then position).  The lines that later occurrences cover, overlaps merged,
are removed.  Each removed line has an equal line earlier that stays.

A passage can also repeat in the middle of long lines.  So long lines are
wrapped first, at places that the words themselves decide: a wrapped line
begins at a word whose hash is the smallest among its neighbours.  The same
words are wrapped alike wherever they stand, into lines of seven words on
average and four at least.  A passage of over 50 words holds three such lines
in more than 99 of 100 cases, a stock phrase of up to 12 words never.

Scale: DataFrame functions only.  Windows are small rows of a hash and three
numbers, written once.  Counting combines within tasks before the shuffle,
so a line that a third of all documents share is no burden, and the join back
is one that Spark can split.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quesito import storage
from quesito.llm.frames import free_name, let

WINDOW = 3
SPACES = " \t\n\r\v\f"
#: A wrapped line begins at a word whose hash is the smallest among this many words before and after it.
REACH = 3


def _wrapped(line: Column) -> Column:
    """Array of the parts of one line; short lines stay whole."""
    def begins(h: Column, here: Column, i: Column) -> Column:
        return reduce(and_, [c for k in range(1, REACH + 1) for c in (here < F.get(h, i - k), here <= F.get(h, i + k))])

    def parts(words: Column) -> Column:
        n = F.size(words)
        hashes = F.transform(words, lambda w: F.xxhash64(w))
        starts = let(hashes, lambda h: F.array_compact(F.transform(h, lambda x, i: F.when(begins(h, x, i), i))))
        rest = lambda at, i: F.coalesce(F.get(at, i + 1), n)
        cut = let(F.concat(F.array(F.lit(0)), starts), lambda at: F.transform(at, lambda a, i: F.concat(
            F.array_join(F.slice(words, a + 1, rest(at, i) - a), " "), F.when(rest(at, i) < n, " ").otherwise(""))))
        return F.when(n < 2 * REACH + 2, F.array(line)).otherwise(cut)

    return let(F.split(line, " "), parts)


def _lines(text: Column) -> Column:
    """The lines of ``text``, long ones wrapped; put together they give ``text`` again."""
    def ended(lines: Column) -> Column:
        return F.transform(lines, lambda x, i: _wrapped(F.when(i < F.size(lines) - 1, F.concat(x, F.lit("\n"))).otherwise(x)))

    return F.flatten(let(F.split(F.coalesce(text, F.lit("")), "\n"), ended))


def line_windows(text: Column) -> Column:
    """Array of ``hash``, ``start`` and ``end`` (line numbers from 0) for each window; lines without words are skipped."""
    numbered = F.transform(_lines(text), lambda line, i: F.struct(i.alias("at"), F.trim(line, F.lit(SPACES)).alias("line")))
    worded = F.filter(numbered, lambda x: x["line"] != "")
    hashed = F.transform(worded, lambda x: F.struct(x["at"].alias("at"), F.xxhash64(x["line"]).alias("h")))
    return let(hashed, lambda a: F.transform(
        F.when(F.size(a) >= WINDOW, F.sequence(F.lit(0), F.size(a) - WINDOW)).otherwise(F.array().cast("array<int>")),
        lambda i: F.struct(F.xxhash64(*[F.get(a, i + k)["h"] for k in range(WINDOW)]).alias("hash"),
                           F.get(a, i)["at"].alias("start"), F.get(a, i + WINDOW - 1)["at"].alias("end"))))


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` (``start``, ``end``) of each document's later occurrences of a window."""
    windows = storage.stage(
        docs.select(F.col(doc_id).alias("doc_id"), F.inline(line_windows(F.col(text)))),
        storage.fresh_dir(docs.sparkSession, "line-windows"))
    place = F.struct("doc_id", "start")
    first = windows.groupBy("hash").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
    later = windows.join(first.select("hash", "first"), "hash").where(F.col("doc_id").isNotNull() & ~place.eqNullSafe(F.col("first")))
    return later.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def drop_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", removed: str | None = None) -> DataFrame:
    """``docs`` with ``text`` freed of repeated passages; ``removed`` may name a new column for the number of lines removed.

    A document may end up empty.  Null text stays null, and a document with
    fewer than three lines with words stays as it is.  Rows with the same id
    count as one document; rows with a null id keep their text.
    """
    key, spans = free_name(docs, "span_doc"), free_name(docs, "spans")
    found = repeated_lines(docs, doc_id, text).select(F.col("doc_id").alias(key), F.col("spans").alias(spans))
    joined = docs.join(found, F.col(doc_id) == F.col(key), "left")
    covered = F.flatten(F.transform(F.col(spans), lambda s: F.sequence(s["start"], s["end"])))
    rest = let(_lines(F.col(text)), lambda lines: F.array_join(
        F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), covered), lambda i: F.get(lines, i)), ""))
    cleaned = F.when(F.col(spans).isNull() | F.col(text).isNull(), F.col(text)).otherwise(F.rtrim(rest, F.lit(SPACES)))
    columns = [cleaned.alias(c) if c == text else F.col(c) for c in docs.columns]
    if removed is not None:
        columns.append(F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long").alias(removed))
    return joined.select(*columns)
