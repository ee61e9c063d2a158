"""Find benchmark items in documents, also when a few characters were changed.

An item may differ from the document's passage in up to ``k`` characters
(inserted, deleted or replaced).  Cut into ``k + 1`` pieces, at least one
piece then stands in the document unchanged.  All pieces of all items are
looked up in one pass over the text; around each hit the edit distance is
computed with Myers' bit-parallel method, one step per character.  Short items
must stand there unchanged and as whole words.

Scale: a map over the documents.  The items travel to the tasks in blocks of
bounded size; a benchmark larger than one block costs one pass per block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from quesito.llm.frames import free_name

ERROR_SHARE = 0.08
#: Shorter items are searched without errors, at word borders.
LEAST_CHARS = 30
#: Letters of scripts that put no spaces between words: a word may begin or end at any of them.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
BLOCK_CHARS = 8_000_000


def plain(text: str | None) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join((text or "").lower().split())


def edit_masks(pattern: str) -> dict[str, int]:
    """For each character the bits of the places where ``pattern`` has it."""
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    return masks


def closest(masks: dict[str, int], length: int, text: str) -> int:
    """Smallest edit distance between the pattern behind ``masks`` and any part of ``text``."""
    full, last = (1 << length) - 1, 1 << (length - 1)
    more, less, score, best = full, 0, length, length
    for c in text:
        equal = masks.get(c, 0)
        down = equal | less
        across = (((equal & more) + more) ^ more) | equal
        rise = less | (full & ~(across | more))
        fall = more & across
        if rise & last:
            score += 1
        elif fall & last:
            score -= 1
            best = min(best, score)
        rise, fall = rise << 1 & full, fall << 1 & full
        more = fall | (full & ~(down | rise))
        less = rise & down
    return best


def _within_word(text: str, at: int) -> bool:
    """Whether the characters before and after place ``at`` belong to one word."""
    pair = text[at - 1 : at + 1] if at else ""
    return len(pair) == 2 and all(c.isalnum() for c in pair) and not UNSPACED.search(pair)


class PieceIndex:
    """Search automaton over the pieces of many items."""

    def __init__(self, items: list[tuple[int, str]], error_share: float) -> None:
        self.items = [(key, text, int(len(text) * error_share) if len(text) >= LEAST_CHARS else 0) for key, text in items]
        self.masks: dict[int, dict[str, int]] = {}
        places: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, errors) in enumerate(self.items):
            cuts = [len(text) * i // (errors + 1) for i in range(errors + 2)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                places.setdefault(text[a:b], []).append((n, b))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, found)
        if places:
            self.automaton.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[int, int]]:
        """Key and smallest edit distance of every item that ``text`` (already plain) holds within its budget."""
        spots: dict[int, list[int]] = {}
        if self.items:
            for end, found in self.automaton.iter(text):
                for n, offset in found:
                    spots.setdefault(n, []).append(end + 1 - offset)
        for n, starts in spots.items():
            key, item, errors = self.items[n]
            if len(item) < LEAST_CHARS:
                if any(not _within_word(text, at) and not _within_word(text, at + len(item)) for at in starts):
                    yield key, 0
                continue
            if item in text:
                yield key, 0
                continue
            masks = self.masks.setdefault(n, edit_masks(item))
            best, at = errors + 1, 0
            starts.sort()
            while at < len(starts):  # windows that overlap are searched as one
                low = high = starts[at]
                while at < len(starts) and starts[at] <= high + len(item) + 2 * errors:
                    high = starts[at]
                    at += 1
                best = min(best, closest(masks, len(item), text[max(0, low - errors) : high + len(item) + errors]))
            if best <= errors:
                yield key, best


def _blocks(items: DataFrame, key: str, text: str, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The items in plain form, in blocks of about ``block_chars`` characters."""
    kept = items.select(F.col(key).alias("k"), F.col(text).alias("t")).where(F.length("t") > 0)
    blocks = 1 + (kept.agg(F.sum(F.length("t"))).first()[0] or 0) // block_chars
    for n in range(blocks):
        part = kept.where(F.pmod(F.xxhash64("k", "t"), F.lit(blocks)) == n)
        yield sorted({(r["k"], t) for r in part.collect() if r["k"] is not None and (t := plain(r["t"]))})


def _search(text: Column, items: list[tuple[int, str]], error_share: float, key: DataType) -> Column:
    ready: list[PieceIndex] = []

    def run(texts: pa.Array) -> pa.Array:
        if not ready:
            ready.append(PieceIndex(items, error_share))
        return pa.array([[{"item": k, "distance": d} for k, d in ready[0].matches(plain(t.as_py()))] for t in texts],
                        pa.list_(pa.struct([("item", to_arrow_type(key)), ("distance", pa.int64())])))

    return F.arrow_udf(run, f"array<struct<item: {key.simpleString()}, distance: long>>")(text)


def find_leaks(docs: DataFrame, items: DataFrame, *, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
               item_text: str = "text", error_share: float = ERROR_SHARE, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document and item found in it: ``doc_id``, ``item_id`` and the edit ``distance``.

    The budget of an item is ``error_share`` of its characters, and none
    under 30 characters, where only whole words count.  Case and the amount
    of white space make no difference.  Items with a null id or without text
    are not searched, and null or empty documents hold none.  Repeated documents give repeated rows.
    """
    found = None
    for block in _blocks(items, item_id, item_text, block_chars):
        hits = docs.select(F.col(doc_id).alias("doc_id"), F.explode(_search(F.col(text), block, error_share, items.schema[item_id].dataType)).alias("hit"))
        rows = hits.select("doc_id", F.col("hit.item").alias("item_id"), F.col("hit.distance").alias("distance"))
        found = rows if found is None else found.unionAll(rows)
    return found


def drop_leaks(docs: DataFrame, items: DataFrame, *, text: str = "text", item_id: str = "item_id", item_text: str = "text",
               error_share: float = ERROR_SHARE, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` without the documents that hold an item; rows and columns are otherwise unchanged."""
    columns = docs.columns
    for block in _blocks(items, item_id, item_text, block_chars):
        mark = free_name(docs, "leaks")
        docs = docs.withColumn(mark, F.size(_search(F.col(text), block, error_share, items.schema[item_id].dataType))).where(F.col(mark) == 0).select(*columns)
    return docs
