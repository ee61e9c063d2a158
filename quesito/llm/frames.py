"""Helpers that several text operators share."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = "\\x20\\x09-\\x0D"
WORD_BREAK = f"[{SPACES}]+"


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``df`` has that name (names compare without case)."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def hashed_sample(df: DataFrame, key: Column, rows: int, total: int | None = None) -> DataFrame:
    """About ``rows`` rows of ``df`` (all of them when there are fewer), chosen by the hash of ``key``.

    The same rows are chosen on every run.  Only for fitting models whose
    sample size is a documented parameter.
    """
    total = df.count() if total is None else total
    if total <= rows:
        return df
    steps = 1 << 30
    return df.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(steps)) < int(steps * rows / total))


def spans(lengths: Sequence[int] | np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Cut rows into consecutive runs whose lengths add up to ``most`` at the most (a longer row stands alone)."""
    start = total = 0
    for i, n in enumerate(lengths):
        if i > start and total + n > most:
            yield start, i
            start, total = i, 0
        total += n
    if start < len(lengths):
        yield start, len(lengths)


def release_batches() -> None:
    """Give the memory of finished batches back to the machine.

    Spark keeps idle Python workers for a while.  What they hold is missing
    to the executor's next step, also when that runs no Python.
    """
    pa.default_memory_pool().release_unused()


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` names it."""
    return F.element_at(F.transform(F.array(value), body), 1)
