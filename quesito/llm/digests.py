"""SHA-256 of many values joined into one text, for groups of any size."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def joined_sha256(rows: DataFrame, keys: Sequence[str], order: Sequence[str], text: str, separator: str) -> DataFrame:
    """``keys`` and ``sha256`` (lowercase hex) of each group's ``text`` values, in ``order``, with ``separator`` between them.

    Spark sorts the rows; the digest is fed row by row, so a group is never
    held in memory, however large it is.  Null texts count as empty.
    """
    keys = list(keys)

    def feed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, hashlib.sha256()
        for batch in batches:
            done: list[tuple] = []
            heads = zip(*[batch.column(i).to_pylist() for i in range(len(keys))], strict=True)
            for head, value in zip(heads, batch.column(len(keys)).to_pylist(), strict=True):
                if head == current:
                    digest.update(separator.encode())
                else:
                    if current is not None:
                        done.append((*current, digest.hexdigest()))
                    current, digest = head, hashlib.sha256()
                digest.update((value or "").encode())
            yield _batch(done, batch.schema, keys)
            schema = batch.schema
        if current is not None:
            yield _batch([(*current, digest.hexdigest())], schema, keys)

    sorted_rows = (rows.select(*keys, F.col(text).alias("_text"), *[F.col(c).alias(f"_order{i}") for i, c in enumerate(order)])
                   .repartition(*keys).sortWithinPartitions(*keys, *[f"_order{i}" for i in range(len(order))])
                   .select(*keys, "_text"))
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keys).schema)
    return sorted_rows.mapInArrow(feed, f"{types}, sha256 string")


def _batch(rows: list[tuple], like: pa.Schema, keys: Sequence[str]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) if rows else [()] * (len(keys) + 1)
    types = [*[like.field(i).type for i in range(len(keys))], pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [*keys, "sha256"])
