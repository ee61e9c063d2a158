"""Partitioned Parquet writes for the curated store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quesito.spec import PARTITION_COLUMNS


def write_partitioned(df: DataFrame, path: str, by: Sequence[str] = PARTITION_COLUMNS,
                      mode: str = "overwrite", max_records_per_file: int | None = None) -> None:
    """Write one Parquet folder per combination of ``by`` (NULL gets its own folder).

    Rows are rebalanced on the partition columns before writing: each task
    writes few partitions, so the store gets few files, and adaptive execution
    splits a partition that holds a large share of the rows (one big state)
    across several tasks instead of giving it to one.

    ``mode="overwrite"`` replaces only the partitions present in ``df``
    (dynamic partition overwrite, set on this write alone); the others stay.
    ``mode="append"`` adds files.  Either way the new files become visible only
    when the whole job commits, so a failed task leaves the store as it was.
    """
    writer = df.hint("rebalance", *[F.col(c) for c in by]).write.mode(mode).partitionBy(*by)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, by: Sequence[str] = PARTITION_COLUMNS) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for."""
    write_partitioned(df, path, by, mode="overwrite")


def append_partitions(df: DataFrame, path: str, by: Sequence[str] = PARTITION_COLUMNS) -> None:
    """Add ``df``'s rows to the partitioned store at ``path``."""
    write_partitioned(df, path, by, mode="append")
