"""Readers for landed raw CSV files.

Raw files sit under ``<prefix>/.../ano=YYYY/mes=MM/<file>.csv``.  Every field is
read as a string; empty fields become NULL; malformed rows are kept (short rows
padded with NULL, extra fields dropped).  The period is taken from each file's
path, so partition discovery is switched off and the path is read from the
scan's hidden ``_metadata`` column, which (unlike ``input_file_name()``) keeps
filters pushable.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quesito.operators.conform import MissingColumnsError, select_available, select_by_position
from quesito.spec import WANTED_COLUMNS

SOURCE_FILE = "source_file"


def _reader(spark: SparkSession, sep: str, header: bool, validate_header: bool = True):
    if sep == "":
        raise ValueError("the delimiter is empty")
    return (
        spark.read.option("header", str(bool(header)).lower())
        .option("sep", sep)
        .option("nullValue", "")
        .option("mode", "PERMISSIVE")
        .option("inferSchema", "false")
        # A file whose header differs from the first file's raises instead of
        # being read by position with its columns silently swapped.
        .option("enforceSchema", str(not validate_header).lower())
        .option("recursiveFileLookup", "true")
    )


def with_source_file(df: DataFrame, name: str = SOURCE_FILE) -> DataFrame:
    """Tag every row with the path of the file it came from.

    Must be applied straight after a file scan.
    """
    return df.withColumn(name, F.col("_metadata.file_path"))


def read_csv_permissive(spark: SparkSession, path: str | Sequence[str], sep: str = ",",
                        header: bool = True) -> DataFrame:
    """Delimited files as all-string columns; no row is ever rejected.

    Empty fields are NULL, short rows are padded with NULL and extra fields
    are dropped.  Rows are tagged with their ``source_file``.
    """
    if header:
        return read_csv_header(spark, path, sep)
    return read_csv_headerless(spark, path, sep)


def read_csv_header(spark: SparkSession, path: str | Sequence[str], sep: str = ",",
                    validate_header: bool = True) -> DataFrame:
    """All CSV files under ``path`` as string columns named by their header."""
    return with_source_file(_reader(spark, sep, True, validate_header).csv(path))


def read_csv_headerless(spark: SparkSession, path: str | Sequence[str], sep: str = ",") -> DataFrame:
    """Headerless CSV under ``path`` with columns named c1..cN."""
    df = _reader(spark, sep, False).csv(path)
    df = df.toDF(*[f"c{i}" for i in range(1, len(df.columns) + 1)])
    return with_source_file(df)


def files_by_header(spark: SparkSession, path: str | Sequence[str]) -> dict[str, list[str]]:
    """The files under ``path`` for each distinct header line; files without any line are left out.

    One pass over the text finds each file's first line: the one with the
    smallest place in the file's first block.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), "value")
    found: dict[str, list[str]] = {}
    for r in lines.where("block = 0").groupBy("file").agg(F.min_by("value", "place").alias("header")).orderBy("file").toLocalIterator():
        found.setdefault(r["header"].rstrip("\r"), []).append(r["file"])
    return found


def read_csv_mixed(spark: SparkSession, path: str | Sequence[str], sep: str = ",", strict: bool = False,
                   wanted: Sequence[str] = WANTED_COLUMNS) -> DataFrame:
    """The wanted columns of CSV files whose headers differ, each value under its own file's header name.

    A column that a file lacks is NULL in its rows; with ``strict`` it is an
    error that names the column and the file.
    """
    parts = []
    for files in files_by_header(spark, path).values():
        df = read_csv_header(spark, files, sep)
        missing = [c for c in wanted if c not in df.columns]
        if strict and missing:
            raise MissingColumnsError(f"{files[0]} and {len(files) - 1} other files with its header", missing)
        parts.append(select_available(df, wanted, keep=(SOURCE_FILE,)))
    if not parts:
        raise ValueError(f"no file with a header under {path}")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_raw(spark: SparkSession, path: str | Sequence[str], sep: str = ",", header: bool = True,
             strict: bool = False, positions: Mapping[str, int] | None = None,
             wanted: Sequence[str] = WANTED_COLUMNS, mixed_headers: bool = False) -> DataFrame:
    """The wanted source columns of landed CSV, plus ``source_file``.

    With a header, columns are found by exact name; without one, by the
    1-based ``positions`` map.  ``strict`` makes a missing wanted column fatal.
    Files with different headers need ``mixed_headers``, which costs one more
    pass over the text; without it they raise.
    """
    if header and mixed_headers:
        return read_csv_mixed(spark, path, sep, strict, wanted)
    if header:
        df = read_csv_header(spark, path, sep)
        return select_available(df, wanted, strict, keep=(SOURCE_FILE,))
    df = read_csv_headerless(spark, path, sep)
    return select_by_position(df, positions or {}, wanted, strict, keep=(SOURCE_FILE,))


def parse_header_flag(value: str | None) -> bool:
    """An operator-typed header flag: 'true' in any case or spacing, or empty, means a header."""
    if value is None:
        return True
    v = value.strip().lower()
    return v in ("", "true")
