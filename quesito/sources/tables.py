"""Named tables of a survey warehouse folder, and the curated store.

A warehouse folder holds one Parquet dataset per table, ``<root>/<name>.parquet``:

* ``landed_files`` - manifest of landed raw files (path, landing time, layout).
* ``raw_answers`` - rows of the comma-separated header files, all strings,
  tagged with file_id, source_file, line_no and arrived_at.
* ``raw_lines`` - physical lines of older, irregular files.
* ``codebook`` - (variable, code, label, target_column) dictionary.
* ``curated_answers`` - the curated store's rows.
* ``serving_rows`` - current contents of the relational serving table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quesito.operators.conform import require_columns
from quesito.spec import SURVEY, SurveySpec
from quesito.storage import qualified


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a warehouse folder."""
    return spark.read.parquet(table_path(root, name))


def raw_answers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_answers")


def raw_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_lines")


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_files")


def codebook(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "codebook")


def curated_answers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "curated_answers")


def serving_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "serving_rows")


def read_curated(spark: SparkSession, path: str, spec: SurveySpec = SURVEY) -> DataFrame:
    """The partitioned curated store, with year, month and state from its folders.

    The schema is checked on what Parquet and partition discovery infer, so a
    missing column is reported, not hidden.
    Filters on ano, mes or uf_sigla prune whole folders.
    """
    df = spark.read.option("basePath", path).parquet(path)
    require_columns(df, spec.curated_columns, "curated store")
    return df


def in_partitions(partitions: Sequence[Row]) -> Column:
    """Condition for the rows of ``partitions`` (rows of partition columns); Spark prunes all other folders."""
    same = [reduce(and_, [F.col(c).eqNullSafe(F.lit(v)) for c, v in p.asDict().items()]) for p in partitions]
    return reduce(or_, same, F.lit(False))


def register_table(spark: SparkSession, name: str, path: str, spec: SurveySpec = SURVEY) -> DataFrame:
    """Make the partitioned curated store readable by ``name``.

    Creates (if absent) an external Parquet table over ``path`` partitioned by
    the store's partition columns, then re-scans the folders so partitions
    written since registration become visible.  Returns the table read by name.
    """
    cols = ", ".join(
        f"`{f.name}` {f.dataType.simpleString().upper()}" for f in spec.curated_schema()
    )
    parts = ", ".join(f"`{c}`" for c in spec.partition_columns)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
        f"PARTITIONED BY ({parts}) LOCATION '{location}'"
    )
    registered = table_location(spark, name)
    if registered is not None and qualified(spark, registered) != qualified(spark, path):
        raise ValueError(f"table {name} is already registered over {registered}, not {path}")
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def table_location(spark: SparkSession, name: str) -> str | None:
    """The storage location a registered table reads from."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for r in rows:
        if r["col_name"] == "Location":
            return r["data_type"]
    return None
