"""Catch files that were read wrongly, before their answers are curated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quesito.functions.columns import with_period
from quesito.operators.quality import value_counts
from quesito.sources import legacy, tables
from quesito.spec import WANTED_COLUMNS
from quesito.storage import fresh_dir, stage


def file_answer_drift(rows: DataFrame, files: DataFrame, variables: Sequence[str] = WANTED_COLUMNS) -> DataFrame:
    """Per file and column: how far its mix of values lies from that of the month's other files.

    Swapped columns, a wrong position map or a faulty export give a
    ``distance`` near 1 (no value in common); 0 means equal mixes.  It is NULL
    for the only file of a month.  ``rows`` need ``file_id``, ``line_no`` and
    the ``variables``; a line that was ingested twice counts once.

    Rows are first reduced to counts of each file's values, which are written
    once.  A file is compared with its month's totals less its own counts, so
    no pair of files is ever formed.
    """
    lines = rows.select("file_id", "line_no", *variables).dropDuplicates(["file_id", "line_no"])
    counts = stage(value_counts(lines, variables, by=["file_id"]).withColumnRenamed("rows", "n"), fresh_dir(rows.sparkSession, "file-values"))
    month = F.struct("ano", "mes").alias("month")
    sizes = (counts.where(F.col("variable") == variables[0]).groupBy("file_id").agg(F.sum("n").alias("rows"))
             .join(with_period(files).select("file_id", month), "file_id", "left"))
    sizes = sizes.withColumn("others", F.sum("rows").over(Window.partitionBy("month")) - F.col("rows"))
    placed = counts.join(sizes, "file_id").withColumn("value", F.struct("month", "variable", "raw_value"))
    totals = placed.groupBy("value").agg(F.sum("n").alias("total"))
    # half the sum of all differences equals the sum of the positive ones, which only the file's own values have
    surplus = F.col("n") / F.col("rows") - F.try_divide(F.col("total") - F.col("n"), F.col("others"))
    return placed.join(totals, "value").groupBy("file_id", "variable", "month", "rows").agg(
        F.coalesce(F.sum(F.when(F.col("raw_value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.sum(F.when(surplus > 0, surplus).when(surplus <= 0, 0.0)).alias("distance"),
    ).select("file_id", "variable", "month.ano", "month.mes", "rows", "nulls", "distance")


def run_file_answer_drift(spark: SparkSession, root: str) -> DataFrame:
    """Regular and older files together."""
    files = tables.landed_files(spark, root)
    columns = ["file_id", "line_no", *WANTED_COLUMNS]
    older = legacy.parse_lines(tables.raw_lines(spark, root), files)
    return file_answer_drift(tables.raw_answers(spark, root).select(*columns).unionByName(older.select(*columns)), files)
