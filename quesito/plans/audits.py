"""Audits of the curated store and the serving table, as standalone reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quesito.operators.conform import conform_serving
from quesito.operators.quality import check_widths, content_diff, load_audit, over_width_rows, reconcile_counts
from quesito.sources import tables


def run_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows per period of the curated store in ascending order, plus the total."""
    return load_audit(tables.curated_answers(spark, root))


def run_check_widths(spark: SparkSession, root: str) -> DataFrame:
    """Per serving text column: its width, values too long for it, and the longest value."""
    return check_widths(tables.curated_answers(spark, root))


def run_over_width_rows(spark: SparkSession, root: str) -> DataFrame:
    """The curated rows a serving load would quarantine, with the first offending column."""
    return over_width_rows(conform_serving(tables.curated_answers(spark, root)))


def run_reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per period: curated against serving row counts, flagging doubled, partial and missing loads."""
    return reconcile_counts(tables.curated_answers(spark, root), tables.serving_rows(spark, root))


def run_serving_content_diff(spark: SparkSession, root: str) -> DataFrame:
    """Rows that the curated store and the serving table hold in different numbers, with both numbers."""
    return content_diff(conform_serving(tables.curated_answers(spark, root)), conform_serving(tables.serving_rows(spark, root)))
