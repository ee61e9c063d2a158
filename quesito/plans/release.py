"""Publish the curated store so that no combination of month, state and personal traits stands out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quesito.operators.conform import conform_curated
from quesito.sinks.files import write_partitioned
from quesito.sources import tables
from quesito.spec import SURVEY, SurveySpec
from quesito.storage import broadcast_if_small, fresh_dir, stage

#: In the order in which they are given up.
TRAITS = ("escolaridade", "situacao_domicilio", "faixa_idade", "sexo", "uf_sigla")
LEAST = 5


def release_groups(curated: DataFrame, least: int = LEAST, traits: Sequence[str] = TRAITS) -> DataFrame:
    """What becomes of each group of rows that share month and traits.

    One row per ``group`` (its month and traits before) with its number of
    ``rows``, the ``released`` traits, and whether it is ``kept``.  One trait
    after the other is emptied in all groups of fewer than ``least`` rows;
    groups may thereby become one.  Those still too small are withheld.

    Only counts of groups are worked on, so the store is read once for this.
    """
    keys = ["ano", "mes", *traits]
    groups = curated.groupBy(*keys).agg(F.count("*").alias("rows")).withColumn("group", F.struct(*keys))
    large = F.sum("rows").over(Window.partitionBy(*keys)) >= least
    for trait in traits:
        groups = groups.withColumn(trait, F.when(large, F.col(trait)))
    return groups.select("group", "rows", F.struct(*traits).alias("released"), large.alias("kept"))


def _changed(traits: Sequence[str]):
    return F.col("released") != F.struct(*[F.col("group")[t].alias(t) for t in traits])


def anonymous_release(curated: DataFrame, groups: DataFrame, traits: Sequence[str] = TRAITS) -> DataFrame:
    """The rows of ``curated`` as ``groups`` (see ``release_groups``) lets them out."""
    small = broadcast_if_small(groups.where(~F.col("kept") | _changed(traits)).select("group", "released", "kept"))
    joined = curated.withColumn("group", F.struct("ano", "mes", *traits)).join(small, "group", "left")
    columns = [F.when(F.col("kept"), F.col("released")[c]).otherwise(F.col(c)).alias(c) if c in traits else F.col(c) for c in curated.columns]
    return joined.where("kept IS NULL OR kept").select(*columns)


def publish_release(curated: DataFrame, dst: str, least: int = LEAST, traits: Sequence[str] = TRAITS,
                    spec: SurveySpec = SURVEY) -> DataFrame:
    """Write the release as a new store at ``dst``; return per month its ``rows``, and those ``changed`` and ``withheld``.

    ``dst`` must not exist: rows left over from an older release could be told apart.
    """
    groups = stage(release_groups(curated, least, traits), fresh_dir(curated.sparkSession, "release-groups"))
    write_partitioned(anonymous_release(curated, groups, traits), dst, spec.partition_columns, mode="errorifexists")
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0))
    return groups.groupBy("group.ano", "group.mes").agg(
        F.sum("rows").alias("rows"), total(F.col("kept") & _changed(traits)).alias("changed"), total(~F.col("kept")).alias("withheld"))


def run_anonymous_release(spark: SparkSession, root: str) -> DataFrame:
    """The release of a warehouse folder's curated rows, read back."""
    dst = fresh_dir(spark, "release")
    publish_release(tables.curated_answers(spark, root), dst)
    return conform_curated(spark.read.schema(SURVEY.curated_schema()).parquet(dst))
