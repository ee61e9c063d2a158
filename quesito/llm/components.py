"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quesito import storage


def smallest_reachable(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """For every node of ``edges`` (long columns ``a`` and ``b``): ``node`` and ``root``, the smallest node it reaches.

    Each round hangs every neighbour of a node under the smallest one, first
    among larger neighbours and then among smaller ones, so that each
    component shrinks to a star around its smallest node.  Neighbourhoods are
    only reduced to their minimum, never gathered, so a node with very many
    neighbours is no burden.  Every round is written to the shared checkpoint
    folder, which lets the job go on after executors are lost.
    """
    spark = edges.sparkSession
    folder = storage.fresh_dir(spark, "components")

    def both(df: DataFrame) -> DataFrame:
        return df.select("a", "b").unionAll(df.select(F.col("b").alias("a"), F.col("a").alias("b")))

    current = storage.stage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                            .where("a != b").distinct(), f"{folder}/0")
    before = None
    for step in range(1, max_rounds + 1):
        near = both(current)
        lowest = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (near.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a != b").distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
                 .where("a != b").distinct())
        current = storage.stage(small, f"{folder}/{step}")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
