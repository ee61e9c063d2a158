"""A state holding a third of all rows is written by several tasks, and no row is lost."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quesito.sinks.files import write_partitioned


def test_hot_state_is_split_across_writers(spark, tmp):
    n = 300_000
    df = (spark.range(n)
          .select(F.lit(2020).alias("ano"), (F.col("id") % 4 + 6).cast("int").alias("mes"),
                  F.when(F.col("id") % 3 == 0, F.lit("SP"))
                  .otherwise(F.element_at(F.array(*[F.lit(s) for s in ("PE", "RJ", "MG", "BA")]),
                                          (F.col("id") % 4 + 1).cast("int"))).alias("uf_sigla"),
                  F.sha2(F.col("id").cast("string"), 256).alias("payload")))
    keys = ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize"]
    before = {k: spark.conf.get(k, None) for k in keys}
    spark.conf.set(keys[0], "256k")
    spark.conf.set(keys[1], "64k")
    try:
        write_partitioned(df, f"{tmp}/store")
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    back = spark.read.parquet(f"{tmp}/store")
    assert back.count() == n
    assert back.filter("uf_sigla = 'SP'").count() == n // 3
    hot = f"{tmp}/store/ano=2020/mes=6/uf_sigla=SP"
    files = [f for f in os.listdir(hot) if f.endswith(".parquet")]
    assert len(files) > 1
