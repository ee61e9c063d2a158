"""Live symptomatic rates that follow corrections.

For every respondent and survey month the stream's state keeps one row, the
latest, so a correction takes the answer before it back, also when it names
another state.  Rates are counted from that state when they are asked for:
one aggregation over small rows.  There is no output besides the checkpoint
that could get out of step with it, and rows may land in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quesito.functions.columns import all_answered, any_answered, rate, with_period
from quesito.plans.panel import KEY, ORDER, complete_key
from quesito.spec import SYMPTOM_QUESTIONS
from quesito.storage import broadcast_if_small
from quesito.streaming.jobs import AVAILABLE_NOW


def symptom_rates_stream(raw: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the latest row of every respondent and month while raw rows arrive.

    Latest is by arrival, then file, then line.  Rows without a whole
    respondent key are left out; no row comes too late.  ``read_symptom_rates``
    counts what the checkpoint holds.
    """
    ill, well = any_answered(SYMPTOM_QUESTIONS, "1").alias("ill"), all_answered(SYMPTOM_QUESTIONS, "2").alias("well")
    kept = with_period(raw).where(complete_key()).groupBy(*KEY, "ano", "mes").agg(F.max(F.struct(*ORDER, "UF", ill, well)).alias("latest"))
    writer = kept.writeStream.outputMode("update").option("checkpointLocation", checkpoint).format("noop")
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def read_symptom_rates(spark: SparkSession, checkpoint: str, codebook: DataFrame) -> DataFrame:
    """Rates per period and state label after the last finished batch; unknown and missing state codes share the NULL label."""
    state = spark.read.format("statestore").load(checkpoint)
    latest = state.select("key.ano", "key.mes", F.col("value")[state.schema["value"].dataType.names[0]].alias("latest"))
    by_code = latest.groupBy("ano", "mes", "latest.UF").agg(
        F.count("*").alias("respondents"), F.count_if("latest.ill").alias("symptomatic"), F.count_if("latest.well").alias("not_symptomatic"))
    states = codebook.where("variable = 'UF'").select(F.col("code").alias("UF"), F.col("label").alias("uf_sigla"))
    labelled = by_code.join(broadcast_if_small(states, 100_000), "UF", "left")
    sums = labelled.groupBy("ano", "mes", "uf_sigla").agg(*[F.sum(c).alias(c) for c in ("respondents", "symptomatic", "not_symptomatic")])
    return sums.withColumn("rate", rate("symptomatic", F.col("symptomatic") + F.col("not_symptomatic")))
