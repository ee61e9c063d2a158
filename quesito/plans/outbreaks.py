"""Find sampling units with more symptomatic people than chance explains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quesito.functions.binomial import binomial_tail
from quesito.functions.columns import rate
from quesito.plans.estimates import answer_state
from quesito.plans.panel import kept_rows
from quesito.sources import tables
from quesito.spec import SYMPTOM_QUESTIONS


def symptom_hotspots(raw: DataFrame) -> DataFrame:
    """Per month and sampling unit: how surprising its number of symptomatic respondents is.

    ``p_value`` is the chance of at least as many if everyone fell ill at the
    month's overall rate.  With many units some look striking by accident, so
    ``q_value`` gives the expected share of false alarms (Benjamini-Hochberg)
    among the units that are at least as striking.  Respondents whose symptom
    answers are unclear don't count.

    Units of a month that agree in both numbers have the same p-value.  So
    probabilities and ranks are worked out for pairs of numbers: there are few
    of them, however many units the survey has.
    """
    clear = kept_rows(raw, list(SYMPTOM_QUESTIONS)).withColumn("ill", answer_state()).where("ill IS NOT NULL")
    units = clear.groupBy("ano", "mes", "UPA").agg(F.count("*").alias("respondents"), F.sum("ill").alias("symptomatic"))
    pair = F.struct("ano", "mes", "respondents", "symptomatic").alias("pair")
    month = Window.partitionBy("pair.ano", "pair.mes")
    people = [F.sum(F.col("units") * F.col("pair")[c]).over(month) for c in ("symptomatic", "respondents")]
    pairs = units.groupBy(pair).agg(F.count("*").alias("units")).withColumn("chance", rate(*people))
    tested = pairs.withColumn("p_value", binomial_tail("pair.symptomatic", "pair.respondents", "chance"))
    as_striking = F.sum("units").over(month.orderBy("p_value").rangeBetween(Window.unboundedPreceding, 0))
    alarms = tested.withColumn("alarms", F.col("p_value") * F.sum("units").over(month) / as_striking)
    ranked = alarms.withColumn("q_value", F.min("alarms").over(month.orderBy(F.desc("p_value")).rangeBetween(Window.unboundedPreceding, 0)))
    return units.withColumn("pair", pair).join(ranked, "pair").select(
        "ano", "mes", "UPA", "respondents", "symptomatic", (F.col("respondents") * F.col("chance")).alias("expected"), "p_value", "q_value")


def run_symptom_hotspots(spark: SparkSession, root: str) -> DataFrame:
    return symptom_hotspots(tables.raw_answers(spark, root))
