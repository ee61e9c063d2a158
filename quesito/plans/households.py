"""Reports that relate people to the other members of their household."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quesito.functions.columns import rate
from quesito.plans.estimates import answer_state
from quesito.plans.panel import kept_rows, with_next_month
from quesito.sources import tables
from quesito.spec import HOUSEHOLD_KEY, SYMPTOM_QUESTIONS

#: Work income as the survey records it; anything else counts as none.
INCOME = r"\A[0-9]{1,15}\z"


def household_symptom_spread(raw: DataFrame) -> DataFrame:
    """New cases next month among well people who live with a symptomatic person, and among those who don't.

    Followed are respondents without symptoms in a month whose answers of the
    next calendar month are clear.  Everything about a household lies in one
    partition, so neither its members nor the months are joined.
    """
    kept = kept_rows(raw, list(SYMPTOM_QUESTIONS)).withColumn("ill", answer_state()).repartition(*HOUSEHOLD_KEY)
    home = Window.partitionBy(*HOUSEHOLD_KEY, "ano", "mes")
    pairs = with_next_month(kept.withColumn("exposed", F.coalesce(F.max("ill").over(home) == 1, F.lit(False))), ["ill"])
    followed = pairs.where("ill = 0 AND next_ill IS NOT NULL")
    new, exposed = F.col("next_ill") == 1, F.col("exposed")
    counts = followed.groupBy("ano", "mes").agg(
        F.count_if(exposed).alias("exposed"), F.count_if(exposed & new).alias("exposed_cases"),
        F.count_if(~exposed).alias("unexposed"), F.count_if(~exposed & new).alias("unexposed_cases"))
    return counts.withColumn("risk_ratio", F.try_divide(rate("exposed_cases", "exposed"), rate("unexposed_cases", "unexposed")))


def aid_by_income_fifth(raw: DataFrame) -> DataFrame:
    """Households with and without emergency aid in each fifth of work income per head, per month.

    A household's fifth follows from how many households of the month have
    strictly less, so equal incomes share a fifth and a fifth may be missing.

    Households are first counted by income.  Incomes are then ranked within
    narrow brackets (about 1 % wide) and the brackets among each other, so no
    task sorts a whole month.
    """
    income = F.when(F.col("C01012").rlike(INCOME), F.col("C01012").cast("long")).otherwise(0)
    homes = kept_rows(raw, ["C01012", "D0051"]).groupBy("ano", "mes", *HOUSEHOLD_KEY).agg(
        (F.sum(income).cast("double") / F.count("*")).alias("income"),
        F.max(F.col("D0051").eqNullSafe("1")).alias("aid"), F.max(F.col("D0051").eqNullSafe("2")).alias("no_aid"))
    counts = homes.groupBy("ano", "mes", "income").agg(
        F.count("*").alias("households"), F.count_if("aid").alias("with_aid"), F.count_if(~F.col("aid") & F.col("no_aid")).alias("without_aid"))
    bracket = F.floor(F.log2(F.col("income") + 1) * 64).alias("bracket")
    counts = counts.withColumn("place", F.struct("ano", "mes", bracket))
    month = Window.partitionBy("place.ano", "place.mes")
    below = Window.unboundedPreceding, -1
    brackets = counts.groupBy("place").agg(F.sum("households").alias("n")).select(
        "place", F.sum("n").over(month).alias("n"),
        F.coalesce(F.sum("n").over(month.orderBy("place.bracket").rowsBetween(*below)), F.lit(0)).alias("lower_brackets"))
    inside = Window.partitionBy("place").orderBy("income").rowsBetween(*below)
    ranked = counts.withColumn("lower", F.coalesce(F.sum("households").over(inside), F.lit(0))).join(brackets, "place")
    fifth = F.expr("CAST(1 + 5 * (lower + lower_brackets) DIV n AS INT)").alias("fifth")
    return ranked.groupBy("ano", "mes", fifth).agg(
        F.sum("households").alias("households"), F.max("income").alias("top_income"),
        F.sum("with_aid").alias("with_aid"), F.sum("without_aid").alias("without_aid"),
    ).withColumn("aid_rate", rate("with_aid", F.col("with_aid") + F.col("without_aid")))


def run_household_symptom_spread(spark: SparkSession, root: str) -> DataFrame:
    return household_symptom_spread(tables.raw_answers(spark, root))


def run_aid_by_income_fifth(spark: SparkSession, root: str) -> DataFrame:
    return aid_by_income_fifth(tables.raw_answers(spark, root))
