"""Estimates for the population and over time: weighted, adjusted and revised symptomatic rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quesito.functions.columns import all_answered, all_no, any_answered, any_yes, month_index, rate, with_period
from quesito.plans.panel import KEY, ORDER, complete_key, latest_per_key
from quesito.sources import tables
from quesito.spec import SYMPTOM_COLUMNS, SYMPTOM_QUESTIONS
from quesito.storage import broadcast_if_small

#: A survey weight: digits with an optional fraction.
WEIGHT = r"\A[0-9]+(\.[0-9]+)?\z"
#: Standard errors below this are rounding.
ZERO = 1e-12


def answer_state() -> Column:
    """1 for a symptomatic raw row, 0 for one that answers no to every symptom, else NULL."""
    return F.when(any_answered(SYMPTOM_QUESTIONS, "1"), 1).when(all_answered(SYMPTOM_QUESTIONS, "2"), 0)


def weighted_symptom_prevalence(raw: DataFrame, codebook: DataFrame) -> DataFrame:
    """Share of the population with symptoms per month and state, with its standard error.

    Each kept row stands for ``V1032`` people.  The survey draws sampling units
    (``UPA``) within strata (``Estrato``), so the error follows from how much
    the units of a stratum differ.  Strata with a single unit add nothing; a
    group without any stratum of two units has no error.

    Rows are summed by unit at once, so everything after the first aggregation
    works on units, not on responses.
    """
    fields = ["Estrato", "V1032", "UF", *SYMPTOM_QUESTIONS]
    kept = latest_per_key(with_period(raw).where(complete_key()), [*KEY, "ano", "mes"], ORDER, fields)
    rows = kept.where(F.col("Estrato").isNotNull() & F.col("V1032").rlike(WEIGHT)).select(
        "ano", "mes", "UF", "Estrato", "UPA", F.col("V1032").cast("double").alias("w"), answer_state().alias("y")).where("y IS NOT NULL")
    sums = [F.sum("responses").alias("responses"), F.sum("population").alias("population"), F.sum("symptomatic").alias("symptomatic")]
    by_code = rows.groupBy("ano", "mes", "UF", "Estrato", "UPA").agg(
        F.count("*").alias("responses"), F.sum("w").alias("population"), F.sum(F.col("w") * F.col("y")).alias("symptomatic"))
    states = codebook.where("variable = 'UF'").select(F.col("code").alias("UF"), F.col("label").alias("uf_sigla"))
    group = F.struct("ano", "mes", "uf_sigla").alias("group")  # as one value, so that NULL states meet in joins
    units = by_code.join(broadcast_if_small(states, 100_000), "UF", "left").groupBy(group, "Estrato", "UPA").agg(*sums)
    groups = units.groupBy("group").agg(*sums).withColumn("rate", rate("symptomatic", "population"))
    shares = units.join(groups.select("group", "rate", F.col("population").alias("total")), "group")
    z = F.try_divide(F.col("symptomatic") - F.col("rate") * F.col("population"), F.col("total"))
    strata = shares.groupBy("group", "Estrato").agg((F.count("*") * F.var_samp(z)).alias("variance"))
    errors = strata.groupBy("group").agg(F.sqrt(F.sum("variance")).alias("error"))
    return groups.join(errors, "group").select(
        "group.*", "responses", "population", "symptomatic", "rate",
        F.when(F.col("error") < ZERO, 0.0).otherwise(F.col("error")).alias("std_error"))


def age_standardised_state_rates(curated: DataFrame) -> DataFrame:
    """Symptomatic rates per month and state as if each had the whole country's mix of sex and age.

    ``coverage`` is the share of that mix for which the state has responses;
    the adjusted rate speaks for that part alone.
    """
    clear = curated.where((any_yes(SYMPTOM_COLUMNS) | all_no(SYMPTOM_COLUMNS)) & F.col("sexo").isNotNull() & F.col("faixa_idade").isNotNull())
    counts = clear.groupBy("ano", "mes", "uf_sigla", "sexo", "faixa_idade").agg(
        F.count("*").alias("n"), F.count_if(any_yes(SYMPTOM_COLUMNS)).alias("ill"))
    cells = counts.groupBy("sexo", "faixa_idade").agg(F.sum("n").alias("n"))  # a dozen rows
    weights = cells.select("sexo", "faixa_idade", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("weight"))
    return counts.join(weights, ["sexo", "faixa_idade"]).groupBy("ano", "mes", "uf_sigla").agg(
        F.sum("n").alias("responses"), (F.sum("ill") / F.sum("n")).alias("crude_rate"),
        (F.sum(F.col("weight") * F.col("ill") / F.col("n")) / F.sum("weight")).alias("adjusted_rate"),
        F.sum("weight").alias("coverage"))


def symptom_rate_revisions(raw: DataFrame) -> DataFrame:
    """Each survey month's symptomatic rate as known at the start (UTC) of every later calendar month.

    A respondent's row counts from the first cut-off after its arrival until
    the first one after a newer row's.  So each row adds at most one gain and
    one loss, and running sums over these give every cut-off's figures; no row
    is repeated for each cut-off.
    """
    arrived = F.to_utc_timestamp("arrived_at", F.current_timezone())
    known = month_index(F.year(arrived), F.month(arrived)) + 1
    last = raw.agg(F.max(known)).first()[0]
    rows = with_period(raw).where(complete_key()).select(
        *KEY, "ano", "mes", *ORDER, known.alias("since"), F.lit(1).alias("n"),
        F.coalesce((answer_state() == 1).cast("int"), F.lit(0)).alias("ill"), F.coalesce((answer_state() == 0).cast("int"), F.lit(0)).alias("well"))
    until = F.lead("since").over(Window.partitionBy(*KEY, "ano", "mes").orderBy(*ORDER))
    counts = ["n", "ill", "well"]
    spans = rows.withColumn("until", until).where("until IS NULL OR until > since")
    change = F.array(F.struct(F.col("since").alias("cut"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("cut"), F.lit(-1).alias("sign")))
    changes = spans.select("ano", "mes", *counts, F.inline(change)).where("cut IS NOT NULL").groupBy("ano", "mes", "cut").agg(
        *[F.sum(F.col(c) * F.col("sign")).alias(c) for c in counts])
    steps = Window.partitionBy("ano", "mes").orderBy("cut")  # months times months
    filled = changes.withColumn("next", F.coalesce(F.lead("cut").over(steps), F.lit(last).cast("int") + 1)).select(
        "ano", "mes", "cut", "next", *[F.sum(c).over(steps).alias(c) for c in counts])
    months = filled.select("ano", "mes", *counts, F.explode(F.sequence("cut", F.col("next") - 1)).alias("cut"))
    share = rate("ill", F.col("ill") + F.col("well"))
    return months.withColumn("rate", share).select(
        F.make_date(F.floor(F.col("cut") / 12).cast("int"), (F.col("cut") % 12 + 1).cast("int"), F.lit(1)).alias("cutoff"), "ano", "mes",
        F.col("n").alias("respondents"), F.col("ill").alias("symptomatic"), F.col("well").alias("not_symptomatic"), "rate",
        (F.col("rate") - F.lag("rate").over(steps)).alias("change"))


def run_weighted_symptom_prevalence(spark: SparkSession, root: str) -> DataFrame:
    return weighted_symptom_prevalence(tables.raw_answers(spark, root), tables.codebook(spark, root))


def run_age_standardised_state_rates(spark: SparkSession, root: str) -> DataFrame:
    return age_standardised_state_rates(tables.curated_answers(spark, root))


def run_symptom_rate_revisions(spark: SparkSession, root: str) -> DataFrame:
    return symptom_rate_revisions(tables.raw_answers(spark, root))
