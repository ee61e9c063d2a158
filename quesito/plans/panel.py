"""The survey as a panel: respondents followed across months.

A respondent is (UPA, V1008, A001) compared as exact strings; a household is
(UPA, V1008).  Correction files resend some answers, so for each respondent
and period the *kept* row is the latest one: latest arrival, then larger
file_id, then larger line_no.

Plan shape, for scale: "latest row per key" is an aggregation,
``max(struct(arrived_at, file_id, line_no, payload...))``, not a ranking
window.  The aggregation combines map-side, so a key holding a large share
of rows (for example all rows with a missing key part, when those are kept)
is reduced before the shuffle instead of landing whole in one task.  Month to
month comparisons look along each respondent's kept rows (ordered by month
index); after deduplication each respondent has at most one row per month,
so month-to-month comparisons are a one-row look-ahead window per
respondent, bounded by the number of survey months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quesito.functions.columns import month_index, rate, with_period
from quesito.sources import tables
from quesito.spec import HOUSEHOLD_KEY, RESPONDENT_KEY, SYMPTOM_QUESTIONS, WANTED_COLUMNS
from quesito.storage import broadcast_if_small

KEY = list(RESPONDENT_KEY)
ORDER = ["arrived_at", "file_id", "line_no"]


def complete_key(cols: Sequence[str] = RESPONDENT_KEY) -> Column:
    out = F.lit(True)
    for c in cols:
        out = out & F.col(c).isNotNull()
    return out


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ORDER,
                   payload: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys``: the row greatest in ``order`` (then payload), with its order and payload columns.

    NULL key values group together.  Whole-row repeats collapse naturally.
    """
    fields = [*order, *[c for c in payload if c not in order]]
    best = F.max(F.struct(*fields)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_best")[c].alias(c) for c in fields])


def deduplicate(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep one row per key: the one greatest in ``order_by`` (ties broken by the other columns).

    Opt-in; meant for raw rows before identifiers are dropped, never for the
    keyless curated store.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    out = latest_per_key(df, keys, order_by, rest)
    return out.select(*df.columns)


def deduplicate_respondents(raw: DataFrame) -> DataFrame:
    """Kept row per respondent and period (NULL key parts equal each other)."""
    kept = latest_per_key(with_period(raw), [*KEY, "ano", "mes"], ORDER)
    return kept.select(*KEY, "ano", "mes", "file_id", "line_no", "arrived_at")


def kept_rows(raw: DataFrame, payload: Sequence[str] = ()) -> DataFrame:
    """Kept rows of complete respondent keys: one per respondent and period, with ``idx`` = month index."""
    df = with_period(raw).filter(complete_key())
    return latest_per_key(df, [*KEY, "ano", "mes"], ORDER, payload).withColumn("idx", month_index())


def panel_respondent_months(raw: DataFrame) -> DataFrame:
    """Per respondent: months answered, first and last period, rows and whether months are consecutive."""
    df = with_period(raw).filter(complete_key()).withColumn("idx", month_index())
    per = df.groupBy(*KEY).agg(
        F.count_distinct("idx").alias("months"),
        F.min(F.struct("idx", "ano", "mes")).alias("first"),
        F.max(F.struct("idx", "ano", "mes")).alias("last"),
        F.count("*").alias("rows"),
    )
    return per.select(
        *KEY, "months",
        F.col("first.ano").alias("first_ano"), F.col("first.mes").alias("first_mes"),
        F.col("last.ano").alias("last_ano"), F.col("last.mes").alias("last_mes"),
        "rows",
        (F.col("months") == F.col("last.idx") - F.col("first.idx") + 1).alias("consecutive"),
    )


def with_next_month(kept: DataFrame, values: Sequence[str]) -> DataFrame:
    """Kept rows with ``next_<value>`` from the same respondent's kept row of the next calendar month.

    A window over each respondent's kept rows (at most one per month, so a
    respondent's window is bounded by the number of survey months) looks one
    row ahead; the values count only when that row is exactly one month
    later.  This replaces a self-join: the kept rows are computed once and
    shuffled once more, by respondent.
    """
    w = Window.partitionBy(*KEY).orderBy("idx")
    follows = F.lead("idx").over(w) == F.col("idx") + 1
    out = kept
    for v in values:
        out = out.withColumn(f"next_{v}", F.when(follows, F.lead(v).over(w)))
    return out.withColumn("has_next", F.coalesce(follows, F.lit(False)))


def symptomatic_transitions(raw: DataFrame) -> DataFrame:
    """Transitions between symptomatic and not, from each month to the next, per starting month."""
    sym = F.lit(False)
    for c in SYMPTOM_QUESTIONS:
        sym = sym | F.col(c).eqNullSafe("1")
    kept = kept_rows(raw, list(SYMPTOM_QUESTIONS)).select(*KEY, "ano", "mes", "idx", sym.alias("sym"))
    pairs = with_next_month(kept, ["sym"]).filter("has_next")
    return pairs.groupBy(
        "ano", "mes", F.col("sym").alias("from_symptomatic"), F.col("next_sym").alias("to_symptomatic")
    ).agg(F.count("*").alias("respondents"))


def symptom_persistence(raw: DataFrame, codebook: DataFrame) -> DataFrame:
    """Among kept fever rows, how many respondents still report fever the next month.

    Grouped by month and state label (the codebook label of the row's UF).
    States are labelled after a first aggregation by raw code.
    """
    kept = kept_rows(raw, ["B0011", "UF"]).withColumn("fever", F.col("B0011").eqNullSafe("1"))
    flagged = with_next_month(kept, ["fever"]).filter("fever")
    by_code = flagged.groupBy("ano", "mes", "UF").agg(
        F.count("*").alias("fever_respondents"),
        F.count_if(F.col("next_fever").eqNullSafe(True)).alias("persisting"),
    )
    states = codebook.filter(F.col("variable") == "UF").select(F.col("code").alias("UF"),
                                                               F.col("label").alias("uf_sigla"))
    labelled = by_code.join(broadcast_if_small(states, 100_000), "UF", "left")
    return (
        labelled.groupBy("ano", "mes", "uf_sigla")
        .agg(F.sum("fever_respondents").cast("bigint").alias("fever_respondents"),
             F.sum("persisting").cast("bigint").alias("persisting"))
        .withColumn("share", rate("persisting", "fever_respondents"))
    )


def household_benefit_coverage(raw: DataFrame) -> DataFrame:
    """Households per month, and those where any kept member answered yes ('1') to each benefit."""
    kept = kept_rows(raw, ["D0051", "D0061", "D0031"])
    homes = kept.groupBy("ano", "mes", *HOUSEHOLD_KEY).agg(
        F.max(F.col("D0051").eqNullSafe("1")).alias("aid"),
        F.max(F.col("D0061").eqNullSafe("1")).alias("unemployment"),
        F.max(F.col("D0031").eqNullSafe("1")).alias("allowance"),
    )
    return homes.groupBy("ano", "mes").agg(
        F.count("*").alias("households"),
        F.count_if("aid").alias("aid_households"),
        F.count_if("unemployment").alias("unemployment_households"),
        F.count_if("allowance").alias("allowance_households"),
    )


def household_size_distribution(raw: DataFrame) -> DataFrame:
    """Per month, how many households have each number of kept respondents."""
    kept = kept_rows(raw)
    # Kept rows are unique per (respondent, month), so a household's rows in a
    # month already carry distinct A001 values: counting rows counts persons.
    homes = kept.groupBy("ano", "mes", *HOUSEHOLD_KEY).agg(F.count("*").alias("persons"))
    return homes.groupBy("ano", "mes", "persons").agg(F.count("*").alias("households"))


def respondent_profile_changes(raw: DataFrame) -> DataFrame:
    """Respondents whose sex or state code differs between their kept monthly rows."""
    kept = kept_rows(raw, ["A003", "UF"])
    # A respondent has at most one kept row per month, so its value sets are
    # small; sets avoid the row-duplicating plan of two distinct counts.
    per = kept.groupBy(*KEY).agg(
        F.count("*").alias("months"),
        F.size(F.collect_set("A003")).cast("bigint").alias("sex_values"),
        F.size(F.collect_set("UF")).cast("bigint").alias("state_values"),
    )
    return per.filter((F.col("months") >= 2) & ((F.col("sex_values") > 1) | (F.col("state_values") > 1)))


def resent_corrections(raw: DataFrame, columns: Sequence[str] = WANTED_COLUMNS) -> DataFrame:
    """Answers that correction files changed, per respondent-period found in two or more files.

    Compares the earliest and the latest row of each respondent-period (one
    aggregation computes both), then lists every wanted column whose value
    differs (NULL against a value differs, NULL against NULL does not).
    """
    df = with_period(raw).filter(complete_key())
    fields = [*ORDER, *columns]
    per = df.groupBy(*KEY, "ano", "mes").agg(
        F.min(F.struct(*fields)).alias("old"),
        F.max(F.struct(*fields)).alias("new"),
        (F.min("file_id") != F.max("file_id")).alias("resent"),
    ).filter("resent")
    items = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("old")[c].alias("old_value"),
                 F.col("new")[c].alias("new_value"))
        for c in columns
    ])
    return (
        per.select(*KEY, "ano", "mes", F.inline(items))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


# ---------------------------------------------------------------- runners


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return tables.raw_answers(spark, root)


def run_deduplicate_respondents(spark, root): return deduplicate_respondents(_raw(spark, root))
def run_panel_respondent_months(spark, root): return panel_respondent_months(_raw(spark, root))
def run_symptomatic_transitions(spark, root): return symptomatic_transitions(_raw(spark, root))
def run_symptom_persistence(spark, root): return symptom_persistence(_raw(spark, root), tables.codebook(spark, root))
def run_household_benefit_coverage(spark, root): return household_benefit_coverage(_raw(spark, root))
def run_household_size_distribution(spark, root): return household_size_distribution(_raw(spark, root))
def run_respondent_profile_changes(spark, root): return respondent_profile_changes(_raw(spark, root))
def run_resent_corrections(spark, root): return resent_corrections(_raw(spark, root))
