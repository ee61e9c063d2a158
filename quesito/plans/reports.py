"""Dashboard and analysis reports over the curated store.

Every report here is unweighted: it counts responses (rows), not people or
population estimates, and identical rows count each time.  A rate is
``yes / (yes + no)`` where yes and no are the exact labels 'Sim' and 'Não';
'Não sabe', 'Ignorado', other text and NULL count only as responses.

Plan shape, for scale: each report groups the curated rows once, with
map-side partial aggregation, so the shuffle carries one small row per group
and task rather than the rows themselves.  Per-measure output rows are made by
unpivoting that aggregate, never the input, and window functions (ranks,
shares, month-over-month changes) run on the aggregated rows only, whose
number does not grow with the data.  A hot group (one state holding a third
of all rows) is thus absorbed by the partial aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quesito.functions.columns import all_no, is_no, is_yes, month_index, rate, symptomatic
from quesito.sources import tables
from quesito.spec import (BENEFIT_COLUMNS, CARE_COLUMNS, LABEL_COLUMNS, SYMPTOM_COLUMNS)

PERIOD = ("ano", "mes")
PERIOD_STATE = ("ano", "mes", "uf_sigla")
SYMPTOMATIC_MEASURE = "sintomatico"


def measure_counts(df: DataFrame, by: Sequence[str], measures: Mapping[str, tuple[Column, Column]],
                   name: str = "measure") -> DataFrame:
    """Per group and measure: responses, yes, no and rate.

    ``measures`` maps a measure name to its (yes, no) predicates.  One
    aggregation computes every measure; the result is then unpivoted.
    """
    aggs = [F.count("*").alias("responses")]
    for i, (yes, no) in enumerate(measures.values()):
        aggs += [F.count_if(yes).alias(f"_y{i}"), F.count_if(no).alias(f"_n{i}")]
    grouped = df.groupBy(*by).agg(*aggs)
    items = F.array(*[
        F.struct(F.lit(m).alias(name), F.col(f"_y{i}").alias("yes"), F.col(f"_n{i}").alias("no"))
        for i, m in enumerate(measures)
    ])
    return (
        grouped.select(*by, "responses", F.inline(items))
        .select(*by, name, "responses", "yes", "no", rate("yes", F.col("yes") + F.col("no")).alias("rate"))
    )


def label_measures(columns: Sequence[str]) -> dict[str, tuple[Column, Column]]:
    return {c: (is_yes(c), is_no(c)) for c in columns}


def share_of(count: str, *partition: str) -> Column:
    """``count`` divided by its total within ``partition`` (a window over aggregated rows)."""
    return rate(count, F.sum(count).over(Window.partitionBy(*partition)))


# ---------------------------------------------------------------- dashboards


def symptom_overview(curated: DataFrame) -> DataFrame:
    """Dashboard 1, clinical picture, per month and state.

    One row per group and measure: each symptom, and 'sintomatico' (yes when
    any symptom is 'Sim', no when all five are 'Não').
    """
    measures = label_measures(SYMPTOM_COLUMNS)
    measures[SYMPTOMATIC_MEASURE] = (symptomatic(), all_no(SYMPTOM_COLUMNS))
    return measure_counts(curated, PERIOD_STATE, measures)


def care_seeking(curated: DataFrame) -> DataFrame:
    """Dashboard 2, care behaviour per month and state, split by symptomatic or not."""
    df = curated.withColumn("symptomatic", symptomatic())
    return measure_counts(df, (*PERIOD_STATE, "symptomatic"), label_measures(CARE_COLUMNS))


def _per_benefit(curated: DataFrame, by: Sequence[str], counts: Mapping[str, Column]) -> DataFrame:
    """Counts per group, benefit and that benefit's answer (NULL is an answer).

    Rows are first aggregated by the group and all three benefit answers
    together (a few hundred groups at most), then that aggregate is unpivoted
    so each row counts once under each benefit.
    """
    first = curated.groupBy(*by, *BENEFIT_COLUMNS).agg(
        F.count("*").alias("responses"), *[c.alias(n) for n, c in counts.items()]
    )
    items = F.array(*[
        F.struct(F.lit(b).alias("benefit"), F.col(b).alias("answer")) for b in BENEFIT_COLUMNS
    ])
    names = ["responses", *counts]
    return (
        first.select(*by, F.inline(items), *names)
        .groupBy(*by, "benefit", "answer")
        .agg(*[F.sum(n).cast("bigint").alias(n) for n in names])
    )


def benefits_by_care(curated: DataFrame) -> DataFrame:
    """Dashboard 3: per month, benefit and answer, responses and hospital-care counts."""
    return _per_benefit(curated, PERIOD, {
        "sus_hospital": F.count_if(is_yes("atendimento_sus_hospital")),
        "priv_hospital": F.count_if(is_yes("atendimento_priv_hospital")),
        "admitted": F.count_if(is_yes("internacao")),
    })


# ---------------------------------------------------------------- benefits


def symptomatic_by_benefit(curated: DataFrame) -> DataFrame:
    """Symptomatic rate among each answer group of each benefit, per month."""
    out = _per_benefit(curated, PERIOD, {"symptomatic": F.count_if(symptomatic())})
    return out.select(*PERIOD, "benefit", "answer", "responses", "symptomatic",
                      rate("symptomatic", "responses").alias("rate"))


def benefit_overlap(curated: DataFrame) -> DataFrame:
    """Responses per month for each yes/other combination of the three benefits."""
    return curated.groupBy(
        *PERIOD,
        is_yes("auxilio_emergencial").alias("aid"),
        is_yes("seguro_desemprego").alias("unemployment"),
        is_yes("bolsa_familia").alias("allowance"),
    ).agg(F.count("*").alias("responses"))


def benefit_by_age_band(curated: DataFrame) -> DataFrame:
    """Benefit rates per age band, all months together."""
    return measure_counts(curated, ("faixa_idade",), label_measures(BENEFIT_COLUMNS), "benefit")


def benefit_coverage_by_state_month(curated: DataFrame) -> DataFrame:
    """Coverage of each benefit per state and month."""
    return measure_counts(curated, PERIOD_STATE, label_measures(BENEFIT_COLUMNS), "benefit")


def top_states_by_aid_rate(curated: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` states with the highest emergency-aid rate in each month (ties by state)."""
    per_state = (
        curated.filter(F.col("uf_sigla").isNotNull())
        .groupBy(*PERIOD_STATE)
        .agg(F.count("*").alias("responses"), F.count_if(is_yes("auxilio_emergencial")).alias("aid"))
        .withColumn("rate", rate("aid", "responses"))
    )
    w = Window.partitionBy(*PERIOD).orderBy(F.col("rate").desc(), F.col("uf_sigla").asc())
    return (
        per_state.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select(*PERIOD, "rank", "uf_sigla", "responses", "aid", "rate")
    )


# ---------------------------------------------------------------- demographics


def education_by_area_sex(curated: DataFrame) -> DataFrame:
    """Education counts and their share within each (area, sex), all months together."""
    keys = ("situacao_domicilio", "sexo")
    counts = curated.groupBy(*keys, "escolaridade").agg(F.count("*").alias("responses"))
    return counts.withColumn("share", share_of("responses", *keys))


def age_sex_pyramid(curated: DataFrame) -> DataFrame:
    """Responses per month, age band and sex, with each cell's share of the month."""
    counts = curated.groupBy(*PERIOD, "faixa_idade", "sexo").agg(F.count("*").alias("responses"))
    return counts.withColumn("month_share", share_of("responses", *PERIOD))


# ---------------------------------------------------------------- symptoms


def symptoms_by_education(curated: DataFrame) -> DataFrame:
    """Symptom rates per education level, all months together."""
    return measure_counts(curated, ("escolaridade",), label_measures(SYMPTOM_COLUMNS), "symptom")


def symptomatic_rate_by_age_sex(curated: DataFrame) -> DataFrame:
    """Share of symptomatic responses per month, age band and sex."""
    return (
        curated.groupBy(*PERIOD, "faixa_idade", "sexo")
        .agg(F.count("*").alias("responses"), F.count_if(symptomatic()).alias("symptomatic"))
        .withColumn("rate", rate("symptomatic", "responses"))
    )


def _state_month_symptomatic(curated: DataFrame) -> DataFrame:
    return (
        curated.groupBy(*PERIOD_STATE)
        .agg(F.count("*").alias("responses"), F.count_if(symptomatic()).alias("symptomatic"))
        .withColumn("rate", rate("symptomatic", "responses"))
    )


def state_symptom_rank(curated: DataFrame) -> DataFrame:
    """States ranked within each month by symptomatic rate (1 is highest; ties share a rank)."""
    per_state = _state_month_symptomatic(curated.filter(F.col("uf_sigla").isNotNull()))
    w = Window.partitionBy(*PERIOD).orderBy(F.col("rate").desc())
    return per_state.withColumn("rank", F.rank().over(w))


def monthly_symptom_trend(curated: DataFrame) -> DataFrame:
    """Each state's symptomatic rate and its change from the calendar month before.

    The previous month is looked up in the (small) per-state aggregate.  A gap
    in the months gives NULL rather than a comparison with an older month.
    """
    cur = _state_month_symptomatic(curated).withColumn("idx", month_index())
    months = Window.partitionBy("uf_sigla").orderBy("idx")
    before = F.when(F.lag("idx").over(months) == F.col("idx") - 1, F.lag("rate").over(months))
    return cur.withColumn("prev_rate", before).select(
        "uf_sigla", *PERIOD, "responses", "symptomatic", "rate", "prev_rate",
        (F.col("rate") - F.col("prev_rate")).alias("change"),
    )


# ---------------------------------------------------------------- care


def care_by_area(curated: DataFrame) -> DataFrame:
    """Among symptomatic responses, care seeking urban against rural, per month."""
    return (
        curated.filter(symptomatic())
        .groupBy(*PERIOD, "situacao_domicilio")
        .agg(
            F.count("*").alias("symptomatic"),
            F.count_if(is_yes("procurou_atendimento")).alias("sought_yes"),
            F.count_if(is_no("procurou_atendimento")).alias("sought_no"),
        )
        .withColumn("rate", rate("sought_yes", F.col("sought_yes") + F.col("sought_no")))
    )


def care_by_aid_status(curated: DataFrame) -> DataFrame:
    """Among symptomatic responses, care seeking and hospital use by emergency-aid answer."""
    return (
        curated.filter(symptomatic())
        .groupBy(*PERIOD, "auxilio_emergencial")
        .agg(
            F.count("*").alias("symptomatic"),
            F.count_if(is_yes("procurou_atendimento")).alias("sought"),
            F.count_if(is_yes("atendimento_sus_hospital")).alias("public"),
            F.count_if(is_yes("atendimento_priv_hospital")).alias("private"),
        )
        .withColumn("sought_rate", rate("sought", "symptomatic"))
    )


def care_funnel_by_month(curated: DataFrame) -> DataFrame:
    """Per month: responses, then symptomatic, sought care, hospital, admitted, intubated.

    Each stage counts only rows that passed every earlier stage.
    """
    s1 = symptomatic()
    s2 = s1 & is_yes("procurou_atendimento")
    s3 = s2 & (is_yes("atendimento_sus_hospital") | is_yes("atendimento_priv_hospital"))
    s4 = s3 & is_yes("internacao")
    s5 = s4 & is_yes("sedado_entubado")
    return curated.groupBy(*PERIOD).agg(
        F.count("*").alias("responses"),
        F.count_if(s1).alias("symptomatic"),
        F.count_if(s2).alias("sought"),
        F.count_if(s3).alias("hospital"),
        F.count_if(s4).alias("admitted"),
        F.count_if(s5).alias("intubated"),
    )


def hospital_care_by_state(curated: DataFrame) -> DataFrame:
    """Among responses that sought care, public and private hospital use per state."""
    sus, priv = is_yes("atendimento_sus_hospital"), is_yes("atendimento_priv_hospital")
    return (
        curated.filter(is_yes("procurou_atendimento"))
        .groupBy("uf_sigla")
        .agg(
            F.count("*").alias("sought"),
            F.count_if(sus).alias("public"),
            F.count_if(priv).alias("private"),
            F.count_if(sus & priv).alias("both"),
        )
        .withColumn("public_share", rate("public", "sought"))
        .withColumn("private_share", rate("private", "sought"))
    )


def intubation_by_age_band(curated: DataFrame) -> DataFrame:
    """Share of admitted responses that were sedated or intubated, per month and age band."""
    return (
        curated.filter(is_yes("internacao"))
        .groupBy(*PERIOD, "faixa_idade")
        .agg(F.count("*").alias("admitted"), F.count_if(is_yes("sedado_entubado")).alias("intubated"))
        .withColumn("rate", rate("intubated", "admitted"))
    )


# ---------------------------------------------------------------- counts and quality


def counts_rollup_state_month(curated: DataFrame) -> DataFrame:
    """Row counts per month and state, per month, and overall, in one result.

    The state level is aggregated once; the month and overall levels are sums
    of it (Spark reuses the one exchange), and the overall row exists even for
    an empty table.
    """
    states = curated.groupBy(*PERIOD_STATE).agg(F.count("*").alias("responses"))
    months = states.groupBy(*PERIOD).agg(F.sum("responses").alias("responses"))
    total = states.agg(F.coalesce(F.sum("responses"), F.lit(0)).alias("responses"))
    null_int, null_str = F.lit(None).cast("int"), F.lit(None).cast("string")
    return (
        states.select(F.lit("state").alias("level"), *PERIOD_STATE, "responses")
        .unionByName(months.select(F.lit("month").alias("level"), *PERIOD,
                                   null_str.alias("uf_sigla"), "responses"))
        .unionByName(total.select(F.lit("all").alias("level"), null_int.alias("ano"),
                                  null_int.alias("mes"), null_str.alias("uf_sigla"), "responses"))
        .select("level", *PERIOD_STATE, F.col("responses").cast("bigint").alias("responses"))
    )


def null_profile_by_period(curated: DataFrame, columns: Sequence[str] = ("uf_sigla", *LABEL_COLUMNS)) -> DataFrame:
    """Per period and column: rows, NULL count and NULL share."""
    grouped = curated.groupBy(*PERIOD).agg(
        F.count("*").alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)],
    )
    items = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
        for i, c in enumerate(columns)
    ])
    return (
        grouped.select(*PERIOD, "rows", F.inline(items))
        .select(*PERIOD, "column_name", "rows", "nulls", rate("nulls", "rows").alias("null_share"))
    )


def stratified_sample(curated: DataFrame, fraction: float = 0.1, seed: int | None = None) -> DataFrame:
    """Each row kept independently with probability ``fraction``, equally in every state.

    A Bernoulli filter: no shuffle, no per-state collection, and every state
    (NULL included) is sampled at the same rate, so each state's share of
    the sample matches its share of the store up to sampling error (about
    sqrt(n x 0.09) rows for a state of n rows).  Without ``seed`` every run
    draws a new sample; with one, the same input partitions give the same
    sample.
    """
    draw = F.rand(seed) if seed is not None else F.rand()
    return curated.filter(draw < fraction)


# ---------------------------------------------------------------- runners


def _curated(spark: SparkSession, root: str) -> DataFrame:
    return tables.curated_answers(spark, root)


def run_symptom_overview(spark, root): return symptom_overview(_curated(spark, root))
def run_care_seeking(spark, root): return care_seeking(_curated(spark, root))
def run_benefits_by_care(spark, root): return benefits_by_care(_curated(spark, root))
def run_symptomatic_by_benefit(spark, root): return symptomatic_by_benefit(_curated(spark, root))
def run_benefit_overlap(spark, root): return benefit_overlap(_curated(spark, root))
def run_benefit_by_age_band(spark, root): return benefit_by_age_band(_curated(spark, root))
def run_benefit_coverage_by_state_month(spark, root): return benefit_coverage_by_state_month(_curated(spark, root))
def run_top_states_by_aid_rate(spark, root): return top_states_by_aid_rate(_curated(spark, root))
def run_education_by_area_sex(spark, root): return education_by_area_sex(_curated(spark, root))
def run_age_sex_pyramid(spark, root): return age_sex_pyramid(_curated(spark, root))
def run_symptoms_by_education(spark, root): return symptoms_by_education(_curated(spark, root))
def run_symptomatic_rate_by_age_sex(spark, root): return symptomatic_rate_by_age_sex(_curated(spark, root))
def run_state_symptom_rank(spark, root): return state_symptom_rank(_curated(spark, root))
def run_monthly_symptom_trend(spark, root): return monthly_symptom_trend(_curated(spark, root))
def run_care_by_area(spark, root): return care_by_area(_curated(spark, root))
def run_care_by_aid_status(spark, root): return care_by_aid_status(_curated(spark, root))
def run_care_funnel_by_month(spark, root): return care_funnel_by_month(_curated(spark, root))
def run_hospital_care_by_state(spark, root): return hospital_care_by_state(_curated(spark, root))
def run_intubation_by_age_band(spark, root): return intubation_by_age_band(_curated(spark, root))
def run_counts_rollup_state_month(spark, root): return counts_rollup_state_month(_curated(spark, root))
def run_null_profile_by_period(spark, root): return null_profile_by_period(_curated(spark, root))
def run_stratified_sample_by_state(spark, root): return stratified_sample(_curated(spark, root))
