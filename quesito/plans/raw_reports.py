"""Reports computed straight from raw answers, the landing manifest and the codebook.

They make the curated job's silent choices visible: which codes decode to
what, which ages parse, which files repeat lines, how late rows arrive, and
how far interview months disagree with folder months.  Each is one scan of
the raw rows followed by an aggregation with map-side partial counts; lookups
against the codebook are joins on the aggregated values, not on raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quesito.functions.columns import age_band, lag_days, lenient_int, period_month, period_year, rate, with_period
from quesito.operators.codebook import decode_from_table
from quesito.operators.quality import unmapped_code_profile, value_counts
from quesito.sources import tables
from quesito.spec import (BENEFIT_QUESTIONS, CARE_QUESTIONS, RESPONDENT_KEY, SURVEY,
                          SYMPTOM_QUESTIONS)
from quesito.storage import broadcast_if_small

QUESTION_VARIABLES = [*SYMPTOM_QUESTIONS, *CARE_QUESTIONS, *BENEFIT_QUESTIONS]
DEMOGRAPHIC_VARIABLES = ["V1022", "A003", "A005"]
CODED_VARIABLES = list(SURVEY.codebooks)


def period_from_path(files: DataFrame) -> DataFrame:
    """Per landed file: survey year and month from its path, and whether both were found."""
    return files.select(
        "file_id", "source_file",
        period_year("source_file").alias("ano"), period_month("source_file").alias("mes"),
    ).withColumn("has_period", F.col("ano").isNotNull() & F.col("mes").isNotNull())


def rows_per_source_file(raw: DataFrame) -> DataFrame:
    """Per file: its period, rows, distinct line numbers, repeated rows and first arrival.

    The distinct count is planned as a two-level aggregation keyed first by
    (file, line), so one very large file is still spread over many tasks.
    """
    per_file = raw.groupBy("file_id").agg(
        F.min("source_file").alias("source_file"),
        F.count("*").alias("rows"),
        F.count_distinct("line_no").alias("distinct_lines"),
        F.min("arrived_at").alias("first_arrival"),
    )
    return per_file.select(
        "file_id", "source_file",
        period_year("source_file").alias("ano"), period_month("source_file").alias("mes"),
        "rows", "distinct_lines", (F.col("rows") - F.col("distinct_lines")).alias("repeated_rows"),
        "first_arrival",
    )


def _label_values(counts: DataFrame, codebook: DataFrame) -> DataFrame:
    """Attach the codebook label (exact code match) to aggregated (variable, raw_value) counts."""
    labels = codebook.select("variable", F.col("code").alias("raw_value"), "label")
    return counts.join(broadcast_if_small(labels, 100_000), ["variable", "raw_value"], "left")


def decode_state_values(raw: DataFrame, codebook: DataFrame) -> DataFrame:
    """Per distinct raw state code (NULL included): its abbreviation and row count."""
    counts = value_counts(raw, ["UF"])
    return _label_values(counts, codebook).select(
        "raw_value", F.col("label").alias("uf_sigla"), F.col("rows").cast("bigint")
    )


def decode_demographic_values(raw: DataFrame, codebook: DataFrame) -> DataFrame:
    """Per area, sex and education code value (NULL included): its label and row count."""
    counts = value_counts(raw, DEMOGRAPHIC_VARIABLES)
    return _label_values(counts, codebook).select(
        "variable", "raw_value", "label", F.col("rows").cast("bigint")
    )


def decode_answer_values(raw: DataFrame, codebook: DataFrame) -> DataFrame:
    """Per yes/no question and raw value (NULL included): target column, label and row count."""
    counts = value_counts(raw, QUESTION_VARIABLES)
    targets = codebook.select("variable", "target_column").distinct()
    return (
        _label_values(counts, codebook)
        .join(broadcast_if_small(targets, 100_000), "variable", "left")
        .select("variable", "target_column", "raw_value", "label", F.col("rows").cast("bigint"))
    )


def age_band_values(raw: DataFrame, column: str = "A002") -> DataFrame:
    """Per distinct raw age text (NULL included): the parsed age, its band and row count."""
    counts = raw.groupBy(F.col(column).alias("raw_value")).agg(F.count("*").alias("rows"))
    age = lenient_int("raw_value")
    return counts.select("raw_value", age.alias("age"), age_band(age).alias("faixa_idade"), "rows")


def interview_month_mismatch(raw: DataFrame) -> DataFrame:
    """Per period: rows whose interview month (V1013) differs from the folder month.

    V1013 is trimmed and must be all digits; NULL or non-numeric counts as a
    mismatch.
    """
    v = F.trim(F.col("V1013"))
    agrees = F.coalesce(v.rlike("^[0-9]+$") & (v.try_cast("int") == F.col("mes")), F.lit(False))
    return (
        with_period(raw).groupBy("ano", "mes")
        .agg(F.count("*").alias("rows"), F.count_if(~agrees).alias("mismatched"))
        .withColumn("share", rate("mismatched", "rows"))
    )


def lag_bucket(days: Column) -> Column:
    return (F.when(days < 0, "early").when(days <= 30, "0-30").when(days <= 90, "31-90")
            .otherwise("91+"))


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Rows per period and lag bucket (days after the period's end, in UTC)."""
    df = with_period(raw)
    return df.groupBy("ano", "mes", lag_bucket(lag_days("arrived_at")).alias("lag_bucket")).agg(
        F.count("*").alias("rows")
    )


def respondent(cols: Sequence[str] = RESPONDENT_KEY) -> Column:
    """The respondent key as a struct, NULL when any part is NULL."""
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    return F.when(complete, F.struct(*cols))


def approx_distinct_respondents(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per period: an estimate of distinct respondents (HyperLogLog++) and the exact row count.

    ``rsd`` is the relative standard deviation of the estimate; the sketch is
    a fixed-size partial aggregate, so it costs the same for any data size.
    """
    return with_period(raw).groupBy("ano", "mes").agg(
        F.approx_count_distinct(respondent(), rsd).alias("respondents"),
        F.count("*").alias("rows"),
    )


def approx_age_quantiles(raw: DataFrame, codebook: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per state label: parsed ages counted, approximate median and 90th percentile.

    Percentiles come from a mergeable sketch (``percentile_approx``) whose
    rank error is at most ``1/accuracy`` of the group's count; no group's
    values are ever gathered in one place.
    """
    states = codebook.filter(F.col("variable") == "UF").select(
        F.col("code").alias("UF"), F.col("label").alias("uf_sigla")
    )
    ages = raw.select("UF", lenient_int("A002").alias("age")).filter(F.col("age").isNotNull())
    labelled = ages.join(broadcast_if_small(states, 100_000), "UF", "left")
    return labelled.groupBy("uf_sigla").agg(
        F.count("age").alias("ages"),
        F.percentile_approx("age", [0.5, 0.9], accuracy).alias("q"),
    ).select("uf_sigla", "ages", F.col("q")[0].alias("median_age"), F.col("q")[1].alias("p90_age"))


def decode_from_codebook(raw: DataFrame, codebook: DataFrame) -> DataFrame:
    """Every raw row's labels through the codebook table, keyed by file_id and line_no."""
    return decode_from_table(raw, codebook, SURVEY.targets, keep=("file_id", "line_no"))


# ---------------------------------------------------------------- runners


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return tables.raw_answers(spark, root)


def run_period_from_path(spark, root): return period_from_path(tables.landed_files(spark, root))
def run_rows_per_source_file(spark, root): return rows_per_source_file(_raw(spark, root))
def run_decode_state_values(spark, root): return decode_state_values(_raw(spark, root), tables.codebook(spark, root))
def run_decode_demographic_values(spark, root): return decode_demographic_values(_raw(spark, root), tables.codebook(spark, root))
def run_decode_answer_values(spark, root): return decode_answer_values(_raw(spark, root), tables.codebook(spark, root))
def run_age_band_values(spark, root): return age_band_values(_raw(spark, root))
def run_interview_month_mismatch(spark, root): return interview_month_mismatch(_raw(spark, root))
def run_late_arrivals(spark, root): return late_arrivals(_raw(spark, root))
def run_approx_distinct_respondents(spark, root): return approx_distinct_respondents(_raw(spark, root))
def run_approx_age_quantiles(spark, root): return approx_age_quantiles(_raw(spark, root), tables.codebook(spark, root))
def run_decode_from_codebook(spark, root): return decode_from_codebook(_raw(spark, root), tables.codebook(spark, root))


def run_unmapped_code_profile(spark, root):
    return unmapped_code_profile(_raw(spark, root), tables.codebook(spark, root), CODED_VARIABLES)
