"""Job 1 with cleaning: one labelled row per respondent and month, with traits filled in from other months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quesito.functions.columns import month_index, with_period
from quesito.operators.conform import conform_curated
from quesito.operators.harmonize import harmonize
from quesito.plans.curation import write_curated
from quesito.plans.panel import KEY, ORDER, complete_key, latest_per_key
from quesito.sources import tables
from quesito.spec import SURVEY, SurveySpec
from quesito.storage import fresh_dir

#: A code with the spaces, zeros and empty fraction that exports put around it.
CODE = r"\A *0*([1-9][0-9]*)(\.0+)? *\z"
#: Traits that hardly change from month to month; answers are never filled in.
TRAITS = ("uf_sigla", "situacao_domicilio", "sexo", "escolaridade", "faixa_idade")


def _nearest(trait: str) -> Column:
    """The trait's own value, or that of the respondent's nearest month which has one (the earlier of two)."""
    months = Window.partitionBy(*KEY).orderBy("idx")
    known = F.when(F.col(trait).isNotNull(), F.struct("idx", F.col(trait).alias("label")))
    before = F.last(known, ignorenulls=True).over(months.rowsBetween(Window.unboundedPreceding, -1))
    after = F.first(known, ignorenulls=True).over(months.rowsBetween(1, Window.unboundedFollowing))
    earlier = after.isNull() | (F.col("idx") - before["idx"] <= after["idx"] - F.col("idx"))
    return F.coalesce(trait, F.when(before.isNotNull() & earlier, before["label"]).otherwise(after["label"]))


def clean_responses(raw: DataFrame, spec: SurveySpec = SURVEY) -> DataFrame:
    """Curated rows after cleaning codes, keeping each respondent's latest row of a month, and filling in traits.

    ' 1', '01' and '1.0' mean '1'.  Rows without a whole respondent key can't
    be told to be the same person: all stay, each line of a file once.  A row
    without a survey period fails when the result is written or read.
    """
    codes = {v: F.regexp_extract(F.col(v), CODE, 1) for v in spec.codebooks if v in raw.columns}
    fields = ["source_file", *[c for c in spec.wanted if c in raw.columns]]
    rows = with_period(raw)
    latest = latest_per_key(rows.where(complete_key()), [*KEY, "ano", "mes"], ORDER, fields)
    known = harmonize(latest.drop("ano", "mes").withColumns(codes), "source_file", spec, keep=tuple(KEY)).withColumn("idx", month_index())
    filled = known.withColumns({t: _nearest(t) for t in TRAITS})
    single = raw.where(~complete_key()).dropDuplicates(["file_id", "line_no"]).select(*fields)
    others = harmonize(single.withColumns(codes), "source_file", spec)
    return conform_curated(filled, spec).unionByName(conform_curated(others, spec))


def run_clean_respondent_store(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned store written from a warehouse folder's raw answers, read back."""
    store = fresh_dir(spark, "clean-store")
    write_curated(clean_responses(tables.raw_answers(spark, root)), store)
    return conform_curated(tables.read_curated(spark, store))
