"""Column functions: every codebook entry, band edge and malformed value."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quesito.functions.columns import (age_band, decode, lag_days, lenient_int, period_month,
                                       period_year, symptomatic)
from quesito.spec import (ANSWER_CODES, AREA_CODES, EDUCATION_CODES, SEX_CODES, STATE_CODES,
                          SURVEY)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@pytest.mark.parametrize("codes", [STATE_CODES, AREA_CODES, SEX_CODES, EDUCATION_CODES, ANSWER_CODES])
def test_every_code_decodes_to_its_label(spark, codes):
    assert one_column(spark, list(codes), lambda c: decode(c, codes)) == list(codes.values())


def test_decode_is_exact(spark):
    odd = ["01", " 1", "1.0", "0", "7", "2 ", "", None, "99", "34", " 35"]
    assert one_column(spark, odd, lambda c: decode(c, {**ANSWER_CODES, **STATE_CODES})) == [None] * len(odd)
    assert one_column(spark, ["26", "53", "8"], lambda c: decode(c, {**STATE_CODES})) == ["PE", "DF", None]
    assert one_column(spark, ["7", "8"], lambda c: decode(c, EDUCATION_CODES)) == ["Superior completo", None]


def test_lenient_int(spark):
    values = ["007", " 35", "-1", "14.9", "999", "abc", "NA", "1e1", None, "", "99999999999",
              "+5", "-0.5", "12.", " 60 ", ".5", "2147483647", "2147483648", "35\n", "35\r"]
    want = [7, 35, -1, 14, 999, None, None, None, None, None, None,
            5, 0, 12, 60, None, 2147483647, None, None, None]
    assert one_column(spark, values, lenient_int) == want


def test_age_band_edges(spark):
    df = spark.createDataFrame([(v,) for v in [14, 15, 24, 25, 39, 40, 59, 60, -1, 999, None]], "a int")
    got = [r[0] for r in df.select(age_band("a")).collect()]
    assert got == ["0-14", "15-24", "15-24", "25-39", "25-39", "40-59", "40-59", "60+", "0-14", "60+", None]


def test_period_from_path(spark):
    paths = ["/x/ano=2020/mes=07/a.csv", "/x/ano=2020/mes=7/a.csv", "/x/extra/ano=2021/mes=12/b.csv",
             "/x/ano=2020/mes=123/c.csv", "/x/ano=20/mes=7/d.csv", "/x/no-period/e.csv",
             "/x/plano=1999/mes=3/f.csv", "/x/mes=x/mes=4/ano=2020/g.csv"]
    years = one_column(spark, paths, period_year)
    months = one_column(spark, paths, period_month)
    assert years == [2020, 2020, 2021, 2020, None, None, 1999, 2020]
    assert months == [7, 7, 12, 12, 7, None, 3, 4]


def test_lag_days_counts_whole_days_after_month_end(spark):
    df = spark.createDataFrame(
        [("2020-08-01 00:00:00", 2020, 7), ("2020-07-31 23:59:59", 2020, 7),
         ("2020-08-31 23:00:00", 2020, 7), ("2021-01-02 00:00:00", 2020, 12)],
        "t string, ano int, mes int",
    ).withColumn("t", F.to_timestamp("t"))
    assert [r[0] for r in df.select(lag_days("t")).collect()] == [0, -1, 30, 1]


def test_symptomatic_never_null(spark):
    rows = [("Sim", None, None, None, None), (None, None, None, None, None),
            ("Não", "Não sabe", "Ignorado", None, "Sim"), ("Não", "Não", "Não", "Não", "Não")]
    df = spark.createDataFrame(rows, "febre string, tosse string, dificuldade_respirar string, "
                                     "perda_olfato_paladar string, fadiga string")
    assert [r[0] for r in df.select(symptomatic()).collect()] == [True, False, True, False]


def test_spec_codebook_equals_the_codebook_table(spark, small):
    from quesito.sources import tables

    table = {tuple(r) for r in tables.codebook(spark, small).select("variable", "code", "label", "target_column").collect()}
    assert table == set(SURVEY.codebook_rows())
    assert len(SURVEY.wanted) == 18 and len(SURVEY.curated_columns) == 20


def test_named_decoders_and_answer_renames(spark):
    from quesito.functions.columns import decode_area, decode_education, decode_sex, decode_state
    from quesito.operators.harmonize import decode_answers

    df = spark.createDataFrame([("26", "1", "2", "7", "1", "9")], "uf string, a string, s string, e string, b1 string, b2 string")
    row = df.select(decode_state("uf"), decode_area("a"), decode_sex("s"), decode_education("e")).first()
    assert tuple(row) == ("PE", "Urbano", "Feminino", "Superior completo")
    out = decode_answers(df, {"b1": "febre", "b2": "tosse", "absent": "fadiga"})
    assert out.columns == ["uf", "a", "s", "e", "febre", "tosse", "fadiga"]
    assert tuple(out.select("febre", "tosse", "fadiga").first()) == ("Sim", "Ignorado", None)


def test_standalone_period_guard(spark):
    from quesito.operators.quality import require_period

    ok = spark.createDataFrame([(2020, 7)], "ano int, mes int")
    assert require_period(ok) is ok
    with pytest.raises(ValueError, match="ano=YYYY"):
        require_period(spark.createDataFrame([(2020, None)], "ano int, mes int"))
