"""Property checks of the parsing rules against plain-Python readings of them."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from quesito.functions.columns import age_band, lenient_int, period_month, period_year

NUMBER = re.compile(r"^ *[+-]?[0-9]+(\.[0-9]*)? *$")


def python_lenient_int(text):
    if text is None or not NUMBER.match(text):
        return None
    whole = int(re.match(r"^ *([+-]?[0-9]+)", text).group(1))
    return whole if -(2 ** 31) <= whole < 2 ** 31 else None


def python_band(age):
    if age is None:
        return None
    for edge, label in ((15, "0-14"), (25, "15-24"), (40, "25-39"), (60, "40-59")):
        if age < edge:
            return label
    return "60+"


def python_period(path):
    y = re.search(r"ano=([0-9]{4})", path)
    m = re.search(r"mes=([0-9]{1,2})", path)
    return (int(y.group(1)) if y else None, int(m.group(1)) if m else None)


age_text = st.one_of(
    st.none(),
    st.text(alphabet=" +-.0123456789eaN", max_size=14),
    st.from_regex(r"\A ?[+-]?[0-9]{1,12}(\.[0-9]{0,3})? ?\Z"),
)
path_text = st.from_regex(r"\A(/[a-z=0-9]{0,8}){0,3}(/ano=[0-9]{2,5})?(/x)?(/mes=[0-9]{0,3})?/f\.csv\Z")


@settings(max_examples=60, deadline=None)
@given(st.lists(age_text, min_size=1, max_size=40))
def test_age_parsing_and_bands_follow_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [(r[0], r[1]) for r in df.select(lenient_int("v").alias("a"), age_band(lenient_int("v"))).collect()]
    want = [(python_lenient_int(v), python_band(python_lenient_int(v))) for v in values]
    assert got == want


@settings(max_examples=40, deadline=None)
@given(st.lists(path_text, min_size=1, max_size=30))
def test_period_from_path_follows_the_rule(spark, paths):
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = [(r[0], r[1]) for r in df.select(period_year("p"), period_month("p")).collect()]
    assert got == [python_period(p) for p in paths]
