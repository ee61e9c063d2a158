"""Recalibrate survey weights, so that every month stands for the same population."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quesito.operators.harmonize import harmonize
from quesito.plans.estimates import WEIGHT
from quesito.plans.panel import KEY, ORDER, complete_key, latest_per_key
from quesito.sources import tables
from quesito.spec import SURVEY, SurveySpec

STEPS = 2_000
#: Largest relative error of a group's share.
TOLERANCE = 1e-6


def can_scale(filled: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> bool:
    """Whether positive factors exist that give a table with these ``filled`` cells the sums ``rows`` and ``columns``.

    Whatever set of columns one takes: rows with cells in these columns alone
    must need less than the columns hold.  They need exactly as much if no
    other row has a cell there.  Every set is tried, so columns must be few.
    """
    sets = (np.arange(1, 1 << len(columns))[:, None] >> np.arange(len(columns))) & 1
    outside = (1 - sets) @ filled.T > 0
    shared = (outside & (sets @ filled.T > 0)).any(1)
    need, have = ~outside @ rows, sets @ columns
    return bool(np.where(shared, need < have * (1 - 1e-9), np.isclose(need, have, rtol=1e-9, atol=0)).all())


def scaling(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray | None:
    """A factor for each cell, the product of one for its row and one for its column, that gives ``table`` these sums.

    None if there are no such factors.  Rows are fitted exactly in every step
    and columns by Newton's method; where that doesn't help, columns are fitted
    in turn with rows, which always comes nearer.
    """
    if not can_scale((table > 0).astype(int), rows, columns):
        return None

    def fitted(logs: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        share = table * np.exp(logs)
        share /= share.sum(1, keepdims=True)
        sums = rows @ share
        return share, sums, np.abs(sums / columns - 1).max()

    logs = np.zeros(len(columns))
    share, sums, error = fitted(logs)
    for _ in range(STEPS):
        if error < 1e-13:
            break
        slope = np.diag(sums) - share.T @ (rows[:, None] * share)
        newton = logs + np.clip(np.linalg.lstsq(slope, columns - sums, rcond=1e-12)[0], -5, 5)
        if not fitted(newton)[2] < error / 2:
            newton = logs + np.log(columns / sums)
        if error < 1e-10 and fitted(newton)[2] >= error:  # nothing but rounding is left
            break
        logs = newton
        share, sums, error = fitted(logs)
    if error > TOLERANCE:
        return None
    return np.exp(logs) * (rows / (table * np.exp(logs)).sum(1))[:, None]


def _month_factors(cells: pd.DataFrame) -> pd.DataFrame:
    """``cells`` of one month with the ``factor`` of each; at most states times sexes times age bands."""
    table = cells.pivot(index="uf_sigla", columns="person", values="population").fillna(0.0)
    total = cells["population"].sum()
    states, persons = (cells.groupby(c)[t].first() for c, t in (("uf_sigla", "state_total"), ("person", "person_total")))
    factors = scaling(table.to_numpy(), *[(t / t.sum() * total).to_numpy() for t in (states, persons)])
    places = table.index.get_indexer(cells["uf_sigla"]), table.columns.get_indexer(cells["person"])
    return cells[["month", "uf_sigla", "person"]].assign(factor=None if factors is None else factors[places])


def calibrated_weights(raw: DataFrame, spec: SurveySpec = SURVEY) -> DataFrame:
    """Each respondent's ``base_weight`` of a month and the calibrated ``weight``.

    Who answers differs from month to month.  Calibrated weights give every
    state, and every age band of either sex, its share of all months together,
    and change the weights of a month no more than that takes: by one factor
    for the state and one for sex and age.  A month's total stays.  Months for
    which no such factors exist have no weights (NULL).  Left out are rows
    without a whole respondent key, state, sex, age or positive base weight.

    Factors are worked out from sums by state, sex and age, a few hundred a
    month, each month in a task of its own.
    """
    labelled = harmonize(raw.where(complete_key()), "source_file", spec, keep=(*KEY, *ORDER, "V1032"), require_period=False)
    # the latest rows are found by sorting, so only what is needed goes there
    people = labelled.withColumn("person", F.concat("sexo", F.lit("/"), "faixa_idade"))
    rows = latest_per_key(people, [*KEY, "ano", "mes"], ORDER, ["V1032", "uf_sigla", "person"]).where(F.col("V1032").rlike(WEIGHT)).select(
        *KEY, "ano", "mes", F.col("V1032").cast("double").alias("base_weight"), F.concat_ws("/", "ano", "mes").alias("month"), "uf_sigla",
        "person").where("base_weight > 0 AND uf_sigla IS NOT NULL AND person IS NOT NULL")
    cell = ["month", "uf_sigla", "person"]
    cells = rows.groupBy(*cell).agg(F.sum("base_weight").alias("population")).withColumns({
        "state_total": F.sum("population").over(Window.partitionBy("uf_sigla")),
        "person_total": F.sum("population").over(Window.partitionBy("person"))})
    factors = cells.groupBy("month").applyInPandas(_month_factors, "month string, uf_sigla string, person string, factor double")
    # one row for each survey month, state, sex and age band
    return rows.join(F.broadcast(factors), cell).select(*KEY, "ano", "mes", "base_weight", (F.col("base_weight") * F.col("factor")).alias("weight"))


def run_calibrated_weights(spark: SparkSession, root: str) -> DataFrame:
    return calibrated_weights(tables.raw_answers(spark, root))
