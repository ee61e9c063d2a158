"""Binomial tail probabilities for whole columns."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def upper_tail(successes: np.ndarray, trials: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Probability of at least that many ``successes`` in as many independent ``trials``.

    Where more successes than expected are asked for, the terms from the bound
    upwards are added; about the square root of ``trials`` of them matter.
    Elsewhere it is one less the probability of too many failures.
    """
    k, n, r = (np.asarray(x, float) for x in (successes, trials, chance))
    result = np.ones(len(k))
    unsure = (k > 0) & (r > 0) & (r < 1)
    k, n, r = k[unsure], n[unsure], r[unsure]
    many = k > n * r
    at = np.where(many, k, n - k + 1)
    hit, miss = np.where(many, [np.log(r), np.log1p(-r)], [np.log1p(-r), np.log(r)])
    choices = np.array([math.lgamma(b + 1) - math.lgamma(a + 1) - math.lgamma(b - a + 1) for a, b in zip(at, n, strict=True)])
    term = np.exp(choices + at * hit + (n - at) * miss)
    total, odds = term.copy(), np.exp(hit - miss)
    while (term > total * 1e-17).any():
        term = term * (n - at) / (at + 1) * odds
        at = np.minimum(at + 1, n)
        total += term
    result[unsure] = np.clip(np.where(many, total, 1 - total), 0, 1)
    return result


def binomial_tail(successes: str | Column, trials: str | Column, chance: str | Column) -> Column:
    """Column form of ``upper_tail``; meant for aggregated rows."""
    def run(k: pd.Series, n: pd.Series, r: pd.Series) -> pd.Series:
        return pd.Series(upper_tail(k, n, r))

    return F.pandas_udf(run, "double")(successes, trials, chance)
