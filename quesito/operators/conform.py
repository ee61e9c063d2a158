"""Column selection and schema conformance.

These steps only build projections; Catalyst prunes the scan to the columns
they keep and collapses them into the neighbouring projections.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quesito.spec import SURVEY, SurveySpec


class MissingColumnsError(ValueError):
    """Raised when required columns are absent; the message lists them."""

    def __init__(self, what: str, missing: Sequence[str]):
        self.missing = list(missing)
        super().__init__(f"{what}: missing columns {self.missing}")


def select_available(df: DataFrame, wanted: Sequence[str], strict: bool = False,
                     keep: Sequence[str] = ()) -> DataFrame:
    """Keep whichever ``wanted`` columns exist (case-sensitive names), plus ``keep``.

    In strict mode a missing wanted column raises, naming all missing ones.
    Columns that are absent are later filled with NULL by the harmonizer.
    """
    present = set(df.columns)
    missing = [c for c in wanted if c not in present]
    if strict and missing:
        raise MissingColumnsError("source", missing)
    return df.select(*[F.col(f"`{c}`") for c in wanted if c in present], *keep)


def select_by_position(df: DataFrame, positions: Mapping[str, int], wanted: Sequence[str],
                       strict: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Pick and name headerless columns by their 1-based position.

    Strict mode raises when a wanted name has no position.  A position outside
    the file's columns always raises; an empty map raises too, since it would
    silently produce a table of nothing.
    """
    missing = [c for c in wanted if c not in positions]
    if strict and missing:
        raise MissingColumnsError("position map", missing)
    mapped = [c for c in wanted if c in positions]
    if not mapped:
        raise ValueError("the position map names none of the wanted columns")
    data_columns = [c for c in df.columns if c not in keep]
    out = []
    for name in mapped:
        pos = int(positions[name])
        if not 1 <= pos <= len(data_columns):
            raise ValueError(f"position {pos} of {name} is outside 1..{len(data_columns)}")
        out.append(F.col(f"`{data_columns[pos - 1]}`").alias(name))
    return df.select(*out, *keep)


def fill_missing_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Add every column of ``schema`` that ``df`` lacks as a typed NULL column."""
    present = set(df.columns)
    extra = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema if f.name not in present]
    return df.select("*", *extra) if extra else df


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in present
             else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema
        ]
    )


def conform_curated(df: DataFrame, spec: SurveySpec = SURVEY) -> DataFrame:
    """Exactly the curated columns, in store order, with integer periods."""
    return _conform(df, spec.curated_schema())


def conform_serving(df: DataFrame, spec: SurveySpec = SURVEY) -> DataFrame:
    """Exactly the serving columns, in serving order (labels first, then ano, mes, uf_sigla)."""
    return _conform(df, spec.serving_schema())


def require_columns(df: DataFrame, names: Sequence[str], what: str = "table") -> DataFrame:
    """Raise, naming them, when any of ``names`` is absent; otherwise return ``df``.

    The check reads only the schema, so it costs no scan.
    """
    missing = [c for c in names if c not in df.columns]
    if missing:
        raise MissingColumnsError(what, missing)
    return df
