"""Comparison of Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["landed_files", "raw_answers", "raw_lines", "codebook", "curated_answers", "serving_rows"]


def duck(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def diff(df, root: str, sql: str, max_show: int = 5) -> str | None:
    """None when the Spark frame and the SQL result hold the same rows (as multisets)."""
    cols, rows = duck(root, sql)
    missing = [c for c in cols if c not in df.columns]
    if missing or set(df.columns) != set(cols):
        return f"columns differ: spark={df.columns} sql={cols}"
    got = Counter(spark_rows(df, cols))
    want = Counter(tuple(_norm(v) for v in r) for r in rows)
    if got == want:
        return None
    extra = list((got - want).items())[:max_show]
    lack = list((want - got).items())[:max_show]
    return (f"{sum(got.values())} rows vs {sum(want.values())} expected; "
            f"unexpected {extra}; missing {lack}")
