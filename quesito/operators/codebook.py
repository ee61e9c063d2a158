"""Decoding through a codebook table instead of literal dictionaries.

A codebook table has one row per (variable, code) with the label and the
curated column (``target_column``) that the variable fills.  Joining it gives
the same labels as the literal decode of the curated job; it is the way to
change labels without changing code.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quesito.functions.columns import decode
from quesito.spec import SURVEY


#: Bytes that a broadcast row takes beside its texts.
OVERHEAD = 64


class DuplicateCodeError(ValueError):
    """Raised when a codebook repeats a (variable, code): joining it would multiply rows."""


def require_unique_codes(codebook: DataFrame) -> None:
    """Fail if any (variable, code) occurs twice in the codebook."""
    dup = (codebook.groupBy("variable", "code").agg(F.count("*").alias("n"))
           .filter(F.col("n") > 1).limit(5).collect())
    if dup:
        pairs = [(r["variable"], r["code"]) for r in dup]
        raise DuplicateCodeError(f"codebook repeats (variable, code): {pairs}")


def decode_from_table(df: DataFrame, codebook: DataFrame,
                      targets: Mapping[str, str] | None = None, keep: tuple[str, ...] = (),
                      literal_codes: int = 200, broadcast_bytes: int = 64 << 20) -> DataFrame:
    """Label ``df``'s coded columns by joining the codebook.

    ``targets`` maps each source variable to the column it fills (default:
    the survey's 17 coded questions and demographics).  A variable absent
    from ``df`` or from the codebook leaves its target NULL; a raw value that
    equals no code exactly gives NULL.  The codebook must not repeat a
    (variable, code), so rows never multiply.

    Up to ``literal_codes`` codes become maps in the plan, so labelling is a
    projection without any join.  A larger codebook is joined, one variable at
    a time.  Its codes and labels are broadcast if they take up to
    ``broadcast_bytes`` together, so a row costs the same for any number of codes.
    Output: ``keep`` columns, then the targets in order.
    """
    targets = dict(targets or SURVEY.targets)
    book = codebook.select("variable", "code", "label", "target_column")
    rows = book.limit(literal_codes + 1).collect()
    if len(rows) <= literal_codes:
        twice = [k for k, n in Counter((r["variable"], r["code"]) for r in rows).items() if n > 1]
        if twice:
            raise DuplicateCodeError(f"codebook repeats (variable, code): {sorted(twice, key=str)[:5]}")
        codes: dict[tuple[str, str], dict[str, str]] = {}
        for r in rows:
            if r["code"] is not None:
                codes.setdefault((r["variable"], r["target_column"]), {})[r["code"]] = r["label"]
        return df.select(*keep, *[
            (decode(F.col(f"`{v}`"), codes[v, t]) if v in df.columns and (v, t) in codes else F.lit(None).cast("string")).alias(t)
            for v, t in targets.items()])
    require_unique_codes(codebook)
    entry = F.octet_length(F.concat_ws("", "variable", "code", "label", "target_column")) + OVERHEAD
    small = book.agg(F.sum(entry)).first()[0] <= broadcast_bytes
    out = df
    for i, (variable, target) in enumerate(targets.items()):
        if variable not in df.columns:
            out = out.withColumn(f"_lab{i}", F.lit(None).cast("string"))
            continue
        part = book.filter((F.col("variable") == variable) & (F.col("target_column") == target)).select(
            F.col("code").alias(f"_code{i}"), F.col("label").alias(f"_lab{i}")
        )
        out = out.join(F.broadcast(part) if small else part, out[f"`{variable}`"] == part[f"_code{i}"], "left").drop(f"_code{i}")
    return out.select(*keep, *[F.col(f"_lab{i}").alias(t) for i, t in enumerate(targets.values())])
