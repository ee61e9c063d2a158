"""Render logged conversations as training text, each conversation once.

A chat service that logs the whole conversation after every turn leaves
snapshots: logs that are the beginning of a longer one.  Every turn gets a
hash of its place, role and text, and the running combination of these
hashes identifies each beginning of a conversation.  A conversation whose
last hash is an inner one elsewhere is a snapshot; an anti-join drops it.  Of
equal conversations the one with the smallest id stays.

Scale: DataFrame functions only.  Hashes are made distinct before they are
compared, so a first turn or a whole conversation that is very common counts
once.  Texts are shuffled once, for the conversations that stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _numbered(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``said`` (a struct of role and text) and ``unplaced``, the same for rows without a turn number.

    A turn is one ``turn`` and ``unplaced``.  So of several rows with a number
    the smallest stays, and every text without a number is a turn of its own;
    the result doesn't depend on the order of rows.
    """
    said = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return turns.select("conv_id", "turn", said.alias("said"), F.when(F.col("turn").isNull(), said).alias("unplaced"))


def turn_hashes(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``prefix`` (hash of the conversation up to this turn) and ``is_last``."""
    small = (_numbered(turns).select("conv_id", "turn", "unplaced", F.xxhash64("said.role", "said.text").alias("h"), "said")
             .groupBy("conv_id", "turn", "unplaced").agg(F.min_by("h", F.struct("said")).alias("h")))
    order = Window.partitionBy("conv_id").orderBy("turn", "unplaced")
    placed = small.select("conv_id", "turn", "unplaced", F.xxhash64(F.row_number().over(order), "h").alias("h"),
                          F.lead(F.lit(True)).over(order).isNull().alias("is_last"))
    return placed.select("conv_id", "turn", F.bit_xor("h").over(order).alias("prefix"), "is_last")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of conversations that no longer one begins with, and ``n_copies``, how many equal ones there are."""
    hashes = turn_hashes(turns)
    whole = hashes.where("is_last").groupBy("prefix").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    inner = hashes.where("NOT is_last").select("prefix").distinct()
    return whole.join(inner, "prefix", "left_anti").select("conv_id", "n_copies")


def render_conversations(turns: DataFrame, opening: str = "<|{role}|>\n", closing: str = "\n<|end|>\n") -> DataFrame:
    """``conv_id``, ``n_turns``, ``n_copies`` and ``text`` of every conversation that is no snapshot.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are put
    between ``opening`` (``{role}`` stands for the role) and ``closing``, in
    order.  A null role or text counts as empty.  Texts without a turn number
    come first, ordered by role and text, equal ones once.  Rows with a null
    ``conv_id`` belong to no conversation and are left out.
    """
    known = turns.where(F.col("conv_id").isNotNull())
    before, after = opening.split("{role}") if "{role}" in opening else (opening, "")
    role = F.col("said.role") if "{role}" in opening else F.lit("")
    kept = _numbered(known).join(maximal_conversations(known), "conv_id")
    single = kept.groupBy("conv_id", "turn", "unplaced").agg(F.min("said").alias("said"), F.first("n_copies").alias("n_copies"))
    piece = F.concat(F.lit(before), role, F.lit(after), F.col("said.text"), F.lit(closing))
    gathered = single.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce(F.col("turn").cast("long"), F.lit(-1 << 62)).alias("turn"), "unplaced",
                                             piece.alias("piece")))).alias("pieces"),
        F.first("n_copies").alias("n_copies"))
    return gathered.select("conv_id", F.size("pieces").cast("long").alias("n_turns"), "n_copies",
                           F.array_join(F.col("pieces.piece"), "").alias("text"))
