"""The tree of all conversation beginnings: which conversations share which first turns.

Turns are hashed, and the hashes of ``block`` consecutive turns are hashed
again.  Conversations are grouped by these block digests first: all that
agree on the blocks so far and on the next one are counted as one variant.
Only where variants part after the same beginning are the turns inside their
blocks compared; elsewhere every turn of a block has the block's own counts.

What a node's subtree holds needs no walk over the tree.  From some depth on,
each conversation is the smallest one of its node (it ``leads`` there).  Every
turn before that depth is a turn that another conversation holds already, so
sums over a node's members give the sums over its subtree.

Scale: texts are hashed where they are read, and the rest works on a few
bytes a turn.  Groups are counted within tasks before the shuffle, so a first
turn or a whole conversation that is very common counts as one row a task.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quesito import storage

BLOCK = 4


class ConversationTree(NamedTuple):
    """``nodes``, one row for each distinct beginning, and ``ends``, the ``node`` at which each ``conv_id`` ends."""

    nodes: DataFrame
    ends: DataFrame


def _extend(before: Column, turns: Column) -> Column:
    """128-bit name of the node that ``turns`` lead to from the node ``before``."""
    return F.struct(before["a"].bitwiseXOR(F.xxhash64(turns)).alias("a"),
                    before["b"].bitwiseXOR(F.xxhash64(F.lit("b"), turns)).alias("b"))


def turn_blocks(turns: DataFrame, block: int = BLOCK) -> DataFrame:
    """``block`` turns of a conversation a row, with the node and the code points before them.

    ``ends`` tells the conversation's last row; ``chars`` is what its turns hold.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit("b"), role, text).alias("b"),
        F.char_length(text).cast("long").alias("chars"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    placed = hashed.withColumn("place", F.row_number().over(order))
    rows = placed.groupBy("conv_id", F.floor((F.col("place") - 1) / block).alias("k")).agg(
        F.sort_array(F.collect_list(F.struct("place", "a", "b", "chars"))).alias("turns"), F.sum("chars").alias("chars"))
    steps = Window.partitionBy("conv_id").orderBy("k")
    earlier = steps.rowsBetween(Window.unboundedPreceding, -1)
    name = _extend(F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")), F.col("turns"))
    nothing = F.lit(0).cast("long")
    return rows.withColumn("name", name).select(
        "conv_id", "turns", "chars", F.lead(F.lit(True)).over(steps).isNull().alias("ends"),
        F.coalesce(F.sum("chars").over(earlier), nothing).alias("chars_before"),
        F.struct(F.coalesce(F.bit_xor("name.a").over(earlier), nothing).alias("a"),
                 F.coalesce(F.bit_xor("name.b").over(earlier), nothing).alias("b")).alias("before"))


def _count_nodes(blocks: DataFrame, sums: tuple[str, ...] = (), least: tuple[str, ...] = ()) -> DataFrame:
    """One row for each node below the root: ``n_convs``, the smallest ``conv_id``, and sums and minima over its members.

    ``chars_before`` are the code points above the node's own turn, ``goes_on``
    tells whether a member has further turns.
    """
    kept = [*[F.sum(c).alias(c) for c in ("n_convs", *sums)], *[F.min(c).alias(c) for c in ("conv_id", *least)],
            F.max("goes_on").alias("goes_on")]
    names = ["n_convs", *sums, "conv_id", *least]
    variants = (blocks.withColumn("n_convs", F.lit(1).cast("long")).withColumn("goes_on", ~F.col("ends"))
                .groupBy("before", "chars_before", "turns").agg(*kept))
    parting = variants.groupBy("before").agg((F.count("*") > 1).alias("parting"))

    def cell(i: Column) -> Column:
        above = F.slice("turns", F.lit(1), i - 1)
        return F.struct(
            F.element_at("turns", i)["place"].alias("depth"), _extend(F.col("before"), F.slice("turns", F.lit(1), i)).alias("node"),
            F.when(i == 1, F.col("before")).otherwise(_extend(F.col("before"), above)).alias("parent"),
            (F.col("chars_before") + F.aggregate(above, F.lit(0).cast("long"), lambda n, t: n + t["chars"])).alias("chars_before"),
            F.element_at("turns", i)["chars"].alias("chars"), ((i < F.size("turns")) | F.col("goes_on")).alias("goes_on"))

    cells = F.transform(F.sequence(F.lit(1), F.size("turns")), cell)
    place = ["depth", "node", "parent", "chars_before", "chars"]
    spread = variants.join(parting, "before").select("parting", *names, F.inline(cells))
    same = spread.where("NOT parting").select(*place, *names, "goes_on")
    return same.unionByName(spread.where("parting").groupBy(*place).agg(*kept))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> ConversationTree:
    """The tree of all distinct beginnings of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are taken in order of ``turn``, null first; rows with the same turn
    follow each other in an order that their content decides.  A null role or
    text is empty, and rows without a ``conv_id`` are left out.
    ``conversations`` (``conv_id``) may name conversations without any turn,
    which end at the root.  Without any conversation the tree is empty.

    ``nodes``: ``node`` (its name), ``conv_id`` (smallest member), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` and ``saved_chars``, the code points that need no second
    reading when every beginning is read once, summed over the subtree.
    """
    spark = turns.sparkSession
    folder = storage.fresh_dir(spark, "conversation-tree")
    blocks = storage.stage(turn_blocks(turns, block), f"{folder}/blocks")
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    ids = ids.where(F.col("conv_id").isNotNull()).distinct()

    # where each conversation starts to lead, and the code points that others hold before that
    first = _count_nodes(blocks)
    leads = first.groupBy("conv_id").agg(F.min("depth").alias("leads_from"), F.min("chars_before").alias("held"),
                                         F.max(F.when(~F.col("goes_on"), 1).otherwise(0)).cast("long").alias("n_leaves"))
    whole = blocks.groupBy("conv_id").agg(F.sum("chars").alias("whole"))
    never = F.lit((1 << 31) - 1)
    scalars = storage.stage(whole.join(leads, "conv_id", "left").select(
        "conv_id", F.coalesce("held", "whole").alias("held"), F.coalesce("n_leaves", F.lit(0)).cast("long").alias("n_leaves"),
        F.coalesce("leads_from", never).alias("leads_from")), f"{folder}/leads")

    measured = blocks.join(scalars, "conv_id").withColumn("least_held", F.col("held"))
    nodes = storage.stage(_count_nodes(measured, ("held", "n_leaves"), ("least_held", "leads_from")), f"{folder}/nodes")

    top = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).first()
    below = scalars.agg(F.sum("held").alias("saved"), F.sum("n_leaves").alias("leaves")).first()
    children = nodes.where("depth = 1").count()
    root = spark.range(1 if top["n_convs"] else 0).select(
        F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")).alias("node"),
        F.lit(top["conv_id"]).cast("long").alias("conv_id"), F.lit(0).alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
        F.lit(top["n_convs"]).alias("n_convs"), F.lit(children).cast("long").alias("n_children"),
        F.lit(below["leaves"] or 1).cast("long").alias("n_leaves"), F.lit(below["saved"] or 0).cast("long").alias("saved_chars"))

    # only where a conversation starts to lead does the parent have another one; other nodes look at themselves
    asks = nodes.withColumn("asks", F.when((F.col("leads_from") == F.col("depth")) & (F.col("depth") > 1), F.col("parent"))
                            .otherwise(F.col("node")))
    parents = nodes.select(F.col("node").alias("asks"), F.col("conv_id").alias("asked"))
    counts = nodes.where("depth > 1").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    saved = F.col("held") - F.col("least_held") - (F.col("n_convs") - 1) * F.col("chars_before")
    grown = asks.join(parents, "asks").join(counts, "node", "left").select(
        "node", "conv_id", "depth",
        F.when(F.col("depth") == 1, F.lit(top["conv_id"])).otherwise(F.col("asked")).cast("long").alias("parent_conv_id"),
        "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", saved.alias("saved_chars"))

    ends = blocks.where("ends").select("conv_id", _extend(F.col("before"), F.col("turns")).alias("node"))
    silent = ids.join(ends, "conv_id", "left_anti").select(
        "conv_id", F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")).alias("node"))
    return ConversationTree(root.unionByName(grown), ends.unionByName(silent))
