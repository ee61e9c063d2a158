"""Repair conversations whose turns are missing, doubled, cut off or under the wrong role.

A sound conversation is an optional system turn followed by user and
assistant turns in alternation.  Its roles are thus one of the strings "",
"ua", "uaua", ... with or without an "s" in front.  The turns of a
conversation are aligned to these targets of every feasible length by edit
distance, and the cheapest list of edits is kept.

All targets without "s" are endings of one long alternation, so one table
holds the cost of each row for each number of symbols still to come, and
every length is read off its first row.  A quick repair gives an upper bound,
and only cells within that bound's reach are filled.  Every ``sqrt(n)``-th row
is kept; those between are computed again when the edits are traced.

Scale: faults are found with DataFrame functions.  Only one letter a turn is
gathered for each conversation; texts stay in rows of their own.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, CHANGE, CUT = 3, 2, 2, 1
ROLES = {"u": "user", "a": "assistant"}
#: A character that is no white space, and whether the last one of a text ends a sentence.
VISIBLE = r"[^\x20\x09-\x0D]"
COMPLETE = r"[.!?][\x20\x09-\x0D]*\z"
FAR = np.int64(1) << 40


def mark_faults(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 1), ``turn``, ``role``, ``text`` and ``fault`` of every turn.

    Turns are taken in order of ``turn`` (null first), then role and text; null
    roles and texts are empty.  ``fault`` is the first that applies: ``blank``
    (nothing but white space), ``duplicate`` (role and text occurred before in
    the conversation), ``truncated`` (doesn't end with a full stop, question
    or exclamation mark), or null.
    """
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = rows.withColumn("place", F.row_number().over(order))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    return placed.withColumn("again", again).select(
        "conv_id", "place", "turn", "role", "text",
        F.when(~F.col("text").rlike(VISIBLE), "blank").when(F.col("again"), "duplicate")
        .when(~F.col("text").rlike(COMPLETE), "truncated").alias("fault"))


def plan_edits(marked: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation of ``mark_faults``.

    ``gaps`` (turn numbers missing between the first and the last), ``blank``,
    ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles may not
    follow each other), ``cost``, ``audit`` (one letter an edit: Keep, Rerole,
    Delete, Insert) and ``edits``, for each turn the edits up to and including
    its own, then those after the last; I and R are followed by the new role's
    initial.  Blank and duplicate turns are always deleted.  Of equally cheap
    repairs the one whose audit sorts first is taken.
    """
    initial = F.substring("role", 1, 1)
    pair = F.concat(F.lag(initial).over(Window.partitionBy("conv_id").orderBy("place")), initial)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    coded = marked.select(
        "conv_id", "turn", "place", "fault", (~pair.isin("su", "ua", "au")).alias("illegal"),
        F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault").isNotNull(), F.upper(letter))
        .otherwise(letter).alias("code"))
    gathered = coded.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "code"))), lambda t: t["code"]), "").alias("codes"))
    planned = gathered.withColumn("plan", F.arrow_udf(_plans, "cost long, edits array<string>")("codes"))
    return planned.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", F.col("plan.cost").alias("cost"),
                          F.regexp_replace(F.array_join("plan.edits", ""), "[a-z]", "").alias("audit"), F.col("plan.edits").alias("edits"))


def apply_edits(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``place`` and ``step`` (their order), ``role`` and ``text`` (empty where inserted)."""
    steps = plans.select("conv_id", F.posexplode("edits").alias("before", "edit")).select(
        "conv_id", (F.col("before") + 1).alias("place"), "edit")
    joined = steps.where("edit <> 'D'").join(marked.select("conv_id", "place", "role", "text"), ["conv_id", "place"], "left")
    said = F.transform(F.regexp_extract_all("edit", F.lit("([IR][ua]|K)"), F.lit(1)), lambda e, i: F.struct(
        i.alias("step"),
        F.when(e == "K", F.col("role")).when(e.endswith("u"), ROLES["u"]).otherwise(ROLES["a"]).alias("role"),
        F.when(e.startswith("I"), "").otherwise(F.col("text")).alias("text")))
    return joined.select("conv_id", "place", F.inline(said))


def _plans(codes: pa.Array) -> pa.Array:
    found = [_remembered(c) if len(c) <= 64 else cheapest_edits(c) for c in codes.to_pylist()]
    cost, edits = zip(*found, strict=True) if found else ((), ())
    return pa.StructArray.from_arrays([pa.array(cost, pa.int64()), pa.array(edits, pa.list_(pa.string()))], ["cost", "edits"])


def _quick_cost(codes: str) -> int:
    """What one left-to-right repair costs beyond deleting faulty turns: an upper bound for the best."""
    cost = symbols = 0
    live = [c.lower() for c in codes if c != "-"]
    headed = live[:1] == ["s"]
    for c in live[headed:]:
        if c not in ROLES:
            cost += CHANGE
        elif c != "ua"[symbols % 2]:
            cost, symbols = cost + INSERT, symbols + 1
        symbols += 1
    return cost + INSERT * (symbols % 2) + 2 * INSERT * (headed and symbols == 0)


class _Alignment:
    """Costs of aligning the turns from each row on with the last symbols of "...uaua".

    Row ``i`` is an array over the number of symbols still to come, from
    ``first[i]`` on; symbols outside it can't be part of a cheapest repair.
    """

    def __init__(self, codes: str) -> None:
        self.codes, n = codes, len(codes)
        self.reach = _quick_cost(codes) // 2 + 1
        live = np.array([c != "-" for c in codes], np.int64)
        self.first = np.append(live[::-1].cumsum()[::-1], 0) - self.reach
        self.step = max(1, int(n ** 0.5))
        steps = np.arange(2 * self.reach + 1)
        row = np.where(steps + self.first[n] >= 0, INSERT * (steps + self.first[n]), FAR)
        self.kept, self.headed = {n: row}, np.full(n + 2, FAR)
        for i in range(n - 1, -1, -1):
            after, row = row, self._above(i, row)
            self.headed[i] = min(self.headed[i + 1] + DELETE, FAR)
            if codes[i] in "sS":
                symbols = steps + self.first[i + 1]
                pairs = after[(symbols >= 2) & (symbols % 2 == 0)]
                self.headed[i] = min(self.headed[i], pairs.min(initial=FAR) + CUT * codes[i].isupper())
            if i % self.step == 0:
                self.kept[i] = row
        self.rows: dict[int, np.ndarray] = {}

    def _above(self, i: int, below: np.ndarray) -> np.ndarray:
        """Row ``i`` from row ``i + 1``."""
        code = self.codes[i]
        if code == "-":
            return np.minimum(below + DELETE, FAR)
        symbols = np.arange(len(below)) + self.first[i]
        own = {"u": symbols % 2 == 0, "a": symbols % 2 == 1}.get(code.lower(), np.zeros(len(below), bool))
        best = np.minimum(np.append(below[1:], FAR) + DELETE, below + np.where(own, 0, CHANGE) + CUT * code.isupper())
        best[symbols < 1] = np.append(below[1:], FAR)[symbols < 1] + DELETE
        best[symbols < 0] = FAR
        slope = INSERT * np.arange(len(below))
        return np.minimum(np.minimum.accumulate(best - slope) + slope, FAR)

    def row(self, i: int) -> np.ndarray:
        if i not in self.rows and i not in self.kept:
            at = min(-(-i // self.step) * self.step, len(self.codes))
            self.rows = {}
            while at > i - i % self.step + 1:
                at -= 1
                self.rows[at] = self._above(at, self.rows.get(at + 1, self.kept.get(at + 1)))
        return self.kept[i] if i in self.kept else self.rows[i]

    def cost(self, i: int, symbols: int) -> int:
        at = symbols - self.first[i]
        return int(self.row(i)[at]) if symbols >= 0 and 0 <= at <= 2 * self.reach else int(FAR)


def cheapest_edits(codes: str) -> tuple[int, list[str]]:
    """Cost of the cheapest repair, and its edits before and at each turn, then after the last.

    ``codes`` has a letter for each turn: ``s``, ``u``, ``a`` or ``x`` (any
    other role), in capitals where truncated, and ``-`` where it must go.
    Repairs of equal cost are traced side by side, taking the edit that sorts
    first at every step.
    """
    n, table = len(codes), _Alignment(codes)
    starts = np.arange(2 * table.reach + 1) + table.first[0]
    even = [int(q) for q in starts if q >= 0 and q % 2 == 0]
    best = min([int(table.headed[0]), *[table.cost(0, q) for q in even]])
    open_ends = [q for q in even if table.cost(0, q) == best]
    waiting = table.headed[0] == best  # for a system turn that stays in front
    edits, i, left = [""], 0, best
    while not (i == n and 0 in open_ends):
        code = codes[i] if i < n else ""
        gone = [q for q in open_ends if i < n and table.cost(i + 1, q) + DELETE == left]
        still = bool(waiting and table.headed[i + 1] + DELETE == left)
        added = [q - 1 for q in open_ends if table.cost(i, q - 1) + INSERT == left]
        cut = CUT * code.isupper()
        if gone or still:
            open_ends, waiting, left, edit = gone, still, left - DELETE, "D"
        elif added:
            edits[-1] += "I" + "au"[added[0] % 2]
            open_ends, waiting, left = added, False, left - INSERT
            continue
        else:
            same = [q - 1 for q in open_ends if code.lower() == "au"[(q - 1) % 2] and table.cost(i + 1, q - 1) + cut == left]
            if waiting and code in "sS":
                ends = np.arange(2 * table.reach + 1) + table.first[i + 1]
                same += [int(q) for q in ends if q >= 2 and q % 2 == 0 and table.cost(i + 1, int(q)) + cut == left]
            if same:
                open_ends, left, edit = same, left - cut, "K"
            else:
                edit = "R" + "au"[(open_ends[0] - 1) % 2]
                open_ends = [q - 1 for q in open_ends if table.cost(i + 1, q - 1) + CHANGE + cut == left]
                left -= CHANGE + cut
            waiting = False
        edits[-1] += edit
        edits.append("")
        i += 1
    return best, edits


_remembered = lru_cache(maxsize=200_000)(cheapest_edits)
