"""Conversation structure repair: the cheapest edits that give every conversation a valid order of roles.

A valid conversation is empty, or holds an optional system turn and then pairs
of a user and an assistant turn.  Spark finds each turn's faults with windows
and writes a conversation as one letter per turn.  A generalised LR parser reads
these letters: where a turn doesn't fit, it follows all edits at once (keep,
give another role, delete, insert), each with its cost, over one stack whose
branches merge when their tops are equal, the cheapest staying.  Its result, one
letter per edit, is joined to the turns again, so texts never pass through Python.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: Where a turn leads from each stack top.  The grammar is: dialogue = [s] pairs | nothing; pairs = [pairs] u a.
SHIFT = {"start": {"s": "system", "u": "user"}, "system": {"u": "user"}, "user": {"a": "pair"},
         "pairs": {"u": "next user"}, "next user": {"a": "next pair"}}
#: Complete pairs: how many entries they take off the stack, and the state that they lead to from the entry below.
REDUCE = {"pair": 2, "next pair": 3}
GOTO = {"start": "pairs", "system": "pairs"}
ACCEPT = ("start", "pairs")
SPACES = " \t\n\x0b\f\r"


class _Top:
    """A stack top: its state, the entry below it, and the cheapest edits that lead here.

    ``order`` compares the edits of tops after the same turn: by cost, then by the text of the edits.
    """

    __slots__ = ("below", "cost", "edits", "rank", "since", "state")

    def __init__(self, state, below, cost, edits, rank, since=""):
        self.state, self.below, self.cost = state, below, cost
        #: edits up to the last turn, as a chain; their rank among those of all tops; the edits since then
        self.edits, self.rank, self.since = edits, rank, since

    def order(self):
        return self.cost, self.rank, self.since

    def shifted(self, role: str, edit: str, extra: int = 0) -> _Top | None:
        state, below = SHIFT[self.state].get(role), self
        if state is None:
            return None
        if state in REDUCE:
            for _ in range(REDUCE[state] - 1):
                below = below.below
            state = GOTO[below.state]
        return _Top(state, below, self.cost + COST[edit] + extra, self.edits, self.rank, self.since + edit)


def _merge(tops: dict[str, _Top], top: _Top | None) -> bool:
    """Keep the better of two equal stack tops; tell whether the new one is."""
    if top is None or (top.state in tops and tops[top.state].order() <= top.order()):
        return False
    tops[top.state] = top
    return True


def _with_inserts(tops: dict[str, _Top]) -> dict[str, _Top]:
    """The stack tops, and those that inserted turns lead to."""
    tops, fresh = dict(tops), list(tops.values())
    while fresh:
        fresh = [new for top in fresh for role in "ua" if _merge(tops, new := top.shifted(role, INSERT))]
    return tops


def cheapest_edits(turns: str) -> tuple[int, str]:
    """The least cost of a repair, and its edits; of equal costs, the edits that sort first.

    ``turns`` has one letter per turn: the initial of its role, in upper case if its text is cut short
    (which costs 1 unless it is deleted), or x if the turn must go.
    """
    tops = {"start": _Top("start", None, 0, None, 0)}
    for turn in turns:
        after: dict[str, _Top] = {}
        for top in _with_inserts(tops).values():
            _merge(after, _Top(top.state, top.below, top.cost + COST[DELETE], top.edits, top.rank, top.since + DELETE))
            if turn != "x":
                cut = int(turn.isupper())
                _merge(after, top.shifted(turn.lower(), KEEP, cut))
                for role in "ua":
                    _merge(after, top.shifted(role, REROLE, cut))
        ranked = sorted(after.values(), key=lambda top: (top.rank, top.since))
        for rank, top in enumerate(ranked):
            top.edits, top.rank, top.since = (top.edits, top.since), rank, ""
        tops = after
    best = min((top for top in _with_inserts(tops).values() if top.state in ACCEPT), key=_Top.order)
    parts, chain = [best.since], best.edits
    while chain:
        chain, part = chain
        parts.append(part)
    return best.cost, "".join(reversed(parts))


def _edits(turns: pd.Series) -> pd.DataFrame:
    known = {t: cheapest_edits(t) for t in turns.unique()}
    return pd.DataFrame([known[t] for t in turns], columns=["cost", "audit"])


def _faults(turns: DataFrame) -> DataFrame:
    """Number each conversation's turns from 1 (place), and name the first fault of each."""
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    last = F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    return (rows.withColumn("place", F.row_number().over(in_order))
            .withColumn("fault", F.when(last == "", "blank")
                        .when(F.row_number().over(same) > 1, "duplicate")
                        .when(~last.isin(".", "!", "?"), "truncated")))


def _letter() -> Column:
    """A turn as the parser reads it; roles of other kinds are o."""
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return (F.when(F.col("fault").isin("blank", "duplicate"), "x")
            .when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial))


def repair_turns(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair conversations: (one row per conversation, one row per turn of the repaired conversations).

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.  A conversation's turns stand in
    the order of turn (nulls first), then role and text; a null role or text counts as one space.  The first
    result has conv_id, gaps (turn numbers missing between the first and the last), blank, duplicate,
    truncated (turns with each fault), illegal (neighbours whose roles can't follow each other), cost and
    audit (K keep, R give another role, D delete, I insert).  The second has conv_id, place, edit, turn, role and
    text; inserted turns are empty and have no turn.  A conversation without valid turns keeps none.
    """
    rows = _faults(turns)
    before = F.lag(F.substring("role", 1, 1)).over(Window.partitionBy("conv_id").orderBy("place"))
    pair = F.concat(before, F.substring("role", 1, 1))
    checked = rows.withColumn("illegal", F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)))
    letters = F.array_join(F.array_sort(F.collect_list(F.struct("place", _letter().alias("letter"))))["letter"], "")
    found = (checked.groupBy("conv_id").agg(
                 F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long").alias("gaps"),
                 *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
                 F.count_if("illegal").alias("illegal"), letters.alias("letters"))
             .withColumn("edits", F.pandas_udf(_edits, "cost long, audit string")("letters"))
             .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "edits.cost", "edits.audit"))
    return found, _apply(rows, found)


def _apply(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Carry out the edits: each one but an insertion takes the conversation's next turn."""
    edits = found.select("conv_id", F.posexplode(F.split("audit", "")).alias("step", "edit"))
    so_far = Window.partitionBy("conv_id").orderBy("step")
    steps = edits.filter("edit != ''").withColumn("source", F.when(F.col("edit") != INSERT, F.count_if(F.col("edit") != INSERT).over(so_far)))
    source = rows.select(F.col("conv_id").alias("_conv"), F.col("place").alias("source"), "turn", "role", "text")
    joined = steps.join(source, F.col("conv_id").eqNullSafe(F.col("_conv")) & (steps["source"] == source["source"]), "left")
    kept = joined.filter(F.col("edit") != DELETE).withColumn("place", F.row_number().over(so_far))
    system = F.max((F.col("place") == 1) & (F.col("edit") == KEEP) & F.col("role").startswith("s")).over(Window.partitionBy("conv_id"))
    due = F.when((F.col("place") - system.cast("int")) % 2 == 1, "user").otherwise("assistant")
    return kept.select("conv_id", "place", "edit", "turn", F.when(F.col("edit") == KEEP, F.col("role")).otherwise(due).alias("role"),
                       F.coalesce("text", F.lit("")).alias("text"))
