"""Repair of conversations whose turns are missing, repeated or out of turn.

A repaired conversation is empty, or a system turn at most, followed by user
and assistant turns in alternation that end with an assistant.  Among all ways
to get there by keeping, rewording the role of, deleting and inserting turns,
the cheapest is taken.

The cheapest edits follow from costs worked out backwards: for every turn and
every state before it (what came last), the least cost of the rest.  A long
conversation is cut into chunks that are worked on in parallel (Viterbi by rank
convergence).  Each chunk but the last starts from a guess, the same cost for
every state after it.  Then the real costs after each chunk are those before
the next one, and chunks that started from others run again.  Only differences
between states matter, and these soon stop depending on the guess, so that a
repeated run ends where old and new costs differ by a constant.  With the right
costs after each chunk, edits are read off forwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solvestats.llm.steps import written

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# A chunk holds up to 2 ** 16 turns.
CHUNK_BITS = 16
# How much of a text decides in which part of the table its turn is sorted.
SORTED_PREFIX = 64

# States: nothing yet, after a system, user and assistant turn.  The turn that
# has to come next, and the state after it.
_NEXT = ("user", "user", "assistant", "user")
_AFTER = (2, 2, 3, 2)
# What is still to be inserted at the end of a conversation.
_END = (0, 2 * INSERT, INSERT, 0)
_GUESS = (0, 0, 0, 0)

_SPACE = r"\x20\x09-\x0D"
_SEGMENT = ["conv_id", "chunk"]


def _keeps_to(state: int, initial: str) -> int | None:
    if state == 0 and initial == "s":
        return 1
    return _AFTER[state] if initial == _NEXT[state][0] else None


@lru_cache(maxsize=1 << 16)
def _before(after: tuple, initial: str, fault: str) -> tuple:
    """Costs before a turn, for every state, from those after it."""
    costs = [DELETE + c for c in after]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault == "truncated" else 0
        for state in range(4):
            costs[state] = min(costs[state], REROLE + extra + after[_AFTER[state]])
            kept = _keeps_to(state, initial)
            if kept is not None:
                costs[state] = min(costs[state], extra + after[kept])
    costs[2], costs[3] = min(costs[2], INSERT + costs[3]), min(costs[3], INSERT + costs[2])
    return min(costs[0], INSERT + costs[2]), min(costs[1], INSERT + costs[2]), costs[2], costs[3]


def _levelled(costs: tuple) -> tuple:
    """Costs without what is common to all states."""
    least = min(costs)
    return tuple(c - least for c in costs)


@lru_cache(maxsize=1 << 16)
def _edits(after: tuple, state: int, initial: str, fault: str) -> tuple[str, int]:
    """The first letters of the cheapest edits up to and including a turn, and
    the state after it.  Of equally cheap ones the first in the alphabet."""
    costs, letters = _before(after, initial, fault), ""
    while costs[state] != DELETE + after[state]:
        if costs[state] == INSERT + costs[_AFTER[state]]:
            letters, state = letters + "I", _AFTER[state]
            continue
        extra = TRUNCATED if fault == "truncated" else 0
        kept = _keeps_to(state, initial)
        if kept is not None and costs[state] == extra + after[kept]:
            return letters + "K", kept
        return letters + "R", _AFTER[state]
    return letters + "D", state


def _in_segments(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple[tuple, list[tuple]]]:
    """The turns of one conversation and chunk at a time."""
    turns = (turn for batch in batches for turn in zip(*(batch[c].to_pylist() for c in [*_SEGMENT, *columns])))
    for key, own in groupby(turns, key=itemgetter(0, 1)):
        yield key, [turn[2:] for turn in own]


def _together(turns: DataFrame) -> DataFrame:
    return turns.repartition("chunk").sortWithinPartitions("place")


def _ordered(turns: DataFrame) -> DataFrame:
    """Distinct turns with how often each occurs, numbered in order.

    ``place`` rises from turn to turn and from conversation to conversation;
    the table is sorted in parts, so no conversation has to fit into a task.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    parts = counted.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, SORTED_PREFIX))
    return written(parts.sortWithinPartitions("conv_id", "turn", "role", "text")
                   .withColumn("place", F.monotonically_increasing_id()), "ordered_turns")


def _judged(ordered: DataFrame) -> DataFrame:
    """Every turn's first fault, without its text."""
    said = ordered.select("conv_id", "role", F.sha2("text", 256).alias("said"), "place")
    first = said.groupBy("conv_id", "role", "said").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    fault = (F.when(~F.col("text").rlike(f"[^{_SPACE}]"), "blank")
             .when(F.col("is_first").isNull(), "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{_SPACE}]*\z"), "truncated").otherwise(""))
    return written(ordered.join(first, "place", "left").select(
        "conv_id", F.shiftright("place", CHUNK_BITS).alias("chunk"), "place", "turn", "copies",
        F.substring("role", 1, 1).alias("initial"), fault.alias("fault")), "judged_turns")


def _cost_ends(turns: DataFrame) -> DataFrame:
    """Costs after, and state before, each chunk of conversations that have several."""
    chunks = turns.select(*_SEGMENT).distinct()
    order = Window.partitionBy("conv_id").orderBy("chunk")
    several = chunks.withColumn("next", F.lead("chunk").over(order)).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("conv_id")))
    guess, end = (F.array(*map(F.lit, costs)) for costs in (_GUESS, _END))
    links = written(several.filter("n > 1").select(
        *_SEGMENT, "next", F.when(F.col("next").isNull(), end).otherwise(guess).alias("after")), "long_conversations")
    if links.isEmpty():
        return links.select(*_SEGMENT, "after", F.lit(0).alias("state"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (conv, chunk), own in _in_segments(batches, ["initial", "fault", "after", "old", "old_before"]):
            costs, (old, known) = tuple(own[0][2]), own[0][3:]
            old = old and tuple(old)
            for initial, fault, *_ in reversed(own):
                if costs == old:
                    # From here on everything is as in the run before.
                    costs = tuple(known)
                    break
                costs = _levelled(_before(costs, initial, fault))
                old = old and _levelled(_before(old, initial, fault))
            yield pa.RecordBatch.from_pylist([{"conv_id": conv, "chunk": chunk, "before": list(costs)}], schema=found)

    found = pa.schema([("conv_id", pa.int64()), ("chunk", pa.int64()), ("before", pa.list_(pa.int32()))])
    same = [F.col("t.conv_id").eqNullSafe(F.col("s.conv_id")), F.col("t.chunk") == F.col("s.chunk")]

    def with_turns(segments: DataFrame) -> DataFrame:
        joined = turns.alias("t").join(segments.alias("s"), same)
        return _together(joined.select("t.*", *[f"s.{c}" for c in segments.columns if c not in _SEGMENT]))

    none = F.lit(None).cast("array<int>")
    state = links.select(*_SEGMENT, "next", "after", none.alias("old"), none.alias("old_before"))
    todo, done = state, None
    while True:
        ran = with_turns(todo.drop("next")).mapInArrow(run, "conv_id long, chunk long, before array<int>")
        now = state.alias("t").join(ran.alias("s"), same, "left").select(
            "t.conv_id", "t.chunk", "t.next", "t.after", F.coalesce("s.before", "t.old_before").alias("before"))
        now = written(now.withColumn("real", F.coalesce(F.lead("before").over(order), end)), "chunk_costs")
        state = now.select(*_SEGMENT, "next", F.col("real").alias("after"), F.col("after").alias("old"), F.col("before").alias("old_before"))
        todo = state.filter("after <> old")
        if todo.isEmpty():
            break

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The state after a chunk for each state before it."""
        for (conv, chunk), own in _in_segments(batches, ["initial", "fault", "copies", "after"]):
            costs, states = _costs_after([turn[:3] for turn in own], tuple(own[0][3])), [0, 1, 2, 3]
            for after, (initial, fault, *_) in zip(costs, own):
                states = [_edits(after, s, initial, fault)[1] for s in states]
            yield pa.RecordBatch.from_pylist([{"conv_id": conv, "chunk": chunk, "states": states}], schema=ways)

    def chain(table: pa.Table) -> pa.Table:
        state, states = 0, []
        table = table.sort_by("chunk")
        for way in table["states"].to_pylist():
            states.append(state)
            state = way[state]
        return table.drop_columns("states").append_column("state", pa.array(states, pa.int32()))

    ways = pa.schema([("conv_id", pa.int64()), ("chunk", pa.int64()), ("states", pa.list_(pa.int32()))])
    ended = state.select(*_SEGMENT, "after")
    steps = with_turns(ended).mapInArrow(walk, "conv_id long, chunk long, states array<int>")
    entered = steps.groupBy("conv_id").applyInArrow(chain, "conv_id long, chunk long, state int")
    return written(ended.alias("t").join(entered.alias("s"), same).select("t.*", "s.state"), "chunk_states")


def _costs_after(turns: list[tuple], end: tuple) -> list[tuple]:
    """Costs after each turn, given those after the last."""
    costs = [end]
    for initial, fault, *_ in reversed(turns[1:]):
        costs.append(_levelled(_before(costs[-1], initial, fault)))
    return costs[::-1]


_EDIT_SCHEMA = ("conv_id long, chunk long, place long, edits string, inserted array<string>, role string, "
                "appended array<string>, cost long, illegal long")
_EDIT_ARROW = pa.schema([
    ("conv_id", pa.int64()), ("chunk", pa.int64()), ("place", pa.int64()), ("edits", pa.string()), ("inserted", pa.list_(pa.string())),
    ("role", pa.string()), ("appended", pa.list_(pa.string())), ("cost", pa.int64()), ("illegal", pa.int64())])


def _trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cheapest edits of every turn."""
    rows: list[dict] = []
    for (conv, chunk), own in _in_segments(batches, ["initial", "fault", "copies", "place", "after", "state", "is_last"]):
        end, state, is_last = tuple(own[0][4]), own[0][5], own[0][6]
        before = ""
        for after, (initial, fault, copies, place, *_) in zip(_costs_after([t[:3] for t in own], end), own):
            letters, reached = _edits(after, state, initial, fault)
            inserted = []
            for _ in letters[:-1]:
                inserted.append(_NEXT[state])
                state = _AFTER[state]
            edit = letters[-1]
            role = _NEXT[state] if edit == "R" else "" if edit == "K" else None
            cost = INSERT * len(inserted) + DELETE * (copies - 1) + {"D": DELETE, "K": 0, "R": REROLE}[edit]
            cost += TRUNCATED * (edit != "D" and fault == "truncated")
            illegal = copies - 1 + (before != "" and before + initial not in ("su", "ua", "au"))
            rows.append({"conv_id": conv, "chunk": chunk, "place": place, "edits": letters + "D" * (copies - 1), "inserted": inserted,
                         "role": role, "appended": [], "cost": cost, "illegal": illegal})
            # A role without letters still parts its neighbours.
            state, before = reached, initial or " "
        while is_last and state in (1, 2):
            last = rows[-1]
            last["edits"] += "I"
            last["appended"].append(_NEXT[state])
            last["cost"] += INSERT
            state = _AFTER[state]
        if len(rows) >= 4096:
            yield pa.RecordBatch.from_pylist(rows, schema=_EDIT_ARROW)
            rows = []
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema=_EDIT_ARROW)


class RepairedConversations:
    """The cheapest repair of every conversation in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Turns are taken in order of ``turn`` (nulls first), then role
    and text.  A null role or text counts as a space, and rows without a
    conv_id form one conversation.

    A turn is at fault if it is blank, repeats the role and text of an earlier
    one, or ends without ``.``, ``!`` or ``?``; the first of these counts.
    Blank and repeated turns are deleted, and keeping one of the last kind has
    its price.
    """

    def __init__(self, turns: DataFrame):
        self._turns = _ordered(turns)
        self._judged = _judged(self._turns)
        ends = _cost_ends(self._judged)
        last = F.array(*map(F.lit, _END))
        placed = self._judged.alias("t").join(
            ends.alias("s"), [F.col("t.conv_id").eqNullSafe(F.col("s.conv_id")), F.col("t.chunk") == F.col("s.chunk")], "left"
        ).select("t.*", F.coalesce("s.after", last).alias("after"), F.coalesce("s.state", F.lit(0)).alias("state"))
        finals = ends.groupBy("conv_id").agg(F.max("chunk").alias("final"))
        placed = placed.alias("t").join(finals.alias("s"), F.col("t.conv_id").eqNullSafe(F.col("s.conv_id")), "left").select(
            "t.*", F.coalesce(F.col("t.chunk") == F.col("s.final"), F.lit(True)).alias("is_last"))
        self._edits = written(_together(placed).mapInArrow(_trace, _EDIT_SCHEMA), "turn_edits")

    def audit(self) -> DataFrame:
        """One row per conversation: missing turn numbers (``gaps``), turns by
        fault, neighbours that should not follow each other (``illegal``), and
        the ``cost`` and first letters (``audit``) of its edits: Delete, Insert,
        Keep and Rerole."""
        def in_order(piece: str, key: str):
            return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(key, piece))), lambda x: x[piece]), "")

        # Chunks are put together before conversations, so that little is sorted at a time.
        edits = self._edits.groupBy(*_SEGMENT).agg(in_order("edits", "place").alias("edits"), F.sum("cost").alias("cost"),
                                                   F.sum("illegal").alias("illegal"))
        ends = self._judged.groupBy(*_SEGMENT).agg(F.min_by("initial", "place").alias("first"), F.max_by("initial", "place").alias("last"))
        before = F.lag("last").over(Window.partitionBy("conv_id").orderBy("chunk"))
        seams = ends.withColumn("seam", F.concat(before, "first")).groupBy("conv_id").agg(
            F.count_if(~F.col("seam").isin("su", "ua", "au")).alias("seams"))
        edited = edits.groupBy("conv_id").agg(in_order("edits", "chunk").alias("audit"), F.sum("cost").alias("cost"), F.sum("illegal").alias("illegal"))

        def turns_with(fault: str, copies) -> F.Column:
            return F.coalesce(F.sum(F.when(F.col("fault") == fault, copies)), F.lit(0))

        again = F.sum(F.when(F.col("fault") != "blank", F.col("copies") - 1).otherwise(0))
        faults = self._judged.groupBy("conv_id").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
            turns_with("blank", F.col("copies")).alias("blank"), (turns_with("duplicate", F.lit(1)) + again).alias("duplicate"),
            turns_with("truncated", F.lit(1)).alias("truncated"))

        def own(other: str):
            return F.col("f.conv_id").eqNullSafe(F.col(f"{other}.conv_id"))

        return faults.alias("f").join(edited.alias("e"), own("e")).join(seams.alias("s"), own("s")).select(
            "f.*", (F.col("e.illegal") + F.col("s.seams")).alias("illegal"), "e.cost", "e.audit")

    def turns(self) -> DataFrame:
        """The repaired turns: ``conv_id``, ``place`` and ``nth``, which put them
        in order, ``role`` and ``text`` (empty in inserted turns)."""
        edits = self._edits.filter(F.col("role").isNotNull() | (F.size("inserted") + F.size("appended") > 0)).withColumnRenamed("role", "new_role")
        rows = edits.drop("conv_id").join(self._turns, "place")

        def added(roles: str):
            return F.transform(roles, lambda r: F.struct(r.alias("role"), F.lit("").alias("text")))

        own = F.when(F.col("new_role").isNotNull(), F.array(F.struct(
            F.when(F.col("new_role") == "", F.col("role")).otherwise(F.col("new_role")).alias("role"), "text")))
        turns = F.concat(added("inserted"), F.coalesce(own, F.array().cast("array<struct<role:string,text:string>>")), added("appended"))
        return rows.select("conv_id", "place", F.posexplode(turns).alias("nth", "said")).select("conv_id", "place", "nth", "said.role", "said.text")
