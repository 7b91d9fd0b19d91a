"""Cheapest repair of broken conversations.

A good conversation is empty or an optional system turn followed by user and
assistant turns in pairs.  Faults are found per turn; then the cheapest edits that
give a good conversation are found with Viterbi costs, backwards from the end.

A conversation of any length is cut into parts.  All parts start at once, from
guessed costs at their end; a part whose guess was wrong by more than a constant
runs again from its successor's result, only as far back as the outcome differs.
A few such passes make all costs right, since costs soon forget where they began.
Every part then follows the edits from each state it might start in, and one short
chain per conversation picks the true ones."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.common import discard, map_arrow, numbered, written

BLANKS = " \t\n\x0b\x0c\r"
#: States of a conversation so far: nothing, a system turn, a user turn last, an assistant turn last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NAMES = ["", "system", "user", "assistant"]
#: The state that an added turn leads to from each state.
NEXT = [USER, USER, ASSISTANT, USER]
DELETE, INSERT, KEEP, REROLE, UNFINISHED = 2, 5, 0, 1, 5
#: Costs at the end of a conversation: the turns that are still to be added.
END = [0, 2 * INSERT, INSERT, 0]
FAULTS = ["", "blank", "duplicate", "truncated"]


def moves(state: int, code: int) -> list[tuple[str, int, int]]:
    """Edits of one turn as (initial, cost, next state), by initial.

    ``code`` is four times the fault's number plus the state that the turn's own
    role leads to, 0 for other roles."""
    fault, own = divmod(code, 4)
    out = [("D", DELETE, state)]
    if fault in (0, 3):
        extra = UNFINISHED * (fault == 3)
        if own == NEXT[state] or own == SYSTEM and state == NOTHING:
            out.append(("K", KEEP + extra, own))
        out.append(("R", REROLE + extra, NEXT[state]))
    return out


MOVES = [[moves(state, code) for state in range(4)] for code in range(16)]


def costs_before(code: int, after: list[int]) -> list[int]:
    """Least costs from every state before a turn, given those after it."""
    best = [min(cost + after[to] for _, cost, to in MOVES[code][state]) for state in range(4)]
    for _ in range(3):
        best = [min(cost, INSERT + best[NEXT[state]]) for state, cost in enumerate(best)]
    return best


def level(costs: list[int]) -> list[int]:
    """Costs less their minimum: equal for vectors that differ by a constant."""
    return [c - min(costs) for c in costs]


def costs_at_start(codes: list[int], end: list[int]) -> list[int]:
    for code in reversed(codes):
        end = costs_before(code, end)
    return level(end)


def mended_start(codes: list[int], guessed: list[int], start: list[int], end: list[int]) -> list[int]:
    """The start costs for ``end``, given that ``guessed`` led to ``start``.

    Both run back side by side until they differ by a constant only."""
    for code in reversed(codes):
        guessed, end = costs_before(code, guessed), costs_before(code, end)
        if level(guessed) == level(end):
            return start
    return level(end)


def cheapest_edits(codes: list[int], end: list[int], state: int, last: bool) -> tuple[list[tuple[str, int]], int]:
    """The alphabetically first of the cheapest edits, each with the state after it, and
    their cost.  Turns missing at the very end are added only in the ``last`` part."""
    costs = [end]
    for code in reversed(codes):
        costs.append(costs_before(code, costs[-1]))
    edits, spent = [], 0
    for code, after, before in zip(codes, costs[-2::-1], costs[:0:-1]):
        while True:
            options = MOVES[code][state] + [("I", INSERT, NEXT[state])]
            letter, cost, to = min(o for o in options if before[state] == o[1] + (before if o[0] == "I" else after)[o[2]])
            edits.append((letter, to))
            spent, state = spent + cost, to
            if letter != "I":
                break
    while last and END[state]:
        state = NEXT[state]
        edits.append(("I", state))
        spent += INSERT
    return edits, spent


def _first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = [END if last else [0] * 4 for last in batch.column("last").to_pylist()]
        starts = [costs_at_start(c, e) for c, e in zip(batch.column("codes").to_pylist(), ends)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(ends, pa.list_(pa.int32())), pa.array(starts, pa.list_(pa.int32()))],
                                         ["conv_id", "part", "last", "end", "start"])


def _next_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("codes", "end", "start", "follows")))
        starts = [start if end == follows else mended_start(codes, end, start, follows) for codes, end, start, follows in rows]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], batch.column("follows"), pa.array(starts, pa.list_(pa.int32()))],
                                         ["conv_id", "part", "last", "end", "start"])


def _exits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state at the end of each part for every state at its start."""
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("codes", "end", "last")))
        exits = [[(cheapest_edits(codes, end, state, last)[0] or [("", state)])[-1][1] for state in range(4)] for codes, end, last in rows]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("part"), pa.array(exits, pa.list_(pa.int32()))],
                                         ["conv_id", "part", "exits"])


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The true start state of every part, from the parts' exits in order."""
    for batch in batches:
        parts, states = [], []
        for chain in batch.column(0).to_pylist():
            state = NOTHING
            for link in chain:
                parts.append(link["part"])
                states.append(state)
                state = link["exits"][state]
        yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int64()), pa.array(states, pa.int32())], ["part", "state"])


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        audits, costs, repaired = [], [], []
        for codes, end, last, state, turns in zip(*(batch.column(c).to_pylist() for c in ("codes", "end", "last", "state", "turns"))):
            edits, cost = cheapest_edits(codes, end, state, last)
            rest, out = iter(turns), []
            for letter, to in edits:
                turn = {"role": "", "text": ""} if letter == "I" else next(rest)
                if letter != "D":
                    out.append({"role": turn["role"] if letter == "K" else NAMES[to], "text": turn["text"]})
            audits.append("".join(letter for letter, _ in edits))
            costs.append(cost)
            repaired.append(out)
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("conv_id", "part", "turns")), pa.array(audits), pa.array(costs, pa.int64()), pa.array(repaired, kind)],
            ["conv_id", "part", "turns", "audit", "cost", "repaired"])


def conversation_parts(rows: DataFrame, part_turns: int) -> DataFrame:
    """``(conv_id, part, last, codes, turns)``: conversations in order, cut into parts.

    ``turns`` holds each turn with its first fault; ``part`` ascends over the table."""
    given = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"), F.monotonically_increasing_id().alias("tie"))
    placed = numbered(given, ["conv_id", "turn", "role", "text", "tie"], "ordered-turns")
    same = [F.xxhash64(F.lit(k), "role", "text").alias(f"same{k}") for k in range(2)]
    first = placed.select("conv_id", "row_number", *same).groupBy("conv_id", "same0", "same1").agg(F.min("row_number").alias("row_number"))
    trimmed = F.btrim("text", F.lit(BLANKS))
    own = F.substring("role", 1, 1)
    turns = placed.join(first.select("row_number", F.lit(True).alias("new")), "row_number", "left").withColumns({
        "fault": F.when(trimmed == "", 1).when(F.col("new").isNull(), 2).when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), 3).otherwise(0),
        "own": F.when(own == "s", SYSTEM).when(own == "u", USER).when(own == "a", ASSISTANT).otherwise(0)})
    cut = turns.groupBy("conv_id", F.floor(F.col("row_number") / part_turns).alias("cut")).agg(
        F.sort_array(F.collect_list(F.struct("row_number", "turn", "role", "text", "fault", "own"))).alias("turns"))
    after = F.lead("part").over(Window.partitionBy("conv_id").orderBy("part"))
    return cut.withColumn("part", F.col("turns")[0]["row_number"]).select(
        "conv_id", "part", after.isNull().alias("last"), F.transform("turns", lambda t: t.fault * 4 + t.own).alias("codes"),
        F.transform("turns", lambda t: F.struct(t.turn.alias("turn"), t.role.alias("role"), t.text.alias("text"), t.fault.alias("fault"))).alias("turns"))


def repair_conversations(rows: DataFrame, part_turns: int = 4096) -> DataFrame:
    """``(conv_id, part, turns, audit, cost, repaired)``: cheapest repairs, in parts.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not
    read.  A conversation's turns go by ``turn``, missing numbers first, then by role
    and text; a missing role or text is one blank.  Parts hold up to ``part_turns``
    turns and follow each other by ``part``.

    ``turns`` holds the turns as they were with the number of their first fault in
    ``FAULTS``: no visible character, role and text seen before, or an end without
    ``.``, ``!`` or ``?``.  ``audit`` names the edits in order: Keep is free, Rerole to
    user or assistant costs 1, Delete 2, Insert of an empty turn 5; blank and repeated
    turns must go, and an unfinished one that stays costs 5 more.  Of equally cheap
    edits the alphabetically first are taken.  Conversations without an id are one.
    An empty table gives an empty result.
    """
    parts = written(conversation_parts(rows, part_turns), "conversation-parts")
    codes = parts.select("part", "codes")
    schema = "conv_id {}, part long, last boolean, end array<int>, start array<int>".format(parts.schema["conv_id"].dataType.simpleString())
    costs = written(map_arrow(parts.select("conv_id", "part", "last", "codes"), _first_pass, schema), "part-costs")
    follows = F.coalesce(F.lead("start").over(Window.partitionBy("conv_id").orderBy("part")), F.array(*map(F.lit, END)))
    while not costs.withColumn("follows", follows).where("end != follows").isEmpty():
        again = costs.withColumn("follows", follows).join(codes, "part").select("conv_id", "part", "last", "codes", "end", "start", "follows")
        older, costs = costs, written(map_arrow(again, _next_pass, schema), "part-costs")
        discard(older)
    known = costs.select("part", "end")
    exits = map_arrow(parts.select("conv_id", "part", "last", "codes").join(known, "part"), _exits,
                      schema.split(",")[0] + ", part long, exits array<int>")
    chains = exits.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "exits"))).alias("chain"))
    states = map_arrow(chains.select("chain"), _chained, "part long, state int")
    traced = parts.join(known, "part").join(states, "part").select("conv_id", "part", "last", "codes", "turns", "end", "state")
    kept = "array<struct<role:string,text:string>>"
    return map_arrow(traced, _repaired, f"{schema.split(',')[0]}, part long, turns {traced.schema['turns'].dataType.simpleString()}, "
                                        f"audit string, cost long, repaired {kept}")
