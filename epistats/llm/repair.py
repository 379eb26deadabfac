"""Repairs the structure of conversations with the cheapest edits, found by divide and conquer.

A well-formed conversation is an optional system turn, then user and assistant in
turn, the assistant last; or nothing at all. After any turn, all that matters
for the rest is which of four states the conversation is in. So the cheapest costs
of the first half, one for each state, and those of the second half, worked out
backwards, tell where the best repair crosses the middle; each half is then solved
in the same way (Hirschberg's method), which needs no table of all turns.

The same four costs let a conversation be cut over several tasks: each reports what
its stretch costs from any state to any other, and gets back where it begins and ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistats.session import shared_folder

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
_NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLE = {USER: "user", ASSISTANT: "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
_NEVER = 1 << 60
# What it costs to end a conversation in each state, and the turns that this inserts.
_ENDINGS = [0, 2 * INSERT, INSERT, 0]

Vector = list[tuple[int, int]]
"""For each state the cheapest cost to get there, and the place of that way's audit among the four in ASCII order."""


@cache
def _steps(initial: str, truncated: bool) -> list[list[tuple[int, str]]]:
    """For a turn, the cheapest edits from each state to each other: their cost and letters, ties by ASCII order.

    Turns are inserted before the edit of the next one, so no step's letters begin another's.
    """
    steps = [[(_NEVER, "")] * len(STATES) for _ in STATES]
    for begin in STATES:
        state, extra = begin, TRUNCATED if truncated else 0
        for inserted in range(3):
            keeps = {"s": SYSTEM if state == NOTHING else None, "u": USER if state != USER else None, "a": ASSISTANT if state == USER else None}.get(initial)
            for end, cost, letter in ((state, DELETE, "D"), (keeps, extra, "K"), (_NEXT[state], REROLE + extra, "R")):
                if end is not None:
                    steps[begin][end] = min(steps[begin][end], (INSERT * inserted + cost, "I" * inserted + letter))
            state = _NEXT[state]
    return steps


def _starting(state: int) -> Vector:
    return [(0 if s == state else _NEVER, s) for s in STATES]


def _through(before: Vector, costs: list[list[tuple[int, object]]]) -> tuple[Vector, list[int]]:
    """The vector after a step (or a stretch) with ``costs`` from each state to each other, and the state each way came from."""
    ways = [min((before[a][0] + costs[a][b][0], before[a][1], costs[a][b][1], a) for a in STATES) for b in STATES]
    order = sorted(STATES, key=lambda b: (ways[b][0] >= _NEVER, *ways[b][1:3]))
    return [(min(ways[b][0], _NEVER), order.index(b)) for b in STATES], [way[3] for way in ways]


def _forward(turns: list[tuple[str, bool]], state: int) -> Vector:
    vector = _starting(state)
    for turn in turns:
        vector, _ = _through(vector, _steps(*turn))
    return vector


def _backward(turns: list[tuple[str, bool]], endings: list[int]) -> list[int]:
    for turn in reversed(turns):
        endings = [min(cost + endings[b] for b, (cost, _) in enumerate(row)) for row in _steps(*turn)]
    return endings


def cheapest_steps(turns: list[tuple[str, bool]], state: int = NOTHING, endings: list[int] = _ENDINGS) -> list[str]:
    """The edits of each turn, given as (its role's initial, whether its text is cut off), in letters; of the cheapest ways the first in ASCII order.

    K keeps a turn, R gives it the role that fits, D deletes it, I inserts one
    before it. ``endings`` are the costs of what follows from each state.
    """
    if len(turns) <= 1:
        return [min((cost + endings[b], letters) for b, (cost, letters) in enumerate(_steps(*turn)[state]))[1] for turn in turns]
    middle = len(turns) // 2
    rest = _backward(turns[middle:], endings)
    crossing = min((cost + rest[s], order, s) for s, (cost, order) in enumerate(_forward(turns[:middle], state)))[2]
    return cheapest_steps(turns[:middle], state, _only(crossing)) + cheapest_steps(turns[middle:], crossing, endings)


def _only(state: int) -> list[int]:
    return [0 if s == state else _NEVER for s in STATES]


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each conversation in a task that gets them in order."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        names, begin = batch.column("conversation").to_pylist(), 0
        for at in range(len(names)):
            if names[at] != (names[at - 1] if at else held[-1].column("conversation")[-1].as_py() if held else names[at]):
                held.append(batch.slice(begin, at - begin))
                yield pa.Table.from_batches(held)
                held, begin = [], at
        held.append(batch.slice(begin))
    if held:
        yield pa.Table.from_batches(held)


# Turns with these faults are always deleted, so they don't count in the search.
_GONE = ("blank", "duplicate")


def _live(rows: pa.Table) -> list[tuple[str, bool]]:
    return [(role[:1], fault == "truncated") for role, fault in zip(rows["role"].to_pylist(), rows["fault"].to_pylist()) if fault not in _GONE]


def _reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a task's first and last stretch cost from each state to each other; only they can go on in another task."""
    first = last = None
    for rows in _stretches(batches):
        first, last = first or rows, rows
    for rows in [] if first is None else [first] if first is last else [first, last]:
        ways = [way for s in STATES for way in _forward(_live(rows), s)]
        end = rows.slice(len(rows) - 1)
        values = [end["conversation"].combine_chunks(), end["part"].combine_chunks(), pa.array([end["role"][0].as_py()[:1]]), pa.array([[w[0] for w in ways]]), pa.array([[w[1] for w in ways]])]
        yield pa.RecordBatch.from_arrays(values, ["conversation", "part", "initial", "costs", "places"])


def _joints(reports: list) -> dict[int, dict]:
    """For each task whose first stretch continues a conversation, or whose last one is continued, the states there."""
    joints: dict[int, dict] = {}
    at = 0
    while at < len(reports):
        stop = at + 1
        while stop < len(reports) and reports[stop]["conversation"] == reports[at]["conversation"]:
            stop += 1
        vector, came = _starting(NOTHING), []
        for r in reports[at:stop]:
            vector, origin = _through(vector, [[(r["costs"][4 * a + b], r["places"][4 * a + b]) for b in STATES] for a in STATES])
            came.append(origin)
        state = min((cost + _ENDINGS[s], place, s) for s, (cost, place) in enumerate(vector))[2]
        for k in range(stop - 1, at, -1):
            state = came[k - at][state]
            joints.setdefault(reports[k]["part"], {}).update(state=state, before=reports[k - 1]["initial"])
            joints.setdefault(reports[k - 1]["part"], {}).update(leave=state)
        at = stop
    return joints


_EDIT = {"edit": pa.string(), "role": pa.string(), "fault": pa.string(), "times": pa.int64(), "illegal": pa.int64(), "own": pa.bool_()}


def _solved(rows: pa.Table, state: int, before: str | None, leave: int | None) -> Iterator[pa.RecordBatch]:
    """A stretch's rows, each with its edits. It begins in ``state`` after a turn whose role begins with ``before``; without ``leave`` it ends the conversation."""
    steps = iter(cheapest_steps(_live(rows), state, _ENDINGS if leave is None else _only(leave)))
    edits = []
    for role, fault, times in zip(*(rows[c].to_pylist() for c in ("role", "fault", "times"))):
        edits.append([])
        gone = fault in _GONE
        copies = times if gone else 1
        illegal = copies - 1 + (before is not None and before + role[:1] not in ("su", "ua", "au"))
        for letter in "D" if gone else next(steps):
            if letter in "IR":
                state = _NEXT[state]
            elif letter == "K":
                state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
            new = _ROLE[state] if letter in "IR" else role
            edits[-1].append(("I", new, None, 1, 0, False) if letter == "I" else (letter, new, fault, copies, illegal, True))
        if times > copies:
            edits[-1].append(("D", role, "duplicate", times - 1, times - 1, True))
        before = role[:1]
    while leave is None and state not in (NOTHING, ASSISTANT):
        state = _NEXT[state]
        edits[-1].append(("I", _ROLE[state], None, 1, 0, False))
    edits = pa.array([[dict(zip(_EDIT, e)) for e in row] for row in edits], pa.list_(pa.struct(list(_EDIT.items()))))
    yield from rows.select(["conversation", "turn", "text", "place"]).append_column("edits", edits).combine_chunks().to_batches()


def _repaired(joints: dict[int, dict]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, first = None, True
        for rows in chain(_stretches(batches), [None]):
            if held is not None:
                joint = joints.get(held["part"][0].as_py(), {})
                state, before = (joint.get("state", NOTHING), joint.get("before")) if first else (NOTHING, None)
                yield from _solved(held, state, before, joint.get("leave") if rows is None else None)
                first = False
            held = rows

    return run


def repair_log(turns: DataFrame, conversation: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Every edit that repairs the conversations: (``conversation``, place, ``order``, edit, ``role``, ``text``, fault, times, illegal, cost).

    Rows in the order of ``place`` whose edit isn't D are the repaired
    conversation. Edits: K keeps a turn, R gives it the role that fits (user or
    assistant; 1), D deletes it (2), I inserts one without text (5). A role
    counts by its first letter. A turn's first fault is 'blank' (nothing but
    ASCII blanks), 'duplicate' (role and text came before) or 'truncated' (the last
    character that isn't blank is none of .!?); the first two are always deleted,
    and it costs 5 to leave the third in. Of equally cheap repairs, the one whose
    letters come first in ASCII order is taken.

    Equal rows are one row with ``times``, their number. ``illegal`` counts
    neighbouring turns, as they were, that can't follow each other, at the second
    one. Turns come in ``order``, NULLs first, ties by role and text. NULL roles and
    texts are empty. Rows with a NULL conversation form one. Other columns
    don't matter; no rows give none.
    """
    shared_folder(turns.sparkSession)
    empty = F.lit("")
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(order).alias("turn"), F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text"))
    rows = rows.groupBy("conversation", "turn", "role", "text").agg(F.count("*").alias("times"))
    same, moment = ["conversation", "role", "text"], F.struct(F.col("turn").isNotNull(), "turn")
    again = rows.groupBy(*same).agg(F.min(moment).alias("first"), F.count("*").alias("turns")).where("turns > 1")
    again = again.select(*(F.col(c).alias(f"{c}_") for c in same), "first")
    matches = F.lit(True)
    for c in same:
        matches &= F.col(c).eqNullSafe(F.col(f"{c}_"))
    end = F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    fault = F.when(end == "", "blank").when(moment > F.col("first"), "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    rows = rows.join(again, matches, "left").select("conversation", "turn", "role", "text", "times", fault.alias("fault"))

    keys = ["conversation", "turn", "role", "text"]
    rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = rows.withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}).checkpoint()
    kind, turn_kind = (rows.schema[c].dataType.simpleString() for c in ("conversation", "turn"))
    reports = rows.select("conversation", "part", "role", "fault").mapInArrow(_reported, f"conversation {kind}, part int, initial string, costs array<bigint>, places array<bigint>")
    reports = sorted(reports.withColumn("nth", F.monotonically_increasing_id()).collect(), key=lambda r: (r["part"], r["nth"]))
    schema = f"conversation {kind}, turn {turn_kind}, text string, place long, edits array<struct<edit: string, role: string, fault: string, times: long, illegal: long, own: boolean>>"
    done = rows.mapInArrow(_repaired(_joints(reports)), schema)
    log = done.select("conversation", "turn", "text", "place", F.posexplode("edits").alias("nth", "e")).select("*", "e.*")
    price = F.create_map(*(F.lit(x) for x in ("K", 0, "R", REROLE, "D", DELETE, "I", INSERT)))[F.col("edit")] * F.col("times")
    left_in = F.when((F.col("fault") == "truncated") & (F.col("edit") != "D"), TRUNCATED).otherwise(0)
    return log.select(
        F.col("conversation").alias(conversation),
        F.struct("place", "nth").alias("place"),
        F.when(F.col("own"), F.col("turn")).alias(order),
        "edit",
        F.col("role").alias(role),
        F.when(F.col("own"), F.col("text")).otherwise("").alias(text),
        "fault",
        "times",
        "illegal",
        (price + left_in).alias("cost"),
    )
