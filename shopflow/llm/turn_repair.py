"""Repair conversations so that user and assistant take turns, with the cheapest edits.

After the repair a conversation is empty or holds pairs of a user and an assistant
turn, before which one system turn may stand.  Each turn is kept (K), given the other role (R)
or deleted (D), and empty turns may be inserted (I); the string of these letters
is the conversation's audit.  Of equally cheap repairs the one whose audit comes first
in ASCII order counts.

Short stretches of a conversation are searched depth-first by branch and bound, for every role
that may stand before and after them.  The stretches are then joined in order, so a
conversation of any length is searched by many tasks.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.common import BLANKS, use_small_batches

REROLE, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5
#: Turns that one search covers.
STRETCH = 16
#: What the turns so far end with: nothing, a system turn, a user turn, an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
COMPLETE = (NOTHING, ASSISTANT)
FOLLOWING = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
LETTERS = {USER: "u", ASSISTANT: "a"}
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL = {"su", "ua", "au"}


@functools.lru_cache(maxsize=4096)
def cheapest(codes: str, before: int, after: int) -> tuple[int, str] | None:
    """Cost and audit of the best edits that lead from state ``before`` to ``after``; None if there are none.

    ``codes`` has a letter for each turn: ``-`` if it must go, else the initial of
    its role, as a capital if its text is cut short.
    """
    floor = [0]
    for code in reversed(codes):
        floor.append(floor[-1] + (DELETE if code == "-" or code.isupper() else 0))
    floor.reverse()
    best, reached = None, {}
    stack = [(0, "", 0, before)]
    while stack:
        cost, audit, at, state = stack.pop()
        if best and (cost + floor[at], audit) > (best[0], best[1][: len(audit)]):
            continue
        if reached.get((at, state), (cost, audit + "Z")) <= (cost, audit):
            continue
        reached[at, state] = cost, audit
        if at == len(codes) and state == after:
            best = min(best or (cost, audit), (cost, audit))
            continue
        role = FOLLOWING[state]
        moves = [(cost + INSERT, audit + "I", at, role)]
        if at < len(codes):
            moves.append((cost + DELETE, audit + "D", at + 1, state))
            if codes[at] != "-":
                letter, spent = codes[at].lower(), cost + CUT_SHORT * codes[at].isupper()
                if letter == LETTERS[role]:
                    moves.append((spent, audit + "K", at + 1, role))
                else:
                    moves.append((spent + REROLE, audit + "R", at + 1, role))
                if letter == "s" and state == NOTHING:
                    moves.append((spent, audit + "K", at + 1, SYSTEM))
        stack += sorted(moves, reverse=True)  # the cheapest is tried first
    return best


def _order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]


def _filled(conversations: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(name), F.lit(" ")) for name in ("role", "text"))
    return conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), F.sha2(text, 256).alias("digest"))


OPTION = pa.struct([("before", pa.int64()), ("after", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())])
COUNTS = ("turns", "blank", "duplicate", "truncated", "illegal")
STRETCH_TYPE = "part long, number long, first string, last string, low long, high long, turns long, blank long, duplicate long, truncated long, illegal long, options array<struct<before: long, after: long, cost: long, audit: string>>"


def _stretch(rows: list[tuple], begins: bool, ends: bool) -> dict:
    """Counts of neighbouring turns and the best edits for each state before and after them."""
    turns = [turn for turn, _, _ in rows if turn is not None]
    letters, faults = "".join(letter for _, letter, _ in rows), [fault for _, _, fault in rows]
    codes = "".join("-" if fault in ("blank", "duplicate") else letter.upper() if fault else letter for _, letter, fault in rows)
    found = ((a, b, cheapest(codes, a, b)) for a in ((NOTHING,) if begins else STATES) for b in (COMPLETE if ends else STATES))
    return {
        "first": letters[0],
        "last": letters[-1],
        "low": turns[0] if turns else None,
        "high": turns[-1] if turns else None,
        "turns": len(set(turns)),
        **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in LEGAL for a, b in zip(letters, letters[1:])),
        "options": [{"before": a, "after": b, "cost": edits[0], "audit": edits[1]} for a, b, edits in found if edits],
    }


def _stretches(batches: Iterator[pa.RecordBatch], longest: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Cut the sorted turns of a task into stretches of one conversation each."""
    part, number = TaskContext.get().partitionId(), 0
    # The first and last conversation of a task may go on in its neighbours.
    current, rows, begins = None, [], False

    def close(ends: bool) -> dict:
        nonlocal number
        number += 1
        return {"conv_id": current[0], "part": part, "number": number, **_stretch(rows, begins, ends)}

    for batch in batches:
        done = []
        for conv_id, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if current != (conv_id,):
                if rows:
                    done.append(close(True))
                current, rows, begins = (conv_id,), [], current is not None
            elif len(rows) == longest:
                done.append(close(False))
                rows, begins = [], False
            rows.append(row)
        yield pa.RecordBatch.from_pylist(done, schema)
    if rows:
        yield pa.RecordBatch.from_pylist([close(False)], schema)


class _Joined:
    """A conversation's figures over the stretches read so far."""

    def __init__(self, conv_id):
        self.row = {"conv_id": conv_id, **dict.fromkeys(COUNTS, 0)}
        self.low = self.high = self.last = None
        self.edits, self.settled = {NOTHING: (0, "")}, []

    def add(self, stretch: dict) -> None:
        for name in COUNTS:
            self.row[name] += stretch[name]
        if self.last is not None:
            self.row["illegal"] += self.last + stretch["first"] not in LEGAL
        if stretch["low"] is not None:
            self.row["turns"] -= self.high == stretch["low"]
            self.low, self.high = stretch["low"] if self.low is None else self.low, stretch["high"]
        self.last = stretch["last"]
        edits = {}
        for option in stretch["options"]:
            if option["before"] in self.edits:
                cost, audit = self.edits[option["before"]]
                found = cost + option["cost"], audit + option["audit"]
                edits[option["after"]] = min(edits.get(option["after"], found), found)
        shared = len(os.path.commonprefix([audit for _, audit in edits.values()]))
        self.settled.append(next(iter(edits.values()))[1][:shared])
        self.edits = {state: (cost, audit[shared:]) for state, (cost, audit) in edits.items()}

    def result(self) -> dict:
        cost, audit = min(self.edits[state] for state in COMPLETE if state in self.edits)
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.row["turns"]
        return self.row | {"gaps": gaps, "cost": cost, "audit": "".join(self.settled) + audit}


def _join(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    joined = None
    for batch in batches:
        done = []
        for stretch in batch.to_pylist():
            if joined is None or joined.row["conv_id"] != stretch["conv_id"]:
                if joined:
                    done.append(joined.result())
                joined = _Joined(stretch["conv_id"])
            joined.add(stretch)
        yield pa.RecordBatch.from_pylist(done, schema)
    if joined:
        yield pa.RecordBatch.from_pylist([joined.result()], schema)


def plan_repairs(conversations: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """One row per conversation: ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``.

    ``conversations`` has the columns ``conv_id, turn, role, text``; others are
    ignored.  Turns go by number, those without one first and equal ones by role and
    a digest of their text.  ``gaps`` counts the missing numbers.  A turn is blank, or a duplicate
    of an earlier turn with its role and text, or truncated if it ends without a full stop,
    exclamation or question mark; its first fault counts.  Blank turns and
    duplicates must go, and a truncated turn costs 5 if it stays.  ``illegal``
    counts neighbours whose roles may not follow each other.  A null text or role is
    read as one space.  An empty table gives no rows.
    """
    use_small_batches(conversations.sparkSession)
    ended = F.rtrim(F.col("text"), F.lit(BLANKS))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first()))
    initial = F.substring("role", 1, 1)
    rows = _filled(conversations).select(
        "conv_id", "turn", "role", "digest", (ended == "").alias("blank"), F.right(ended, F.lit(1)).isin(".", "!", "?").alias("whole")
    )
    rows = rows.withColumn("fault", F.when(F.col("blank"), "blank").when(earlier > 1, "duplicate").when(~F.col("whole"), "truncated"))
    rows = rows.repartitionByRange("conv_id", *_order()).sortWithinPartitions("conv_id", *_order())
    rows = rows.select("conv_id", "turn", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("letter"), "fault")
    conv_type = f"conv_id {conversations.schema['conv_id'].dataType.simpleString()}"
    spark = conversations.sparkSession
    stretched = spark.createDataFrame([], f"{conv_type}, {STRETCH_TYPE}")
    planned = spark.createDataFrame([], f"{conv_type}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    arrow = lambda df: pa.schema([pa.field(field.name, pa.list_(OPTION) if field.name == "options" else _arrow_type(field.dataType)) for field in df.schema])
    first, second = arrow(stretched), arrow(planned)
    parts = rows.mapInArrow(lambda batches: _stretches(batches, stretch, first), stretched.schema)
    parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part", "number")
    return parts.mapInArrow(lambda batches: _join(batches, second), planned.schema)


def _arrow_type(data_type) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(data_type)


def _edit(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Carry out the edits; each conversation's audit comes before its turns."""
    conv_id, audit, at, state, place = None, "", 0, NOTHING, 0
    done = []

    def put(role: str, text: str) -> None:
        nonlocal place
        done.append({"conv_id": conv_id, "place": place, "role": role, "text": text})
        place += 1

    def insert() -> None:
        nonlocal at, state
        while audit[at : at + 1] == "I":
            at, state = at + 1, FOLLOWING[state]
            put(ROLES[state], "")

    for batch in batches:
        for row in batch.to_pylist():
            if row["audit"] is not None:
                insert()
                conv_id, audit, at, state, place = row["conv_id"], row["audit"], 0, NOTHING, 0
                continue
            insert()
            edit, at = audit[at], at + 1
            if edit == "D":
                continue
            state = SYSTEM if edit == "K" and state == NOTHING and row["role"][:1] == "s" else FOLLOWING[state]
            put(row["role"] if edit == "K" else ROLES[state], row["text"])
        yield pa.RecordBatch.from_pylist(done, schema)
        done = []
    insert()
    yield pa.RecordBatch.from_pylist(done, schema)


def repaired_turns(conversations: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns after the edits that :func:`plan_repairs` found: ``conv_id, place, role, text``.

    ``place`` counts from 0.  A conversation's turns lie in one partition, in order;
    they stream through it and are never held together.
    """
    rows = _filled(conversations).unionByName(repairs.select("conv_id", "audit"), allowMissingColumns=True)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_order())
    conv_type = conversations.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", _arrow_type(conv_type)), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    edited = f"conv_id {conv_type.simpleString()}, place long, role string, text string"
    return rows.select("conv_id", "role", "text", "audit").mapInArrow(lambda batches: _edit(batches, schema), edited)
