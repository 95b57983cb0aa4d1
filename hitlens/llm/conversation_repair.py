"""Cheapest repairs of conversations whose turns are lost, repeated, cut off or given to the wrong side.

A conversation is whole if it has no turns, or an optional system turn and then
user and assistant turns by turns, ending with the assistant. Every turn is one
of nine symbols. The least cost of repairing the rest of a conversation depends
on what stands before it; these costs, less the lowest of them, take few
different values. Tables worked out beforehand lead from one such vector to the
next over blocks of turns, from the end of a conversation to its beginning. On
the way back the vectors inside the blocks say which edits are cheapest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType, _parse_datatype_string

BLOCK = 3
"""Turns looked up at once: the tables have an entry for each of 9**3 blocks and each vector."""
DELETE, REROLE, INSERT, CUT_OFF = 2, 1, 5, 5
SYMBOLS = 9
"""0 is a turn that must go; 1 + 2 * initial + cut_off is any other, where initial is the place in "sua" of the role's first letter, or 3."""
START, SYSTEM, USER, ASSISTANT = range(4)
"""What the repaired turns so far end with."""
INSERTED = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
WHITE_SPACE = "\t\n\x0b\f\r "
EDITS = "turn long, role string, text string, fault string, edit string, cost long"
REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")


def _moves(state: int, symbol: int) -> Iterator[tuple[str, int, int]]:
    """Edits of one turn behind `state`, in the order of their letters: letter, cost, next state."""
    yield "D", DELETE, state
    if symbol:
        initial, cut_off = divmod(symbol - 1, 2)
        after = (SYSTEM if initial == 0 and state == START else USER if initial == 1 and state != USER else ASSISTANT if initial == 2 and state == USER else None)
        if after is not None:
            yield "K", CUT_OFF * cut_off, after
        yield "R", REROLE + CUT_OFF * cut_off, INSERTED[state]


def _with_inserts(costs: list[int]) -> list[int]:
    for _ in range(3):
        costs = [min(c, INSERT + costs[INSERTED[state]]) for state, c in enumerate(costs)]
    return costs


def _before(costs: tuple[int, ...], symbol: int) -> list[int]:
    """Costs from before a turn on, given those from behind it."""
    return _with_inserts([min(cost + costs[after] for _, cost, after in _moves(state, symbol)) for state in range(4)])


class Tables(NamedTuple):
    """Vectors of costs to the end, each less its lowest, and what leads between them."""

    blocks: list[list[tuple[int, ...]]]
    """For a vector and a block, last turn first: the vector behind each turn, then that before the block."""
    edits: list[list[list[tuple[str, int, int]]]]
    """For the vector behind a turn, its symbol and the state before it: the letters of its edits, their cost, the next state."""
    last: list[tuple[str, int]]
    """For a state at the end: letters and cost of the turns still to insert."""


@lru_cache(maxsize=1)
def tables() -> Tables:
    """Work out every vector that any conversation can lead to."""
    end = tuple(_with_inserts([0, 99, 99, 0]))
    known, vectors, steps, edits = {end: 0}, [end], [], []
    for costs in vectors:
        row, choices = [], []
        for symbol in range(SYMBOLS):
            whole = _before(costs, symbol)
            least = tuple(c - min(whole) for c in whole)
            if least not in known:
                known[least] = len(vectors)
                vectors.append(least)
            row.append(known[least])
            chosen = []
            for state in range(4):
                letters, spent = "", 0
                while True:
                    moves = sorted([*_moves(state, symbol), ("I", INSERT, INSERTED[state])])
                    letter, cost, after = next(m for m in moves if m[1] + (whole if m[0] == "I" else costs)[m[2]] == whole[state])
                    letters, spent, state = letters + letter, spent + cost, after
                    if letter != "I":
                        break
                chosen.append((letters, spent, state))
            choices.append(chosen)
        steps.append(row)
        edits.append(choices)

    def walk(vector: int, block: tuple[int, ...]) -> tuple[int, ...]:
        found = [vector]
        for symbol in block:
            found.append(steps[found[-1]][symbol])
        return tuple(found)

    blocks = [[walk(v, b) for b in product(range(SYMBOLS), repeat=BLOCK)] for v in range(len(vectors))]
    return Tables(blocks, edits, [("I" * (c // INSERT), c) for c in end])


def _runs(column: pa.Array) -> Iterator[tuple[object, int, int]]:
    """The runs of equal values: value, start, end."""
    found, start = pc.run_end_encode(column), 0
    for value, end in zip(found.values.to_pylist(), found.run_ends.to_pylist()):
        yield value, start, end
        start = end


def _look_ahead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each turn the vector of costs behind it; turns come from the last of a conversation to its first."""
    blocks = tables().blocks
    weight = SYMBOLS ** np.arange(BLOCK - 1, -1, -1)
    conversation, vector, any_turn = None, 0, False
    for batch in batches:
        symbols = batch.column("symbol").to_numpy()
        found: list[int] = []
        for value, start, end in _runs(batch.column("conv_id")):
            if not any_turn or value != conversation:
                conversation, vector, any_turn = value, 0, True
            own = symbols[start:end]
            whole = len(own) // BLOCK * BLOCK
            for block in (own[:whole].reshape(-1, BLOCK) @ weight).tolist():
                walked = blocks[vector][block]
                found += walked[:BLOCK]
                vector = walked[BLOCK]
            if whole < len(own):
                rest = int(np.pad(own[whole:], (0, BLOCK - len(own) + whole)) @ weight)
                walked = blocks[vector][rest]
                found += walked[: len(own) - whole]
                vector = walked[len(own) - whole]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int32())], names=[*batch.schema.names, "ahead"])


class Edit(NamedTuple):
    """One edit of a conversation: a letter of keep, rerole, delete or insert, and the turn that it leaves."""

    turn: int | None
    role: str | None
    text: str | None
    fault: str | None
    edit: str
    cost: int


def _edits(state: int, row: dict, ahead: int) -> tuple[list[Edit], int]:
    """The cheapest edits up to and with one turn; a deleted turn leaves no role or text."""
    letters, _, after = tables().edits[ahead][row["symbol"]][state]
    found = []
    for letter in letters[:-1]:
        state = INSERTED[state]
        found.append(Edit(None, ROLES[state], "", None, letter, INSERT))
    letter, cost, after = next(m for m in _moves(state, row["symbol"]) if m[0] == letters[-1])
    role = row["role"] if letter == "K" else ROLES[after] if letter == "R" else None
    found.append(Edit(row["turn"], role, None if letter == "D" else row["text"], row["fault"], letter, cost))
    return found, after


def _closing(state: int) -> list[Edit]:
    found = []
    for letter in tables().last[state][0]:
        state = INSERTED[state]
        found.append(Edit(None, ROLES[state], "", None, letter, INSERT))
    return found


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with their faults, symbols and the costs ahead of them, in order within their partition."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    again = Window.partitionBy("conv_id", "role", F.md5("text")).orderBy("turn")
    kept = F.rtrim("text", F.lit(WHITE_SPACE))
    rows = rows.repartition("conv_id").withColumn("nth", F.row_number().over(again)).withColumn(
        "fault", F.when(kept == "", "blank").when(F.col("nth") > 1, "duplicate").when(~F.right(kept, F.lit(1)).isin(".", "!", "?"), "truncated"))
    initial = F.substring("role", 1, 1)
    number = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    rows = rows.withColumn("symbol", F.when(F.col("fault").isin("blank", "duplicate"), 0).otherwise(
        1 + 2 * number + F.coalesce((F.col("fault") == "truncated").cast("int"), F.lit(0))))
    order = ["turn", "role", "text", "nth"]
    last_first = rows.sortWithinPartitions(F.desc("conv_id"), *map(F.desc, order))
    ahead = last_first.mapInArrow(_look_ahead, StructType([*last_first.schema, StructField("ahead", _parse_datatype_string("int"))]))
    return ahead.sortWithinPartitions("conv_id", *order)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation whole: one row per edit.

    `turns` has conv_id, turn, role and text; null roles and texts count as one
    space. Turns are taken by number, null first, then by role and text. Returns
    conv_id, place (from 0), the turn's number, the role and text it is left
    with, its first fault (blank, duplicate of an earlier turn, truncated: no
    closing mark), edit and cost. K keeps a turn, R gives it to the other side,
    D deletes it (role and text are null), I inserts an empty one. Blank and
    duplicate turns are always deleted. Of equally cheap repairs, the one whose
    letters come first in the alphabet is chosen.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[dict] = []
        conversation, state, place = None, None, 0

        def add(edits: list[Edit]) -> None:
            nonlocal place
            for e in edits:
                found.append({"conv_id": conversation, "place": place, **e._asdict()})
                place += 1

        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                for row in batch.slice(start, 1000).to_pylist():
                    if state is None or row["conv_id"] != conversation:
                        add(_closing(state) if state is not None else [])
                        conversation, state, place = row["conv_id"], START, 0
                    edits, state = _edits(state, row, row["ahead"])
                    add(edits)
                yield pa.RecordBatch.from_pylist(found, schema)
                found.clear()
        add(_closing(state) if state is not None else [])
        yield pa.RecordBatch.from_pylist(found, schema)

    result = StructType([turns.schema["conv_id"], StructField("place", LongType()), *_parse_datatype_string(EDITS)])
    schema = to_arrow_schema(result)
    return _ordered(turns).mapInArrow(run, result)


@dataclass
class Report:
    """What is told about one conversation, brought up to date turn by turn."""

    conv_id: object
    state: int = START
    turns: list = field(default_factory=lambda: [None, None, 0])
    faults: dict = field(default_factory=lambda: {"blank": 0, "duplicate": 0, "truncated": 0})
    illegal: int = 0
    initial: str | None = None
    cost: int = 0
    letters: list = field(default_factory=list)
    digest: object = field(default_factory=hashlib.sha256)
    empty: bool = True

    def add(self, row: dict) -> None:
        if row["turn"] is not None and row["turn"] != self.turns[1]:
            self.turns = [row["turn"] if self.turns[0] is None else self.turns[0], row["turn"], self.turns[2] + 1]
        if row["fault"]:
            self.faults[row["fault"]] += 1
        initial = row["role"][:1]
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        edits, self.state = _edits(self.state, row, row["ahead"])
        self.take(edits)

    def take(self, edits: list[Edit]) -> None:
        for e in edits:
            self.cost += e.cost
            self.letters.append(e.edit)
            if e.edit != "D":
                self.digest.update(("" if self.empty else "\n").encode() + f"{e.role}:{e.text}".encode())
                self.empty = False
        if len(self.letters) > 1000:
            self.letters = ["".join(self.letters)]

    def close(self) -> dict:
        self.take(_closing(self.state))
        first, last, distinct = self.turns
        return {"conv_id": self.conv_id, "gaps": last - first + 1 - distinct if distinct else 0, **self.faults, "illegal": self.illegal,
                "cost": self.cost, "audit": "".join(self.letters), "repaired_sha256": self.digest.hexdigest()}


def audit_conversations(turns: DataFrame) -> DataFrame:
    """What is wrong with every conversation and what its repair costs: one row per conv_id.

    Takes and repairs turns as `repair_conversations` does. Returns gaps (turn
    numbers missing between the first and the last), the number of turns by
    first fault, illegal (neighbours whose roles may not follow one another),
    the cost and the letters of the edits, and the SHA-256 of the repaired turns
    as `role:text` lines. Turns stream through in order, so a conversation of
    any length takes little memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report = None
        for batch in batches:
            done = []
            for start in range(0, batch.num_rows, 1000):
                for row in batch.slice(start, 1000).to_pylist():
                    if report is None or row["conv_id"] != report.conv_id:
                        if report is not None:
                            done.append(report.close())
                        report = Report(row["conv_id"])
                    report.add(row)
            yield pa.RecordBatch.from_pylist(done, schema)
        yield pa.RecordBatch.from_pylist([report.close()] if report is not None else [], schema)

    result = StructType([turns.schema["conv_id"], *_parse_datatype_string(REPORT)])
    schema = to_arrow_schema(result)
    return _ordered(turns).mapInArrow(run, result)
