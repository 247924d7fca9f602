"""Repairing the structure of conversations at the least cost.

Training needs conversations in which an optional system turn is followed by user
and assistant turns by turns, ending with the assistant, without blank or repeated
turns. A turn may be kept, given the other role or deleted, and empty turns may be
inserted; each edit has a cost.

The cheapest repair is a lightest derivation. Its items say "the first i turns are
repaired and end with role r". Rules derive an item from a smaller one and an edit
of the next turn, or from an insertion; a derivation weighs (cost, audit), where the
audit lists the edits' initials. Every rule adds to both and keeps their order, so
items taken from the agenda lightest first are final, and the first complete
conversation among them is the answer.

Defined cases: turns are read by their number, NULL numbers first and equal ones by
role and text; a NULL role or text counts as empty, a NULL conversation id as an id;
repeated rows are repeated turns; an empty table gives no rows; further columns are
ignored, so their names cannot clash. A conversation is one row of the result, which
its turns have to fit in; one task reads it, and its other turns lie elsewhere.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GAPS = " \t\n\x0b\f\r"
SENTENCE_ENDS = (".", "!", "?")

# The initials of the roles that may follow a role; "" is the start.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
BATCH_TURNS = 5000


class Audit:
    """Initials of edits in order, as a branch of the tree of all derivations.

    Each step knows its predecessor and one much earlier step, so two audits are
    compared in logarithmically many steps and none is ever copied.
    """

    __slots__ = ("edit", "before", "length", "far")

    def __init__(self, edit: str = "", before: Audit | None = None):
        self.edit, self.before = edit, before or self
        self.length = before.length + 1 if before else 0
        self.far = self.before
        if before and before.length - before.far.length == before.far.length - before.far.far.length:
            self.far = before.far.far

    def __lt__(self, other: Audit) -> bool:
        mine, theirs = self._first(other.length), other._first(self.length)
        if mine is theirs:  # one begins with the other
            return self.length < other.length
        while mine.before is not theirs.before:
            mine, theirs = ((mine.far, theirs.far) if mine.far is not theirs.far
                            else (mine.before, theirs.before))
        return mine.edit < theirs.edit

    def _first(self, length: int) -> Audit:
        step = self
        while step.length > length:
            step = step.far if step.far.length >= length else step.before
        return step

    def __str__(self) -> str:
        edits, step = [], self
        while step.length:
            edits.append(step.edit)
            step = step.before
        return "".join(reversed(edits))


def _edits(turns: tuple[tuple[str, str], ...], at: int, role: str) -> Iterator[tuple[str, int, int, str]]:
    """What may come after ``at`` repaired turns ending with ``role``: edit, cost, next item."""
    initial, fault = turns[at] if at < len(turns) else ("", "end")
    if fault != "end":
        yield "D", DELETE, at + 1, role
    for follower in FOLLOWERS[role]:
        if follower in ROLES:
            yield "I", INSERT, at, follower
        if fault in ("", "truncated"):
            weight = TRUNCATED if fault else 0
            if initial == follower:
                yield "K", weight, at + 1, follower
            elif follower in ROLES:
                yield "R", weight + REROLE, at + 1, follower


def lightest_repair(turns: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """Cost and audit (K, R, D, I) of the cheapest repair of ``(role initial, fault)`` turns.

    Of equally cheap ones it is the one whose audit is smallest.
    """
    agenda, final = [(0, Audit(), 0, "")], set()
    while True:
        cost, audit, at, role = heapq.heappop(agenda)
        if at == len(turns) and role in COMPLETE:
            return cost, str(audit)
        if (at, role) not in final:
            final.add((at, role))
            for edit, weight, *item in _edits(turns, at, role):
                if tuple(item) not in final:
                    heapq.heappush(agenda, (cost + weight, Audit(edit, audit), *item))


def turn_faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each ``(role, text)``: blank, duplicate, truncated or none ("")."""
    seen, faults = set(), []
    for turn in turns:
        held = turn[1].strip(GAPS)
        faults.append("blank" if not held else "duplicate" if turn in seen
                      else "" if held.endswith(SENTENCE_ENDS) else "truncated")
        seen.add(turn)
    return faults


def edited(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits of an audit."""
    left, last, repaired = iter(turns), "", []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        last = role[:1] if edit == "K" else FOLLOWERS[last][-1]
        repaired.append((role if edit == "K" else ROLES[last], text))
    return repaired


def _repaired(conv_id: object, rows: list[tuple], lightest: Callable) -> dict:
    numbers = {row[1] for row in rows} - {None}
    turns = [(role or "", text or "") for _, _, role, text in rows]
    initials, faults = [role[:1] for role, _ in turns], turn_faults(turns)
    cost, audit = lightest(tuple(zip(initials, faults)))
    return {
        "conv_id": conv_id,
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": audit,
        "repaired": [{"role": role, "text": text} for role, text in edited(turns, audit)],
    }


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each conversation: its faults, the cheapest edits and the repaired turns.

    ``gaps`` counts missing turn numbers; ``blank, duplicate, truncated`` count
    turns by their first fault, ``illegal`` neighbours whose roles may not follow
    each other. ``repaired`` holds ``role, text`` in order.
    """
    turns = turns.select(F.col(id_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
                         F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    count, text = pa.int64(), pa.string()
    schema = pa.schema([
        turns.select("conv_id").limit(0).toArrow().schema.field(0),
        *((name, count) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        ("audit", text), ("repaired", pa.list_(pa.struct([("role", text), ("text", text)])))])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, held = [], 0
        lightest = lru_cache(maxsize=4096)(lightest_repair)  # many conversations have equal faults
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for conv_id, own in groupby(rows, itemgetter(0)):
            made.append(_repaired(conv_id, own := list(own), lightest))
            held += len(own)
            if held >= BATCH_TURNS:
                yield pa.RecordBatch.from_pylist(made, schema)
                made, held = [], 0
        if made:
            yield pa.RecordBatch.from_pylist(made, schema)

    ordered = turns.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    return ordered.mapInArrow(
        repair, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, "
        "cost long, audit string, repaired array<struct<role string, text string>>")
