"""Repairs the structure of conversations with the cheapest edits, and keeps an audit of them.

A conversation is in order if an optional system turn is followed by user and
assistant turns in alternation, ending with the assistant; it may also be empty.
A turn is kept, given the role that fits (R), or deleted (D), and empty turns may be
inserted (I). Blank and repeated turns must go; keeping a truncated one costs extra.
Of equally cheap repairs, the one whose letters come first in ASCII order is taken.

The edits are found turn by turn. For each role that can come last, the cheapest
audit so far is kept as the newest node of a chain of letters, and audits with the
same beginning share its nodes. Two audits of equal cost are compared by searching
for the end of their common beginning: nodes know their ancestors at distances of
powers of two and a rolling hash of all letters up to them. Where hashes agree, the
letters are compared too.

As soon as all open audits begin alike, that beginning is certain. Its edits are
handed on and its turns forgotten, so a task holds the undecided end of one
conversation, however long it is. Repeated turns are found by an aggregation
beforehand. One task passes over all turns of a conversation, as each edit depends
on those before it.

Odd input: a null role or text is empty. Turns without a number come first; turns
with equal numbers are ordered by role and text. Rows without a conversation's id
form one conversation. Roles are told apart by their first letter, and a turn with
an unknown role can't be kept as it is. Other columns are not read.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

RELABEL_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
# Turns read between two searches for a beginning that all audits share.
SETTLE_AFTER = 256
ROWS_AT_ONCE = 2000

_SOLID = re.compile(r"[^\x20\x09-\x0D]")
_COMPLETE = re.compile(r"[.!?][\x20\x09-\x0D]*\Z")
# What can come last, by role letter; "" is the start. Kept turns move along KEEP, new roles along NEXT.
_KEEP = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
_NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
_NAMES = {"u": "user", "a": "assistant"}
_PRIME = (1 << 61) - 1


class Step:
    """The last edit of an audit, linked to the edits before it."""

    __slots__ = ("letter", "depth", "hash", "up")

    def __init__(self, letter: str, before: Step | None) -> None:
        self.letter, self.up = letter, []
        self.depth = before.depth + 1 if before else 0
        self.hash = (before.hash * 257 + ord(letter)) % _PRIME if before else 0
        above = before
        while above is not None:
            self.up.append(above)
            above = above.up[len(self.up) - 1] if len(above.up) >= len(self.up) else None

    def at(self, depth: int) -> Step:
        """The step of this audit at a depth."""
        step = self
        while step.depth > depth:
            step = next(s for s in reversed(step.up) if s.depth >= depth)
        return step


def _alike(a: Step, b: Step) -> bool:
    """Whether two audits of the same length have the same letters."""
    if a is b:
        return True
    if a.hash != b.hash:
        return False
    while a is not b:
        if a.letter != b.letter:
            return False
        a, b = a.up[0], b.up[0]
    return True


def fork(a: Step, b: Step) -> tuple[Step, Step]:
    """The first steps in which two audits differ, or the ends of their common beginning if one continues the other."""
    depth = min(a.depth, b.depth)
    a, b = a.at(depth), b.at(depth)
    if _alike(a, b):
        return a, b
    while not _alike(a.up[0], b.up[0]):
        a, b = next((x, y) for x, y in zip(a.up[len(b.up) - 1 :: -1], b.up[len(a.up) - 1 :: -1]) if not _alike(x, y))
    return a, b


def comes_first(a: Step, b: Step) -> bool:
    """Whether the letters of one audit come before those of another."""
    x, y = fork(a, b)
    return x.letter < y.letter if not _alike(x, y) else a.depth < b.depth


class Repair:
    """Repairs one conversation; the counts are complete when all edits have been read."""

    def __init__(self) -> None:
        self.blank = self.duplicate = self.truncated = self.illegal = self.cost = 0
        self.turns: list[int] = []  # least, greatest and number of different ones
        self.start = Step("", None)
        self.open: dict[str, tuple[int, Step]] = {"": (0, self.start)}
        self.waiting: deque[tuple[str, str]] = deque()
        self.last = ""

    def _offer(self, cells: dict[str, tuple[int, Step]], state: str, cost: int, letter: str, before: Step) -> bool:
        old = cells.get(state)
        if old is not None and old[0] < cost:
            return False
        step = Step(letter, before)
        if old is not None and old[0] == cost and not comes_first(step, old[1]):
            return False
        cells[state] = cost, step
        return True

    def _insert(self) -> None:
        changed = True
        while changed:
            changed = False
            for state, (cost, step) in list(self.open.items()):
                changed |= self._offer(self.open, _NEXT[state], cost + INSERT_COST, "I", step)

    def _settle(self, end: Step | None = None) -> Iterator[tuple[str, str, str]]:
        """Edits that all open audits begin with, or all up to ``end``: letter, role and text."""
        if end is None:
            steps = iter([step for _, step in self.open.values()])
            end = next(steps)
            for other in steps:
                a, b = fork(end, other)
                end = a if a is b else a.up[0]
        letters, step = [], end
        while step.depth > self.start.depth:
            letters.append(step.letter)
            step.up, step = [], step.up[0]
        self.start = end
        for letter in reversed(letters):
            role, text = ("", "") if letter == "I" else self.waiting.popleft()
            if letter in "RI":
                role = _NAMES[_NEXT[self.last]]
            if letter != "D":
                self.last = role[0]
            yield letter, role, text

    def edits(self, turns: Iterable[tuple[int | None, str, str, bool]]) -> Iterator[tuple[str, str, str]]:
        """The edits for turns (number, role, text, whether an earlier one is equal), in order."""
        before = None
        for number, role, text, seen in turns:
            blank = not _SOLID.search(text)
            repeated = not blank and (seen or before == (role, text))
            truncated = not blank and not repeated and not _COMPLETE.search(text)
            self.blank, self.duplicate, self.truncated = self.blank + blank, self.duplicate + repeated, self.truncated + truncated
            if before is not None and before[0][:1] + role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            before = role, text
            if number is not None:
                least, greatest, different = self.turns or (number, number, 1)
                self.turns = [least, number, different + (number != greatest)]
            self.waiting.append(before)
            self._insert()
            # From the assistant's turn any other way on costs one deletion more at most, so dearer audits can't win.
            limit = self.open["a"][0] + DELETE_COST
            self.open = {state: cell for state, cell in self.open.items() if cell[0] <= limit}
            cells: dict[str, tuple[int, Step]] = {}
            extra = TRUNCATED_COST * truncated
            for state, (cost, step) in self.open.items():
                self._offer(cells, state, cost + DELETE_COST, "D", step)
                if blank or repeated:
                    continue
                self._offer(cells, _NEXT[state], cost + RELABEL_COST + extra, "R", step)
                if (state, role[:1]) in _KEEP:
                    self._offer(cells, _KEEP[state, role[:1]], cost + extra, "K", step)
            self.open = cells
            if len(self.waiting) % SETTLE_AFTER == 0:
                yield from self._settle()
        self._insert()
        ends = [self.open[state] for state in ("", "a") if state in self.open]
        self.cost, end = ends[0]
        for cost, step in ends[1:]:
            if cost < self.cost or cost == self.cost and comes_first(step, end):
                self.cost, end = cost, step
        yield from self._settle(end)

    @property
    def gaps(self) -> int:
        """Turn numbers missing between the first and the last."""
        return self.turns[1] - self.turns[0] + 1 - self.turns[2] if self.turns else 0


def _in_order(rows: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """``id, turn, role, text, seen`` with each conversation's turns together and in order.

    ``seen`` marks turns equal to one with a smaller number. Only texts' checksums
    are compared, after a partial aggregation, so a busy conversation is spread.
    """
    named = rows.select(
        F.col(conversation).alias("id"),
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    place, sum_ = F.struct(F.col("turn").isNotNull(), F.col("turn")), F.unhex(F.sha2("text", 256))
    repeated = (
        named.groupBy(F.col("id").alias("_id"), F.col("role").alias("_role"), sum_.alias("_sum"))
        .agg(F.min(place).alias("_first"), F.max(place).alias("_last"))
        .where("_first < _last")
    )
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("role") == F.col("_role")) & (sum_ == F.col("_sum"))
    marked = named.join(repeated, same, "left").select("id", "turn", "role", "text", F.coalesce(place > F.col("_first"), F.lit(False)).alias("seen"))
    return marked.repartition("id").sortWithinPartitions("id", "turn", "role", "text")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for id, turns in groupby(rows, lambda row: row[0]):
        yield id, (row[1:] for row in turns)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS_AT_ONCE:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)


def _repaired(rows: DataFrame, columns: tuple[str, ...], results, schema: str) -> DataFrame:
    ordered = _in_order(rows, *columns)
    full = StructType([StructField(columns[0], ordered.schema["id"].dataType), *StructType.fromDDL(schema).fields])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        yield from _batches((row for id, turns in _conversations(batches) for row in results(id, turns)), to_arrow_schema(full))

    return ordered.mapInArrow(repair, full)


def repaired_turns(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns of all repaired conversations: conversation, ``position`` from 0, ``edit`` (K, R or I), ``role`` and ``text``."""

    def results(id: object, turns: Iterator[tuple]) -> Iterator[tuple]:
        left = (edit for edit in Repair().edits(turns) if edit[0] != "D")
        yield from ((id, position, *edit) for position, edit in enumerate(left))

    return _repaired(rows, (conversation, turn, role, text), results, "position long, edit string, role string, text string")


def audit_conversations(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation with its faults and the edits that repair it.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated``
    the turns with that as their first fault, and ``illegal`` the neighbours whose
    roles don't follow each other. ``cost`` and ``audit`` describe the repair, and
    ``checksum`` is the SHA-256 of its lines ``role:text``.
    """

    def results(id: object, turns: Iterator[tuple]) -> Iterator[tuple]:
        repair, audit, checksum, mark = Repair(), [], hashlib.sha256(), ""
        for letter, name, body in repair.edits(turns):
            audit.append(letter)
            if letter != "D":
                checksum.update(f"{mark}{name}:{body}".encode())
                mark = "\n"
        yield id, repair.gaps, repair.blank, repair.duplicate, repair.truncated, repair.illegal, repair.cost, "".join(audit), checksum.hexdigest()

    return _repaired(
        rows,
        (conversation, turn, role, text),
        results,
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, checksum string",
    )
