"""Repair the order of roles in conversations at the least cost.

A sound conversation is empty, or has an optional system turn and then pairs of
a user's and an assistant's turn.  Turns can be kept (free), given another role
(2), deleted (3) or inserted without text (2).  Blank and repeated turns must be
deleted; a turn whose text breaks off costs 1 more where it stays.

Spark brings the turns of a conversation together, in order.  One pass over them
carries the cheapest way into each state of the pattern from turn to turn, also
across Arrow batches.  What it needs to walk back is two bytes a turn.  The
turns and these bytes wait in memory, and in an unnamed file of the task for a
conversation too long for that; a task that is run again makes them anew.
"""

from __future__ import annotations

import pickle
from array import array
from collections.abc import Iterable, Iterator
from hashlib import sha256
from tempfile import TemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from precis.functions.shipping import ship_by_value
from precis.llm.frames import in_small_batches

ship_by_value(__name__)

BLANKS = " \t\n\x0b\x0c\r"
RETYPE, DELETE, INSERT, BROKEN_OFF = 2, 3, 2, 1
#: Turns of one conversation that are held in memory; further ones go to a file in parts of this many.
HELD_TURNS = 5_000
#: Roles by what came before: nothing, a system turn, a user's turn, an assistant's turn.
MAY_FOLLOW = ("su", "u", "a", "u")
STATE_AFTER = {"s": 1, "u": 2, "a": 3}
COMPLETE = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
EDITS = {"K": "Keep", "R": "Rerole", "D": "Delete", "I": "Insert"}


def judged_turns(turns: DataFrame) -> DataFrame:
    """Turns with their first ``fault``, each conversation in one partition and in order.

    Faults are ``blank``, ``duplicate`` (role and text stand earlier) and
    ``truncated`` (the text ends without a stop).  Turns without a number come
    first; turns of equal number are ordered by role and text.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    bare = F.rtrim("text", F.lit(BLANKS))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (F.when(bare == "", "blank").when(again, "duplicate")
             .when(~F.substring(bare, -1, 1).isin(".", "!", "?"), "truncated"))
    return (rows.repartition("conv_id").withColumn("fault", fault)
            .sortWithinPartitions("conv_id", "turn", "role", "text"))


def after_inserts(state: int) -> list[int]:
    """The state after none, one, two and three inserted turns."""
    states = [state]
    for _ in range(3):
        states.append(STATE_AFTER[MAY_FOLLOW[states[-1]][-1]])
    return states


def advance(costs: tuple, ranks: tuple, role: str, fault: str | None) -> tuple:
    """One turn further: (costs above the least one, ranks, ways), each by state.

    A way is (state before, turns inserted, edit).  Of equally cheap ways the
    one whose edits come first in the alphabet wins.  ``ranks`` order the edits
    so far; no two states share them, and none begins with another's.
    """
    best: dict[int, tuple] = {}
    for before, cost in enumerate(costs):
        if cost is None:
            continue
        for inserted, state in enumerate(after_inserts(before)):
            options = [("D", state, DELETE)]
            if fault not in ("blank", "duplicate"):
                more = BROKEN_OFF if fault else 0
                options.append(("R", STATE_AFTER[MAY_FOLLOW[state][-1]], RETYPE + more))
                if role and role in MAY_FOLLOW[state]:
                    options.append(("K", STATE_AFTER[role], more))
            for edit, after, price in options:
                way = (cost + inserted * INSERT + price, ranks[before], "I" * inserted + edit, before, inserted)
                best[after] = min(best.get(after, way), way)
    least = min(way[0] for way in best.values())
    order = sorted(best, key=lambda state: best[state][1:3])
    return (tuple(best[s][0] - least if s in best else None for s in range(4)),
            tuple(order.index(s) if s in best else None for s in range(4)),
            tuple((best[s][3], best[s][4], best[s][2][-1]) if s in best else None for s in range(4)))


class Conversation:
    """The turns of one conversation so far and the cheapest ways through them."""

    def __init__(self, conv_id: int | None, steps: dict[tuple, tuple]) -> None:
        self.conv_id, self.steps = conv_id, steps
        self.costs, self.ranks = (0, None, None, None), (0, None, None, None)
        self.rows: list[tuple] = []
        self.ways = array("H")
        self.known: dict[tuple, int] = {}
        self.file, self.parts = None, []

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        step = self.costs, self.ranks, role[:1], fault
        if step not in self.steps:
            self.steps[step] = advance(*step)
        self.costs, self.ranks, ways = self.steps[step]
        self.ways.append(self.known.setdefault(ways, len(self.known)))
        self.rows.append((turn, role, text, fault))
        if len(self.rows) == HELD_TURNS:
            self.put_aside()

    def put_aside(self) -> None:
        self.file = self.file or TemporaryFile()
        self.file.seek(0, 2)
        self.parts.append((self.file.tell(), len(self.rows)))
        self.file.write(self.ways.tobytes())
        pickle.dump(self.rows, self.file, pickle.HIGHEST_PROTOCOL)
        self.rows, self.ways = [], array("H")

    def chosen(self, ways: array, state: int) -> tuple[list[tuple[int, str]], int]:
        """(turns inserted before, edit) for each turn of a part that ends in ``state``, and the state it starts in."""
        by_number, edits = list(self.known), []
        for number in reversed(ways):
            state, inserted, edit = by_number[number][state]
            edits.append((inserted, edit))
        return edits[::-1], state

    def repaired(self) -> Iterator[tuple]:
        """Rows of :data:`REPAIRED` in the order of the repaired conversation."""
        conv = self.conv_id
        _, _, at_end, state = min((cost + inserted * INSERT, self.ranks[s], inserted, s)
                                  for s, cost in enumerate(self.costs) if cost is not None
                                  for inserted, then in enumerate(after_inserts(s)) if then in COMPLETE)
        last, state = self.chosen(self.ways, state)
        for at, n in reversed(self.parts):  # the edits take the place of the ways back
            self.file.seek(at)
            ways = array("H", self.file.read(2 * n))
            edits, state = self.chosen(ways, state)
            self.file.seek(at)
            self.file.write(array("H", [inserted << 8 | ord(edit) for inserted, edit in edits]).tobytes())
        state = 0
        for rows, edits in self.in_parts(last):
            for (turn, role, text, fault), (inserted, edit) in zip(rows, edits):
                for _ in range(inserted):
                    new = MAY_FOLLOW[state][-1]
                    state = STATE_AFTER[new]
                    yield conv, None, "Insert", None, None, ROLES[new], ""
                if edit == "D":
                    yield conv, turn, "Delete", fault, role, None, None
                    continue
                new = role[:1] if edit == "K" else MAY_FOLLOW[state][-1]
                state = STATE_AFTER[new]
                yield conv, turn, EDITS[edit], fault, role, role if edit == "K" else ROLES[new], text
        for _ in range(at_end):
            new = MAY_FOLLOW[state][-1]
            state = STATE_AFTER[new]
            yield conv, None, "Insert", None, None, ROLES[new], ""

    def in_parts(self, last: list[tuple[int, str]]) -> Iterator[tuple[list[tuple], Iterable[tuple[int, str]]]]:
        for at, n in self.parts:
            self.file.seek(at)
            edits = [(code >> 8, chr(code & 255)) for code in array("H", self.file.read(2 * n))]
            yield pickle.load(self.file), edits
        yield self.rows, last


REPAIRED = "conv_id long, turn long, edit string, fault string, old_role string, role string, text string"
REPAIRED_ARROW = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), *[(c, pa.string()) for c in
                            ("edit", "fault", "old_role", "role", "text")]])


def in_batches(rows: Iterable[tuple], schema: pa.Schema, most: int = 2_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == most:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def repaired_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    current, steps = None, {}
    for batch in batches:
        for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns)):
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    yield from current.repaired()
                current = Conversation(conv_id, steps)
            current.add(*turn)
    if current is not None:
        yield from current.repaired()


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The edits and the repaired turns of every conversation, in order within its partition.

    ``turns`` needs conv_id, turn, role and text; other columns are not carried
    along.  A deleted turn has no new role or text, an inserted one no number.
    Null roles and texts count as one blank, so such a text is blank and such a
    role is not known.  Rows without conv_id form one conversation.  No turns
    give no rows.
    """
    return (judged_turns(in_small_batches(turns))
            .mapInArrow(lambda batches: in_batches(repaired_rows(batches), REPAIRED_ARROW), REPAIRED))


REPORT_ARROW = pa.schema([(c, pa.int64()) for c in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
                         + [("audit", pa.string()), ("repaired_sha256", pa.string())])
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


class Report:
    """Counts over the edits of one conversation."""

    def __init__(self, conv: int | None) -> None:
        self.conv, self.cost, self.illegal = conv, 0, 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.last = self.before = None
        self.numbers, self.audit, self.digest, self.separator = 0, bytearray(), sha256(), ""

    def add(self, turn: int | None, edit: str, fault: str | None, old_role: str | None, role: str | None, text: str | None) -> None:
        self.audit += edit[:1].encode()
        self.cost += {"Keep": 0, "Rerole": RETYPE, "Delete": DELETE, "Insert": INSERT}[edit]
        if fault:
            self.faults[fault] += 1
            self.cost += BROKEN_OFF if fault == "truncated" and edit != "Delete" else 0
        if edit != "Insert":
            if self.before is not None and self.before + old_role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.before = old_role[:1]
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1
        if edit != "Delete":
            self.digest.update(f"{self.separator}{role}:{text}".encode())
            self.separator = "\n"

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return (self.conv, gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.digest.hexdigest())


def report_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    report = None
    for batch in batches:
        for conv, *edit in zip(*(c.to_pylist() for c in batch.columns)):
            if report is None or conv != report.conv:
                if report is not None:
                    yield report.row()
                report = Report(conv)
            report.add(*edit)
    if report is not None:
        yield report.row()


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation: missing turn numbers, faults, illegal neighbours, and the repair with its cost.

    ``audit`` holds the initials of the edits in order, ``repaired_sha256`` the
    digest of the repaired turns as ``role:text`` lines.  With ``conversations``
    (conv_id), each of them has a row, also one that has no turns.
    """
    report = repaired_turns(turns).mapInArrow(lambda batches: in_batches(report_rows(batches), REPORT_ARROW), REPORT)
    if conversations is None:
        return report
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (conversations.select("conv_id").distinct().join(report, "conv_id", "left")
            .fillna(0, counts).fillna({"audit": "", "repaired_sha256": sha256().hexdigest()}))
