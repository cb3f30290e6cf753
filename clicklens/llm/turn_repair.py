"""Repair chat transcripts so that roles alternate, at the least cost of edits.

A good transcript is empty, or an optional system turn and then user and assistant turns
in pairs. Its turns are compared by the first letter of their role. Every turn may be

=======  ====  ==================================================
edit     cost  effect
=======  ====  ==================================================
Keep     0     the turn stays
Rerole   3     its role becomes user or assistant
Delete   4     it goes; blank and repeated turns must
Insert   3     a user or assistant turn without text comes before
=======  ====  ==================================================

and a truncated turn that stays costs 3 more. Of equally cheap repairs, the one whose
edits, spelled by their first letters, come first in the alphabet is chosen.

Turns are dealt by conversation and sorted by number. A conversation then streams through one
task: only the best repair so far for each state of the grammar is carried from batch to
batch. What led to each state takes four bytes a turn. These and the turns themselves,
which are needed again to write the repaired text, move to a scratch file of the task
when a conversation is large, so memory stays small. Ids travel as text, as pandas
has no null for whole numbers.

Turns without a number come first. Turns of one number are ordered by role and text.
Null roles and texts count as empty. Turns whose conv_id is null form one conversation.
An empty table gives no rows. Columns other than conv_id, turn, role and text are ignored.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
COST = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATED_COST = 3
IN_MEMORY = 8 << 20  # bytes of a conversation held before it moves to a scratch file
ROWS_OUT = 5000

# Grammar states are named by the last role: nothing yet, system, user, assistant.
FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
STATES = ["", "s", "u", "a"]
WHOLE = ("", "a")  # states in which a transcript may end
NEXT_ROLE = {"": "u", "s": "u", "u": "a", "a": "u"}  # the user or assistant turn that may follow
ROLES = {"u": "user", "a": "assistant"}

REPAIRED = ("conv_id string, place long, turn string, found_role string, role string, text string, "
            "fault string, edit string")
REPORT = ("conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


def fault(text: str, seen: bool) -> str:
    """A turn's first fault: blank, duplicate, truncated, or none."""
    ending = text.rstrip(SPACES)[-1:]
    return "blank" if not ending else "duplicate" if seen else "" if ending in ".!?" else "truncated"


def ways(letter: str, wrong: str) -> list[tuple[str, str, str, int]]:
    """(state before, edits, state after, cost) of all edits around a turn whose role starts with ``letter``."""
    found = []
    extra = TRUNCATED_COST if wrong == "truncated" else 0
    for before in STATES:
        state = before
        for inserted in range(3):
            edits, cost = "I" * inserted, COST["I"] * inserted
            found.append((before, edits + "D", state, cost + COST["D"]))
            if wrong not in ("blank", "duplicate"):
                found.append((before, edits + "R", NEXT_ROLE[state], cost + COST["R"] + extra))
                if (state, letter) in FOLLOWS:
                    found.append((before, edits + "K", FOLLOWS[state, letter], cost + extra))
            state = NEXT_ROLE[state]
    return found


class Repair:
    """One conversation: the cheapest way into every grammar state, and how it came about."""

    # What may happen at a turn: up to two insertions, then its edit.
    EDITS = [("I" * n) + edit for n in range(3) for edit in "DKR"]
    KNOWN: dict[tuple[str, str], list] = {}

    def __init__(self):
        self.best = {"": (0, 0)}  # state: cost, and its place in the order of all states' edits
        self.steps = tempfile.SpooledTemporaryFile(IN_MEMORY)
        self.turns = tempfile.SpooledTemporaryFile(IN_MEMORY)
        self.count = 0

    def add(self, turn: str | None, role: str, text: str, seen: bool) -> None:
        wrong = fault(text, seen)
        kind = (role[:1] if role[:1] in ("s", "u", "a") else "", wrong)
        if kind not in self.KNOWN:
            self.KNOWN[kind] = ways(*kind)
        best: dict[str, tuple] = {}
        for before, edits, after, cost in self.KNOWN[kind]:
            if before in self.best:
                spent, order = self.best[before]
                way = (spent + cost, order, edits, before)
                if after not in best or way < best[after]:
                    best[after] = way
        # All edits so far end with an edit of this turn, so none is the start of another.
        ranks = {state: i for i, state in enumerate(sorted(best, key=lambda s: best[s][1:3]))}
        self.best = {state: (way[0], ranks[state]) for state, way in best.items()}
        self.steps.write(bytes(
            STATES.index(best[s][3]) * len(self.EDITS) + self.EDITS.index(best[s][2]) if s in best else 255 for s in STATES))
        pickle.dump((turn, role, text, wrong), self.turns)
        self.count += 1

    def rows(self) -> Iterator[tuple]:
        """turn, found role, role, text, fault and edit of every turn in order, deleted and inserted ones included."""
        ends = [(cost + COST["I"] * n, order, "I" * n) + (state,)
                for state, (cost, order) in self.best.items()
                for n, end in enumerate((state, NEXT_ROLE[state], NEXT_ROLE[NEXT_ROLE[state]])) if end in WHOLE]
        _, _, last, state = min(ends)
        path = bytearray(self.count)
        for start in range(self.count - 1 - (self.count - 1) % 4096, -1, -4096):
            self.steps.seek(start * 4)
            steps = self.steps.read(4096 * 4)
            for i in range(len(steps) // 4 - 1, -1, -1):
                step = steps[i * 4 + STATES.index(state)]
                path[start + i] = step % len(self.EDITS)
                state = STATES[step // len(self.EDITS)]
        self.turns.seek(0)
        for step in path:
            edits = self.EDITS[step]
            for _ in edits[1:]:
                state = NEXT_ROLE[state]
                yield None, None, ROLES[state], "", "", "I"
            turn, found, text, wrong = pickle.load(self.turns)
            role = found
            if edits[-1] == "K":
                state = found[0]
            elif edits[-1] == "R":
                state = NEXT_ROLE[state]
                role = ROLES[state]
            yield turn, found, role, text, wrong, edits[-1]
        for _ in last:
            state = NEXT_ROLE[state]
            yield None, None, ROLES[state], "", "", "I"
        self.steps.close()
        self.turns.close()


def _repaired(frames: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """conv_id, place and the rows of its repair, conversation after conversation."""
    current, repair = None, None
    for frame in frames:
        for conversation, turn, role, text, seen in zip(*(frame[c] for c in ("conv_id", "turn", "role", "text", "seen"))):
            if repair is None or conversation != current:
                if repair:
                    yield from ((current, place, *row) for place, row in enumerate(repair.rows()))
                current, repair = conversation, Repair()
            repair.add(turn, role, text, seen)
    if repair:
        yield from ((current, place, *row) for place, row in enumerate(repair.rows()))


def _frames(rows: Iterator[tuple], schema: str) -> Iterator[pd.DataFrame]:
    names = [column.split()[0] for column in schema.split(", ")]
    held = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS_OUT:
            yield pd.DataFrame(held, columns=names)
            held = []
    yield pd.DataFrame(held, columns=names)


def _reports(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One row per conversation from its repaired rows, in order."""
    report = None
    for conversation, place, turn, found, role, text, wrong, edit in rows:
        if place == 0:
            if report:
                yield report.row()
            report = _Report(conversation)
        report.add(turn, found, role, text, wrong, edit)
    if report:
        yield report.row()


class _Report:
    def __init__(self, conversation):
        self.conversation = conversation
        self.faults = {"": 0, "blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.last = self.letter = None
        self.numbers = self.illegal = self.cost = 0
        self.audit = bytearray()
        self.digest = hashlib.sha256()
        self.begun = False

    def add(self, turn, found, role, text, wrong, edit):
        self.faults[wrong] += 1
        self.cost += COST[edit] + (TRUNCATED_COST if wrong == "truncated" and edit != "D" else 0)
        self.audit += edit.encode()
        if edit != "I":
            letter = found[:1]
            self.illegal += self.letter is not None and self.letter + letter not in ("su", "ua", "au")
            self.letter = letter
        if turn is not None:
            number = int(turn)
            self.first = number if self.first is None else self.first
            self.numbers += number != self.last
            self.last = number
        if edit != "D":
            self.digest.update(("\n" * self.begun + f"{role}:{text}").encode())
            self.begun = True

    def row(self):
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return (self.conversation, gaps, self.faults["blank"], self.faults["duplicate"], self.faults["truncated"],
                self.illegal, self.cost, self.audit.decode(), self.digest.hexdigest())


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns dealt by conversation, in order, with ``seen``: whether role and text occurred before.

    One shuffle serves both sorts. Sorting finds repeated texts without a set of all texts.
    """
    text = lambda name: F.coalesce(name, F.lit("")).alias(name)
    rows = turns.select("conv_id", F.col("turn").cast("long"), text("role"), text("text")).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    return (
        rows.withColumn("seen", F.row_number().over(same) > 1)
        .sortWithinPartitions("conv_id", "turn", "role", "text", "seen")
        .select(F.col("conv_id").cast("string"), F.col("turn").cast("string"), "role", "text", "seen")
    )


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every turn in its repaired order with its edit, among them deleted (D) and inserted (I) turns.

    ``place`` numbers a conversation's rows from 0, ``found_role`` is the role before repair.
    """
    repaired = _in_order(turns).mapInPandas(lambda frames: _frames(_repaired(frames), REPAIRED), REPAIRED)
    return repaired.withColumns({"conv_id": F.col("conv_id").cast(turns.schema["conv_id"].dataType), "turn": F.col("turn").cast("long")})


def repair_report(turns: DataFrame) -> DataFrame:
    """Per conversation: missing numbers, faults, role breaks, the repair's cost, its edits, and the digest of the result."""
    reports = _in_order(turns).mapInPandas(lambda frames: _frames(_reports(_repaired(frames)), REPORT), REPORT)
    return reports.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))
