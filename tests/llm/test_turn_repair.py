"""Transcript repair on invented chat turns, against a search through all possible edits."""

import hashlib
import heapq
import random
import re

import pandas as pd
import pytest

from clicklens.llm import turn_repair

WHOLE, BEGUN = re.compile("(s?(ua)+)?"), re.compile("s?(ua)*u?")
SCHEMA = "conv_id long, turn long, role string, text string, place int"


def cheapest(rows):
    """Cost, edits and text of the best repair, from trying edits by rising cost."""
    faults, seen = [], set()
    for role, text in rows:
        ending = text.strip(turn_repair.SPACES)[-1:]
        faults.append("blank" if not ending else "duplicate" if (role, text) in seen else "" if ending in ".!?" else "truncated")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, roles, out = heapq.heappop(queue)
        if at == len(rows) and WHOLE.fullmatch(roles):
            return cost, edits, hashlib.sha256("\n".join(out).encode()).hexdigest(), faults
        if (edits, roles) in done:
            continue
        done.add((edits, roles))
        step = lambda price, edit, move, role="", text="": BEGUN.fullmatch(roles + role[:1]) and heapq.heappush(
            queue, (cost + price, edits + edit, at + move, roles + role[:1], (*out, f"{role}:{text}") if edit != "D" else out))
        for role in ("user", "assistant"):
            step(3, "I", 0, role)
        if at < len(rows):
            role, text = rows[at]
            step(4, "D", 1)
            if faults[at] not in ("blank", "duplicate"):
                more = 3 * (faults[at] == "truncated")
                if role[:1] in ("s", "u", "a"):
                    step(more, "K", 1, role, text)
                for other in ("user", "assistant"):
                    step(3 + more, "R", 1, other, text)


@pytest.fixture(scope="module")
def chats():
    """Invented turns with every fault: wrong order, blanks, repeats, cut endings, nulls and unknown roles."""
    draw = random.Random(3)
    rows = []
    for conversation in range(150):
        for turn in range(draw.randint(1, 6)):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = draw.choice(["Yes.", "No?", "Why", "Well, then!", " \n", "", None, "À bientôt."])
            rows.append((conversation, draw.choice([turn, turn, turn, turn + 3, None]), role, text, 0))
    return rows


def in_order(rows):
    return sorted(((t, r or "", x or "") for _, t, r, x, _ in rows), key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2].encode()))


def test_report_equals_search(spark, chats):
    got = {r.conv_id: r for r in turn_repair.repair_report(spark.createDataFrame(chats, SCHEMA)).collect()}
    assert len(got) == 150
    for conversation, report in got.items():
        rows = in_order(r for r in chats if r[0] == conversation)
        cost, edits, digest, faults = cheapest([row[1:] for row in rows])
        assert (report.cost, report.audit, report.repaired_sha256) == (cost, edits, digest)
        assert [report.blank, report.duplicate, report.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        numbers = [t for t, _, _ in rows if t is not None]
        assert report.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert report.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))


def test_scratch_file_changes_nothing(monkeypatch):
    """Large conversations move to a scratch file; a tiny limit moves all of them."""
    count = 10_000  # more steps than are read back at once
    frame = pd.DataFrame({"conv_id": "1", "turn": [str(i) for i in range(count)], "role": [("user", "tool", "assistant")[i % 3] for i in range(count)],
                          "text": [f"Invented turn {i}." for i in range(count)], "seen": False})
    in_memory = list(turn_repair._repaired([frame]))
    monkeypatch.setattr(turn_repair, "IN_MEMORY", 1)
    assert list(turn_repair._repaired([frame[:7000], frame[7000:]])) == in_memory


def test_turns_spell_the_repair(spark, chats):
    table = spark.createDataFrame(chats, SCHEMA)
    audits = {r.conv_id: r.audit for r in turn_repair.repair_report(table).collect()}
    turns = sorted(turn_repair.repaired_turns(table).collect(), key=lambda r: (r.conv_id, r.place))
    for conversation, audit in audits.items():
        own = [r for r in turns if r.conv_id == conversation]
        assert "".join(r.edit for r in own) == audit
        assert WHOLE.fullmatch("".join(r.role[0] for r in own if r.edit != "D"))
        assert sum(r.edit != "I" for r in own) == sum(c[0] == conversation for c in chats)


def test_long_conversation_crosses_batches(spark):
    """Twenty-five thousand invented turns, every hundredth of them with the wrong role."""
    rows = [(1, i, "tool" if i % 100 == 0 else ("user", "assistant")[i % 2], f"Turn {i}.", 0) for i in range(25_000)]
    report = turn_repair.repair_report(spark.createDataFrame(rows, SCHEMA)).first()
    assert report.audit == "".join("R" if i % 100 == 0 else "K" for i in range(25_000)) and report.cost == 750


def test_null_ids_and_empty_table(spark):
    table = spark.createDataFrame([(None, 1, "user", "Hi.", 0), (None, 2, "assistant", "Hello.", 0)], SCHEMA)
    assert [(r.conv_id, r.audit) for r in turn_repair.repair_report(table).collect()] == [(None, "KK")]
    assert turn_repair.repair_report(table.limit(0)).count() == 0
    assert turn_repair.repaired_turns(table.limit(0)).count() == 0
