"""Conversation repair against a search over all edits. The chat turns are made up for the test."""

from __future__ import annotations

import random
import re
from functools import cache
from hashlib import sha256

import pytest

from firmlink.llm.conversations import cheapest_edits, repair_reports, repaired_turns

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def search(marks):
    """The least (cost, edits) over all edits, tried one after another."""

    @cache
    def best(i, state, inserted):
        options = []
        if i == len(marks) and state in ("", "a"):
            options.append((0, ""))
        if i < len(marks):
            cost, rest = best(i + 1, state, 0)
            options.append((cost + 4, "D" + rest))
        for role in NEXT[state]:
            if role != "s" and inserted < 3:
                cost, rest = best(i, role, inserted + 1)
                options.append((cost + 3, "I" + rest))
            if i < len(marks) and marks[i] != "-":
                same = marks[i].lower() == role
                if same or role != "s":
                    cost, rest = best(i + 1, role, 0)
                    options.append((cost + (0 if same else 3) + (3 if marks[i].isupper() else 0), "KR"[not same] + rest))
        return min(options) if options else (10**6, "")

    return best(0, "", 0)


@pytest.mark.parametrize("piece", [1, 2, 3, 32])
def test_edits_are_the_cheapest_and_first(piece):
    pick = random.Random(piece)
    cases = ["", "-", "s", "S", "u", "ua", "sua", "us", "ssua", "uuaa", "x" * 9, "-" * 9, "auauauau"]
    cases += ["".join(pick.choice("ssuuuaaaxUA-") for _ in range(pick.randint(1, 9))) for _ in range(400)]
    for marks in cases:
        assert cheapest_edits(marks, piece) == search(marks), marks


def test_a_long_conversation_takes_time_in_proportion():
    marks = "s" + "ua" * 20_000 + "uUaa-x" * 3_000
    cost, audit = cheapest_edits(marks)
    assert len(audit.replace("I", "")) == len(marks) and audit.startswith("K" * 40_001) and cost > 0


def plain_report(rows):
    """One conversation's report, from its rows."""
    rows = sorted(((t is not None, t or 0), r if r is not None else " ", x if x is not None else " ") for t, r, x in rows)
    count, marks, seen = {"blank": 0, "duplicate": 0, "truncated": 0}, "", set()
    for _, role, text in rows:
        mark = role[:1] if role[:1] in ("s", "u", "a") else "x"
        stripped = re.sub(r"[\x20\x09-\x0D]+$", "", text)
        fault = "blank" if not stripped else "duplicate" if (role, text) in seen else "" if stripped[-1] in ".!?" else "truncated"
        seen.add((role, text))
        if fault:
            count[fault] += 1
        marks += "-" if fault in ("blank", "duplicate") else mark.upper() if fault else mark
    cost, audit = search(marks)
    out, source, place = [], iter(rows), 0
    for e in audit:
        role, text = ("", "") if e == "I" else next(source)[1:]
        if e == "D":
            continue
        if e == "K" and role.startswith("s"):
            out.append(f"{role}:{text}")
            continue
        out.append(f"{role if e == 'K' else ('user', 'assistant')[place % 2]}:{text}")
        place += 1
    turns = {t[1] for t, _, _ in rows if t[0]}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    illegal = sum(p not in ("su", "ua", "au") for p in pairs)
    return (gaps, *count.values(), illegal, cost, audit, sha256("\n".join(out).encode()).hexdigest())


def test_reports_equal_a_plain_version(spark):
    pick = random.Random(4)
    texts = ["Yes.", "No!", "Why?", "well", "", " \n", None, "Yes. \n", "é.", "." * 70 + "a.", "." * 70 + "b."]
    roles = ["user", "assistant", "system", "user", "assistant", "tool", None, ""]
    rows = [
        (c if c else None, pick.choice([*range(12), None]), pick.choice(roles), pick.choice(texts), "extra")
        for c in range(60)
        for _ in range(pick.randint(1, 9))
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    ids = spark.createDataFrame([(1,), (99,), (99,)], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in repair_reports(turns, ids).collect()}
    want = {c: plain_report([r[1:4] for r in rows if r[0] == c]) for c in {r[0] for r in rows} | {99}}
    assert got == want
    lines = {}
    for r in sorted(repaired_turns(turns).collect(), key=lambda r: (r["conv_id"] or 0, r["place"])):
        lines.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert {c: sha256("\n".join(lines.get(c, [])).encode()).hexdigest() for c in want} == {c: w[-1] for c, w in want.items()}


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_reports(turns).count() == 0 and repaired_turns(turns).count() == 0
