"""Repair the structure of chat conversations with the cheapest edits.

A conversation should read: perhaps a system turn, then user and assistant in turn, ending with the
assistant. Its turns are aligned with that grammar string in each feasible length, by Wagner and
Fischer's dynamic programme. The cheapest alignment so far bounds the next ones: cells further from the diagonal than
it allows are left out (Ukkonen's band), and so are whole lengths. Each alignment's edits are traced
back, and of equally cheap ones the first in alphabetical order is taken.

Long conversations are aligned in pieces of bounded length. A piece is solved for each role it may begin and end
with, and the pieces' solutions are joined so that the whole is as cheap as without them.

Texts never pile up in memory. Each turn is sent twice to its conversation's task: first its mark, one letter in memory,
then its text, which is read again when the edits are known and passed on at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Turns that are aligned at once.
PIECE_TURNS = 32

_NEVER = 1 << 40
_SPACE = r"\x20\x09-\x0D"
_SEQUENCES = {"su", "ua", "au"}


def _cost(mark: str, letter: str) -> int:
    """What it costs to make the marked turn stand for ``letter`` of the grammar string."""
    if mark == "-" or (letter == "s" and mark.lower() != "s"):
        return _NEVER
    return (0 if mark.lower() == letter else REROLE) + (TRUNCATED if mark.isupper() else 0)


_COSTS = {(mark, letter): _cost(mark, letter) for mark in "suaxSUAX-" for letter in "sua"}


def _align(marks: str, target: str, limit: int, last: bool) -> tuple[int, str]:
    """The cheapest edits that turn ``marks`` into ``target``, if they cost no more than ``limit``.

    Only the ``last`` piece of a conversation may end with inserted turns; elsewhere they belong to the next piece.
    """
    n, m = len(marks), len(target)

    def least(diagonal: int) -> int:
        there, back = diagonal, m - n - diagonal
        return sum(INSERT * d if d > 0 else -DELETE * d for d in (there, back))

    low = high = max(0, m - n) if least(max(0, m - n)) <= limit else 0
    while low > -n and least(low - 1) <= limit:
        low -= 1
    while high < m and least(high + 1) <= limit:
        high += 1
    togo = [[_NEVER] * (m + 1) for _ in range(n + 1)]

    def moves(i: int, j: int) -> Iterator[tuple[str, int, int, int]]:
        """What can be done next, in alphabetical order."""
        if i < n:
            yield "D", DELETE + togo[i + 1][j], i + 1, j
        if j < m and target[j] != "s" and (i < n or last):
            yield "I", INSERT + togo[i][j + 1], i, j + 1
        if i < n and j < m:
            step = _COSTS[marks[i], target[j]]
            yield "K" if marks[i].lower() == target[j] else "R", step + togo[i + 1][j + 1], i + 1, j + 1

    for i in range(n, -1, -1):
        for j in range(min(m, i + high), max(0, i + low) - 1, -1):
            togo[i][j] = 0 if (i, j) == (n, m) else min((c for _, c, _, _ in moves(i, j)), default=_NEVER)
    if togo[0][0] > limit:
        return _NEVER, ""
    i = j = 0
    edits = []
    while (i, j) != (n, m):
        edit, _, i, j = next(move for move in moves(i, j) if move[1] == togo[i][j])
        edits.append(edit)
    return togo[0][0], "".join(edits)


def _targets(before: str, turns: int) -> list[str]:
    """All strings of up to ``turns`` letters that the grammar allows after ``before``, a role or "" at the start."""
    after = "au" if before == "u" else "ua"
    whole = after * (turns // 2 + 1)
    plain = [whole[:n] for n in range(turns + 1)]
    return plain + ["s" + t for t in plain] if before == "" else plain


@lru_cache(maxsize=1 << 16)
def _solve(marks: str, before: str, last: bool) -> dict[str, tuple[int, str]]:
    """For each role that the piece may end with, the cheapest edits. The ``last`` piece must complete the grammar."""
    keep = len(marks) - marks.count("-")
    bound = {
        t: DELETE * marks.count("-") + (INSERT * (len(t) - keep) if len(t) > keep else DELETE * (keep - len(t)))
        for t in _targets(before, 2 * len(marks) + 2)
    }
    best: dict[str, tuple[int, str]] = {}
    for target in sorted(bound, key=bound.get):
        end = target[-1:] or before
        if last:
            if end not in ("", "a"):
                continue
            end = "a"
        # Deleting, reroling or inserting everything costs no more than this.
        limit = best[end][0] if end in best else (DELETE + REROLE + TRUNCATED) * (len(marks) + 2)
        if bound[target] > limit:
            continue
        found = _align(marks, target, limit, last)
        if found[0] < _NEVER:
            best[end] = min(best.get(end, found), found)
    return best


def cheapest_edits(marks: str, piece: int = PIECE_TURNS) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation: Keep, Rerole, Delete, Insert.

    ``marks`` has a letter for each turn: the role's initial, or x for other roles, upper-case for a truncated
    text, and ``-`` for a turn that must go.
    """
    pieces = [marks[i : i + piece] for i in range(0, len(marks), piece)] or [""]
    # Per role at the border: cost, and the rank of the edits so far in alphabetical order.
    paths = {"": (0, 0)}
    trail = []
    for k, part in enumerate(pieces):
        best: dict[str, tuple[int, int, str, str]] = {}
        for before, (cost, rank) in paths.items():
            for end, (more, edits) in _solve(part, before, k == len(pieces) - 1).items():
                option = (cost + more, rank, edits, before)
                best[end] = min(best.get(end, option), option)
        ranks = {e: i for i, e in enumerate(sorted({b[1:3] for b in best.values()}))}
        paths = {end: (b[0], ranks[b[1:3]]) for end, b in best.items()}
        trail.append(best)
    end, edits = "a", []
    for best in reversed(trail):
        _, _, part, end = best[end]
        edits.append(part)
    return paths["a"][0], "".join(reversed(edits))


def _structure(rows: Iterable[tuple]) -> dict:
    """Faults and cheapest edits of one conversation from its marks, in order."""
    count = {"blank": 0, "duplicate": 0, "truncated": 0}
    marks, illegal, previous = [], 0, None
    first = turn = None
    distinct = 0
    for row in rows:
        if row[4] is None:  # names the conversation only
            continue
        _, _, at, role, fault = row[:5]
        if at is not None and at != turn:
            first, turn, distinct = at if first is None else first, at, distinct + 1
        initial = role[:1]
        illegal += previous is not None and previous + initial not in _SEQUENCES
        previous = initial
        if fault:
            count[fault] += 1
        mark = initial if initial in ("s", "u", "a") else "x"
        marks.append("-" if fault in ("blank", "duplicate") else mark.upper() if fault else mark)
    cost, audit = cheapest_edits("".join(marks))
    gaps = 0 if first is None else turn - first + 1 - distinct
    return {"gaps": gaps, **count, "illegal": illegal, "cost": cost, "audit": audit}


def _repaired(audit: str, texts: Iterable[tuple]) -> Iterator[tuple[str, str, str]]:
    """The repaired turns (edit, role, text) in order."""
    texts = iter(texts)
    place = 0
    for edit in audit:
        role, text = ("", "") if edit == "I" else itemgetter(3, 5)(next(texts))
        if edit == "D":
            continue
        if edit == "K" and role[:1] == "s":
            yield edit, role, text
            continue
        yield edit, role if edit == "K" else ("user", "assistant")[place % 2], text
        place += 1


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each conversation of a sorted partition: its id, its structure and its repaired turns, to be read once."""
    rows = (row for b in batches for row in zip(*[c.to_pylist() for c in b.columns]))
    for conversation, turns in groupby(rows, key=itemgetter(0)):
        passes = groupby(turns, key=itemgetter(1))
        structure = _structure(next(passes)[1])
        yield conversation, structure, _repaired(structure["audit"], next(passes, (1, ()))[1])


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def _reports(batches: Iterator[pa.RecordBatch], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    types = [id_type, *[pa.int64()] * 6, pa.string(), pa.string()]
    rows = []
    for conversation, structure, turns in _conversations(batches):
        digest, between = sha256(), b""
        for _, role, text in turns:
            digest.update(between + f"{role}:{text}".encode())
            between = b"\n"
        rows.append((conversation, *[structure[c] for c in REPORT[:-1]], digest.hexdigest()))
        if len(rows) == 1000:
            yield _batch(rows, ["conv_id", *REPORT], types)
            rows = []
    if rows:
        yield _batch(rows, ["conv_id", *REPORT], types)


def _turns(batches: Iterator[pa.RecordBatch], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    names, types = ["conv_id", "place", "edit", "role", "text"], [id_type, pa.int64(), *[pa.string()] * 3]
    rows = []
    for conversation, _, turns in _conversations(batches):
        for place, turn in enumerate(turns):
            rows.append((conversation, place, *turn))
            if len(rows) == 1000:
                yield _batch(rows, names, types)
                rows = []
    if rows:
        yield _batch(rows, names, types)


def _sorted_turns(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation within one partition: its marks in order of the turns, then its texts in the same order."""
    turns = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    )
    order = [F.substring("text", 1, 64).alias("head"), F.md5(F.concat("role", F.lit("\n"), "text")).alias("same")]
    earlier = Window.partitionBy("conv_id", "same").orderBy(F.col("turn").asc_nulls_first())
    none = F.lit(None).cast("string")

    def has(pattern: str) -> Column:
        return F.col("text").rlike(pattern)

    fault = F.when(~has(f"[^{_SPACE}]"), "blank").when(~has(rf"[.!?][{_SPACE}]*\z"), "truncated").otherwise("")
    marks = turns.select("conv_id", "turn", "role", fault.alias("fault"), *order).select(
        "conv_id",
        F.lit(0).alias("pass"),
        "turn",
        "role",
        F.when((F.col("fault") != "blank") & (F.row_number().over(earlier) > 1), "duplicate").otherwise(F.col("fault")).alias("fault"),
        none.alias("text"),
        "head",
        "same",
    )
    texts = turns.select("conv_id", F.lit(1).alias("pass"), "turn", "role", none.alias("fault"), "text", *order)
    rows = marks.unionByName(texts)
    if conversations is not None:
        ids = conversations.select("conv_id").distinct().withColumn("pass", F.lit(0))
        rows = rows.unionByName(ids, allowMissingColumns=True)
    repeat = F.col("fault") == "duplicate"  # of equal turns, the one that repeats no other goes first
    return (
        rows.repartition("conv_id")
        .sortWithinPartitions("conv_id", "pass", F.col("turn").asc_nulls_first(), "role", "head", "same", repeat)
        .drop("head", "same")
    )


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place`` from 0, ``edit`` (K, R or I), ``role`` and ``text``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. They are taken by turn, null first, and
    of the same turn by role and text. A null role or text counts as a single space. Blank turns and repeats of an
    earlier turn always go. A conversation may end up without turns.
    """
    rows = _sorted_turns(turns, None)
    kind = rows.schema["conv_id"].dataType
    schema = f"conv_id {kind.simpleString()}, place long, edit string, role string, text string"
    return rows.mapInArrow(partial(_turns, id_type=to_arrow_type(kind)), schema)


def repair_reports(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, the cheapest edits, and a checksum of the repaired turns.

    Takes ``turns`` as :func:`repaired_turns` does. Returns ``conv_id``; the missing turn numbers, ``gaps``; the turns that are
    ``blank``, repeat an earlier one (``duplicate``) or end without a full stop (``truncated``), each by its first fault;
    the neighbours whose roles may not follow each other, ``illegal``; ``cost``; ``audit``, the edits' initials; and the SHA-256 of
    the repaired ``role:text`` lines. Conversations of ``conversations`` without turns are reported as empty.
    """
    rows = _sorted_turns(turns, conversations)
    kind = rows.schema["conv_id"].dataType
    counts = ", ".join(f"{c} long" for c in REPORT[:-2])
    schema = f"conv_id {kind.simpleString()}, {counts}, audit string, repaired_sha256 string"
    return rows.mapInArrow(partial(_reports, id_type=to_arrow_type(kind)), schema)
