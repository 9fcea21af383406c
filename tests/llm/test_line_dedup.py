"""Near-duplicate lines against all pairs of lines compared by the textbook edit distance."""

from __future__ import annotations

import random
from collections import Counter

from firmlink.llm import line_dedup as L


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(line, seed, n):
    """A made-up misspelling with up to ``n`` edits."""
    pick, line = random.Random(seed), list(line)
    for _ in range(n):
        at = pick.randrange(len(line)) if line else 0
        line[at : at + 1] = pick.choice([[], [*line[at : at + 1], "é"], ["#"]])
    return "".join(line)


def test_bit_parallel_distance():
    pick = random.Random(1)
    for _ in range(3000):
        a = "".join(pick.choice("abc") for _ in range(pick.randrange(12)))
        b = edited(a, pick.random(), pick.randrange(5)) if a else "ab"
        assert L.within(a, b) == (distance(a, b) <= 2), (a, b)


def test_repeats_match_all_pairs(frame, prose):
    base = [prose(i, 8) for i in range(12)]
    rows = [(None, None), (1, ""), (2, "\n \n"), (3, "short\nshort\nshorx"), (None, base[0])]
    rows += [(10 + i, "\n".join(edited(b, 50 * i + k, (i + k) % 4) for k, b in enumerate(base))) for i in range(12)]
    rows += [(40, base[3]), (40, base[3]), (41, prose(99, 20_000))]
    lines = [(doc is None, doc, r, k, t) for r, (doc, text) in enumerate(rows) for k, t in enumerate((text or "").split("\n"))]
    group = list(range(len(lines)))
    for i, a in enumerate(lines):
        for j, b in enumerate(lines[:i]):
            near = min(len(a[4]), len(b[4])) >= 20 and abs(len(a[4]) - len(b[4])) < 3 and distance(a[4], b[4]) <= 2
            if (a[4] == b[4] or near) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    order = sorted(range(len(lines)), key=lambda i: (lines[i][0], lines[i][1] or 0, lines[i][2:4]))
    seen, repeated = set(), {r: [] for r in range(len(rows))}
    for i in order:
        if lines[i][4].strip():
            if group[i] in seen:
                repeated[lines[i][2]].append(lines[i][3])
            seen.add(group[i])
    want = Counter((doc, (text or "").count("\n") + 1, tuple(sorted(repeated[r]))) for r, (doc, text) in enumerate(rows))
    got = L.repeated_lines(frame(rows).coalesce(1)).collect()
    assert Counter((r["id"], r["n_lines"], tuple(r["repeated"])) for r in got) == want
    assert L.repeated_lines(frame([])).count() == 0


def test_no_task_verifies_a_large_component_alone(frame, prose, monkeypatch):
    # Made-up lines from one template; some differ from another one by a single sign.
    start, link = prose(1, 12), L.linked
    texts = [f"{start} {prose(10 + i, 3)}" for i in range(300)]
    rows = [(i, text) for i, text in enumerate(texts)] + [(1000 + i, text + "!") for i, text in enumerate(texts[::3])]

    def bounded(lines, *rest):
        assert len(lines) < 150
        return link(lines, *rest)

    monkeypatch.setattr(L, "GROUP_LINES", 100)
    monkeypatch.setattr(L, "linked", bounded)
    got = {r["id"] for r in L.repeated_lines(frame(rows)).collect() if r["repeated"]}
    assert got == {doc for doc, _ in rows if doc >= 1000}
