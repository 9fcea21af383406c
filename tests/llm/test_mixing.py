"""The mix against its own laws: budgets met to the word, no document above the allowed passes."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from firmlink.llm.mixing import mix, word_count


def plain_targets(sizes, cycle=(5, 2, 1), most=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: cycle[i % len(cycle)] for i, s in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        free = sum(weight[s] for s in names if s not in full)
        share = (total - sum(most * sizes[s] for s in full)) / free if free else 0
        above = {s for s in names if s not in full and weight[s] * share > most * sizes[s]}
        if not above:
            return {s: most * sizes[s] if s in full else weight[s] * share for s in names}
        full |= above


def check(rows, got):
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    targets, taken = plain_targets(sizes), defaultdict(int)
    source_of = {i: s for i, _, s in rows}
    for r in got:
        source = source_of[r["id"]]
        assert r["source_size"] == sizes[source]
        assert abs(r["target"] - targets[source]) < 1e-6 * max(1, targets[source])
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[source] += r["taken"]
    assert all(0 <= targets[s] - taken[s] < 1.001 for s in sizes)


def test_budgets_are_met(frame, prose):
    # Made-up sources: a dominant one, a tiny one that hits its cap, one without words, and null.
    rows = [(i, prose(i, i % 50), "big") for i in range(300)] + [(1000, "one two", "a-tiny"), (1001, None, "blank")]
    rows += [(2000 + i, prose(i, 30), None) for i in range(20)] + [(3000 + i, prose(i, 9), "émile") for i in range(9)]
    docs = frame(rows)
    got = mix(docs, word_count(F.col("text")), carry=["lang", "size"]).collect()
    assert len(got) == len(rows)
    check(rows, got)
    again = mix(docs.repartition(5), word_count(F.col("text"))).collect()
    assert {r["id"]: r["taken"] for r in got} == {r["id"]: r["taken"] for r in again}


def test_nothing_to_take(frame):
    assert mix(frame([]), word_count(F.col("text"))).count() == 0
    rows = mix(frame([(1, None, "a"), (None, " ", None)]), word_count(F.col("text"))).collect()
    assert [(r["taken"], r["target"]) for r in rows] == [(0, 0.0), (0, 0.0)]


def test_repeated_rows_are_taken_one_by_one(frame):
    got = mix(frame([(1, "a b c", "s")] * 4), word_count(F.col("text"))).collect()
    assert [r["taken"] for r in got] == [3] * 4


def test_a_cut_among_repeated_rows(frame):
    # Made-up rows: "a" takes 3 * 12 words, "b" the other 24 of its 48, in the middle of its equal rows.
    rows = [(1, "a b c", "a")] * 4 + [(2, "one two three four five", "b")] * 9 + [(3, "x y z", "b")]
    got = mix(frame(rows), word_count(F.col("text"))).collect()
    assert sum(r["taken"] for r in got if r["id"] == 1) == 36
    assert sum(r["taken"] for r in got if r["id"] != 1) == 24
    assert sum(0 < r["taken"] < r["size"] for r in got) <= 1
