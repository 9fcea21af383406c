"""Supplier outages against a plain breadth-first search. All firms are made up for the test."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from firmlink.operators.outages import outage_impact

SCHEMA = "corporate_name_S1 string, top_suppliers array<string>"


def plain(rows, failed=None):
    """{company: (tier, suppliers hit, suppliers)}; the names of these tests differ from their cleaned form in case alone."""
    lists = defaultdict(set)
    for name, listed in rows:
        name = (name or "").lower()
        lists[name] |= {s.lower() for s in listed or [] if s and s.lower() != name} if name else set()
    if failed is None:
        counts = Counter(s for listed in lists.values() for s in listed)
        failed = min(counts, key=lambda s: (-counts[s], s))
    tiers, last = {failed: 0}, {failed}
    while last:
        last = {c for c, listed in lists.items() if c not in tiers and listed & last}
        tiers |= dict.fromkeys(last, max(tiers.values()) + 1)
    return {c: (t, len(lists[c] & set(tiers)), len(lists[c])) for c, t in tiers.items() if c != failed}


def found(spark, rows, failed=None):
    got = outage_impact(spark.createDataFrame(rows, SCHEMA), failed).collect()
    assert len({r["company"] for r in got}) == len(got)
    return {r["company"]: (r["tier"], r["suppliers_hit"], r["suppliers"]) for r in got}


def test_equals_a_plain_search(spark):
    pick = random.Random(5)
    firm = lambda: pick.choice(["velm", "Velm", "orska"]) + " " + pick.choice("abcdefghijklmnopqrstuvw") * 3
    rows = [(firm(), [firm() for _ in range(pick.randint(0, 2))] + pick.choice([[], [None], [""]])) for _ in range(50)]
    rows += [(None, ["velm aaa"]), ("velm aaa", None), *rows[:5]]
    assert found(spark, rows) == plain(rows)
    assert found(spark, rows, "ORSKA bbb") == plain(rows, "orska bbb")


def test_chains_circles_and_nothing(spark):
    chain = [(f"link {i:02d}x", [f"link {i - 1:02d}x"]) for i in range(1, 13)] + [("link 00x", ["link 12x"])]
    got = found(spark, chain, "link 00x")
    assert got == {f"link {i:02d}x": (i, 1, 1) for i in range(1, 13)}
    assert found(spark, chain, "nobody") == found(spark, []) == {}
