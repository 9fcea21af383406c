"""Near-duplicate groups against all pairs compared in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from firmlink.llm import jaccard_join as J
from firmlink.llm.shingles import shingle_set


def plain(rows):
    def shingles(text):
        words = re.findall(r"\w+", (text or "").lower()) or (text or "").split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}

    sets = [shingles(t) for _, t in rows]
    group, links = list(range(len(rows))), [0] * len(rows)
    for i in range(len(rows)):
        for j in range(i):
            if 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {}
    for (doc, _), g in zip(rows, group):
        first[g] = min((x for x in (doc, first.get(g)) if x is not None), default=None)
    return Counter((doc, first[g], n) for (doc, _), g, n in zip(rows, group, links))


def answer(found):
    return Counter((r["id"], r["class_id"], r["n_links"]) for r in found.collect())


def changed(text, seed, n):
    """A copy of a made-up text with ``n`` words replaced."""
    pick, words = random.Random(seed), text.split()
    for i in pick.sample(range(len(words)), n):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


def made_up(prose):
    rows = [(None, None), (1, ""), (2, "!!"), (3, "one two"), (4, "One, two."), (4, "One, two."), (None, prose(50, 80))]
    for g in range(6):
        base = prose(g, 120 + 40 * g)
        rows += [(100 * g + 10 + i, changed(base, 1000 * g + i, i % 6)) for i in range(14)]
    return rows + [(900, prose(77, 20_000)), (901, changed(prose(77, 20_000), 5, 100)), (902, prose(50, 80).upper())]


def test_groups_match_all_pairs(frame, prose):
    rows = made_up(prose)
    found = J.near_groups(frame(rows))
    assert answer(found) == plain(rows)
    # One row stands for each group, also where the same id and text come twice.
    kept = [r["class_id"] for r in found.where("kept").collect()]
    assert sorted(kept) == sorted({r["class_id"] for r in found.collect()})


def test_components_cut_into_blocks(frame, prose, monkeypatch):
    monkeypatch.setattr(J, "BLOCK_SHINGLES", 500)
    rows = made_up(prose)
    assert answer(J.near_groups(frame(rows))) == plain(rows)


def test_empty_table(frame):
    assert J.near_groups(frame([])).count() == 0


def test_bands_reach_the_recall(prose):
    bands, found = J.bands_for(0.8, 0.999), 0
    assert 1 - (1 - 0.8**J.BAND_ROWS) ** bands >= 0.999
    for seed in range(300):
        mine = np.unique(np.random.default_rng(seed).integers(0, 2**63, 450).astype(np.uint64))
        a, b = mine[:400], mine[45:445]  # 355 of 445 in common: just under 0.8
        found += bool(set(J.band_hashes(a, bands)) & set(J.band_hashes(b, bands)))
    assert found >= 297
    assert len(shingle_set("a b c d e f", 5)) == 2
