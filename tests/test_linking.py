"""The similarity join, best matches, ids and clusters against brute force over whole small feeds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from firmlink.operators.linkage import financial_keys, link, supply_keys
from firmlink.operators.similarity import MatchSpec, self_similarity_join, similarity_join
from firmlink.plans.linking import feeds
from firmlink.plans.reports import FINANCIAL_NODE_OFFSET, record_clusters

from brute import all_pairs, components


def _keys(df):
    return {r["pos"]: (r["name_key"], r["addr_key"]) for r in df.collect()}


@pytest.fixture(scope="module")
def small_feeds(spark, sf_small):
    sup, fin = feeds(spark, sf_small)
    return sup.cache(), fin.cache()


@pytest.fixture(scope="module")
def brute_pairs(small_feeds):
    sup, fin = small_feeds
    return all_pairs(_keys(financial_keys(fin)), _keys(supply_keys(sup)), 0.85)


def test_similarity_join_equals_brute_force(small_feeds, brute_pairs):
    sup, fin = small_feeds
    got = {
        (r["l_pos"], r["r_pos"]): r["score"]
        for r in similarity_join(financial_keys(fin), supply_keys(sup), MatchSpec()).collect()
    }
    assert set(got) == set(brute_pairs)
    for k, v in got.items():
        assert v == pytest.approx(brute_pairs[k], abs=1e-12)


@pytest.mark.parametrize("threshold", [0.7, 0.75, 0.95])
def test_similarity_join_other_thresholds(small_feeds, threshold):
    sup, fin = small_feeds
    want = all_pairs(_keys(financial_keys(fin)), _keys(supply_keys(sup)), threshold)
    got = similarity_join(financial_keys(fin), supply_keys(sup), MatchSpec(threshold=threshold)).collect()
    assert {(r["l_pos"], r["r_pos"]) for r in got} == set(want)


def test_name_only_join(small_feeds):
    sup, fin = small_feeds
    want = all_pairs(_keys(financial_keys(fin)), _keys(supply_keys(sup)), 0.85, wn=1.0, wa=0.0)
    spec = MatchSpec(name_weight=1.0, address_weight=0.0)
    got = similarity_join(financial_keys(fin), supply_keys(sup), spec).collect()
    assert {(r["l_pos"], r["r_pos"]) for r in got} == set(want)


def test_self_join_equals_brute_force(small_feeds):
    sup, _ = small_feeds
    keys = _keys(supply_keys(sup))
    want = {(a, b) for (a, b) in all_pairs(keys, keys, 0.85) if a < b}
    got = self_similarity_join(supply_keys(sup)).collect()
    pairs = [(r["pos_a"], r["pos_b"]) for r in got]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == want


def test_best_match_and_ids(small_feeds, brute_pairs):
    sup, fin = small_feeds
    lk = link(sup, fin)
    best = {}
    for (f, s), sc in brute_pairs.items():
        cur = best.get(f)
        if cur is None or sc > cur[1] or (sc == cur[1] and s < cur[0]):
            best[f] = (s, sc)
    got = {r["financial_pos"]: r["supply_pos"] for r in lk.best.collect()}
    assert got == {f: s for f, (s, _) in best.items()}

    sup_pos = sorted(r["rec_pos"] for r in sup.select("rec_pos").collect())
    sup_id = {p: i + 1 for i, p in enumerate(sup_pos)}
    fin_pos = sorted(r["rec_pos"] for r in fin.select("rec_pos").collect())
    want, nxt = {}, len(sup_pos) + 1
    for p in fin_pos:
        if p in best:
            want[p] = sup_id[best[p][0]]
        else:
            want[p] = nxt
            nxt += 1
    ids = {r["financial_pos"]: r["corporate_id"] for r in lk.entity_ids.collect()}
    assert ids == want


def test_clusters_equal_union_find(small_feeds, brute_pairs):
    sup, fin = small_feeds
    skeys = _keys(supply_keys(sup))
    ss = all_pairs(skeys, skeys, 0.85)
    nodes = [("s1", p) for p in skeys] + [("s2", p) for p in _keys(financial_keys(fin))]

    def nid(n):
        return n[1] if n[0] == "s1" else n[1] + FINANCIAL_NODE_OFFSET

    edges = [(f + FINANCIAL_NODE_OFFSET, s) for f, s in brute_pairs] + [(a, b) for a, b in ss]
    comp = components([nid(n) for n in nodes], edges)
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    got = {(r["source"], r["rec_pos"]): (r["cluster_id"], r["cluster_size"]) for r in record_clusters(sup, fin).collect()}
    assert got == {n: (comp[nid(n)], sizes[comp[nid(n)]]) for n in nodes}
