"""Reports against plain counts over whole small feeds."""

from __future__ import annotations

from pyspark.sql import functions as F

from firmlink.functions import clean_name
from firmlink.operators.linkage import financial_keys, supply_keys
from firmlink.plans import reports
from firmlink.plans.linking import feeds

from brute import all_pairs


def test_distinct_companies_are_exact_for_small_counts(spark, sf_small):
    names = {}
    for feed, df, name in zip(("supply", "financial"), feeds(spark, sf_small), ("corporate_name_S1", "corporate_name_S2")):
        for r in df.select("batch_day", clean_name(F.col(name)).alias("c")).collect():
            names.setdefault((feed, r["batch_day"]), []).append(r["c"])
    got = {(r["feed"], r["batch_day"]): (r["rows"], r["distinct_names"]) for r in reports.approx_distinct_companies(spark, sf_small).collect()}
    assert got == {k: (len(v), len({c for c in v if c})) for k, v in names.items()}


def test_threshold_sweep_equals_plain_counts(spark, sf_small):
    sup, fin = feeds(spark, sf_small)
    keys = [{r["pos"]: (r["name_key"], r["addr_key"]) for r in k.collect()} for k in (financial_keys(fin), supply_keys(sup))]
    scored = all_pairs(*keys, min(reports.SWEEP))
    want = []
    for t in reports.SWEEP:
        pairs = {p: s for p, s in scored.items() if s > t}
        best = {}
        for (f, s), score in pairs.items():
            best[f] = max(best.get(f, (0, 0)), (score, -s))
        want.append((t, len(pairs), len(best), len({s for _, s in best.values()}), sum(map(len, keys)) - len(best)))
    assert sorted(tuple(r) for r in reports.link_threshold_sweep(spark, sf_small).collect()) == want
