"""Company reports against plain Python over small feeds, made up for the test where the stored ones say too little."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from firmlink.operators.harmonize import harmonize
from firmlink.operators.linkage import financial_keys, link, supply_keys
from firmlink.plans.jobs import run_snapshot_job
from firmlink.plans.linking import feeds
from firmlink.sources.tables import read_table

from brute import all_pairs, components


def keys_of(df):
    return {r["pos"]: (r["name_key"], r["addr_key"]) for r in df.collect()}


def best_of(pairs):
    best = {}
    for (left, right), score in pairs.items():
        best[left] = max(best.get(left, (0, 0)), (score, -right))
    return {left: (-right, score) for left, (score, right) in best.items()}


@pytest.fixture(scope="module")
def registry(spark, sf_small):
    return read_table(spark, sf_small, "registry_snapshot").cache()


@pytest.fixture(scope="module")
def clusters(spark, sf_small):
    """The stored small feeds, and their clusters by plain union and find: (feed, rec_pos) to a cluster."""
    sup, fin = feeds(spark, sf_small)
    skeys, fkeys = keys_of(supply_keys(sup)), keys_of(financial_keys(fin))
    edges = [((1, f), (0, s)) for f, s in all_pairs(fkeys, skeys, 0.85)]
    edges += [((0, a), (0, b)) for a, b in all_pairs(skeys, skeys, 0.85)]
    return sup.cache(), fin.cache(), components([(0, p) for p in skeys] + [(1, p) for p in fkeys], edges)


def cluster_id(c):
    return c[1] + (1 << 62) * c[0]


def same(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b))


def test_feeds_without_optional_columns_equal_feeds_of_nulls(spark, scratch_dir):
    sup = [(i, f"firm {i % 5}", f"Elm, City {i % 5}", [], "x") for i in range(12)]
    fin = [(i, f"firm {i % 7}", f"Elm, City {i % 7}", 10.0 * i, 2.0 * i, "y") for i in range(15)]
    supply = spark.createDataFrame(sup, "rec_pos long, corporate_name_S1 string, address string, top_suppliers array<string>, activity_places string")
    financial = spark.createDataFrame(fin, "rec_pos long, corporate_name_S2 string, address string, revenue double, profit double, main_customers string")
    columns = ["address", "revenue", "profit"]

    def nulls(feed, absent):
        return feed.withColumns({c: F.lit(None).cast(feed.schema[c].dataType) for c in absent if c in feed.columns})

    for absent in (["address"], ["revenue"], ["address", "profit"]):
        gone = [supply, financial.drop(*absent)] if "profit" in absent else [supply.drop(*absent), financial.drop(*absent)]
        null = [supply if "profit" in absent else nulls(supply, absent), nulls(financial, absent)]
        assert Counter(harmonize(*gone, link(*gone)).collect()) == Counter(harmonize(*null, link(*null)).collect()), absent
    written = run_snapshot_job(supply.drop(*columns), financial.drop(*columns), f"{scratch_dir}/snapshot", f"{scratch_dir}/models")
    assert written.columns == ["corporate_id", "corporate_name", "address", "supplier_count", "revenue", "profit"]
    assert written.where("address IS NOT NULL OR revenue IS NOT NULL OR profit IS NOT NULL").isEmpty()
