"""The daily refresh against a day-by-day replay in plain Python over the whole small feeds."""

from __future__ import annotations

from collections import defaultdict

from firmlink.operators import daily as D
from firmlink.operators.harmonize import registry_select
from firmlink.operators.lasting import LastingRegistry
from firmlink.operators.linkage import financial_keys, supply_keys
from firmlink.plans.jobs import refresh_daily
from firmlink.plans.linking import feeds
from firmlink.sources.tables import read_table

from brute import all_pairs


def _keys(df):
    return {r["pos"]: (r["name_key"], r["addr_key"]) for r in df.collect()}


def _replay(sup_rows, fin_rows, pairs, registry):
    """Link, harmonize and upsert one day at a time, in day order."""
    days = sorted({r["batch_day"] for r in sup_rows} | {r["batch_day"] for r in fin_rows})
    reg = dict(registry)
    for day in days:
        sup = sorted((r for r in sup_rows if r["batch_day"] == day), key=lambda r: r["rec_pos"])
        fin = sorted((r for r in fin_rows if r["batch_day"] == day), key=lambda r: r["rec_pos"])
        sup_pos = {r["rec_pos"] for r in sup}
        sup_id = {r["rec_pos"]: i + 1 for i, r in enumerate(sup)}
        best = {}
        for r in fin:
            for s in sup_pos:
                sc = pairs.get((r["rec_pos"], s))
                if sc is None:
                    continue
                cur = best.get(r["rec_pos"])
                if cur is None or sc > cur[1] or (sc == cur[1] and s < cur[0]):
                    best[r["rec_pos"]] = (s, sc)
        batch = {}
        for r in sup:
            top = r["top_suppliers"]
            batch[sup_id[r["rec_pos"]]] = (r["corporate_name_S1"], r["address"], -1 if top is None else len(top), None, None)
        nxt = len(sup) + 1
        for r in fin:
            if r["rec_pos"] in best:
                cid = sup_id[best[r["rec_pos"]][0]]
                name, addr, count, _, _ = batch[cid]
                batch[cid] = (name, addr, count, r["revenue"], r["profit"])
            else:
                batch[nxt] = (r["corporate_name_S2"], None, 0, r["revenue"], r["profit"])
                nxt += 1
        reg.update(batch)
    return reg


def test_daily_refresh_equals_day_by_day_replay(spark, sf_small, scratch_dir):
    sup, fin = feeds(spark, sf_small)
    pairs = all_pairs(_keys(financial_keys(fin)), _keys(supply_keys(sup)), 0.85)
    snapshot = registry_select(read_table(spark, sf_small, "registry_snapshot"))
    start = {
        r["corporate_id"]: (r["corporate_name"], r["address"], r["supplier_count"], r["revenue"], r["profit"])
        for r in snapshot.collect()
    }
    want = _replay(sup.collect(), fin.collect(), pairs, start)

    registry = LastingRegistry(spark, f"{scratch_dir}/registry", f"{scratch_dir}/runs")
    registry.create_if_absent(snapshot)
    refresh_daily(registry, sup, fin)
    got_df = registry.table()
    got = {
        r["corporate_id"]: (r["corporate_name"], r["address"], r["supplier_count"], r["revenue"], r["profit"])
        for r in got_df.collect()
    }
    assert got_df.count() == len(got)
    assert got == want


def test_days_are_linked_apart(spark):
    # Made-up records: the same company delivered on two days, plus a day with only financial rows.
    sup = spark.createDataFrame(
        [
            (1, "Acme Tools Ltd", "1 Main St", None, ["a", "b"], "2024-01-01"),
            (2, "Acme Tools Ltd", "1 Main St", None, None, "2024-01-02"),
            (3, "Zeta Foods", "9 Side Rd", None, [], "2024-01-02"),
        ],
        "rec_pos long, corporate_name_S1 string, address string, activity_places string, "
        "top_suppliers array<string>, batch_day string",
    ).selectExpr("*", "CAST(batch_day AS DATE) AS d").drop("batch_day").withColumnRenamed("d", "batch_day")
    fin = spark.createDataFrame(
        [
            (10, "ACME TOOLS LIMITED", "1 Main Street", None, 5.0, 1.0, "2024-01-02"),
            (11, "Acme Tools Ltd", "1 Main St", None, 7.0, None, "2024-01-01"),
            (12, "Lone Trader", None, None, None, None, "2024-01-03"),
            (13, "Lone Trader", None, None, 3.0, 2.0, "2024-01-03"),
        ],
        "rec_pos long, corporate_name_S2 string, address string, main_customers string, "
        "revenue double, profit double, batch_day string",
    ).selectExpr("*", "CAST(batch_day AS DATE) AS d").drop("batch_day").withColumnRenamed("d", "batch_day")
    batches = {(str(r["batch_day"]), r["corporate_id"]): r for r in D.daily_batches(sup, fin).collect()}
    assert sorted(batches) == [
        ("2024-01-01", 1),
        ("2024-01-02", 1),
        ("2024-01-02", 2),
        ("2024-01-02", 3),  # "limited" is no legal form that names drop, so this one stays apart
        ("2024-01-03", 1),
        ("2024-01-03", 2),
    ]
    assert batches[("2024-01-01", 1)]["revenue"] == 7.0
    assert batches[("2024-01-01", 1)]["supplier_count"] == 2
    assert batches[("2024-01-02", 1)]["supplier_count"] == -1
    assert batches[("2024-01-02", 2)]["revenue"] is None
    per_day = defaultdict(list)
    for (day, cid), r in batches.items():
        per_day[day].append(cid)
    assert per_day["2024-01-03"] == [1, 2] or sorted(per_day["2024-01-03"]) == [1, 2]
