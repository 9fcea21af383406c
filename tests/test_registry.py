"""Upserts on a stable key: no company of the batch or the registry is lost."""

from __future__ import annotations

from pyspark.sql import functions as F

from firmlink.operators import registry as R
from firmlink.operators.harmonize import REGISTRY_COLUMNS, REGISTRY_SCHEMA
from firmlink.plans import jobs
from firmlink.plans.linking import harmonized


def test_companies_without_a_key_of_their_own_are_quarantined(spark):
    # Made-up companies: (id, name, address).
    def table(rows):
        full = [dict.fromkeys(REGISTRY_COLUMNS) | dict(zip(("corporate_id", "corporate_name", "address"), r)) for r in rows]
        return spark.createDataFrame([tuple(r[c] for c in REGISTRY_COLUMNS) for r in full], REGISTRY_SCHEMA)

    target = table([(1, "Alder", "a"), (2, "Birch", "b"), (3, "Cedar", "c"), (4, "Cedar", "d"), (5, None, "e")])
    batch = table([(1, "Birch", "new"), (2, "Elm", None), (3, "Elm", None), (4, None, None), (5, "Cedar", "f"), (6, "Fir", "g")])
    registry, quarantine = R.upsert_on_stable_key(target, batch, F.col("corporate_name"))
    got = {(r["corporate_id"], r["corporate_name"], r["address"]) for r in registry.collect()}
    assert got == {(1, "Alder", "a"), (2, "Birch", "new"), (3, "Cedar", "c"), (4, "Cedar", "d"), (5, None, "e"), (6, "Fir", "g")}
    assert {r["corporate_id"]: r["reason"] for r in quarantine.collect()} == {
        2: "key repeated in the batch",
        3: "key repeated in the batch",
        4: "empty key",
        5: "key repeated in the registry",
    }


def test_every_harmonized_company_comes_back(spark, sf_small):
    key = R.company_key(F.col("corporate_name"), F.col("address"))
    batch = harmonized(spark, sf_small).select("corporate_name", "address", key.alias("key"))
    got = jobs.registry_upsert_stable_key(spark, sf_small)
    came_back = got.select("corporate_name", "address", F.col("company_key").alias("key"))
    assert batch.exceptAll(came_back).count() == 0
