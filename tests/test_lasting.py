"""The lasting registry: upserts, stops and restarts, against plain dictionaries. All companies are made up for the test."""

from __future__ import annotations

import os
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from firmlink.operators import registry as R
from firmlink.operators.harmonize import REGISTRY_COLUMNS, REGISTRY_SCHEMA
from firmlink.operators.lasting import LastingRegistry
from firmlink.plans import jobs


@pytest.fixture()
def registry(spark, scratch_dir):
    return LastingRegistry(spark, f"{scratch_dir}/registry", f"{scratch_dir}/runs")


def companies(spark, rows, *more):
    """Registry rows from (id, name, *further values), with the columns ``more``."""
    full = [(r[0], r[1], *[None] * 6, *r[2:]) for r in rows]
    fields = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in REGISTRY_SCHEMA.fields] + list(more))
    return spark.createDataFrame(full, fields)


def names(df):
    rows = [(r["corporate_id"], r["corporate_name"]) for r in df.collect()]
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_an_upsert_leaves_untouched_buckets_alone(spark, registry):
    registry.create_if_absent(companies(spark, [(i, f"firm {i}") for i in range(200)]))
    before = {b["bucket"]: b["path"] for b in registry.last()["buckets"]}
    assert len(before) == 10
    registry.upsert(companies(spark, [(7, None)]), "one")
    after = {b["bucket"]: b["path"] for b in registry.last()["buckets"]}
    assert sum(after[b] != before[b] for b in before) == 1
    assert names(registry.table()) == {i: None if i == 7 else f"firm {i}" for i in range(200)}
    assert names(registry.table(version=0))[7] == "firm 7"
    assert (registry.last()["replaced"], registry.last()["inserted"]) == (1, 0)
    registry.upsert(companies(spark, [(7, "again")]), "one")  # a finished run is not repeated
    registry.create_if_absent(companies(spark, [(1, "other")]))
    assert names(registry.table())[7] is None and registry.runs().count() == 2


def test_repeated_ids_are_refused(spark, registry):
    registry.create_if_absent()
    with pytest.raises(R.DuplicateKeyError):
        registry.upsert(companies(spark, [(1, "a"), (1, "b")]), "bad")
    assert registry.table().count() == 0 and not registry.has_run("bad")


def batches_of(seed):
    pick = random.Random(seed)
    return [(pick.randint(0, 30), f"{b}-{i}", b) for b in range(10, 40) for i in range(pick.randint(1, 6))]


def plain_replay(start, rows, until=10**9):
    state, refused = dict(start), []
    for b in sorted({r[2] for r in rows}):
        batch = [r for r in rows if r[2] == b]
        if len({r[0] for r in batch}) < len(batch):
            refused += batch
        elif b <= until:
            state |= {r[0]: r[1] for r in batch}
    return state, sorted(refused)


def test_batches_go_on_after_a_stop(spark, registry, monkeypatch):
    start = {i: f"old {i}" for i in range(5)}
    registry.create_if_absent(companies(spark, start.items()))
    rows = batches_of(1)
    changes = companies(spark, rows, "batch_id long")
    want, refused = plain_replay(start, rows)
    commit, calls = LastingRegistry.commit, []

    def stops(self, *args, **facts):
        calls.append(args[1])
        if len(calls) == 3:
            raise KeyboardInterrupt
        commit(self, *args, **facts)

    monkeypatch.setattr(LastingRegistry, "commit", stops)
    with pytest.raises(KeyboardInterrupt):
        registry.apply_batches(changes, "batch_id", at_once=7)
    assert registry.runs().count() == 3
    registry.apply_batches(changes, "batch_id", at_once=7)
    registry.apply_batches(changes, "batch_id", at_once=7)
    assert calls[2] == calls[3] and len(calls) == 6  # the stopped run was done again, finished ones were not
    assert names(registry.table()) == want
    got = registry.quarantined().select("corporate_id", "corporate_name", "batch_id").collect()
    assert sorted(tuple(r) for r in got) == refused and refused


def test_many_small_batches_take_few_runs(spark, registry):
    start = {i: f"old {i}" for i in range(400)}
    registry.create_if_absent(companies(spark, start.items()))
    rows = [(b * 7 % 500, f"new {b}", b) for b in range(120)] + [(3, "twice", 50), (3, "again", 50)]
    registry.apply_batches(companies(spark, rows, "batch_id long"), "batch_id", at_once=10)
    assert registry.runs().count() == 4  # the first one, and three of at least 50 rows or what is left
    want, refused = plain_replay(start, rows)
    assert names(registry.table()) == want and registry.quarantined().count() == len(refused) == 3


def test_versions_equal_a_replay_up_to_any_batch(spark):
    start = {i: f"old {i}" for i in range(5)}
    rows = batches_of(2)
    versions = R.versions(companies(spark, start.items()), companies(spark, rows, "batch_id long")).cache()
    for until in (0, 10, 17, 25, 99):
        assert names(R.as_of(versions, until)) == plain_replay(start, rows, until)[0]
    for r in versions.groupBy("corporate_id").agg(F.max("version").alias("n"), F.count("*").alias("rows")).collect():
        assert r["n"] == r["rows"]


def feeds_of_months(spark):
    sup = [(i, f"firm {'abcdefgh'[i % 8] * 9} {i % 8}", "A, B", [], date(2024, 1 + i % 3, 5)) for i in range(60)]
    fin = [(i, f"firm {'abcdefgh'[i % 8] * 9} {i % 8}", "A, B", 1e5 * i, 2e4 * i, date(2024, 1 + i % 3, 9)) for i in range(90)]
    supply = spark.createDataFrame(sup, "rec_pos long, corporate_name_S1 string, address string, top_suppliers array<string>, batch_day date")
    financial = spark.createDataFrame(fin, "rec_pos long, corporate_name_S2 string, address string, revenue double, profit double, batch_day date")
    return supply, financial


def test_monthly_runs_go_on_after_a_stop(spark, registry, scratch_dir, monkeypatch):
    supply, financial = feeds_of_months(spark)
    models = f"{scratch_dir}/models"
    registry.create_if_absent()
    whole = LastingRegistry(spark, f"{scratch_dir}/whole", f"{scratch_dir}/whole-runs")
    whole.create_if_absent()
    jobs.run_monthly(whole, supply, financial, models)

    train, calls = jobs.M.train, []

    def stops(*args):
        calls.append(args)
        if len(calls) == 2:  # the second month's rows are written, its model isn't
            raise KeyboardInterrupt
        return train(*args)

    monkeypatch.setattr(jobs.M, "train", stops)
    with pytest.raises(KeyboardInterrupt):
        jobs.run_monthly(registry, supply, financial, models)
    assert [r["run"] for r in registry.runs().orderBy("version").collect()] == ["created", "month=2024-01-01"]
    jobs.run_monthly(registry, supply, financial, models)
    figures = ["version", "run", "batch_rows", "replaced", "inserted", "registry_rows", "positives", "negatives", "auc"]
    history = [r.runs().select(figures).orderBy("version").collect() for r in (registry, whole)]
    assert history[0] == history[1] and len(history[0]) == 4
    assert registry.table().exceptAll(whole.table()).count() == whole.table().exceptAll(registry.table()).count() == 0
    rows = 0
    for r in history[0]:
        assert r["batch_rows"] == r["replaced"] + r["inserted"] and r["registry_rows"] == rows + r["inserted"]
        rows = r["registry_rows"]
    saved = [r["model_uri"] for r in registry.runs().where("model_uri IS NOT NULL").collect()]
    assert len(saved) == 3 and all(os.path.isdir(m) for m in saved)


def test_earlier_model_runs_stay(spark, sf_small, scratch_dir):
    for n in (1, 2):
        table = jobs.model_run_record(spark, sf_small, f"{scratch_dir}/models", f"{scratch_dir}/model-runs")
        assert table.count() == table.select("run_id").distinct().count() == n


def test_registry_columns_come_back(spark, sf_small):
    assert jobs.registry_create_scan(spark, sf_small).columns == REGISTRY_COLUMNS
