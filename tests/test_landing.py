"""Loads from landing folders and the files that cleaning writes. All deliveries are made up for the test."""

from __future__ import annotations

import os

import pytest

from firmlink.operators.lasting import LastingRegistry
from firmlink.plans import jobs
from firmlink.sources.landing import FeedTables

SUPPLY = "supply_chain_data/day 1/a+b [x]%20é.jsonl"
MONEY = "financial_chain_data/m.jsonl"
OTHER = "notes.txt"


def put(root, name, *lines, at=1_700_000_000):
    path = f"{root}/in/{name}"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.writelines(line + "\n" for line in lines)
    os.utime(path, (at, at))


def supplier(name):
    return f'{{"corporate_name_S1": "{name}", "top_suppliers": ["x"]}}'


def company(name, profit=1):
    return f'{{"corporate_name_S2": "{name}", "revenue": 2, "profit": {profit}}}'


def rows(df, column):
    return sorted((r["file_name"].split("/in/")[1], r["line_no"], r[column]) for r in df.collect())


@pytest.fixture()
def tables(spark, scratch_dir):
    put(scratch_dir, SUPPLY, "[", supplier("one"), "", supplier("one"), "{broken")
    put(scratch_dir, MONEY, "header", company("one"), "3")
    put(scratch_dir, OTHER, "header", "no json")
    put(scratch_dir, "financial_chain_data/empty.jsonl")
    return FeedTables(spark, f"{scratch_dir}/tables")


def test_a_load_takes_new_and_changed_files_only(tables, scratch_dir):
    assert tables.supply().count() == tables.rejects().count() == 0
    tables.load(f"{scratch_dir}/in")
    assert rows(tables.supply(), "corporate_name_S1") == [(SUPPLY, 2, "one"), (SUPPLY, 4, "one")]
    assert rows(tables.financial(), "corporate_name_S2") == [(MONEY, 2, "one")]
    assert rows(tables.rejects(), "line") == [(OTHER, 2, "no json"), (SUPPLY, 5, "{broken")]
    assert tables.files().count() == 4
    tables.load(f"{scratch_dir}/in")
    assert tables.history().count() == 4

    put(scratch_dir, SUPPLY, "[", supplier("two"), at=1_700_000_100)
    put(scratch_dir, OTHER, "header", "no json", at=1_700_000_100)  # touched, not changed
    put(scratch_dir, "financial_chain_data/new.jsonl", "", company("new"))
    tables.load(f"{scratch_dir}/in")
    assert rows(tables.supply(), "corporate_name_S1") == [(SUPPLY, 2, "two")]
    assert [r[2] for r in rows(tables.financial(), "corporate_name_S2")] == ["one", "new"]
    assert rows(tables.rejects(), "line") == [(OTHER, 2, "no json")]
    loads = {r[0].split("/in/")[1]: r[1] for r in tables.history().select("file_name", "folder").distinct().groupBy("file_name").count().collect()}
    assert loads[SUPPLY] == 2 and loads[OTHER] == loads[MONEY] == 1


def test_a_load_that_stopped_is_done_again(tables, scratch_dir, monkeypatch):
    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(FeedTables, "_commit", stop)
        with pytest.raises(KeyboardInterrupt):
            tables.load(f"{scratch_dir}/in")
    assert tables.supply().count() == 0
    tables.load(f"{scratch_dir}/in")
    assert tables.supply().count() == 2 and tables.financial().count() == 1


def test_the_registry_job_takes_loaded_feeds(spark, scratch_dir):
    put(scratch_dir, SUPPLY, "[", *[supplier(f"firm {i * 7919}") for i in range(40)])
    put(scratch_dir, MONEY, "[", *[company(f"firm {i * 7919}", i % 2 * 900_000) for i in range(40)])
    tables = FeedTables(spark, f"{scratch_dir}/tables")
    tables.load(f"{scratch_dir}/in/supply_chain_data", f"{scratch_dir}/in/financial_chain_data")
    registry = LastingRegistry(spark, f"{scratch_dir}/registry", f"{scratch_dir}/runs")
    registry.create_if_absent()
    jobs.run_registry_job(registry, jobs.loaded_batch(tables), f"{scratch_dir}/models", "night 1")
    assert registry.table().where("supplier_count = 1 AND revenue = 2").count() == registry.table().count() > 0
