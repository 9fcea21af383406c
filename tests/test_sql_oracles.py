"""Queries that SQL can state, compared with their reference SQL run by DuckDB over the same files."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from firmlink.plans import jobs, linking, reports

TABLES = ["supply_feed", "financial_feed", "registry_snapshot", "registry_changes"]

CASES = [
    (linking.supplier_counts, linking.SUPPLIER_COUNT_SQL),
    (linking.supply_id_table, linking.SUPPLY_IDS_SQL),
    (reports.late_deliveries, reports.LATE_DELIVERIES_SQL),
    (reports.change_batch_rejects, reports.CHANGE_BATCH_REJECTS_SQL),
    (jobs.profit_label, jobs.PROFIT_LABEL_SQL),
    (jobs.fill_missing, jobs.FILL_MISSING_SQL),
    (jobs.feature_vector, jobs.FEATURE_VECTOR_SQL),
    (jobs.registry_change_replay, jobs.REGISTRY_CHANGE_REPLAY_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_equals_sql(spark, data_root, folder, query, sql):
    tables_dir = os.path.join(data_root, folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    want = con.execute(sql).fetchall()
    got = [tuple(r) for r in query(spark, tables_dir).collect()]
    assert _rows(got) == _rows(want)
