"""JSON-lines cleaning and typed scans of made-up lines that are easy to lose."""

from __future__ import annotations

import json
import math

import pytest

from firmlink.operators.components import connected_components

BODY = [
    '{"corporate_name_S2": "A", "revenue": NaN, "profit": null}',
    '{"corporate_name_S2": "\\ud83d x", "revenue": 1}',
    '{"corporate_name_S2": "B", "revenue": ' + "9" * 5000 + "}",
    '{"corporate_name_S2": "C", "revenue": 2.5',
]


@pytest.fixture()
def checked(spark):
    rows = [(i, x) for i, x in enumerate(BODY)]
    return spark.createDataFrame(rows, "n int, line string").orderBy("n")


def test_components_of_a_long_path(spark):
    edges = spark.range(1, 300).selectExpr("id AS src", "id - 1 AS dst")
    assert {r["component"] for r in connected_components(edges).collect()} == {0}
