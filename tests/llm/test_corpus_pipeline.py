"""The pipeline on stored documents, and each stage on odd rows."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

import corpus_pipeline as P


def test_stages_in_order(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    mixed = P.run(spark, sf_small)
    assert mixed.columns == [*docs.columns, "taken"]
    rows = mixed.collect()
    texts = [re.sub(r"\s+", " ", r["text"]) for r in rows]
    assert 0 < len(rows) < docs.count() and len(set(texts)) == len(rows)
    assert all(0 < r["taken"] <= 3 * len(r["text"].split()) for r in rows)


def test_stages_on_odd_rows(spark, frame, prose, sf_small):
    # Made-up rows: nulls in every column, repeats, and a table without rows.
    rows = [(None, None), (None, prose(1, 60)), (1, prose(1, 60)), (1, prose(1, 60)), (2, prose(1, 59)), (3, ""), (4, prose(4, 90), "s")]
    for docs in (frame(rows).withColumn("taken", F.lit(1)), frame([])):
        left = docs.count()
        for name, stage in P.STAGES:
            kept = stage(spark, docs, sf_small)
            assert set(docs.columns) <= set(kept.columns) and kept.count() <= left, name
    assert P.drop_exact_copies(spark, frame(rows), sf_small).count() == 4
    assert P.drop_near_copies(spark, frame(rows), sf_small).count() == 3
