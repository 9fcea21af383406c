"""Exact groups against a dictionary of normalised texts."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from firmlink.llm.exact_dedup import exact_duplicates, exact_groups, one_space


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return Counter((i, min((x for x in g if x is not None), default=None), len(g)) for g in groups.values() for i in g)


def test_groups_match_a_dictionary(frame, prose):
    # Made-up rows: nulls, empties, copies, texts that end at a digit's edge or differ in their last byte only.
    long = prose(1, 3000)
    rows = [(None, "a b"), (1, "a  b"), (2, "a\tb"), (2, "a\tb"), (3, None), (4, ""), (5, " "), (6, "\n"), (None, None)]
    rows += [(10 + i, "x" * n) for i, n in enumerate((63, 64, 65, 64, 576, 576, 577))]
    rows += [(20, long), (21, long + "!"), (22, long + "?"), (23, long), (24, long.replace(" ", "\n")), (25, "é" * 40)]
    rows += [(None, "only nulls"), (None, "only nulls"), (26, "é" * 40)]
    got = exact_groups(frame(rows), one_space(F.col("text")), carry=["source"]).collect()
    assert Counter((r["id"], r["keep_id"], r["group_size"]) for r in got) == expected(rows)
    assert sum(r["kept"] for r in got) == len({re.sub(r"\s+", " ", t or "") for _, t in rows})


def test_empty_table(frame):
    assert exact_groups(frame([]), F.col("text")).count() == 0


def test_stored_documents(spark, sf_small):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()]
    got = Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in exact_duplicates(spark, sf_small).collect())
    assert got == expected(rows)
