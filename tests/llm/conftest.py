"""Made-up documents for the tests: odd rows, repeats, and columns named like the operators' own."""

from __future__ import annotations

import random

import pytest

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, size long, `row` string, grp string, key int"
)


@pytest.fixture(scope="session")
def frame(spark):
    """Turns (doc_id, text[, source[, lang]]) tuples into a documents table with extra columns."""

    def make(rows):
        full = [
            (r[0], r[1], r[3] if len(r) > 3 else None, r[2] if len(r) > 2 else None, None, 7, "x", None, 1) for r in rows
        ]
        return spark.createDataFrame(full, SCHEMA)

    return make


@pytest.fixture(scope="session")
def prose():
    """Made-up text of ``n`` words drawn from a seeded vocabulary."""

    def make(seed, n, vocabulary=400):
        pick = random.Random(seed)
        words = [f"{'bcdfghlmnprst'[i % 13]}{'aeiou'[i % 5]}{i:x}" for i in range(vocabulary)]
        return " ".join(pick.choice(words) for _ in range(n))

    return make
