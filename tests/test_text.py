"""Name and address standardisation, supplier counts and the Indel ratio."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from firmlink.functions import clean_name, indel_ratio, simplify_address, supplier_count
from firmlink.functions.ratio import lcs_length, lcs_lengths

from brute import lcs, ratio

NAMES = [
    ("A.B.C. Co., Ltd.", "abc"),
    ("Acme,Inc", "acmeinc"),
    ("The Company Store", "the store"),
    ("Acme Corporation", "acme corporation"),
    ("L.L.C.", ""),
    ("acme_co", "acme_co"),
    ("Café Zoë", "café zoë"),
    ("  ACME\tInc.  ", "acme"),
    ("Co Co co", ""),
    ("Inc-Corp Holdings", "inccorp holdings"),
    ("東京 Trading Co", "東京 trading"),
    (None, ""),
    ("", ""),
]


def test_clean_name_examples(spark):
    df = spark.createDataFrame([(n,) for n, _ in NAMES], "raw string")
    got = [r["c"] for r in df.select(clean_name(F.col("raw")).alias("c")).collect()]
    assert got == [want for _, want in NAMES]


def test_clean_name_is_idempotent_and_case_blind(spark):
    df = spark.createDataFrame([(n,) for n, _ in NAMES if n], "raw string")
    once = df.select(clean_name(F.col("raw")).alias("c"), clean_name(F.upper("raw")).alias("u"))
    twice = once.select("c", "u", clean_name(F.col("c")).alias("cc")).collect()
    for r in twice:
        assert r["cc"] == r["c"]
        assert r["u"] == r["c"]


ADDRESSES = [
    ("12 Main St, Springfield, IL", "springfield il"),
    ("12 Main St Springfield IL", "12 main st springfield il"),
    ("Springfield, IL,", "il "),
    ("  Port Velmar ,  NV ", "port velmar nv"),
    ("a,b,c,d", "c d"),
    (None, ""),
    ("", ""),
]


def test_simplify_address_examples(spark):
    df = spark.createDataFrame([(a,) for a, _ in ADDRESSES], "raw string")
    got = [r["s"] for r in df.select(simplify_address(F.col("raw")).alias("s")).collect()]
    assert got == [want for _, want in ADDRESSES]


def test_supplier_count(spark):
    df = spark.createDataFrame([(None,), ([],), (["a", "a", None],)], "s array<string>")
    got = [r["n"] for r in df.select(supplier_count(F.col("s")).alias("n")).collect()]
    assert got == [-1, 0, 3]


PAIRS = [
    ("", ""),
    ("", "abc"),
    ("abc", "abc"),
    ("kitten", "sitting"),
    ("corvane atlas holdings", "corvane atlas holding"),
    ("café", "cafe"),
    ("東京 trading", "東京 tradng"),
    ("a" * 130, "a" * 70 + "b" * 60),
]


@pytest.mark.parametrize("a,b", PAIRS)
def test_bit_parallel_lcs_matches_dynamic_programming(a, b):
    assert lcs_length(a, b) == lcs(a, b)


def test_indel_ratio_column(spark):
    df = spark.createDataFrame(PAIRS + [(None, "x")], "a string, b string")
    got = [r["r"] for r in df.select(indel_ratio(F.col("a"), F.col("b")).alias("r")).collect()]
    want = [ratio(a, b) for a, b in PAIRS] + [0.0]
    assert got == pytest.approx(want, abs=1e-12)


def test_lcs_of_many_pairs():
    pick = random.Random(3)
    letters = "abcdé 株\U0001f600"
    words = ["", "a", "\0", "a\0b", "\0a", "x" * 64, "x" * 65, "ab" * 40]
    words += ["".join(pick.choice(letters) for _ in range(pick.randint(0, 70))) for _ in range(40)]
    i, j = np.divmod(np.arange(len(words) ** 2), len(words))
    assert lcs_lengths(words, words, i, j).tolist() == [lcs(words[a], words[b]) for a, b in zip(i, j)]
