"""How the similarity join deals and compares keys. All names and addresses here are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from firmlink.functions import ratio
from firmlink.operators import similarity
from firmlink.operators.similarity import MatchSpec, best_matches, self_similarity_join, similarity_join

from brute import all_pairs

PARTS = ("bar", "cal", "dun", "fel", "gro", "hol", "jun", "kes", "lom", "mar", "nix", "os", "pra", "quil", "rud", "tev")
TRADES = ("foods", "metals", "optics", "paper", "rail", "textiles")


def _keys(seed: int, n: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices(PARTS, k=3))
    towns = [f"{random.Random(t).choice(PARTS)}{PARTS[t]} {state}" for t in range(len(PARTS)) for state in ("me", "tx", "or")]
    keys = [(f"{word()} {rng.choice(TRADES)}", rng.choice(["", *towns])) for _ in range(n)]
    # Long names, one letter apart, fill more than one signature.
    return keys + [("ab" * 40 + letter, "") for letter in "xyz"]


def _block(keys: list[tuple[str, str]], number: int) -> pd.DataFrame:
    block = pd.DataFrame(keys, columns=["name", "addr"]).assign(block=number)
    return block.assign(**{f"{c}_mark": similarity._signature.func(block[c]) for c in ("name", "addr")})


def test_few_pairs_get_exact_ratios(monkeypatch):
    looked_at, exact = [], similarity.ratios

    def counted(left, right, i, j):
        looked_at.append(len(i))
        return exact(left, right, i, j)

    monkeypatch.setattr(similarity, "ratios", counted)
    left, right = _keys(1, 1500), _keys(2, 1500)
    found = pd.concat(similarity._compared(_block(left, 0), _block(right, 1), MatchSpec(), "name", False))
    assert len(found) >= 9
    assert sum(looked_at) < 0.002 * len(left) * len(right)


def test_many_blocks_lose_and_repeat_no_pair(spark, monkeypatch):
    monkeypatch.setattr(similarity, "LEAST_KEYS", 40)
    left, right = dict(enumerate(_keys(3, 300))), dict(enumerate(_keys(3, 200) + _keys(4, 200)))
    frames = [spark.createDataFrame([(p, *k) for p, k in side.items()], "pos long, name_key string, addr_key string") for side in (left, right)]
    for threshold in (0.72, 0.85):
        got = [(r["l_pos"], r["r_pos"]) for r in similarity_join(*frames, MatchSpec(threshold=threshold)).collect()]
        assert len(got) == len(set(got))
        assert set(got) == set(all_pairs(left, right, threshold))
    got = [(r["pos_a"], r["pos_b"]) for r in self_similarity_join(frames[1]).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {(a, b) for a, b in all_pairs(right, right, 0.85) if a < b}


def test_records_with_an_equal_key_are_not_compared(spark, monkeypatch):
    compared, pairs = [], similarity.key_pairs

    def recorded(left, right, spec, **kwargs):
        compared.extend(tuple(row) for row in left.select("name_key", "addr_key").distinct().collect())
        return pairs(left, right, spec, **kwargs)

    monkeypatch.setattr(similarity, "key_pairs", recorded)
    schema = "pos long, name_key string, addr_key string"
    left = spark.createDataFrame([(1, "calmar foods", "dun me"), (2, "calmar food", "dun me"), (3, "nixos rail", "")], schema)
    right = spark.createDataFrame([(7, "calmar foods", "dun me"), (5, "calmar foods", "dun me"), (4, "calmar foodss", "dun me")], schema)
    found = {r["l_pos"]: (r["r_pos"], r["score"]) for r in best_matches(left, right).collect()}
    assert found == {1: (5, 1.0), 2: (5, 0.7 * 22 / 23 + 0.3)}
    assert sorted(compared) == [("calmar food", "dun me"), ("nixos rail", "")]


def test_long_names_are_compared_in_bulk(monkeypatch):
    rng = random.Random(5)
    names = ["".join(rng.choices("abcdeé ", k=size)) for size in (0, 1, 63, 64, 65, 127, 128, 129, 300, 620)]
    i, j = np.divmod(np.arange(len(names) ** 2), len(names))
    expected = [ratio.lcs_length(names[a], names[b]) for a, b in zip(i, j)]
    one_by_one = []
    monkeypatch.setattr(ratio, "lcs_length", lambda a, b: one_by_one.append((a, b)))
    assert ratio.lcs_lengths(names, names, i, j).tolist() == expected
    assert not one_by_one


def test_only_the_best_pairs_leave_the_comparison(spark):
    schema = "name_key string, addr_key string"
    left = spark.createDataFrame([("calmar foods north", "dun me"), ("nixos rail", "")], schema)
    near = [f"calmar foods nort{c}" for c in "abcd"] + [f"calmar foods nor{c}{c}" for c in "xyz"]
    right = spark.createDataFrame([(name, "dun me") for name in near], schema)
    assert similarity.key_pairs(left, right, MatchSpec()).count() == len(near)
    best = similarity.key_pairs(left, right, MatchSpec(), best=True).collect()
    assert sorted(r["r_name"] for r in best) == near[:4]  # equal scores stay: the lowest position decides later


def test_keys_without_an_address_are_not_sent_to_others(spark, monkeypatch):
    monkeypatch.setattr(similarity, "LEAST_KEYS", 20)
    monkeypatch.setattr(similarity, "BLOCKS", 1000)
    sent, dealt = [], similarity._dealt

    def recorded(*args):
        sent.append(dealt(*args))
        return sent[-1]

    monkeypatch.setattr(similarity, "_dealt", recorded)
    schema = "pos long, name_key string, addr_key string"
    left = spark.createDataFrame([(i, f"calmar foods {i}", "" if i < 60 else f"dun {i}") for i in range(100)], schema)
    right = spark.createDataFrame([(i, f"nixos rail {i}", "" if i < 10 else f"dun {i}") for i in range(100)], schema)
    assert similarity_join(left, right).count() == 0
    copies = [{(r["addr"] == "", r["n"]) for r in side.groupBy("name", "addr").agg(F.count("*").alias("n")).collect()} for side in sent]
    assert copies == [{(True, 1), (False, 5)}, {(True, 3), (False, 2)}]


def test_only_keys_of_one_group_are_compared(spark):
    schema = "day string, name_key string, addr_key string"
    left = spark.createDataFrame([("mon", "calmar foods", "dun me"), ("tue", "calmar foods", "dun me"), ("wed", "nixos rail", "")], schema)
    right = spark.createDataFrame([("mon", "calmar food", "dun me"), ("tue", "calmar foodss", "dun me"), ("mon", "nixos rail", "")], schema)
    found = similarity.key_pairs(left, right, MatchSpec(), by=["day"]).select("day", "r_name").collect()
    assert sorted(map(tuple, found)) == [("mon", "calmar food"), ("tue", "calmar foodss")]
