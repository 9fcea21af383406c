"""Repeated bytes against a dictionary of all windows, and suffix orders against plain sorting."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from firmlink.llm import substring_dedup as S
from firmlink.llm.suffix_array import suffix_order, words_at


def plain(rows):
    texts, first, out = [(doc, (text or "").encode()) for doc, text in rows], {}, []
    rank = lambda doc: 2**63 - 1 if doc is None else doc
    for doc, text in texts:
        for i in range(len(text) - 49):
            first[text[i : i + 50]] = min(rank(doc), first.get(text[i : i + 50], 2**63 - 1))
    for doc, text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - 49):
            if first[text[i : i + 50]] < rank(doc):
                gone[i : i + 50] = [True] * 50
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)))
    return Counter(out)


def answer(found):
    return Counter((r["id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found.collect())


def test_suffix_order():
    pick = random.Random(3)
    for size in (0, 1, 2, 7, 60, 400, 2000):
        for letters in ("a", "ab", "abcdefgh\x00ÿ"):
            text = "".join(pick.choice(letters) for _ in range(size)).encode("latin-1")
            data = np.frombuffer(text, np.uint8)
            order = suffix_order(data, words_at(data))
            assert sorted(order) == list(range(size))
            starts = [text[i : i + 50] for i in order]
            assert starts == sorted(starts)


def test_matches_all_windows(frame, prose):
    # Made-up rows: passages shared at the edges and inside, copies, repeated and null ids, runs of one letter.
    p, q = prose(1, 60), prose(2, 9)[:49]
    rows = [(None, p), (3, prose(3, 30) + p + prose(4, 30)), (1, p[5:300]), (2, q), (4, q), (5, "x" * 700), (6, "x" * 90), (7, None)]
    rows += [(8, ""), (9, p), (9, p), (10, prose(3, 30) + "é" * 60), (11, "é" * 40), (12, prose(7, 9000) + p), (-5, p[40:120]), (None, p)]
    rows += [(20 + i, prose(20 + i % 5, 80)[i:] + p[i : 100 + i]) for i in range(25)]
    want = plain(rows)
    for size in (S.BLOCK_BYTES, 4000):
        assert answer(S.repeated_bytes(frame(rows), block_bytes=size)) == want
    assert S.repeated_bytes(frame([])).count() == 0


def test_no_task_sorts_all_surroundings_of_a_common_passage(frame, prose, monkeypatch):
    # Made-up documents that share one passage and nothing around it, but for one that copies another.
    p, sort = prose(1, 40), S.seen_before
    rows = [(i, prose(100 + i, 50) + p + prose(500 + i, 50)) for i in range(200)]
    rows += [(300, prose(120, 50)[-60:] + p + prose(520, 50)[:60])]

    def bounded(texts, owners):
        assert sum(map(len, texts)) < 16_000
        return sort(texts, owners)

    monkeypatch.setattr(S, "seen_before", bounded)
    assert answer(S.repeated_bytes(frame(rows), block_bytes=5000)) == plain(rows)


def test_stored_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    assert answer(S.repeated_bytes(docs, block_bytes=100_000)) == plain([tuple(r) for r in docs.select("doc_id", "text").collect()])
