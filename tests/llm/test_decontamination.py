"""Shared windows against a plain search over word lists."""

from __future__ import annotations

import re
from collections import Counter

from firmlink.llm import decontamination as D

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(docs, items, n=10):
    cut = lambda t: WORD.findall((t or "").translate(LOWER))
    windows = {}
    for item, text in items:
        w = cut(text)
        for i in range(max(1, len(w) - n + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + n]), set()).add(str(item))
    out = []
    for doc, text in docs:
        w, hit, found = cut(text), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if (x := tuple(w[i : i + size])) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[x]
        out.append((doc, len(w), len(hit), tuple(sorted(found))))
    return Counter(out)


def answer(found):
    return Counter((r["carried"]["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"])) for r in found.collect())


def test_matches_a_plain_search(spark, frame, prose):
    # Made-up items: two that overlap, a short one, a one-word one, one without words, and a repeated id.
    a = prose(1, 25)
    items = [(1, a), (2, a.upper() + " tail end"), (10, "Short ITEM, here!"), (11, "zyx9"), (12, "..."), (13, None), (1, "ÉA éa")]
    docs = [(1, prose(2, 40) + " " + a + " " + prose(3, 5)), (2, "short item here short item here"), (3, None), (4, "")]
    docs += [(5, "zyx9 zyx9"), (None, "éA x ÉA ÉA"), (6, " ".join(a.split()[3:13])), (6, " ".join(a.split()[3:13]))]
    docs += [(7, " ".join(a.split()[:9])), (8, prose(5, 5000) + " " + a + ". " + a), (9, "ÉA éa")]
    table = spark.createDataFrame(items, "item_id long, text string")
    assert answer(D.contamination(frame(docs), table, carry=["doc_id", "row"])) == plain(docs, items)


def test_without_broadcast_or_items(spark, frame, prose, monkeypatch):
    docs, items = [(1, prose(1, 30)), (2, None)], [(1, prose(1, 12))]
    monkeypatch.setattr(D, "BROADCAST_WINDOWS", 0)
    table = spark.createDataFrame(items, "item_id long, text string")
    assert answer(D.contamination(frame(docs), table)) == plain(docs, items)
    assert answer(D.contamination(frame(docs), table.limit(0))) == plain(docs, [])
    assert D.contamination(frame([]), table).count() == 0


def test_stored_documents(spark, sf_small):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{sf_small}/benchmark.parquet").select("item_id", "text").collect()]
    found = D.contamination(
        spark.read.parquet(f"{sf_small}/documents.parquet"), spark.read.parquet(f"{sf_small}/benchmark.parquet")
    )
    assert answer(found) == plain(docs, items)
    assert any(r["n_hit"] for r in found.collect())
