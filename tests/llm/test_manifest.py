"""The manifest against a plain recursion over small tables. All texts are made up for the test."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from firmlink.llm import manifest as M


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(r):
    fields = [r["doc_id"], r["source"], r["lang"], r["n_chars"], r["text"]]
    return h(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def tree(nodes):
    """The top of a tree and each leaf's siblings on the way up."""
    proofs = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 3)
        for s in runs:
            for j in range(s, min(s + 3, len(nodes))):
                rest = [nodes[k] for k in range(s, min(s + 3, len(nodes))) if k != j]
                for i in below[j]:
                    proofs[i] += rest
        below = [sum(below[s : s + 3], []) for s in runs]
        nodes = [h(*nodes[s : s + 3]) for s in runs]
    return nodes[0], proofs


def plain_manifest(rows):
    sources = sorted({r["source"] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    tops, out = [], []
    for s in sources:
        mine = sorted((r["doc_id"] is not None, r["doc_id"] or 0, leaf(r)) for r in rows if r["source"] == s)
        top, proofs = tree([m[2] for m in mine])
        tops.append(top)
        out.append((top, mine, proofs))
    root, upper = tree(tops)
    return sorted(
        (m[2], top, root, "".join(p + up)) for (top, mine, proofs), up in zip(out, upper) for m, p in zip(mine, proofs)
    )


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_equals_a_plain_recursion(frame, levels):
    rows = [(i, f"text {i}\n", "web" if i % 3 else "wiki") for i in range(75)]
    rows += [(5, None, None), (5, "", None), (None, "é\nü", "web"), (None, None, "one"), (7, "same", ""), (7, "same", "")]
    docs = frame(rows)
    digest = M.leaf_digest(M.document_fields(F.col("text")))
    found = M.manifest(docs, digest, carry=["text", "size"], block_levels=levels, rows_per_range=20)
    got = sorted((r["leaf"], r["subroot"], r["root"], r["siblings"]) for r in found.collect())
    assert got == plain_manifest([r.asDict() for r in docs.collect()])
    roots = found.select("root", M.folded(F.col("leaf"), F.col("siblings"), F.col("path")).alias("f")).collect()
    assert all(r["root"] == r["f"] for r in roots)


def test_a_changed_text_is_found(frame):
    docs = frame([(1, "a\nb", "web"), (2, "ab", "web"), (3, None, None), (4, "a\nb", "wiki")])
    rows = M.verified_documents(docs, F.when(F.col("doc_id") < 4, F.replace("text", F.lit("\n"), F.lit("")))).collect()
    assert {r["doc_id"]: r["verified"] for r in rows} == {1: False, 2: True, 3: True, 4: False}


def test_one_row_and_none(frame):
    one = M.verified_documents(frame([(1, "a", "web")]), F.col("text")).first()
    assert one["leaf"] == one["subroot"] == one["root"] == one["folded_root"] and one["proof_sha256"] == h()
    assert M.verified_documents(frame([]), F.col("text")).count() == 0
