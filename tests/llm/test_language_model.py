"""The language model against dictionaries of counts and a plain recursion."""

from __future__ import annotations

import re
from collections import Counter
from math import isclose, log10

from pyspark.sql import functions as F

from firmlink.llm import language_model as M


def plain(rows, learned):
    """(tokens, known, train tokens, base, score) of each made-up text, from counts in dictionaries."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    cut = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)), None]
    words, pairs = Counter(), Counter()
    for (_, text), learn in zip(rows, learned):
        if learn:
            words.update(cut(text))
            pairs.update(zip([None, *cut(text)], cut(text)))
    n, v, out = sum(words.values()), len(words), []
    for _, text in rows:
        toks, score = cut(text), 0
        for before, word in zip([None, *toks], toks):
            root = (words[word] or v) / (n + v)
            score += log10((pairs[before, word] + 16 * root) / (words[before] + 16))
        out.append((len(toks), sum(words[t] > 0 for t in toks), n, sum(log10((words[t] + 1) / (n + v + 1)) for t in toks), score))
    return out


def test_matches_plain_counts(frame, prose):
    # Made-up rows: null and empty texts, letters outside ASCII, a repeated row, a null id, words never learned.
    rows = [(1, None), (2, " \n "), (3, "Été ÉTÉ\tA a"), (4, prose(1, 300)), (4, prose(1, 300)), (None, prose(2, 50))]
    rows += [(7, "zzz qqq é"), (9, prose(3, 4000)), (14, prose(1, 300) + " end")]
    learned = [r[0] is not None and r[0] % 7 != 0 for r in rows]
    for size in (M.BLOCK_BYTES, 2000):
        docs = frame(rows)
        got = M.score_texts(docs, F.col("doc_id") % 7 != 0, block_bytes=size).collect()
        want = sorted(plain(rows, learned))
        have = sorted((r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"], r["score"]) for r in got)
        assert len(have) == len(want)
        for a, b in zip(have, want):
            assert a[:3] == b[:3] and isclose(a[3], b[3], abs_tol=1e-6) and isclose(a[4], b[4], rel_tol=1e-9)


def test_next_words_add_up_to_one():
    texts = ["the cat sat", "the dog", "the the cat"]
    keys, counts = M.block_counts(texts, [True] * 3)
    seen = counts[keys < M._PAIRS]
    model = M.Automaton(keys, counts, int(seen.sum()), len(seen))
    for state in ("the", "cat", "zebra"):
        # Every known word, the end and one unknown word after the state.
        after = [model.weights(M.word_keys(f"{state} {w}"))[1] for w in ("the", "cat", "sat", "dog", "emu")]
        after.append(model.weights(M.word_keys(state))[1])
        assert isclose(sum(10**x for x in after), 1, rel_tol=1e-9)


def test_nothing_to_learn_from(frame):
    assert M.score_texts(frame([]), F.lit(True)).count() == 0
    row = M.score_texts(frame([(1, "a b")]), F.lit(None).cast("boolean")).first()
    # Untrained, the model knows a single event, an unknown word, which is then certain.
    assert (row["n_known"], row["train_tokens"], row["base_score"], row["score"]) == (0, 0, 0.0, 0.0)


def test_beats_word_counts_on_held_out_texts(spark, data_root):
    got = M.document_likelihoods(spark, f"{data_root}/sf0.01").where("held_out").toPandas()
    assert (got["score"] > got["base_score"]).mean() > 0.9
