"""Score texts with a word n-gram language model held as a weighted backoff automaton.

The states are the words seen in training. From a state, an arc leads to each word that
followed it, weighted with its smoothed probability; for any other word the failure arc leads,
at the price of what smoothing leaves over, to the root, whose arcs are all known words and one
for unknown words. Reading a text from left to right carries the state along and adds up the weights.

Counts cover all training texts, so the model grows with the corpus and no task could hold it.
Texts are therefore dealt into blocks of bounded size. A block asks for the counts of
the words and pairs that occur in it, and gets the part of the automaton that its texts can reach, so
its scores are those of the whole. Counts are summed by hash range; a block has one
entry for a pair however often it occurs, so frequent pairs are no hot keys. Words and pairs
travel as packed arrays of 62-bit hashes, an eighth of the size of rows.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink.llm.folds import fold
from firmlink.llm.sharing import by_part, packed, unpacked
from firmlink.llm.shingles import mixed
from firmlink.session import materialize
from firmlink.sources.tables import read_table

#: How many observations of a state the root's distribution counts for.
STRENGTH = 16.0
BLOCK_BYTES = 10_000_000

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_END = b"\n"
#: Hashes of pairs lie above those of words.
_PAIRS = np.uint64(1 << 62)


def word_keys(text: str | None) -> np.ndarray:
    """62-bit hashes of the lower-cased (A-Z only) words between white space, then of the end mark."""
    words = [*(text or "").encode("utf-8", "replace").translate(_LOWER).split(), _END]
    return pd.util.hash_array(np.array(words, object), categorize=False) >> np.uint64(2)


def pair_keys(words: np.ndarray) -> np.ndarray:
    """A hash for each word with the word before it; the first one follows the end of another text."""
    before = np.concatenate([words[-1:], words[:-1]])
    return mixed(before * np.uint64(0x9E3779B97F4A7C15) + words) >> np.uint64(2) | _PAIRS


def _sums(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, ascending, with the sum of its counts."""
    keys, counts = np.concatenate(keys), np.concatenate(counts).astype(np.int64)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.add.reduceat(counts, starts)


def block_counts(texts: Iterable[str | None], learned: Iterable[bool], batch_words: int = 400_000) -> tuple[np.ndarray, np.ndarray]:
    """All words and pairs of the texts, ascending, counted in the learned ones; others may have 0."""
    keys, counts, waiting, size = [], [], {True: [], False: []}, 0

    def flush() -> None:
        for learn, parts in waiting.items():
            if parts:
                found, n = np.unique(np.concatenate(parts), return_counts=True)
                keys.append(found)
                counts.append(n * learn)
                parts.clear()

    for text, learn in zip(texts, learned):
        words = word_keys(text)
        waiting[bool(learn)] += [words, pair_keys(words)]
        size += len(words)
        if size > batch_words:
            flush()
            size = 0
    flush()
    return _sums(keys, counts)


class Automaton:
    """The states and arcs that some texts can reach."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, uses: int, types: int):
        """``uses`` and ``types``: number of all training tokens and of distinct ones."""
        self.keys, self.counts, self.uses, self.types = keys, counts, uses, types

    def count(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.counts[at], 0)

    def weights(self, words: np.ndarray) -> np.ndarray:
        """The log10 probability of each word of a text, given its state.

        The state is the word before, so that all steps of the pass are taken as arrays.
        """
        seen, state = self.count(words), self.count(np.concatenate([words[-1:], words[:-1]]))
        # An unknown word is one event, as likely as a new word was in training.
        root = np.where(seen > 0, seen, max(1, self.types)) / (self.uses + max(1, self.types))
        return np.log10((self.count(pair_keys(words)) + STRENGTH * root) / (state + STRENGTH))


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The log10 probability of each row's whole text under a model of the rows where ``learn`` is true.

    Returns ``id``, ``learned``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (the text's log10 probability under add-one word counts) and ``score``. A null text
    is empty: an end mark only. Repeated rows are scored, and learned from, one by one; a null ``learn`` is false.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(learn, F.lit(False)).alias("learned"), F.coalesce(text_col, F.lit("")).alias("text")
    )
    blocks = max(1, -(-(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int"))

    def ask(block: pd.DataFrame) -> pd.DataFrame:
        keys, counts = block_counts(block["text"], block["learned"])
        own_block = int(block["block"].iloc[0])
        # Sorted keys are sent as steps, which are shorter numbers.
        return pd.DataFrame(
            [
                (own_block, part, packed(np.diff(keys[own], prepend=np.uint64(0))), packed(counts[own]))
                for part, own in by_part(keys, blocks)
            ],
            columns=["block", "part", "keys", "counts"],
        )

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        keys = [np.cumsum(unpacked(k), dtype=np.uint64) for k in asked.pop("keys")]
        distinct, sums = _sums(keys, [unpacked(c) for c in asked["counts"]])
        asked["counts"] = [packed(sums[np.searchsorted(distinct, k)]) for k in keys]
        words = sums[: np.searchsorted(distinct, _PAIRS)]
        return asked.assign(types=int((words > 0).sum()), uses=int(words.sum()))

    answers = materialize(
        dealt.groupBy("block")
        .applyInPandas(ask, "block int, part int, keys binary, counts binary")
        .groupBy("part")
        .applyInPandas(answer, "block int, part int, counts binary, types long, uses long"),
        "counts",
    )
    parts = answers.groupBy("part").agg(F.max("types").alias("types"), F.max("uses").alias("uses"))
    types, uses = parts.agg(F.coalesce(F.sum("types"), F.lit(0)), F.coalesce(F.sum("uses"), F.lit(0))).first()

    def score(block: pd.DataFrame, answered: pd.DataFrame) -> pd.DataFrame:
        keys, counts = block_counts(block["text"], block["learned"])
        answers = dict(zip(answered["part"], answered["counts"]))
        for part, own in by_part(keys, blocks):
            counts[own] = unpacked(answers[part])
        automaton, out = Automaton(keys, counts, uses, types), []
        for doc, learned, text in zip(block["id"], block["learned"], block["text"]):
            words = word_keys(text)
            n = automaton.count(words)
            base = np.log10((n + 1) / (uses + types + 1)).sum()
            out.append((doc, learned, len(n), (n > 0).sum(), uses, base, automaton.weights(words).sum()))
        names = ["id", "learned", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
        return pd.DataFrame(out, columns=names).astype({"id": "Int64"})

    return (
        dealt.groupBy("block")
        .cogroup(answers.select("block", "part", "counts").groupBy("block"))
        .applyInPandas(
            score,
            "id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-probability of every document; a seventh of the documents is never learned from."""
    part = fold("doc_id", 7)
    docs = read_table(spark, tables_dir, "documents")
    return score_texts(docs, (part >= 0) & (part != 2)).select(
        F.col("id").alias("doc_id"),
        (fold("id", 7) == 2).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
