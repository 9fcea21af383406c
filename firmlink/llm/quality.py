"""A text-quality classifier learned from trusted positives and unlabelled text.

Negatives are never shown to the learner. With the share of good texts (the class
prior) known, the risk on negatives follows from the risk on unlabelled text less
that of the positives in it. The non-negative form of this estimator (Kiryo et al.,
2017) keeps that difference from falling below zero, which is where a flexible model
would start to overfit.

Features describe the form of the whole text, not its language: which classes
of characters follow each other, how often words and word pairs repeat, and how long words and
lines are. The model is one weight vector, fitted on a bounded sample and applied where texts are read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink.llm.folds import drawn, fold
from firmlink.sources.tables import read_table

BUCKETS = 256
WIDTH = BUCKETS + 13
#: The fit reads about this many positive and as many unlabelled texts.
SAMPLE_ROWS = 8000
STEPS = 600
WORD = re.compile(r"\w+")


@cache
def _classes() -> np.ndarray:
    """Class of each character: small and capital letters, digits and others; ASCII signs stand for themselves."""
    kinds = np.full(0x110000, 3, np.int64)
    for code in range(0x3000):
        c = chr(code)
        kinds[code] = 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else code if code < 128 else 3
    return kinds


def features(text: str | None) -> np.ndarray:
    """The feature vector of a whole text; a null or empty one has its own defined vector."""
    text = text or ""
    kinds = _classes()[np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)]
    changes = np.concatenate([[True], kinds[1:] != kinds[:-1]])
    runs = kinds[changes]  # "Word, word!!" becomes: capital, small, comma, space, small, mark
    hashed = np.bincount((runs[:-2] * 31 + runs[1:-1] * 1009 + runs[2:] * 7919) % BUCKETS, minlength=BUCKETS)
    words, lines = WORD.findall(text.lower()), [x for x in text.split("\n") if x]
    n = max(1, len(words))
    pairs = Counter(zip(words, words[1:]))
    own = [
        np.log1p(len(text)),
        len(set(words)) / n,
        max(Counter(words).values(), default=0) / n,
        len(pairs) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        sum(map(len, words)) / n / 10,
        np.log1p(len(text) / max(1, len(lines))),
        len(set(lines)) / max(1, len(lines)),
        np.mean(kinds == 0),
        np.mean(kinds == 1),
        np.mean(kinds == 2),
        np.mean(kinds > 3),
        1.0 if not words else 0.0,
    ]
    return np.concatenate([np.sqrt(hashed / max(1, hashed.sum())), own]).astype(np.float32)


def feature_rows(texts: Iterable[str | None]) -> np.ndarray:
    return np.array([features(t) for t in texts], np.float32).reshape(-1, WIDTH)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class QualityModel:
    """A linear model over standardised features."""

    def __init__(self, positive: np.ndarray, unlabelled: np.ndarray, prior: float, decay: float = 1e-4):
        """Minimise the non-negative risk by Adam steps over the whole sample."""
        self.mean, self.scale = unlabelled.mean(0), unlabelled.std(0) + 1e-2
        p, u = self._scaled(positive), self._scaled(unlabelled)
        w = np.zeros(p.shape[1])
        first, second = np.zeros_like(w), np.zeros_like(w)
        for step in range(1, STEPS + 1):
            at_p, at_u = _sigmoid(p @ w), _sigmoid(u @ w)
            loss = lambda at: -np.log(1 - np.clip(at, 0, 1 - 1e-9)).mean()
            negative_risk = loss(at_u) - prior * loss(at_p)
            grad_negative = u.T @ at_u / len(u) - prior * (p.T @ at_p) / len(p)
            grad_positive = prior * (p.T @ (at_p - 1)) / len(p)
            # Below zero, the estimate has overfitted: step back up instead.
            grad = (grad_positive + grad_negative if negative_risk >= 0 else -grad_negative) + decay * w
            first, second = 0.9 * first + 0.1 * grad, 0.999 * second + 0.001 * grad**2
            w -= 0.03 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        self.weights = w

    @classmethod
    def untrained(cls) -> QualityModel:
        model = cls.__new__(cls)
        model.mean, model.scale, model.weights = np.zeros(WIDTH), np.ones(WIDTH), np.zeros(WIDTH + 1)
        return model

    def _scaled(self, rows: np.ndarray) -> np.ndarray:
        scaled = np.clip((rows - self.mean) / self.scale, -8, 8)
        return np.hstack([scaled, np.ones((len(rows), 1))])

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        """Chance, 0 to 1, that each text is good."""
        return _sigmoid(self._scaled(feature_rows(texts)) @ self.weights)


def fit_quality(
    labelled: DataFrame, text_col: str = "text", label_col: str = "quality", prior: float | None = None, id_col: str = "doc_id"
) -> QualityModel:
    """Fit on rows whose label is 1 (trusted), 0 or null.

    The positives are texts labelled 1; the unlabelled set is drawn from all rows with labels
    out of sight. Without a given ``prior``, the share of 1 among labelled rows estimates it. Where no row is
    labelled 1 there is nothing to learn, and every text scores 0.5.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).alias("label"), F.col(id_col).alias("id"))
    n, good, known = rows.agg(F.count(F.lit(1)), F.sum((F.col("label") == 1).cast("long")), F.count("label")).first()
    if not good:
        return QualityModel.untrained()
    prior = prior or min(0.99, good / known)

    @F.pandas_udf("array<float>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series(list(feature_rows(texts)))

    def sample(part: DataFrame, size: int) -> np.ndarray:
        kept = part.where(drawn("id", F.coalesce("text", F.lit("")), min(1.0, SAMPLE_ROWS / size)))
        # Hash order makes the sum of floats, and so the model, the same on every run.
        got = kept.select(F.xxhash64("text").alias("h"), measure("text").alias("x")).toPandas().sort_values("h")
        return np.array(got["x"].tolist(), np.float32).reshape(-1, WIDTH)

    positive, unlabelled = sample(rows.where("label = 1"), good), sample(rows, n)
    return QualityModel(positive, unlabelled, prior) if len(positive) else QualityModel.untrained()


def quality_score(text: Column, model: QualityModel) -> Column:
    """The chance that each whole text is good, as a column."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))

    return score(text)


def learned_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """A model from the documents outside the held-out third, with repeated labels of a document counted once."""
    marks = labels.groupBy("doc_id").agg(F.min("quality").alias("mark"))
    learn = (fold("doc_id", 3) == 0) | (fold("doc_id", 3) == 2)
    rows = docs.where(learn).select("doc_id", "text").join(marks, "doc_id", "left")
    return fit_quality(rows, label_col="mark")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; a third of the documents is never learned from."""
    docs = read_table(spark, tables_dir, "documents")
    model = learned_quality(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
