"""Language identification with a bit-sliced Bloom filter of letter trigrams.

The filter has one slot array for all languages: a slot is a bit mask with one
bit per language. Looking up a trigram ANDs its slots, and the result names every
language that has the trigram. A text is scored by counting, for each language, the
trigrams whose mask has its bit; the counts are corrected for the share of unknown
trigrams that the filter would let through.

The filter has a fixed size and travels to the tasks with the function. Texts are scored
where they are read, so identification needs no shuffle.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlink.llm.folds import drawn, fold
from firmlink.sources.tables import read_table

UNKNOWN = "und"
SLOTS = 1 << 18
#: Odd multipliers of the filter's hash functions.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
#: Training reads about this many rows of each language, and all rows of a rarer one.
ROWS_PER_LANGUAGE = 3000
#: A language has a trigram if it uses it at least this often as the language that uses it most.
LEAST_SHARE = 0.05


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def trigrams(text: str | None) -> np.ndarray:
    """Letter trigrams of the whole lower-cased text as 63-bit numbers; word edges count as a space."""
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    codes = np.where(_letters()[codes], codes, np.uint64(32))
    left, middle, right = codes[:-2], codes[1:-1], codes[2:]
    return ((left << np.uint64(42)) | (middle << np.uint64(21)) | right)[middle != 32]


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    shift = np.uint64(64 - SLOTS.bit_length() + 1)
    return [(grams * np.uint64(m)) >> shift for m in MULTIPLIERS]


class LanguageFilter:
    """The bit-sliced filter: ``masks[word, slot]`` holds the bits of 64 languages."""

    def __init__(self, languages: list[str], pairs: list[tuple[int, int]]):
        """``pairs``: (index of the language, trigram)."""
        self.languages = languages
        self.masks = np.zeros((len(languages) // 64 + 1, SLOTS), np.uint64)
        which, grams = np.array(pairs, np.uint64).reshape(-1, 2).T
        for slots in _slots(grams):
            for lang in range(len(languages)):
                self.masks[lang // 64, slots[which == lang]] |= np.uint64(1 << lang % 64)
        filled = [np.mean(self._bits(self.masks, lang)) for lang in range(len(languages))]
        self.false_share = np.array(filled) ** len(MULTIPLIERS)

    @staticmethod
    def _bits(masks: np.ndarray, lang: int) -> np.ndarray:
        return (masks[lang // 64] >> np.uint64(lang % 64)) & np.uint64(1)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its share of the corrected counts; ``und`` and 0 without a letter."""
        grams = trigrams(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        found = np.bitwise_and.reduce([self.masks[:, s] for s in _slots(grams)])
        counts = np.array([self._bits(found, lang).sum() for lang in range(len(self.languages))], float)
        true = np.clip(counts / len(grams) - self.false_share, 0, None) / np.maximum(1 - self.false_share, 1e-9)
        best = int(np.argmax(true))
        return self.languages[best], float(true[best] / true.sum()) if true.sum() else 1 / len(self.languages)


def fit_filter(rows: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> LanguageFilter:
    """Learn which trigrams each language has from labelled rows; rows without a label are left out.

    Reads a sample bounded by ``ROWS_PER_LANGUAGE``. Its trigrams are counted by
    Spark, and those that a language really uses reach the filter, so a few mislabelled
    or foreign lines do no harm.
    """
    rows = rows.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.col(id_col).alias("id")).dropna(subset=["lang", "text"])
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageFilter([], [])
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, ROWS_PER_LANGUAGE / sizes[lang]))])
    number = F.create_map(*[F.lit(x) for i, lang in enumerate(languages) for x in (lang, i)])

    def count(batches):
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams, n = np.unique(np.concatenate([trigrams(t) for t in texts]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": grams.astype(np.int64), "n": n})

    sample = rows.where(drawn("id", F.col("text"), share[F.col("lang")])).select(number[F.col("lang")].alias("lang"), "text")
    counts = sample.mapInPandas(count, "lang int, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    used = counts.join(F.broadcast(totals), "lang").withColumn("rate", F.col("n") / F.col("total"))
    most = F.max("rate").over(Window.partitionBy("gram"))
    kept = used.withColumn("most", most).where((F.col("rate") >= LEAST_SHARE * F.col("most")) & (F.col("n") > 1))
    return LanguageFilter(languages, [tuple(r) for r in kept.select("lang", "gram").collect()])


def identify(text: Column, languages: LanguageFilter) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for a text column; null and letterless texts are ``und``."""

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([languages.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of the documents is never learned from."""
    docs = read_table(spark, tables_dir, "documents")
    languages = fit_filter(docs.where(fold("doc_id", 5) > 0))
    return docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), identify(F.col("text"), languages).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score"
    )
