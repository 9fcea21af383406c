"""Language identification: held-out accuracy, the filter's lookups, and odd texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from firmlink.llm import language_id as L


def test_held_out_accuracy(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "lang")
    got = L.document_languages(spark, sf_small).where("held_out").join(docs, "doc_id").collect()
    assert len(got) > 20
    assert np.mean([r["lang"] == r["lang_pred"] for r in got]) > 0.9


def test_odd_texts(frame):
    # Made-up languages: one of them has a single short text.
    rows = [(i, "das ist ein Haus " * 3, None, "x") for i in range(5)] + [(9, "la casa es la casa", None, "y"), (10, None, None, "y")]
    docs = frame(rows + [(11, "nobody knows", None, None)])
    languages = L.fit_filter(docs)
    assert languages.languages == ["x", "y"]
    texts = [(1, None), (2, ""), (3, "12 !!"), (None, "EIN HAUS"), (5, "la casa " * 50_000), (5, "日本語 \U0001f600")]
    got = frame(texts).select("doc_id", "text", L.identify(F.col("text"), languages).alias("p")).collect()
    assert [r["p"]["lang"] for r in got][:5] == ["und", "und", "und", "x", "y"]
    assert got[5]["p"]["lang"] in ("x", "y") and all(0 <= r["p"]["score"] <= 1 for r in got)


def test_no_labels(frame):
    languages = L.fit_filter(frame([(1, "text without a language")]))
    assert languages.predict("anything") == ("und", 0.0)
    assert frame([]).select(L.identify(F.col("text"), languages)).count() == 0


def test_filter_names_every_language_of_a_trigram():
    many = [f"l{i:03d}" for i in range(130)]  # more languages than one mask word holds
    gram = int(L.trigrams("abc")[1])
    languages = L.LanguageFilter(many, [(0, gram), (77, gram), (129, gram)])
    found = [i for i in range(130) if all(L.LanguageFilter._bits(languages.masks[:, s], i) for s in L._slots(np.array([gram], np.uint64)))]
    assert found == [0, 77, 129]


def test_language_of_few_texts_is_learned(frame, monkeypatch):
    # Made-up languages that repeat one text each under many ids.
    monkeypatch.setattr(L, "ROWS_PER_LANGUAGE", 20)
    texts = {f"l{i}": " ".join(3 * [chr(97 + i) * 2 + chr(98 + i) + chr(99 + i)]) for i in range(8)}
    languages = L.fit_filter(frame([(100 * k + i, text, None, lang) for k, (lang, text) in enumerate(texts.items()) for i in range(100)]))
    assert {lang: languages.predict(text)[0] for lang, text in texts.items()} == {lang: lang for lang in texts}
