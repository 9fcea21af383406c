"""The quality classifier: held-out accuracy without negative examples, and odd texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from firmlink.llm import quality as Q


def test_held_out_accuracy(spark, data_root):
    tables = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    got = Q.document_quality(spark, tables).where("held_out").join(labels, "doc_id").toPandas()
    assert (got["predicted"] == got["quality"]).mean() > 0.93
    assert (got.loc[got["quality"] == 0, "predicted"] == 0).mean() > 0.75


def test_odd_texts(frame, prose):
    # Made-up texts: prose is good, one word over and over is bad; only some of the good ones are marked.
    rows = [(i, prose(i, 60).capitalize() + ".") for i in range(60)] + [(100 + i, f"buy{i} " * 60) for i in range(20)]
    marked = frame(rows).withColumn("mark", F.when(F.col("doc_id") < 40, 1))
    model = Q.fit_quality(marked, label_col="mark", prior=0.75)
    texts = [(1, None), (2, ""), (None, prose(999, 60).capitalize() + "."), (4, "buynow " * 60), (4, "x" * 1_000_000)]
    got = [r[0] for r in frame(texts).select(Q.quality_score(F.col("text"), model)).collect()]
    assert all(0 <= x <= 1 for x in got) and got[0] == got[1] and got[2] > 0.5 > got[3]
    assert frame([]).select(Q.quality_score(F.col("text"), model)).count() == 0
    again = Q.fit_quality(marked.repartition(3), label_col="mark", prior=0.75)
    assert np.allclose(model.weights, again.weights)


def test_nothing_to_learn_from(frame):
    for rows in ([], [(1, "a")]):
        model = Q.fit_quality(frame(rows).withColumn("quality", F.lit(0)))
        assert list(model.score(["a", None])) == [0.5, 0.5]


def test_sample_stays_bounded_with_many_copies(frame, prose, monkeypatch):
    # Made-up texts, one at a time under a thousand ids.
    sizes = []
    monkeypatch.setattr(Q, "SAMPLE_ROWS", 100)
    monkeypatch.setattr(Q, "QualityModel", lambda positive, unlabelled, prior: sizes.extend([len(positive), len(unlabelled)]))
    for k in range(4):
        Q.fit_quality(frame([(i, prose(k, 20)) for i in range(1000)]).withColumn("quality", F.lit(1)))
    assert len(sizes) == 8 and all(60 < n < 140 for n in sizes)
