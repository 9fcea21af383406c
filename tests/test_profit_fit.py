"""The profit model fits its training rows nearly as well as any logistic regression can."""

from __future__ import annotations

import numpy as np

from firmlink.model import profit as M


def log_loss(margins, labels):
    return np.mean(np.logaddexp(0, margins) - labels * margins)


def test_log_loss_is_near_the_optimum(spark, sf_small):
    registry = spark.read.parquet(f"{sf_small}/registry_snapshot.parquet")
    train = M.train_test_split(M.feature_table(registry)).where("split = 'train'")
    rows = train.select("high_profit", *M.FEATURES).toPandas().to_numpy(float)
    labels, features = rows[:, 0], rows[:, 1:]
    terms = {r["term"]: r["coefficient"] for r in M.coefficients(M.fit(train), spark).collect()}
    fitted = terms["intercept"] + features @ np.array([terms["revenue"], terms["supplier_count"]])

    scaled = np.column_stack([np.ones(len(rows)), (features - features.mean(0)) / features.std(0)])
    best = np.zeros(3)
    for _ in range(50):  # Newton's method, with steps halved until the loss falls
        p = 1 / (1 + np.exp(-scaled @ best))
        step = np.linalg.solve((scaled * (p * (1 - p))[:, None]).T @ scaled + 1e-12 * np.eye(3), scaled.T @ (labels - p))
        while log_loss(scaled @ (best + step), labels) > log_loss(scaled @ best, labels) + 1e-12:
            step /= 2
        best += step
    assert log_loss(fitted, labels) <= 1.05 * log_loss(scaled @ best, labels)
