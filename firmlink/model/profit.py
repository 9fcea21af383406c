"""The high-profit classifier: label, features, split, fit, scoring, AUC and run records.

A company is labelled high-profit when its profit exceeds 500,000. Features
are revenue and supplier count, zero-filled. The model is Spark ML's
logistic regression (intercept and internal standardisation on, no
regularisation, at most 10 iterations), fitted and scored on executors; only
coefficients and metrics reach the driver.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmlink.functions.text import is_missing_double

PROFIT_CUTOFF = 500_000.0
SPLIT_SEED = 42
TEST_SHARE = 0.2
MAX_ITER = 10
MODEL_NAME = "corporate_profit_model"
FEATURES = ["f_revenue", "f_supplier_count"]

RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("model_uri", T.StringType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("positives", T.LongType()),
        T.StructField("negatives", T.LongType()),
    ]
)


def profit_label(profit, cutoff: float = PROFIT_CUTOFF):
    """1 when profit > cutoff strictly, else 0; NULL and NaN count as missing (0)."""
    return F.when(~is_missing_double(profit) & (profit > F.lit(float(cutoff))), F.lit(1)).otherwise(F.lit(0))


def _zero_if_missing(c):
    return F.when(is_missing_double(c), F.lit(0.0)).otherwise(c)


def fill_missing(registry: DataFrame) -> DataFrame:
    """corporate_id with revenue, profit and supplier_count, NULL/NaN replaced by 0 (-1 kept)."""
    return registry.select(
        "corporate_id",
        _zero_if_missing(F.col("revenue").cast("double")).alias("revenue"),
        _zero_if_missing(F.col("profit").cast("double")).alias("profit"),
        F.coalesce(F.col("supplier_count").cast("int"), F.lit(0)).alias("supplier_count"),
    )


def feature_table(registry: DataFrame) -> DataFrame:
    """corporate_id, high_profit and the two features as doubles: revenue, supplier count."""
    return registry.select(
        "corporate_id",
        profit_label(F.col("profit").cast("double")).alias("high_profit"),
        _zero_if_missing(F.col("revenue").cast("double")).alias("f_revenue"),
        F.coalesce(F.col("supplier_count").cast("double"), F.lit(0.0)).alias("f_supplier_count"),
    )


def split_column(key: str = "corporate_id", seed: int = SPLIT_SEED, test_share: float = TEST_SHARE):
    """'test' or 'train' from a seeded hash of the key: independent of partitioning and label."""
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 30)).cast("double") / F.lit(float(1 << 30))
    return F.when(u < F.lit(float(test_share)), F.lit("test")).otherwise(F.lit("train"))


def train_test_split(features: DataFrame, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> DataFrame:
    return features.withColumn("split", split_column("corporate_id", seed, test_share))


def pipeline(max_iter: int = MAX_ITER) -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter)
    return Pipeline(stages=[assembler, lr])


def fit(train: DataFrame, max_iter: int = MAX_ITER) -> PipelineModel:
    """Fit the two-stage pipeline on rows with high_profit and the two feature columns."""
    return pipeline(max_iter).fit(train.withColumn("label", F.col("high_profit").cast("double")))


def coefficients(model: PipelineModel, spark: SparkSession) -> DataFrame:
    """One row per term with its coefficient on the original feature scale."""
    lr = model.stages[-1]
    coef = lr.coefficients.toArray().tolist()
    rows = [("intercept", float(lr.intercept)), ("revenue", float(coef[0])), ("supplier_count", float(coef[1]))]
    return spark.createDataFrame(rows, "term string, coefficient double")


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with probability of class 1 and prediction (1.0 when probability > 0.5)."""
    scored = model.transform(rows)
    p1 = vector_to_array(F.col("probability")).getItem(1)
    return scored.withColumn("p1", p1).drop("features", "rawPrediction", "probability", "prediction").withColumnRenamed(
        "p1", "probability"
    ).withColumn("prediction", F.when(F.col("probability") > F.lit(0.5), F.lit(1.0)).otherwise(F.lit(0.0)))


def auc_table(scored: DataFrame) -> DataFrame:
    """One row: test_rows, positives, negatives and the exact ROC AUC (NULL with one class).

    The evaluator runs with ``numBins=0``: every distinct score is a point of
    the curve and tied scores count half, which is the Mann-Whitney statistic.
    """
    counts = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col("high_profit") == 1).alias("positives"),
        F.count_if(F.col("high_profit") != 1).alias("negatives"),
    ).first()
    auc = None
    if counts["positives"] > 0 and counts["negatives"] > 0:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="probability", labelCol="label", metricName="areaUnderROC", numBins=0
        )
        auc = float(evaluator.evaluate(scored.withColumn("label", F.col("high_profit").cast("double"))))
    spark = scored.sparkSession
    return spark.createDataFrame(
        [(int(counts["test_rows"]), int(counts["positives"]), int(counts["negatives"]), auc)],
        "test_rows bigint, positives bigint, negatives bigint, auc double",
    )


@dataclass
class TrainingRun:
    """A fitted and saved model with the figures of its test rows."""

    model: PipelineModel
    run_id: str
    facts: dict[str, object]


def train(registry: DataFrame, models: str, max_iter: int = MAX_ITER) -> TrainingRun:
    """Label, split, fit and evaluate, and save the model under the folder ``models``.

    The saved model is loaded again and must give every test row the same probability.
    """
    split = train_test_split(feature_table(registry)).cache()
    rows, test = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")
    model = fit(rows, max_iter)
    run_id = uuid.uuid4().hex
    uri = f"{models.rstrip('/')}/{MODEL_NAME}-{run_id}"
    model.write().save(uri)
    scores = score(model, test)
    again = score(load_model(uri), scores.withColumnRenamed("probability", "fitted").drop("prediction"))
    if not again.where(~F.col("probability").eqNullSafe(F.col("fitted"))).isEmpty():
        raise ValueError(f"the model saved at {uri} scores differently from the fitted one")
    facts = auc_table(scores).first().asDict() | {"model_uri": uri, "train_rows": rows.count()}
    split.unpersist()
    return TrainingRun(model, run_id, facts)


def record(run: TrainingRun, spark: SparkSession, runs: str) -> None:
    """Append the run to the Parquet table ``runs``; earlier runs stay."""
    row = {"run_id": run.run_id, "metric": "auc", "value": run.facts["auc"], "model_name": MODEL_NAME} | run.facts
    table = spark.createDataFrame([tuple(row[c] for c in RUN_SCHEMA.names)], RUN_SCHEMA)
    table.coalesce(1).write.mode("append").parquet(runs)


def load_model(uri: str) -> PipelineModel:
    return PipelineModel.load(uri)
