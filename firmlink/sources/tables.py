"""Declared schemas of the feeds and the registry, and readers for stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SUPPLY_SCHEMA = T.StructType(
    [
        T.StructField("rec_pos", T.LongType()),
        T.StructField("corporate_name_S1", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("activity_places", T.StringType()),
        T.StructField("top_suppliers", T.ArrayType(T.StringType())),
        T.StructField("batch_day", T.DateType()),
        T.StructField("delivered_at", T.TimestampType()),
    ]
)

FINANCIAL_SCHEMA = T.StructType(
    [
        T.StructField("rec_pos", T.LongType()),
        T.StructField("corporate_name_S2", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("main_customers", T.StringType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("profit", T.DoubleType()),
        T.StructField("batch_day", T.DateType()),
        T.StructField("delivered_at", T.TimestampType()),
    ]
)

# Fields a delivered JSON record carries, by feed.
SUPPLY_RECORD_SCHEMA = T.StructType(
    [f for f in SUPPLY_SCHEMA.fields if f.name in ("corporate_name_S1", "address", "activity_places", "top_suppliers")]
)
FINANCIAL_RECORD_SCHEMA = T.StructType(
    [
        f
        for f in FINANCIAL_SCHEMA.fields
        if f.name in ("corporate_name_S2", "address", "main_customers", "revenue", "profit")
    ]
)

FEED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

REVIEW_PAIRS_SCHEMA = T.StructType(
    [
        T.StructField("pair_id", T.LongType()),
        T.StructField("supply_pos", T.LongType()),
        T.StructField("financial_pos", T.LongType()),
        T.StructField("queued_at", T.TimestampType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored Parquet table; with ``schema``, only its columns, typed as declared."""
    df = spark.read.parquet(table_path(tables_dir, name))
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def supply_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "supply_feed", SUPPLY_SCHEMA)


def financial_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "financial_feed", FINANCIAL_SCHEMA)
