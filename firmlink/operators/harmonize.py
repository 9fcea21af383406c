"""Merge linked feeds into one registry row per company.

Supply records give the company rows and keep their raw name, address and
places; the *last* linked financial record (highest feed position) supplies
revenue, profit and customers, even when its values are NULL. Unlinked
financial records become companies of their own. A financial address is never
stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmlink.functions import supplier_count
from firmlink.operators.linkage import FINANCIAL_NAME, SUPPLY_NAME, Linkage

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("corporate_id", T.LongType()),
        T.StructField("corporate_name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("activity_places", T.StringType()),
        T.StructField("supplier_count", T.IntegerType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("profit", T.DoubleType()),
        T.StructField("main_customers", T.StringType()),
    ]
)
REGISTRY_COLUMNS = [f.name for f in REGISTRY_SCHEMA.fields]
NARROW_COLUMNS = ["corporate_id", "corporate_name", "address", "supplier_count", "revenue", "profit"]


def column_or_null(df: DataFrame, name: str) -> Column:
    """The named column, or NULL where the feed was delivered without it."""
    return F.col(name) if name in df.columns else F.lit(None)


def as_text(df: DataFrame, name: str) -> Column:
    """A text column; a list column is joined with ', ' so it fits the registry."""
    if name in df.columns and isinstance(df.schema[name].dataType, T.ArrayType):
        return F.array_join(F.col(name), ", ")
    return column_or_null(df, name).cast("string")


def registry_select(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Project onto the registry schema, in its column order and types, behind the columns ``by``."""
    return df.select(*by, *[F.col(f.name).cast(f.dataType).alias(f.name) for f in REGISTRY_SCHEMA.fields])


def conform_supply(
    supply: DataFrame,
    sup_ids: DataFrame,
    order_col: str = "rec_pos",
    null_count: int | None = -1,
    by: Sequence[str] = (),
) -> DataFrame:
    """Supply records on the registry schema with empty financial fields."""
    rows = supply.select(
        F.col(order_col).cast("long").alias("supply_pos"),
        F.col(SUPPLY_NAME).alias("corporate_name"),
        column_or_null(supply, "address").cast("string").alias("address"),
        as_text(supply, "activity_places").alias("activity_places"),
        supplier_count(F.col("top_suppliers"), null_count).alias("supplier_count"),
    )
    out = rows.join(sup_ids.select("supply_pos", "corporate_id", *by), "supply_pos").withColumns(
        {c: F.lit(None) for c in ("revenue", "profit", "main_customers")}
    )
    return registry_select(out, by)


def financial_fields(financial: DataFrame, order_col: str = "rec_pos") -> DataFrame:
    return financial.select(
        F.col(order_col).cast("long").alias("financial_pos"),
        F.col(FINANCIAL_NAME).alias("corporate_name"),
        column_or_null(financial, "revenue").cast("double").alias("revenue"),
        column_or_null(financial, "profit").cast("double").alias("profit"),
        as_text(financial, "main_customers").alias("main_customers"),
    )


def conform_financial(
    financial: DataFrame, entity_ids: DataFrame, order_col: str = "rec_pos", by: Sequence[str] = ()
) -> DataFrame:
    """Unlinked financial records on the registry schema under their new ids."""
    unlinked = entity_ids.where(~F.col("linked")).select("financial_pos", "corporate_id", *by)
    out = financial_fields(financial, order_col).join(unlinked, "financial_pos").withColumns(
        {"address": F.lit(None), "activity_places": F.lit(None), "supplier_count": F.lit(0)}
    )
    return registry_select(out, by)


def last_financial(
    financial: DataFrame, entity_ids: DataFrame, order_col: str = "rec_pos", by: Sequence[str] = ()
) -> DataFrame:
    """Per company id: the fields of its financial record with the highest position.

    ``max_by`` aggregates partially before the shuffle, so a firm restated
    millions of times is still one small partial row per task.
    """
    rows = financial_fields(financial, order_col).join(
        entity_ids.select("financial_pos", "corporate_id", *by), "financial_pos"
    )
    last = rows.groupBy(*by, "corporate_id").agg(
        F.max_by(F.struct("revenue", "profit", "main_customers"), "financial_pos").alias("last"),
        F.max("financial_pos").alias("financial_pos"),
        F.count(F.lit(1)).alias("records"),
    )
    return last.select(
        *by,
        "corporate_id",
        "financial_pos",
        F.col("last.revenue").alias("revenue"),
        F.col("last.profit").alias("profit"),
        F.col("last.main_customers").alias("main_customers"),
        "records",
    )


def harmonize(
    supply: DataFrame,
    financial: DataFrame,
    linkage: Linkage,
    order_col: str = "rec_pos",
    null_count: int | None = -1,
    by: Sequence[str] = (),
) -> DataFrame:
    """One registry row per company id: supply rows enriched, plus unlinked financial rows.

    Feeds may come without address, revenue or profit; a column that is absent counts as NULL. Where ids are
    only unique within a group, such as a batch day, ``by`` names the group's columns in the linkage's id
    tables; the result then has them in front.
    """
    linked_ids = linkage.entity_ids.where(F.col("linked"))
    last = last_financial(financial, linked_ids, order_col, by).drop("financial_pos", "records")
    sup = conform_supply(supply, linkage.supply_ids, order_col, null_count, by).drop("revenue", "profit", "main_customers")
    enriched = sup.join(last, [*by, "corporate_id"], "left")
    return registry_select(enriched, by).unionByName(conform_financial(financial, linkage.entity_ids, order_col, by))


def narrow(registry: DataFrame) -> DataFrame:
    """The six-column snapshot form of the registry."""
    return registry.select(*NARROW_COLUMNS)
