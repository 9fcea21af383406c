"""Follow a supplier's failure through the firms that depend on it, directly or through their own suppliers.

Firms are known by their cleaned names. The search goes out from the failed supplier tier by tier: a tier is found by joining the last
one with the links from firms to the suppliers they list, less the firms reached before. Each tier is written once, so a lost
executor costs no more than the tier at hand. A network of firms has few tiers, but a chain of any length is followed to its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.functions import clean_name
from firmlink.session import fresh_dir, materialize


def supplier_links(supply: DataFrame) -> DataFrame:
    """(company, supplier): each supplier that some record of a firm lists, once; itself and empty names left out."""
    listed = supply.select("corporate_name_S1", F.explode("top_suppliers").alias("listed")).distinct()
    links = listed.select(clean_name(F.col("corporate_name_S1")).alias("company"), clean_name(F.col("listed")).alias("supplier"))
    return links.where("company <> '' AND supplier <> '' AND company <> supplier").distinct()


def outage_impact(supply: DataFrame, failed: str | None = None) -> DataFrame:
    """The firms that are hit if the supplier ``failed`` fails; by default the one that most firms list.

    Returns ``company``, ``tier`` (1 for firms that list the failed supplier, 2 for firms that list those, and so on),
    ``suppliers_hit`` (listed firms that failed or are hit themselves) and ``suppliers`` (all listed firms).
    """
    spark = supply.sparkSession
    links = materialize(supplier_links(supply), "supplier-links")
    if failed is None:
        first = links.groupBy("supplier").count().orderBy(F.col("count").desc(), "supplier").select("supplier")
    else:
        first = spark.range(1).select(clean_name(F.lit(failed)).alias("supplier"))
    path, tier = fresh_dir(spark, "outage"), 0
    first.limit(1).select(F.col("supplier").alias("company")).write.parquet(f"{path}/tier=0")

    def reached() -> DataFrame:
        return spark.read.schema("company string, tier int").parquet(path)

    while not (last := reached().where(F.col("tier") == tier)).isEmpty():
        tier += 1
        hit = links.join(last.select(F.col("company").alias("supplier")), "supplier", "left_semi").select("company").distinct()
        hit.join(reached(), "company", "left_anti").write.parquet(f"{path}/tier={tier}")

    hit = reached().select(F.col("company").alias("supplier"), "tier")
    found = links.join(hit, "supplier", "left").groupBy("company").agg(
        (F.min("tier") + 1).alias("tier"), F.count("tier").alias("suppliers_hit"), F.count(F.lit(1)).alias("suppliers")
    )
    start = reached().where("tier = 0").select("company")
    return found.where("tier IS NOT NULL").join(start, "company", "left_anti")
