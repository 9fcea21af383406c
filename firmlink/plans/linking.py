"""Linking and harmonization reports over the stored feed tables.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame; nothing is collected except feed row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink.functions import clean_name, simplify_address, supplier_count
from firmlink.operators import harmonize as H
from firmlink.operators.linkage import Linkage, crosswalk, link, supply_ids
from firmlink.operators.similarity import MatchSpec, score_pairs, similarity_join
from firmlink.sources.tables import REVIEW_PAIRS_SCHEMA, financial_feed, read_table, supply_feed
from firmlink.operators.linkage import financial_keys, supply_keys


def feeds(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return supply_feed(spark, tables_dir), financial_feed(spark, tables_dir)


def linkage_of(spark: SparkSession, tables_dir: str, spec: MatchSpec = MatchSpec()) -> Linkage:
    sup, fin = feeds(spark, tables_dir)
    return link(sup, fin, spec)


def clean_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every company name of both feeds with its standardised form."""
    sup, fin = feeds(spark, tables_dir)
    return sup.select(
        F.lit("supply").alias("feed"), "rec_pos", F.col("corporate_name_S1").alias("raw")
    ).unionByName(
        fin.select(F.lit("financial").alias("feed"), "rec_pos", F.col("corporate_name_S2").alias("raw"))
    ).withColumn("clean", clean_name(F.col("raw")))


def simplified_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every address of both feeds reduced to its last two parts."""
    sup, fin = feeds(spark, tables_dir)
    return sup.select(F.lit("supply").alias("feed"), "rec_pos", F.col("address").alias("raw")).unionByName(
        fin.select(F.lit("financial").alias("feed"), "rec_pos", F.col("address").alias("raw"))
    ).withColumn("simple", simplify_address(F.col("raw")))


def supplier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    sup = supply_feed(spark, tables_dir)
    return sup.select("rec_pos", supplier_count(F.col("top_suppliers")).alias("supplier_count"))


def _review_pairs_scored(spark: SparkSession, tables_dir: str, spec: MatchSpec = MatchSpec()) -> DataFrame:
    sup, fin = feeds(spark, tables_dir)
    pairs = read_table(spark, tables_dir, "review_pairs", REVIEW_PAIRS_SCHEMA)
    s = supply_keys(sup).select(
        F.col("pos").alias("supply_pos"), F.col("name_key").alias("r_name"), F.col("addr_key").alias("r_addr")
    )
    f = financial_keys(fin).select(
        F.col("pos").alias("financial_pos"), F.col("name_key").alias("l_name"), F.col("addr_key").alias("l_addr")
    )
    joined = pairs.join(s, "supply_pos").join(f, "financial_pos")
    return score_pairs(joined, spec)


def review_indel_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name and address Indel ratios of each queued review pair."""
    return _review_pairs_scored(spark, tables_dir).select("pair_id", "name_ratio", "address_ratio")


def review_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted score of each queued review pair and whether it passes the threshold."""
    spec = MatchSpec()
    return _review_pairs_scored(spark, tables_dir, spec).select(
        "pair_id", "score", (F.col("score") > F.lit(spec.cutoff)).alias("passes")
    )


def similarity_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All financial-supply pairs whose score exceeds the link threshold."""
    sup, fin = feeds(spark, tables_dir)
    pairs = similarity_join(financial_keys(fin), supply_keys(sup), MatchSpec())
    return pairs.select(F.col("l_pos").alias("financial_pos"), F.col("r_pos").alias("supply_pos"), "score")


def best_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best supply record above the threshold for each financial record that has one."""
    return linkage_of(spark, tables_dir).best.select("financial_pos", "supply_pos", "score")


def supply_id_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 1-based supply ids in feed order."""
    return supply_ids(supply_feed(spark, tables_dir)).select(
        F.col("supply_pos").alias("rec_pos"), "corporate_id"
    )


def new_entity_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New ids of unlinked financial records, continuing after the supply ids."""
    ids = linkage_of(spark, tables_dir).entity_ids
    return ids.where(~F.col("linked")).select("financial_pos", "corporate_id")


def entity_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company id of every financial record, and whether it came from a link."""
    return linkage_of(spark, tables_dir).entity_ids.select("financial_pos", "corporate_id", "linked")


def crosswalk_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of both feeds mapped to its company id."""
    return crosswalk(linkage_of(spark, tables_dir))


def last_financial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Financial fields of the last financial record per company id."""
    sup, fin = feeds(spark, tables_dir)
    lk = link(sup, fin)
    return H.last_financial(fin, lk.entity_ids)


def conform_supply(spark: SparkSession, tables_dir: str) -> DataFrame:
    sup = supply_feed(spark, tables_dir)
    return H.conform_supply(sup, supply_ids(sup))


def conform_financial(spark: SparkSession, tables_dir: str) -> DataFrame:
    sup, fin = feeds(spark, tables_dir)
    return H.conform_financial(fin, link(sup, fin).entity_ids)


def harmonized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One combined registry row per company from both feeds."""
    sup, fin = feeds(spark, tables_dir)
    return H.harmonize(sup, fin, link(sup, fin))


def harmonized_narrow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.narrow(harmonized(spark, tables_dir))


def registry_preview(spark: SparkSession, tables_dir: str, rows: int = 20) -> DataFrame:
    """The first rows of the harmonized registry in id order (a top-k report)."""
    return harmonized_narrow(spark, tables_dir).orderBy("corporate_id").limit(rows)


# Reference SQL (DuckDB, tables as views under their names) for the queries it can state.
SUPPLIER_COUNT_SQL = """
SELECT rec_pos,
       CAST(CASE WHEN top_suppliers IS NULL THEN -1 ELSE len(top_suppliers) END AS INTEGER) AS supplier_count
FROM supply_feed
"""

SUPPLY_IDS_SQL = """
SELECT rec_pos, CAST(row_number() OVER (ORDER BY rec_pos) AS BIGINT) AS corporate_id
FROM supply_feed
"""
