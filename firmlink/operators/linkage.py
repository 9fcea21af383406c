"""Entity-id assignment: link financial records to supply records and number companies.

Supply records get ids 1..N in feed order. Each financial record takes the id of
its best supply match above the threshold; the rest get N+1, N+2, ... in feed
order. There is no deduplication inside a feed and no transitive closure.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.operators.ordering import dense_positions
from firmlink.operators.similarity import MatchSpec, best_matches, match_keys
from firmlink.session import materialize

SUPPLY_NAME = "corporate_name_S1"
FINANCIAL_NAME = "corporate_name_S2"


@dataclass
class Linkage:
    """The linking result of one supply and one financial feed.

    supply_ids: supply_pos, corporate_id, row_idx (0-based feed rank)
    best: financial_pos, supply_pos, score, name_ratio, address_ratio
    entity_ids: financial_pos, corporate_id, linked, row_idx
    supply_rows: the number of supply records N
    """

    supply_ids: DataFrame
    best: DataFrame
    entity_ids: DataFrame
    supply_rows: int


def supply_keys(supply: DataFrame, order_col: str = "rec_pos") -> DataFrame:
    return match_keys(supply, order_col, SUPPLY_NAME, "address")


def financial_keys(financial: DataFrame, order_col: str = "rec_pos") -> DataFrame:
    return match_keys(financial, order_col, FINANCIAL_NAME, "address")


def supply_ids(supply: DataFrame, order_col: str = "rec_pos") -> DataFrame:
    """supply_pos, row_idx (0-based rank in feed order) and corporate_id = row_idx + 1."""
    ranked = dense_positions(supply.select(F.col(order_col).cast("long").alias("supply_pos")), ["supply_pos"])
    return ranked.select("supply_pos", "row_idx", (F.col("row_idx") + 1).alias("corporate_id"))


def best_supply_match(
    supply: DataFrame, financial: DataFrame, spec: MatchSpec = MatchSpec(), order_col: str = "rec_pos"
) -> DataFrame:
    """financial_pos, supply_pos, score, name_ratio, address_ratio of each linked record."""
    best = best_matches(financial_keys(financial, order_col), supply_keys(supply, order_col), spec)
    return best.select(
        F.col("l_pos").alias("financial_pos"),
        F.col("r_pos").alias("supply_pos"),
        "score",
        "name_ratio",
        "address_ratio",
    )


def assign_ids(
    financial_pos: DataFrame, best: DataFrame, sup_ids: DataFrame, supply_rows: int
) -> DataFrame:
    """financial_pos, corporate_id, linked, row_idx for every financial record.

    ``financial_pos`` has one column financial_pos; ``best`` maps linked records
    to a supply_pos; unlinked ones are numbered after ``supply_rows``.
    """
    ranked = dense_positions(financial_pos, ["financial_pos"])
    linked = (
        ranked.join(best.select("financial_pos", "supply_pos"), "financial_pos", "left")
        .join(sup_ids.select("supply_pos", F.col("corporate_id").alias("match_id")), "supply_pos", "left")
    )
    unlinked = dense_positions(
        linked.where(F.col("match_id").isNull()).select("financial_pos"),
        ["financial_pos"],
        out_col="new_rank",
        start=supply_rows + 1,
    )
    return (
        linked.join(unlinked, "financial_pos", "left")
        .select(
            "financial_pos",
            F.coalesce("match_id", "new_rank").alias("corporate_id"),
            F.col("match_id").isNotNull().alias("linked"),
            "row_idx",
        )
    )


def link(
    supply: DataFrame,
    financial: DataFrame,
    spec: MatchSpec = MatchSpec(),
    order_col: str = "rec_pos",
) -> Linkage:
    """Link two feeds; ``order_col`` is their (unique, integral) feed order.

    The best matches and the ids are written once under the session's
    checkpoint folder: every later use (harmonization, reports) reads them instead of
    repeating the similarity join, and a lost executor recomputes nothing
    before them.
    """
    sup_ids = supply_ids(supply, order_col)
    n = supply.count()
    best = materialize(best_supply_match(supply, financial, spec, order_col), "best-matches")
    ids = assign_ids(
        financial.select(F.col(order_col).cast("long").alias("financial_pos")), best, sup_ids, n
    )
    ids = materialize(ids, "entity-ids")
    return Linkage(supply_ids=sup_ids, best=best, entity_ids=ids, supply_rows=n)


def crosswalk(linkage: Linkage) -> DataFrame:
    """Every record of both feeds with its source-tagged key and company id."""
    s1 = linkage.supply_ids.select(
        F.lit("s1").alias("source"), "row_idx", F.col("supply_pos").alias("rec_pos"), "corporate_id"
    )
    s2 = linkage.entity_ids.select(
        F.lit("s2").alias("source"), "row_idx", F.col("financial_pos").alias("rec_pos"), "corporate_id"
    )
    both = s1.unionByName(s2)
    return both.select(
        "source",
        "row_idx",
        F.concat_ws("_", "source", F.col("row_idx").cast("string")).alias("record_key"),
        "rec_pos",
        "corporate_id",
    )
