"""Batches of a schedule: link and harmonize each batch day's (or month's) deliveries on their own.

Every period is linked and harmonized on its own rows alone (rows belong to
their ``batch_day`` whatever their arrival time), with company ids restarting
at 1 each time. All periods are computed in one distributed pass rather than one job each:

* one join compares the records of all periods, each only with those of its own
  period;
* ids are ranks inside a period, taken from one global rank in (period, position)
  order minus the period's first rank.

``operators.lasting`` upserts the batches into a registry, in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.operators.harmonize import harmonize
from firmlink.operators.linkage import Linkage, financial_keys, supply_keys
from firmlink.operators.ordering import DEFAULT_CHUNK_WIDTH, dense_positions
from firmlink.operators.similarity import MatchSpec, best_matches
from firmlink.session import materialize

DAY = "batch_day"
KEY = "corporate_id"


def _ranks(df: DataFrame, period: str, pos_col: str, out_col: str, start_col: str | None = None) -> DataFrame:
    """Add ``out_col``: the 1-based rank of each row within its period in ``pos_col`` order.

    With ``start_col`` the rank is shifted by that column (the period's offset).
    One global rank in (period, position) order keeps each period contiguous; a
    period's first rank, from a table of one row per period, turns it into a rank
    within it, so a day holding most rows is still spread over tasks.
    """
    chunks = [F.col(period), F.floor(F.col(pos_col) / F.lit(DEFAULT_CHUNK_WIDTH)).cast("long")]
    ranked = dense_positions(df, [period, pos_col], out_col="__g", chunk_keys=chunks)
    firsts = ranked.groupBy(period).agg(F.min("__g").alias("__first"))
    shift = F.col(start_col) if start_col else F.lit(0)
    return (
        ranked.join(firsts, period)
        .withColumn(out_col, (F.col("__g") - F.col("__first") + 1 + shift).cast("long"))
        .drop("__g", "__first")
    )


def daily_batches(
    supply: DataFrame,
    financial: DataFrame,
    spec: MatchSpec = MatchSpec(),
    order_col: str = "rec_pos",
    period: str = DAY,
) -> DataFrame:
    """Each period's harmonized companies: the column ``period`` plus the registry columns.

    Within a period: supply records get ids 1..N in feed order, a financial record
    takes the id of its best supply match above the threshold, and
    the rest get N+1, N+2, ... in feed order. Each supply company carries the
    fields of its last linked financial record of that period.
    """
    sup_days = supply.select(F.col(order_col).cast("long").alias("pos"), period)
    fin_days = financial.select(F.col(order_col).cast("long").alias("pos"), period)
    best = best_matches(
        financial_keys(financial, order_col).join(fin_days, "pos"),
        supply_keys(supply, order_col).join(sup_days, "pos"),
        spec,
        group_col=period,
    )
    best = materialize(best.select(F.col("l_pos").alias("financial_pos"), F.col("r_pos").alias("supply_pos")), "daily-best-matches")
    sup_ids = materialize(_ranks(sup_days.withColumnRenamed("pos", "supply_pos"), period, "supply_pos", KEY), "daily-supply-ids")
    sizes = sup_ids.groupBy(period).agg(F.count(F.lit(1)).alias("__n"))
    linked = (
        fin_days.withColumnRenamed("pos", "financial_pos")
        .join(best, "financial_pos", "left")
        .join(sup_ids.select("supply_pos", F.col(KEY).alias("match_id")), "supply_pos", "left")
    )
    unlinked = linked.where("match_id IS NULL").select("financial_pos", period).join(sizes, period, "left")
    unlinked = _ranks(unlinked.fillna(0, ["__n"]), period, "financial_pos", "new_id", start_col="__n")
    entity_ids = linked.join(unlinked.select("financial_pos", "new_id"), "financial_pos", "left").select(
        "financial_pos",
        period,
        F.coalesce("match_id", "new_id").alias(KEY),
        F.col("match_id").isNotNull().alias("linked"),
    )
    linkage = Linkage(sup_ids, best, materialize(entity_ids, "daily-entity-ids"), supply_rows=0)
    return harmonize(supply, financial, linkage, order_col, by=[period])
