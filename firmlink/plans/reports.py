"""Data-quality and linking reports over the stored feed and registry tables.

Every report is a lazy DataFrame built from aggregations and joins; counts
are exact unless the report is explicitly approximate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmlink.functions import LINK_THRESHOLD, clean_name, is_missing_double, simplify_address
from firmlink.model.profit import profit_label
from firmlink.operators.harmonize import registry_select
from firmlink.operators.linkage import FINANCIAL_NAME, SUPPLY_NAME, link, supply_ids
from firmlink.operators.similarity import MatchSpec, best_matches, key_pairs, match_keys, self_similarity_join, similarity_join
from firmlink.operators.linkage import financial_keys, supply_keys
from firmlink.plans.linking import _review_pairs_scored, feeds, similarity_pairs
from firmlink.sources.tables import read_table


def _registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry_select(read_table(spark, tables_dir, "registry_snapshot"))


def feed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and column: rows, NULLs, empty strings or lists, NaNs and exact distinct values.

    All measures of one feed come from a single aggregation pass; distinct
    counts are exact (NaN counts as one value).
    """
    out = None
    for feed, df in zip(("supply", "financial"), feeds(spark, tables_dir)):
        aggs, names = [], []
        for f in df.schema.fields:
            c = F.col(f.name)
            if isinstance(f.dataType, T.StringType):
                empties = F.count_if(c == F.lit(""))
            elif isinstance(f.dataType, T.ArrayType):
                empties = F.count_if(F.size(c) == 0)
            else:
                empties = F.lit(0).cast("long")
            nans = F.count_if(F.isnan(c)) if isinstance(f.dataType, T.DoubleType) else F.lit(0).cast("long")
            aggs += [
                F.count_if(c.isNull()).alias(f"{f.name}__nulls"),
                empties.alias(f"{f.name}__empties"),
                nans.alias(f"{f.name}__nans"),
                F.count_distinct(c).alias(f"{f.name}__distinct"),
            ]
            names.append(f.name)
        wide = df.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
        stacked = wide.select(
            F.col("__rows").alias("rows"),
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(n).alias("column_name"),
                            F.col(f"{n}__nulls").cast("long").alias("nulls"),
                            F.col(f"{n}__empties").cast("long").alias("empties"),
                            F.col(f"{n}__nans").cast("long").alias("nans"),
                            F.col(f"{n}__distinct").cast("long").alias("distinct_values"),
                        )
                        for n in names
                    ]
                )
            ).alias("m"),
        ).select(
            F.lit(feed).alias("feed"),
            "m.column_name",
            F.col("rows").cast("long").alias("rows"),
            "m.nulls",
            "m.empties",
            "m.nans",
            "m.distinct_values",
        )
        out = stacked if out is None else out.unionByName(stacked)
    return out


def late_deliveries(spark: SparkSession, tables_dir: str, grace_days: int = 1) -> DataFrame:
    """Records whose delivery date is more than ``grace_days`` after their batch day."""
    sup, fin = feeds(spark, tables_dir)
    out = None
    for feed, df in (("supply", sup), ("financial", fin)):
        days = F.datediff(F.to_date(F.col("delivered_at")), F.col("batch_day"))
        rows = df.select(
            F.lit(feed).alias("feed"), "rec_pos", "batch_day", "delivered_at", days.cast("int").alias("days_late")
        ).where(F.col("days_late") > grace_days)
        out = rows if out is None else out.unionByName(rows)
    return out


def financial_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies with several financial records, whether the last one lost values, and exact repeats."""
    sup, fin = feeds(spark, tables_dir)
    ids = link(sup, fin).entity_ids.select("financial_pos", "corporate_id")
    rows = fin.select(
        F.col("rec_pos").alias("financial_pos"),
        FINANCIAL_NAME,
        "address",
        "main_customers",
        "revenue",
        "profit",
    ).join(ids, "financial_pos")
    per_id = rows.groupBy("corporate_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.max("financial_pos").alias("last_pos"),
        F.max_by(F.struct(is_missing_double("profit").alias("p"), is_missing_double("revenue").alias("r")), "financial_pos").alias("last"),
        F.count_if(~is_missing_double("profit")).alias("profit_present"),
        F.count_if(~is_missing_double("revenue")).alias("revenue_present"),
    )
    # Distinct content tuples per id, NULLs equal: group on the tuple itself.
    tuples = (
        rows.groupBy("corporate_id", FINANCIAL_NAME, "address", "main_customers", "revenue", "profit")
        .count()
        .groupBy("corporate_id")
        .agg(F.count(F.lit(1)).alias("distinct_tuples"))
    )
    return (
        per_id.where(F.col("records") >= 2)
        .join(tuples, "corporate_id")
        .select(
            "corporate_id",
            F.col("records").cast("long"),
            "last_pos",
            (F.col("last.p") & (F.col("profit_present") > 0)).alias("profit_lost"),
            (F.col("last.r") & (F.col("revenue_present") > 0)).alias("revenue_lost"),
            (F.col("records") - F.col("distinct_tuples")).cast("long").alias("exact_repeats"),
        )
    )


def supply_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supply records sharing a cleaned name and simplified address, grouped."""
    sup = feeds(spark, tables_dir)[0]
    keyed = sup.select(
        clean_name(F.col(SUPPLY_NAME)).alias("clean_name"), simplify_address(F.col("address")).alias("simple_address"), "rec_pos"
    )
    return (
        keyed.groupBy("clean_name", "simple_address")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("rec_pos").alias("first_pos"),
            F.array_sort(F.collect_list("rec_pos")).alias("positions"),
        )
        .where(F.col("records") >= 2)
        .select("clean_name", "simple_address", F.col("records").cast("long"), "first_pos", "positions")
    )


def supply_near_duplicates(spark: SparkSession, tables_dir: str, threshold: float = LINK_THRESHOLD) -> DataFrame:
    """Pairs of distinct supply records whose match score exceeds the threshold."""
    sup = feeds(spark, tables_dir)[0]
    pairs = self_similarity_join(supply_keys(sup), MatchSpec(threshold=threshold))
    return pairs.select("pos_a", "pos_b", "score")


def many_to_one_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supply records chosen as best match by two or more financial records."""
    sup, fin = feeds(spark, tables_dir)
    lk = link(sup, fin)
    names = fin.select(F.col("rec_pos").alias("financial_pos"), clean_name(F.col(FINANCIAL_NAME)).alias("clean"))
    return (
        lk.best.join(names, "financial_pos")
        .groupBy("supply_pos")
        .agg(
            F.count(F.lit(1)).alias("financial_records"),
            F.count_distinct("clean").alias("distinct_clean_names"),
            F.min("score").alias("min_score"),
        )
        .where(F.col("financial_records") >= 2)
        .join(lk.supply_ids.select("supply_pos", "corporate_id"), "supply_pos")
        .select(
            "supply_pos",
            "corporate_id",
            F.col("financial_records").cast("long"),
            F.col("distinct_clean_names").cast("long"),
            "min_score",
        )
    )


def link_rate_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch day: financial records, how many linked, and the rate."""
    sup, fin = feeds(spark, tables_dir)
    ids = link(sup, fin).entity_ids
    rows = fin.select(F.col("rec_pos").alias("financial_pos"), "batch_day").join(ids, "financial_pos")
    return rows.groupBy("batch_day").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("linked").alias("linked")
    ).select(
        "batch_day",
        F.col("records").cast("long"),
        F.col("linked").cast("long"),
        (F.col("linked") / F.col("records")).cast("double").alias("link_rate"),
    )


def registry_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies of the harmonized batch by provenance, with the financial records behind them."""
    sup, fin = feeds(spark, tables_dir)
    lk = link(sup, fin)
    per_id = lk.entity_ids.groupBy("corporate_id").agg(
        F.count(F.lit(1)).alias("fin_records"), F.max(F.col("linked").cast("int")).alias("linked")
    )
    supply_side = lk.supply_ids.select("corporate_id").join(per_id, "corporate_id", "left").select(
        F.when(F.col("fin_records").isNull(), F.lit("supply_only")).otherwise(F.lit("linked")).alias("provenance"),
        F.coalesce("fin_records", F.lit(0)).alias("fin_records"),
    )
    fin_only = lk.entity_ids.where(~F.col("linked")).select(
        F.lit("financial_only").alias("provenance"), F.lit(1).cast("long").alias("fin_records")
    )
    counts = supply_side.unionByName(fin_only).groupBy("provenance").agg(
        F.count(F.lit(1)).alias("companies"), F.sum("fin_records").alias("financial_records")
    )
    classes = spark.createDataFrame([("supply_only",), ("linked",), ("financial_only",)], "provenance string")
    return classes.join(counts, "provenance", "left").select(
        "provenance",
        F.coalesce("companies", F.lit(0)).cast("long").alias("companies"),
        F.coalesce("financial_records", F.lit(0)).cast("long").alias("financial_records"),
    )


def registry_profit_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry companies by provenance flags and profit label, with revenue totals."""
    reg = _registry(spark, tables_dir)
    # A missing supplier count is no evidence of a supply record.
    has_supply = (
        F.coalesce(F.col("supplier_count") != 0, F.lit(False))
        | F.col("address").isNotNull()
        | F.col("activity_places").isNotNull()
    )
    has_fin = F.col("revenue").isNotNull() | F.col("profit").isNotNull() | F.col("main_customers").isNotNull()
    rev = F.when(is_missing_double("revenue"), F.lit(None)).otherwise(F.col("revenue"))
    return (
        reg.select(
            has_supply.alias("has_supply"),
            has_fin.alias("has_financial"),
            profit_label(F.col("profit")).alias("high_profit"),
            rev.alias("rev"),
        )
        .groupBy("has_supply", "has_financial", "high_profit")
        .agg(F.count(F.lit(1)).alias("companies"), F.coalesce(F.sum("rev"), F.lit(0.0)).alias("revenue_total"))
        .select("has_supply", "has_financial", "high_profit", F.col("companies").cast("long"), "revenue_total")
    )


QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def revenue_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of revenue and profit (Greenwald-Khanna, rank error about 1/accuracy)."""
    reg = _registry(spark, tables_dir)
    out = None
    for name in ("revenue", "profit"):
        present = reg.where(~is_missing_double(name))
        qs = present.agg(
            F.percentile_approx(name, list(QUANTILES), accuracy).alias("v"), F.count(F.lit(1)).alias("n")
        )
        rows = qs.select(
            F.lit(name).alias("column_name"),
            F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("v").alias("value"))).alias("z"),
            "n",
        ).select("column_name", F.col("z.q").alias("q"), F.col("z.value").alias("value"), F.col("n").cast("long"))
        out = rows if out is None else out.unionByName(rows)
    return out


def approx_distinct_companies(spark: SparkSession, tables_dir: str, log_entries: int = 14) -> DataFrame:
    """Per feed and batch day: exact rows and a theta-sketch estimate of distinct clean names, exact below the sketch's size."""
    sup, fin = feeds(spark, tables_dir)
    out = None
    for feed, df, name in (("supply", sup, SUPPLY_NAME), ("financial", fin, FINANCIAL_NAME)):
        cleaned = clean_name(F.col(name))
        rows = df.select("batch_day", F.when(cleaned != "", cleaned).alias("c")).groupBy("batch_day").agg(
            F.count(F.lit(1)).alias("rows"), F.theta_sketch_estimate(F.theta_sketch_agg("c", log_entries)).alias("distinct_names")
        ).select(F.lit(feed).alias("feed"), "batch_day", F.col("rows").cast("long"), F.col("distinct_names").cast("long"))
        out = rows if out is None else out.unionByName(rows)
    return out


def review_pair_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each queued review pair: its score, whether it passes, and what the linker chose."""
    spec = MatchSpec()
    scored = _review_pairs_scored(spark, tables_dir, spec)
    sup, fin = feeds(spark, tables_dir)
    best = link(sup, fin, spec).best.select("financial_pos", F.col("supply_pos").alias("linked_supply_pos"))
    return scored.join(best, "financial_pos", "left").select(
        "pair_id",
        "score",
        (F.col("score") > F.lit(spec.cutoff)).alias("passes"),
        F.coalesce(F.col("linked_supply_pos") == F.col("supply_pos"), F.lit(False)).alias("chosen"),
        "linked_supply_pos",
    )


def registry_id_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry ids now held by a supply record of another firm (by cleaned name)."""
    reg = _registry(spark, tables_dir)
    sup = feeds(spark, tables_dir)[0]
    now = supply_ids(sup).join(sup.select(F.col("rec_pos").alias("supply_pos"), SUPPLY_NAME), "supply_pos")
    joined = reg.select("corporate_id", F.col("corporate_name").alias("old_name")).join(
        now.select("corporate_id", F.col(SUPPLY_NAME).alias("new_name")), "corporate_id"
    )
    return joined.where(clean_name(F.col("old_name")) != clean_name(F.col("new_name"))).select(
        "corporate_id", "old_name", "new_name"
    )


def link_name_only(spark: SparkSession, tables_dir: str, threshold: float = LINK_THRESHOLD) -> DataFrame:
    """Entity ids from the name ratio alone (weights 1.0 and 0.0), for feeds without addresses."""
    sup, fin = feeds(spark, tables_dir)
    spec = MatchSpec(threshold=threshold, name_weight=1.0, address_weight=0.0)
    lk = link(sup, fin, spec)
    return lk.entity_ids.join(lk.best.select("financial_pos", "supply_pos", "name_ratio"), "financial_pos", "left").select(
        "financial_pos", "supply_pos", "corporate_id", "name_ratio"
    )


SWEEP = (0.70, 0.75, 0.80, 0.85, 0.90, 0.95)


def link_threshold_sweep(spark: SparkSession, tables_dir: str, thresholds=SWEEP) -> DataFrame:
    """Pairs, linked records and companies at several thresholds, from one join at the lowest.

    Counted on distinct match keys: a key pair stands for the product of its records, and every record of a financial key
    has the same best supply record, whatever the threshold.
    """
    sup, fin = feeds(spark, tables_dir)
    spec = MatchSpec(threshold=min(thresholds))
    fk, sk = financial_keys(fin), supply_keys(sup)
    n_l = fk.groupBy(F.col("name_key").alias("l_name"), F.col("addr_key").alias("l_addr")).agg(F.count(F.lit(1)).alias("n_l"))
    n_r = sk.groupBy(F.col("name_key").alias("r_name"), F.col("addr_key").alias("r_addr")).agg(
        F.count(F.lit(1)).alias("n_r"), F.min("pos").alias("r_first")
    )
    pairs = key_pairs(fk, sk, spec).join(n_l, ["l_name", "l_addr"]).join(n_r, ["r_name", "r_addr"])
    linked = [F.sum(F.when(F.col("score") > F.lit(t), F.col("n_r"))).alias(f"p{i}") for i, t in enumerate(thresholds)]
    best = F.max(F.struct("score", (-F.col("r_first")).alias("r"))).alias("best")
    by_key = pairs.groupBy("l_name", "l_addr", "n_l").agg(best, *linked)
    passes = [F.col("best.score") > F.lit(t) for t in thresholds]
    counts = by_key.agg(
        *[F.sum(F.col("n_l") * F.col(f"p{i}")).alias(f"pairs{i}") for i in range(len(thresholds))],
        *[F.sum(F.when(p, F.col("n_l"))).alias(f"fin{i}") for i, p in enumerate(passes)],
        *[F.count_distinct(F.when(p, F.col("best.r"))).alias(f"sup{i}") for i, p in enumerate(passes)],
    ).first()
    records = sup.count() + fin.count()
    rows = [
        (float(t), counts[f"pairs{i}"] or 0, counts[f"fin{i}"] or 0, counts[f"sup{i}"], records - (counts[f"fin{i}"] or 0))
        for i, t in enumerate(thresholds)
    ]
    return spark.createDataFrame(
        rows, "threshold double, pairs bigint, linked_financial bigint, linked_supply bigint, companies bigint"
    )


def near_miss_links(spark: SparkSession, tables_dir: str, low: float = 0.75, high: float = LINK_THRESHOLD) -> DataFrame:
    """Financial records whose best supply candidate scores in (low, high]."""
    sup, fin = feeds(spark, tables_dir)
    best = best_matches(financial_keys(fin), supply_keys(sup), MatchSpec(threshold=low))
    return best.where(F.col("score") <= F.lit(high)).select(
        F.col("l_pos").alias("financial_pos"),
        F.col("r_pos").alias("supply_pos"),
        "score",
        "name_ratio",
        "address_ratio",
    )


def change_batch_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    from firmlink.operators.registry import refused_batches

    return refused_batches(read_table(spark, tables_dir, "registry_changes"))


FINANCIAL_NODE_OFFSET = 1 << 62


def record_clusters(sup: DataFrame, fin: DataFrame, spec: MatchSpec = MatchSpec()) -> DataFrame:
    """Every record of both feeds with the connected component of above-threshold matches it falls in.

    Edges are financial-supply and supply-supply matches. The graph is built on
    distinct match keys: records sharing a key have the same matches, and
    supply records sharing a key match each other, so one node stands for them
    all. A supply key's node id is its smallest rec_pos; a financial key's is
    2^62 plus its smallest rec_pos. The smallest node of a component is thus
    its smallest supply rec_pos. A financial key without edges is no node:
    each of its records is a cluster of one.
    """
    if spec.cutoff >= 1.0:
        raise ValueError("records with equal keys must link to each other: use a threshold below 1")
    sk, fk = supply_keys(sup), financial_keys(fin)
    s_node = sk.groupBy("name_key", "addr_key").agg(F.min("pos").alias("node"))
    f_node = fk.groupBy("name_key", "addr_key").agg((F.min("pos") + F.lit(FINANCIAL_NODE_OFFSET)).alias("node"))

    def node_of(keys: DataFrame, prefix: str, out: str) -> DataFrame:
        return keys.select(
            F.col("name_key").alias(f"{prefix}_name"), F.col("addr_key").alias(f"{prefix}_addr"), F.col("node").alias(out)
        )

    fs = key_pairs(fk, sk, spec).join(node_of(f_node, "l", "src"), ["l_name", "l_addr"]).join(
        node_of(s_node, "r", "dst"), ["r_name", "r_addr"]
    )
    ss = key_pairs(sk, sk, spec, self_join=True).join(node_of(s_node, "l", "src"), ["l_name", "l_addr"]).join(
        node_of(s_node, "r", "dst"), ["r_name", "r_addr"]
    )
    from firmlink.operators.components import connected_components

    comp = connected_components(fs.select("src", "dst").unionByName(ss.select("src", "dst")))
    s_rows = sk.join(s_node, ["name_key", "addr_key"]).join(comp, "node", "left").select(
        F.lit("s1").alias("source"), F.col("pos").alias("rec_pos"), F.coalesce("component", "node").alias("cluster_id")
    )
    f_rows = fk.join(f_node, ["name_key", "addr_key"]).join(comp, "node", "left").select(
        F.lit("s2").alias("source"),
        F.col("pos").alias("rec_pos"),
        F.coalesce("component", F.col("pos") + F.lit(FINANCIAL_NODE_OFFSET)).alias("cluster_id"),
    )
    rows = s_rows.unionByName(f_rows)
    sizes = rows.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return rows.join(sizes, "cluster_id").select(
        "source", F.col("rec_pos").cast("long"), F.col("cluster_id").cast("long"), F.col("cluster_size").cast("long")
    )


def entity_clusters(spark: SparkSession, tables_dir: str, threshold: float = LINK_THRESHOLD) -> DataFrame:
    """Records of both feeds grouped into clusters connected by above-threshold matches."""
    sup, fin = feeds(spark, tables_dir)
    return record_clusters(sup, fin, MatchSpec(threshold=threshold))


def approx_link_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Above-threshold pairs, each with its exact score.

    An approximate join may miss pairs. The exact join settles nearly all pairs by their letters' signatures, without
    scoring them, so this returns every pair.
    """
    return similarity_pairs(spark, tables_dir)


# Reference SQL (DuckDB, tables as views under their names) for the queries it can state.
LATE_DELIVERIES_SQL = """
SELECT 'supply' AS feed, rec_pos, batch_day, delivered_at,
       CAST(date_diff('day', batch_day, CAST(delivered_at AS DATE)) AS INTEGER) AS days_late
FROM supply_feed WHERE date_diff('day', batch_day, CAST(delivered_at AS DATE)) > 1
UNION ALL
SELECT 'financial' AS feed, rec_pos, batch_day, delivered_at,
       CAST(date_diff('day', batch_day, CAST(delivered_at AS DATE)) AS INTEGER) AS days_late
FROM financial_feed WHERE date_diff('day', batch_day, CAST(delivered_at AS DATE)) > 1
"""

CHANGE_BATCH_REJECTS_SQL = """
WITH per_key AS (
  SELECT batch_id, corporate_id, count(*) AS n, min(batch_day) AS batch_day
  FROM registry_changes GROUP BY batch_id, corporate_id
)
SELECT batch_id, min(batch_day) AS batch_day, CAST(sum(n) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_ids
FROM per_key GROUP BY batch_id HAVING count(*) FILTER (WHERE n > 1) > 0
"""
