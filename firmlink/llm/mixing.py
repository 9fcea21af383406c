"""Mix sources to target weights, cutting each source at its exact word budget.

Every document draws a random key from a hash. Within a source the documents
stand in key order; a distributed prefix sum of their sizes tells how many words
come before each, and the source is cut where its budget ends. A budget above
the source's size takes whole passes first, up to ``max_passes`` in all.

Keys are uniform, so equal slices of the key space are ranges of about equal
size. A prefix sum over the ranges' totals tells in which range a source is cut, and one
inside that range in which row; every other document is taken or left by comparing its key.
So a source with a third of all rows is spread over many tasks. All of it is DataFrame work inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlink.session import materialize
from firmlink.sources.tables import read_table

CYCLE = (5, 2, 1)
MAX_PASSES = 3
ROWS_PER_RANGE = 100_000


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, cycle: Sequence[float] = CYCLE, max_passes: int = MAX_PASSES) -> DataFrame:
    """Per source of ``sizes`` (``source``, ``size``): its total size and its target in words.

    Sources in code-point order, null last, weigh ``cycle`` over and over, and
    share the total of all sizes. A target stops at ``max_passes`` times its
    source's size; what is cut off is shared again by weight until none is above.
    """
    # One row per source: a table that does not grow with the documents.
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    sources = materialize(
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(weights, (F.row_number().over(in_order) - 1) % len(cycle))),
        "sources",
    )
    cap = F.col("source_size") * max_passes
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    per_weight, last = 0.0, None
    while per_weight != last:
        last = per_weight
        full = F.col("weight") * last >= cap if last else F.lit(False)
        capped, free = sources.agg(
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0)), F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))
        ).first()
        per_weight = max(last, (total - capped) / free) if free else last
    return sources.withColumn("target", F.least(F.col("weight") * per_weight, cap.cast("double"))).drop("weight")


def mix(
    docs: DataFrame,
    size: Column,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    carry: Sequence[str] = (),
    cycle: Sequence[float] = CYCLE,
    max_passes: int = MAX_PASSES,
    seed: int = 17,
) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns ``id``, ``size``, ``source_size``, ``target``, ``taken`` and ``carried``,
    a struct of the ``carry`` columns. Only the document at a source's cut is taken
    in part. Null is a source like any other; a document without words takes
    none. Repeated rows are documents of their own. The same input and seed give the same mix.
    """
    scanned = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        size.alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("key"),
        (F.struct(*carry) if carry else F.lit(None).cast("string")).alias("carried"),
    )
    # Keys and sizes decide where a source is cut; the documents themselves are neither written nor ranked.
    cuts = materialize(source_cuts(materialize(scanned.drop("carried"), "sizes"), cycle, max_passes), "cuts")
    here, cut = F.struct("key", "size", "id"), F.struct("cut_key", "cut_size", "cut_id")
    placed = scanned.alias("d").join(cuts.withColumnRenamed("source", "s"), F.expr("d.source <=> s"))
    # Rows that are equal in all that orders them are told apart only where the cut falls among them.
    among = F.coalesce((here == cut) & (F.col("copies") > 1), F.lit(False))
    rows = placed.withColumn("nth", F.lit(1))
    if not cuts.where("copies > 1").isEmpty():
        nth = F.row_number().over(Window.partitionBy("source", "key", "size", "id").orderBy("key"))
        rows = rows.where(~among).unionByName(placed.where(among).withColumn("nth", nth))
    at_cut = F.when(F.col("nth") < F.col("cut_nth"), F.col("size")).when(F.col("nth") == F.col("cut_nth"), F.col("part"))
    last_pass = F.when(F.col("cut_key").isNull() | (here > cut), 0).when(here < cut, F.col("size")).otherwise(F.coalesce(at_cut, F.lit(0)))
    taken = (F.col("passes") * F.col("size") + last_pass).cast("long").alias("taken")
    return rows.select("id", "size", "source_size", "target", taken, "carried")


def source_cuts(rows: DataFrame, cycle: Sequence[float] = CYCLE, max_passes: int = MAX_PASSES) -> DataFrame:
    """Where each source of ``rows`` (``source``, ``key``, ``size``, ``id``) is cut.

    Per source: its ``source_size``, ``target`` and whole ``passes``; the row in which the last pass ends (``cut_key``, ``cut_size``,
    ``cut_id``), null for a source without words; the ``part`` of it that is taken; and if there are ``copies`` of it, which one, ``cut_nth``.
    """
    bits = max(1, (rows.count() // ROWS_PER_RANGE).bit_length())
    rows = rows.withColumn("range", F.shiftright("key", 64 - bits))
    targets = source_targets(rows, cycle, max_passes)
    budget = F.floor("target")
    targets = targets.withColumn("passes", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0))
    targets = materialize(targets.withColumn("rest", budget - F.col("passes") * F.col("source_size")), "targets")
    earlier_ranges = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        rows.groupBy("source", "range")
        .agg(F.sum("size").alias("range_size"))
        .withColumn("before_range", F.coalesce(F.sum("range_size").over(earlier_ranges), F.lit(0)))
        .alias("r")
        .join(targets.alias("t"), F.expr("r.source <=> t.source"))
        .where("rest >= before_range AND rest < before_range + range_size")
        .select(F.col("r.source").alias("s"), F.col("r.range").alias("r"), (F.col("rest") - F.col("before_range")).alias("left"))
    )
    in_order = Window.partitionBy("source").orderBy("key", "size", "id")
    equal = Window.partitionBy("source", "key", "size", "id")
    found = (
        rows.join(ranges, F.expr("source <=> s AND range = r"))
        .withColumn("copies", F.count(F.lit(1)).over(equal))
        .withColumn("cut_nth", F.row_number().over(equal.orderBy("key")))
        .withColumn("before", F.coalesce(F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .where("left >= before AND left < before + size")
        .select(
            "s",
            *[F.col(c).alias(f"cut_{c}") for c in ("key", "size", "id")],
            (F.col("left") - F.col("before")).alias("part"),
            "copies",
            "cut_nth",
        )
    )
    return targets.join(found, F.expr("source <=> s"), "left").drop("s", "rest")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its source's target and the words that the mix takes from it."""
    docs = read_table(spark, tables_dir, "documents")
    return mix(docs, word_count(F.col("text"))).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken"
    )
