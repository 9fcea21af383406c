"""Benchmark decontamination: find runs of benchmark words inside training texts.

Test items are cut into windows of ``n`` consecutive words; the distinct windows
form a hash set that is broadcast. Every word position of every document is
hashed the same way and probed against it, and a hit is verified word by word.
Everything is native: splitting, hashing, probing and verifying run in one
generated stage over the scan, and only hits are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink.sources.tables import read_table

WINDOW_WORDS = 10
#: Up to so many windows of test items are broadcast; more are joined with a shuffle.
BROADCAST_WINDOWS = 500_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Lower-cased words (A-Z only): runs of digits, letters and anything outside ASCII; none for null."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.length(text) == F.octet_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))
    return F.array_remove(F.split(lower, _NOT_A_WORD), "")


def item_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text", n: int = WINDOW_WORDS) -> DataFrame:
    """The distinct windows of the test items: ``words``, ``len`` and ``items``, the ids that have it.

    An item of fewer than ``n`` words is one window; an item without words has none.
    """
    cut = items.select(F.col(id_col).cast("string").alias("item"), words(F.col(text_col)).alias("w"))
    starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("w") - n))
    return (
        cut.where(F.size("w") > 0)
        .select("item", "w", F.explode(starts).alias("at"))
        .groupBy(F.slice("w", F.col("at") + 1, n).alias("words"))
        .agg(F.collect_set("item").alias("items"))
        .withColumn("len", F.size("words"))
    )


def contamination(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    carry: Sequence[str] = ("doc_id",),
    n: int = WINDOW_WORDS,
) -> DataFrame:
    """Each row of ``docs`` with what it shares with the test items.

    Returns ``carried`` (a struct of the ``carry`` columns), ``n_words``, ``n_hit``
    (words inside any shared window), ``items`` (sorted ids of the items that
    occur) and ``spans``, the shared word runs as (start, end). A null or empty text has no
    words. Repeated rows are answered one by one, and so are rows with a null id.
    Hits of an item without an id count, but name no item.
    """
    windows = item_windows(items, n=n).select(F.xxhash64("words").alias("h"), "words", "len", "items")
    lengths = sorted(r[0] for r in windows.select("len").distinct().collect())  # n values at most
    # Each document also sends one row of its own, at position -1, which meets an
    # empty window: so documents without a hit stay, and the texts are read once.
    own = F.xxhash64(F.lit("document"))
    none = docs.sparkSession.range(1).select(
        own.alias("h"),
        F.array().cast("array<string>").alias("words"),
        F.lit(0).alias("len"),
        F.array().cast("array<string>").alias("items"),
    )
    probes = windows.unionByName(none)
    if windows.count() <= BROADCAST_WINDOWS:
        probes = F.broadcast(probes)
    scanned = docs.select(
        F.monotonically_increasing_id().alias("row"), F.struct(*carry).alias("carried"), words(F.col(text_col)).alias("w")
    )
    places = scanned.select("row", "carried", "w", F.explode(F.sequence(F.lit(-1), F.size("w") - 1)).alias("at"))
    size = F.explode(F.array(*[F.lit(x) for x in lengths])) if len(lengths) > 1 else F.lit((lengths or [n])[0])
    places = places.select("*", size.alias("size")).where(
        (F.col("at") + F.col("size") <= F.size("w")) | ((F.col("at") < 0) & (F.col("size") == (lengths or [n])[0]))
    )
    window = F.slice("w", F.col("at") + 1, F.col("size"))
    hits = (
        places.withColumn("h", F.when(F.col("at") < 0, own).otherwise(F.xxhash64(window)))
        .join(probes, "h")
        .where((F.col("at") < 0) & (F.col("len") == 0) | (F.col("at") >= 0) & (window == F.col("words")))
        .select(
            "row",
            F.when(F.col("at") < 0, F.struct("carried", F.size("w").alias("n_words"))).alias("doc"),
            F.when(F.col("at") >= 0, F.struct("at", (F.col("at") + F.col("len")).alias("end"))).alias("span"),
            F.when(F.col("at") >= 0, F.col("items")).alias("items"),
        )
    )
    found = hits.groupBy("row").agg(
        F.first("doc", ignorenulls=True).alias("doc"),
        F.array_sort(F.collect_set("span")).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    empty = F.array().cast("array<struct<at:int,end:int>>")

    def join_up(runs: Column, hit: Column) -> Column:
        last = F.element_at(runs, -1)
        grown = F.struct(last["at"].alias("at"), F.greatest(last["end"], hit["end"]).alias("end"))
        touches = (F.size(runs) > 0) & (F.coalesce(F.get(runs, F.size(runs) - 1)["end"], F.lit(-1)) >= hit["at"])
        return F.when(
            touches, F.concat(F.slice(runs, 1, F.greatest(F.lit(0), F.size(runs) - 1)), F.array(grown))
        ).otherwise(F.concat(runs, F.array(hit)))

    spans = found.select("doc", "items", F.aggregate("hits", empty, join_up).alias("spans"))
    return spans.select(
        "doc.carried",
        F.col("doc.n_words").cast("long").alias("n_words"),
        F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["at"]).alias("n_hit"),
        "items",
        "spans",
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the number of its words that repeat benchmark items, and those items."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "carried.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
