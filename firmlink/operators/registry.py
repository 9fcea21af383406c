"""What upserts do to the company registry: refusals, differences, versions, and upserts on a stable key.

An upsert by company id replaces matched rows whole (NULLs included), inserts new keys and keeps every other
row; nothing is deleted. ``operators.lasting`` stores the registry and applies upserts to it.

Positional ids can move to another firm when a feed is reordered. Callers
with a stable company key can upsert on it instead (:func:`upsert_on_stable_key`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlink.functions import clean_name
from firmlink.operators.harmonize import REGISTRY_COLUMNS, REGISTRY_SCHEMA, registry_select
from firmlink.session import materialize

KEY = "corporate_id"


class DuplicateKeyError(ValueError):
    """A batch holds some key more than once and is refused."""


def repeated_keys(batch: DataFrame, key: str = KEY) -> DataFrame:
    """Keys that occur more than once in the batch."""
    return batch.groupBy(key).count().where(F.col("count") > 1).select(key)


def check_unique(batch: DataFrame, key: str = KEY) -> None:
    if repeated_keys(batch, key).limit(1).count() > 0:
        raise DuplicateKeyError(f"the batch holds some {key} more than once; refused")


def _same(a: Column, b: Column) -> Column:
    """Equal with NULL equal to NULL (NaN already equals NaN in Spark)."""
    return a.eqNullSafe(b)


def upsert_diff(target: DataFrame, batch: DataFrame, key: str = KEY) -> DataFrame:
    """Per key in either table: insert, keep, same or update, and whether the cleaned name changes."""
    t = registry_select(target).select(*[F.col(c).alias(f"t_{c}") if c != key else F.col(c) for c in REGISTRY_COLUMNS])
    b = registry_select(batch).select(*[F.col(c).alias(f"b_{c}") if c != key else F.col(c) for c in REGISTRY_COLUMNS])
    both = t.withColumn("__t", F.lit(True)).join(b.withColumn("__b", F.lit(True)), key, "full_outer")
    others = [c for c in REGISTRY_COLUMNS if c != key]
    all_same = reduce(lambda x, y: x & y, [_same(F.col(f"t_{c}"), F.col(f"b_{c}")) for c in others])
    action = (
        F.when(F.col("__t").isNull(), F.lit("insert"))
        .when(F.col("__b").isNull(), F.lit("keep"))
        .when(all_same, F.lit("same"))
        .otherwise(F.lit("update"))
    )
    name_changed = (action == F.lit("update")) & (
        clean_name(F.col("t_corporate_name")) != clean_name(F.col("b_corporate_name"))
    )
    return both.select(key, action.alias("action"), name_changed.alias("name_changed"))


def refused_batches(changes: DataFrame, batch_col: str = "batch_id", key: str = KEY) -> DataFrame:
    """Per refused batch: batch_id, batch_day, rows and how many keys repeat in it."""
    per_key = changes.groupBy(batch_col, key).agg(F.count(F.lit(1)).alias("n"), F.min("batch_day").alias("batch_day"))
    per_batch = per_key.groupBy(batch_col).agg(
        F.sum("n").alias("rows"),
        F.count_if(F.col("n") > 1).alias("repeated_ids"),
        F.min("batch_day").alias("batch_day"),
    )
    return per_batch.where(F.col("repeated_ids") > 0).select(
        batch_col, "batch_day", F.col("rows").cast("long").alias("rows"), F.col("repeated_ids").cast("long")
    )


def repeating_batches(rows: DataFrame, batch: str) -> DataFrame:
    """The batches that hold some company id more than once."""
    repeated = rows.groupBy(batch, KEY).count().where("count > 1")
    return repeated.select(batch).distinct()


def versions(target: DataFrame, changes: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Every version of every company: registry columns with ``version``, ``from_batch`` and ``to_batch``.

    ``target`` holds the first versions (``from_batch`` is NULL). Each row of an accepted batch starts a new one; batches apply in
    ascending order, and one that holds an id twice is refused whole. ``to_batch`` is the batch that replaced a version, NULL
    while it is current. An accepted batch holds an id once, so an id has no more versions than there are batches.
    """
    accepted = changes.join(repeating_batches(changes, batch_col), batch_col, "left_anti")
    first = registry_select(target).withColumn("from_batch", F.lit(None).cast(changes.schema[batch_col].dataType))
    rows = first.unionByName(registry_select(accepted, [batch_col]).withColumnRenamed(batch_col, "from_batch"))
    in_order = Window.partitionBy(KEY).orderBy(F.col("from_batch").asc_nulls_first())
    return rows.select(
        KEY,
        F.row_number().over(in_order).cast("long").alias("version"),
        "from_batch",
        F.lead("from_batch").over(in_order).alias("to_batch"),
        *[c for c in REGISTRY_COLUMNS if c != KEY],
    )


def as_of(all_versions: DataFrame, batch: int) -> DataFrame:
    """The registry as it stood after the batch ``batch``."""
    started = F.col("from_batch").isNull() | (F.col("from_batch") <= batch)
    return registry_select(all_versions.where(started & (F.col("to_batch").isNull() | (F.col("to_batch") > batch))))


STABLE_KEY = "company_key"


def company_key(name: Column, address: Column) -> Column:
    """A content-derived company key: SHA-256 of the cleaned name and simplified address; null without a name.

    Records that are the same company by cleaned name and simplified address
    share it whatever their position in a feed, so it does not drift when a
    feed is reordered or re-run.
    """
    from firmlink.functions import simplify_address

    cleaned = clean_name(name)
    return F.when(F.trim(cleaned) != "", F.sha2(F.concat_ws("\u0001", cleaned, simplify_address(address)), 256))


def upsert_on_stable_key(target: DataFrame, batch: DataFrame, key: Column, key_col: str = STABLE_KEY) -> tuple[DataFrame, DataFrame]:
    """Merge ``batch`` into ``target`` on the caller's ``key``, an expression over the columns of both.

    Returns the registry with the key as ``key_col``, and the quarantine: the batch rows that the key cannot
    place, whole, with a ``reason``. These are rows whose key is empty, or held by several rows of the
    batch or of the target. Every other batch row replaces the target row of its key and takes its id, or gets a
    new id after the largest target id, in batch id order. All other target rows are kept.
    """
    from firmlink.operators.ordering import dense_positions

    typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in REGISTRY_SCHEMA.fields]
    t = target.select(*typed, key.cast("string").alias(key_col))
    b = batch.select(*typed, key.cast("string").alias(key_col))
    known = t.groupBy(key_col).agg(F.min(KEY).alias("known_id"), F.count(F.lit(1)).alias("n_known"))
    repeats = b.groupBy(key_col).agg(F.count(F.lit(1)).alias("n_batch"))
    reason = (
        F.when(F.coalesce(F.trim(key_col), F.lit("")) == "", "empty key")
        .when(F.col("n_batch") > 1, "key repeated in the batch")
        .when(F.col("n_known") > 1, "key repeated in the registry")
    )
    judged = materialize(
        b.join(repeats, key_col, "left").join(known, key_col, "left").withColumn("reason", reason), "stable-upsert-batch"
    )
    cols = REGISTRY_COLUMNS + [key_col]
    rows = judged.where("reason IS NULL")
    top = t.agg(F.max(KEY).alias("m")).first()["m"]
    new_ids = dense_positions(
        rows.where("known_id IS NULL").select(key_col, F.col(KEY).alias("batch_id")),
        ["batch_id"],
        out_col="new_id",
        start=int(top) + 1 if top is not None else 1,
    )
    placed = rows.join(new_ids.select(key_col, "new_id"), key_col, "left").withColumn(KEY, F.coalesce("known_id", "new_id"))
    kept = t.join(rows.select(key_col), key_col, "left_anti")
    registry = kept.select(*cols).unionByName(placed.select(*cols).withColumn(KEY, F.col(KEY).cast(REGISTRY_SCHEMA[KEY].dataType)))
    return registry, judged.where("reason IS NOT NULL").select(*cols, "reason")
