"""Exact duplicates by distributed most-significant-digit radix partitioning.

Texts are compared as bytes. A round deals every open group out by its next
digit, a run of successive bytes, and counts what falls together. A group is
finished when it holds one row, or when its texts ended inside the digit: its
members then agree in every byte, so equality needs no digest. Only groups that
are still open go on, with a digit eight times as wide, so the number of rounds
grows with the logarithm of the longest repeated text.

Counting is aggregated before the shuffle, so a text that makes up a third of
the corpus is one row from each task. Rows meet their group's count in a join
that adaptive execution can split where a digit is very common. Each round is
written to the checkpoint folder; a lost executor costs its share of one round.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlink.session import materialize
from firmlink.sources.tables import read_table

FIRST_DIGIT_BYTES = 64
DIGIT_GROWTH = 8


def one_space(text: Column) -> Column:
    """The text with every run of white space replaced by one space; null counts as empty."""
    # Runs that already are a single space are left alone, which saves most replacements.
    runs = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return F.regexp_replace(F.coalesce(text, F.lit("")), runs, " ")


def exact_groups(docs: DataFrame, text: Column, id_col: str = "doc_id", carry: Sequence[str | Column] = ()) -> DataFrame:
    """Each row of ``docs`` with the group of rows whose ``text`` is identical.

    Returns ``id``, ``keep_id`` (the group's smallest id), ``group_size``, ``kept``
    and ``carried``, a struct of the ``carry`` columns (null when there are none).
    Exactly one row of a group is kept: the one with the smallest id, any one of
    them where that id is repeated, and any row where all ids are null. A null
    text counts as empty. Other columns of ``docs`` play no part, whatever their names.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.struct(*carry) if carry else F.lit(None).cast("string")).alias("carried"),
        F.coalesce(text, F.lit("")).cast("binary").alias("rest"),
        F.lit(0).cast("long").alias("grp"),
    )
    finished, start, width = [], 1, FIRST_DIGIT_BYTES
    while True:
        dealt = rows.withColumn("digit", F.substring("rest", start, width))
        groups = materialize(
            dealt.groupBy("grp", "digit")
            .agg(F.count(F.lit(1)).alias("group_size"), F.min("id").alias("keep_id"))
            .withColumn("next_grp", F.monotonically_increasing_id()),
            "digits",
        )
        is_open = (F.col("group_size") > 1) & (F.octet_length("digit") == width)
        dealt = materialize(
            dealt.join(groups, ["grp", "digit"]).select(
                "id",
                "carried",
                F.when(is_open, F.col("rest")).alias("rest"),
                F.col("next_grp").alias("grp"),
                "keep_id",
                "group_size",
            ),
            "dealt",
        )
        finished.append(dealt.where(F.col("rest").isNull()).drop("rest").withColumn("round", F.lit(len(finished))))
        rows = dealt.where(F.col("rest").isNotNull()).select("id", "carried", "rest", "grp")
        if rows.isEmpty():
            break
        start, width = start + width, width * DIGIT_GROWTH
    # Repeats of the smallest id would all look kept; the first of them stays.
    repeats = Window.partitionBy("id", "round", "grp").orderBy("group_size")
    return reduce(DataFrame.unionByName, finished).select(
        "id",
        "keep_id",
        "group_size",
        (F.col("id").eqNullSafe(F.col("keep_id")) & (F.row_number().over(repeats) == 1)).alias("kept"),
        "carried",
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest-id document whose text equals its own up to white space."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", one_space(F.col("text")).alias("text"))
    groups = exact_groups(docs, F.col("text"), carry=[F.sha2("text", 256).alias("text_sha256")])
    return groups.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "carried.text_sha256")
