"""Dense 0-based positions in a total order, computed without a global sort.

A plain ``row_number()`` over an un-partitioned window moves every row into one
task. Instead rows are cut into chunks by a deterministic chunk key taken from
the order columns (for a unique integer key, ``key div width`` holds at most
``width`` rows). Each chunk is ranked on its own, and a prefix sum over the
small table of chunk sizes gives each chunk its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_WIDTH = 1 << 20


def integer_chunk(order_col: str, width: int = DEFAULT_CHUNK_WIDTH) -> list[Column]:
    """Chunk key for a unique integral order column: at most ``width`` rows each."""
    return [F.floor(F.col(order_col) / F.lit(width)).cast("long")]


def dense_positions(
    df: DataFrame,
    order_cols: Sequence[str],
    out_col: str = "row_idx",
    chunk_keys: Sequence[Column] | None = None,
    start: int = 0,
) -> DataFrame:
    """Add ``out_col``: the rank of each row in ``order_cols`` order, from ``start``, no gaps.

    ``order_cols`` must be a total order. ``chunk_keys`` must be non-decreasing in
    that order; by default the first order column is integral and chunked by
    ``DEFAULT_CHUNK_WIDTH``.
    """
    order_cols = list(order_cols)
    if chunk_keys is None:
        chunk_keys = integer_chunk(order_cols[0])
    chunk_names = [f"__chunk{i}" for i in range(len(chunk_keys))]
    keyed = df.select("*", *[k.alias(n) for k, n in zip(chunk_keys, chunk_names)])
    sizes = keyed.groupBy(*chunk_names).agg(F.count(F.lit(1)).alias("__chunk_rows"))
    # One row per chunk: a small table, so the running sum may use a single task.
    running = Window.orderBy(*chunk_names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *chunk_names,
        F.coalesce(F.sum("__chunk_rows").over(running), F.lit(0)).alias("__chunk_offset"),
    )
    in_chunk = Window.partitionBy(*chunk_names).orderBy(*order_cols)
    return (
        keyed.join(offsets, chunk_names, "inner")
        .withColumn(
            out_col,
            (F.col("__chunk_offset") + F.row_number().over(in_chunk) - 1 + F.lit(start)).cast("long"),
        )
        .drop("__chunk_offset", *chunk_names)
    )
