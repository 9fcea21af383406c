"""Stable folds and bounded samples of rows, chosen by hashes rather than at random."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(id_col: str | Column, folds: int) -> Column:
    """The row's fold, 0 to ``folds`` - 1, from the CRC-32 of its id as text; -1 for a null id."""
    key = (F.col(id_col) if isinstance(id_col, str) else id_col).cast("string")
    return F.coalesce(F.crc32(key.cast("binary")) % folds, F.lit(-1))


def drawn(id_col: str, text: Column, share: Column | float) -> Column:
    """True for about ``share`` of all rows, always the same ones.

    Copies of a text under other ids are drawn one by one; only rows with the same id and text are drawn together.
    """
    return F.pmod(F.xxhash64(id_col, text), F.lit(1 << 30)) < F.lit(1 << 30) * share
