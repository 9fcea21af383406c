"""Remove passages that a document with a smaller id already has, down to the byte.

Every string of ``WINDOW`` bytes is judged; suffix arrays find equal ones. No task could sort
all suffixes of the corpus, so strings that may repeat are brought together first:

1. A window's anchor is the smallest hash of its 24-byte substrings, so equal windows have equal anchors.
   Blocks of documents send their distinct anchors to be matched by hash range, and learn which of them
   other documents have too, and the smallest id that does: the anchor's home.
2. Windows with a shared anchor are suffix-sorted inside their block. Those that an earlier document of the
   block has are settled. The rest is sent, in long runs, to the bucket of its home and sorted there.
3. Each document drops the bytes that its repeated windows cover.

Nothing is lost: all windows with one anchor have one home, and the first holder of a window is always sent.
Inside a passage that a third of all documents share, windows leave each block once. Those across its ends differ from
document to document but keep their anchor in it, so all of them have one home. A home that gets too much text for one task is
not sorted: Spark groups its windows by their bytes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink.llm.sharing import NO_ID, answered_homes, shared_homes
from firmlink.llm.shingles import mixed
from firmlink.llm.suffix_array import WINDOW, seen_before, words_at
from firmlink.session import materialize
from firmlink.sources.tables import read_table

BLOCK_BYTES = 6_000_000
#: A home with more text than so many blocks is grouped window by window.
HOME_BLOCKS = 2
#: Long texts are cut into pieces of so many windows before the windows are listed.
PIECE_WINDOWS = 4096


def anchors(text: bytes) -> np.ndarray:
    """The anchor of each window of the text."""
    if len(text) < WINDOW:
        return np.zeros(0, np.uint64)
    words = words_at(np.frombuffer(text, np.uint8))
    factor = np.uint64(0x9E3779B97F4A7C15)
    least = mixed((words[:-16] * factor + words[8:-8]) * factor + words[16:])[: len(text) - 23]
    span, wanted = 1, WINDOW - 23
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return least


def _runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of equal values above -1."""
    edges = np.flatnonzero(np.concatenate([[True], marks[1:] != marks[:-1], [True]])) if len(marks) else np.zeros(1, int)
    starts, ends = edges[:-1], edges[1:]
    real = marks[starts] > -1 if len(starts) else np.zeros(0, bool)
    return starts[real], ends[real]


def _pieces(every: int) -> Column:
    """``data`` in overlapping pieces of ``every`` windows each, as rows of ``start`` and ``data``."""
    places = F.sequence(F.lit(0), F.octet_length("data") - WINDOW, F.lit(every))
    piece = lambda i: F.struct((F.col("start") + i).alias("start"), F.substring("data", i + 1, F.lit(every + WINDOW - 1)).alias("data"))
    return F.inline(F.transform(places, piece))


def _grouped_windows(sent: DataFrame) -> DataFrame:
    """(row, start, end) of each window in ``sent`` that a smaller owner has too, without bringing the texts together."""
    windows = sent.select("own", "row", _pieces(PIECE_WINDOWS)).select("own", "row", _pieces(1))
    shared = windows.groupBy("data").agg(F.min("own").alias("first"), F.max("own").alias("last")).where("first < last")
    found = windows.join(shared, "data").where("own > first")
    return found.select("row", "start", (F.col("start") + WINDOW).alias("end"))


def repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each row of ``docs`` without the bytes that a row with a smaller id has in the same window.

    Returns ``id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept``, what is left as bytes. A null text is
    empty. Rows with equal ids take nothing from each other; a null id counts as the largest.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(id_col, F.lit(NO_ID)).alias("own"),
        F.coalesce(text_col, F.lit("")).cast("binary").alias("text"),
    ).withColumn("row", F.xxhash64("id", "text"))
    blocks = max(1, -(-(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes))
    dealt = rows.withColumn("block", F.pmod("row", F.lit(blocks)).cast("int"))

    homes = materialize(shared_homes(dealt, anchors, blocks), "homes")

    def settle(pieces: list[tuple]) -> list[np.ndarray]:
        return seen_before([p[-1] for p in pieces], np.array([p[0] for p in pieces], np.int64)) if pieces else []

    def sort_block(block: pd.DataFrame, answered: pd.DataFrame) -> pd.DataFrame:
        texts, ids = block["text"].tolist(), block["own"].to_numpy()
        own_anchors = [anchors(t) for t in texts]
        keys, home = answered_homes(own_anchors, answered, blocks)
        pieces, out = [], []
        for text, found, own, row in zip(texts, own_anchors, ids, block["row"]):
            to = home[np.searchsorted(keys, found)] if len(found) else np.zeros(0, np.int64)
            pieces += [(own, row, to[a], a, text[a : b + WINDOW - 1]) for a, b in zip(*_runs(to))]
        for (own, row, to, start, data), seen in zip(pieces, settle(pieces)):
            for a, b in zip(*_runs(seen.astype(int))):
                if seen[a]:
                    out.append((-1, own, row, start + a, start + b + WINDOW - 1, None))
                else:
                    out.append((to, own, row, start + a, 0, data[a : b + WINDOW - 1]))
        return pd.DataFrame(out, columns=["home", "own", "row", "start", "end", "data"])

    cut = materialize(
        dealt.groupBy("block")
        .cogroup(homes.groupBy("block"))
        .applyInPandas(sort_block, "home int, own long, row long, start long, end long, data binary"),
        "pieces",
    )

    def sort_home(sent: pd.DataFrame) -> pd.DataFrame:
        pieces = list(zip(sent["own"], sent["row"], sent["start"], sent["data"]))
        out = [
            (row, start + a, start + b + WINDOW - 1)
            for (_, row, start, _), seen in zip(pieces, settle(pieces))
            for a, b in zip(*_runs(seen.astype(int) - 1))
        ]
        return pd.DataFrame(out, columns=["row", "start", "end"])

    sent = cut.where("home >= 0")
    load = sent.groupBy("home").agg(F.sum(F.octet_length("data")).alias("load"))
    heavy = F.broadcast(materialize(load.where(F.col("load") > HOME_BLOCKS * block_bytes).select("home"), "heavy"))
    spans = (
        sent.join(heavy, "home", "left_anti")
        .groupBy("home")
        .applyInPandas(sort_home, "row long, start long, end long")
        .unionByName(cut.where("home < 0").select("row", "start", "end"))
        .unionByName(_grouped_windows(sent.join(heavy, "home", "left_semi")))
        .withColumn("block", F.pmod("row", F.lit(blocks)).cast("int"))
    )

    def remove(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        by_row, out = dict(iter(found.groupby("row")[["start", "end"]])), []
        for doc, row, text in zip(block["id"], block["row"], block["text"]):
            gone = np.zeros(len(text) + 1, np.int64)
            if row in by_row:
                np.add.at(gone, by_row[row]["start"], 1)
                np.add.at(gone, by_row[row]["end"], -1)
            gone = np.cumsum(gone)[:-1] > 0
            n_spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            out.append((doc, len(text), int(gone.sum()), n_spans, np.frombuffer(text, np.uint8)[~gone].tobytes()))
        names = ["id", "n_bytes", "n_removed", "n_spans", "kept"]
        return pd.DataFrame(out, columns=names).astype({"id": "Int64"})

    return (
        dealt.groupBy("block")
        .cogroup(spans.groupBy("block"))
        .applyInPandas(remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the number of its bytes that repeat an earlier document, and a digest of the rest."""
    found = repeated_bytes(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
