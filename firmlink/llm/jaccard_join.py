"""Near-duplicate documents by an n-gram Jaccard join with MinHash banding.

Each text's set of word shingles gets MinHash signatures cut into bands; texts
that agree in a band are candidates. The number of bands follows from the recall
wanted at the threshold. Every candidate pair is then verified on the full sets.

Nothing expands a group into pairs of rows:

- Texts with equal sets are one node, counted with its copies.
- A band bucket links its nodes to its smallest node, and connected components of
  these links hold every candidate pair.
- A component is verified inside tasks, which return one row per node: its number
  of links and the node it belongs to. A component too large for one task is cut
  into blocks by a hash, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink.llm.shingles import mixed, shingle_set
from firmlink.operators.components import connected_components
from firmlink.session import materialize
from firmlink.sources.tables import read_table

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
BAND_ROWS = 5
#: Shingles that a verifying task holds from each of its two blocks.
BLOCK_SHINGLES = 1_000_000


def bands_for(similarity: float, recall: float, rows: int = BAND_ROWS) -> int:
    """Bands of ``rows`` MinHashes needed to find a pair at ``similarity`` with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def band_hashes(shingles: np.ndarray, bands: int, rows: int = BAND_ROWS) -> np.ndarray:
    """One number per band, equal for equal band signatures; different bands never share a bucket."""
    seeds = mixed(np.arange(1, bands * rows + 1, dtype=np.uint64))[:, None]
    least = np.full(bands * rows, np.uint64(2**64 - 1))
    for at in range(0, len(shingles), 2048):
        part = (shingles[None, at : at + 2048] ^ seeds) * np.uint64(0xD6E8FEB86659FD93)
        least = np.minimum(least, (part ^ (part >> np.uint64(32))).min(1))
    place = mixed(np.arange(bands * rows, dtype=np.uint64) + np.uint64(77)) | np.uint64(1)
    return mixed((mixed(least) * place).reshape(bands, rows).sum(1) + np.arange(bands, dtype=np.uint64))


def _links(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, similarity: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each set marked ``left``, the sets marked ``right`` that reach the similarity with it."""
    sizes = np.array([len(s) for s in sets])
    shingles, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(shingles, kind="stable")
    shingles, owners = shingles[order], owners[order]
    for i in np.flatnonzero(left):
        start, end = np.searchsorted(shingles, sets[i]), np.searchsorted(shingles, sets[i], "right")
        n = end - start
        places = np.repeat(start - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        common = np.bincount(owners[places], minlength=len(sets))
        # A whole-number test first: floats would lose pairs exactly at the threshold.
        found = right & (common >= similarity * (sizes + sizes[i] - common) - 1e-9)
        found[i] = False
        yield i, np.flatnonzero(found)


def near_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = SIMILARITY,
    words: int = WORDS,
    recall: float = RECALL,
) -> DataFrame:
    """Each row of ``docs`` with its group of near duplicates.

    Returns ``id``, ``text_hash``, ``class_id`` (the smallest id of the documents that links connect with it),
    ``n_links`` (other documents at or above the similarity, copies included) and ``kept``, true for the
    one row that stands for its group. A null text counts as empty; empty texts are copies of each other. Rows with a
    null id take part, and ``class_id`` is null only where all ids of a group are.
    """
    bands = bands_for(similarity, recall)
    texts = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(text_col, F.lit("")).alias("text"),
        F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("text_hash"),
    )

    def sign(batches):
        for batch in batches:
            sets = [shingle_set(t, words) for t in batch.pop("text")]
            batch["set_key"] = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
            batch["size"] = [len(s) for s in sets]
            batch["bands"] = [band_hashes(s, bands).astype(np.int64) if len(s) else [] for s in sets]
            yield batch

    signed = texts.mapInPandas(sign, "id long, text_hash long, set_key binary, size long, bands array<long>")
    # Tells rows of the same id and text apart.
    signed = materialize(signed.withColumn("row", F.monotonically_increasing_id()), "signatures")
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash", "row")
    nodes = materialize(
        signed.groupBy("set_key")
        .agg(
            F.min(order).alias("first"),
            F.count(F.lit(1)).alias("copies"),
            F.first("size").alias("size"),
            F.first("bands").alias("bands"),
        )
        .select("set_key", "first.id", "first.text_hash", "first.row", "copies", "size", "bands")
        .withColumn("node", F.monotonically_increasing_id()),
        "nodes",
    )
    buckets = nodes.select("node", F.explode("bands").alias("band"))
    hubs = buckets.groupBy("band").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    edges = buckets.join(hubs, "band").where("node <> hub").select("node", "hub").distinct()
    candidates = connected_components(edges, "node", "hub").join(nodes.drop("bands"), "node")
    blocks = candidates.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    candidates = materialize(candidates.join(blocks, "component"), "candidates")
    links = materialize(_verified(texts, candidates, similarity, words), "links")

    # Only components that several tasks verified need their parts joined up again.
    split = links.where("blocks > 1")
    whole = links.where("blocks = 1").select("node", F.col("root").alias("class"))
    if not split.isEmpty():
        whole = whole.unionByName(
            connected_components(split, "node", "root").select("node", F.col("component").alias("class"))
        )
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    classed = (
        nodes.select("set_key", "node", "id", "text_hash", "row", "copies")
        .join(whole, "node", "left")
        .join(counts, "node", "left")
        .withColumn("class", F.coalesce("class", "node"))
    )
    first = classed.groupBy("class").agg(F.min(order).alias("first"))
    classed = classed.join(first, "class").select(
        "set_key", "first", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    return (
        signed.select("id", "text_hash", "row", "set_key")
        .join(classed, "set_key")
        .select(
            "id",
            "text_hash",
            F.col("first.id").alias("class_id"),
            "n_links",
            (F.col("row") == F.col("first.row")).alias("kept"),
        )
    )


def _verified(texts: DataFrame, candidates: DataFrame, similarity: float, words: int) -> DataFrame:
    """(node, links, root, blocks): links found for each candidate node, from each pair of its component's blocks."""
    no_id = F.lit(-(2**63))
    chosen = candidates.select(F.coalesce("id", no_id).alias("k"), "text_hash", "component", "node", "copies", "blocks")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (
        texts.withColumn("k", F.coalesce("id", no_id))
        .join(chosen.hint("merge"), ["k", "text_hash"])  # the candidates grow with the corpus: never broadcast
        .dropDuplicates(["k", "text_hash"])
        .select("component", "node", "copies", "blocks", "text", block.alias("block"), other.alias("other"))
        .withColumn("a", F.least("block", "other"))
        .withColumn("b", F.greatest("block", "other"))
        .drop("other")
    )

    def verify(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, a, b = key
        sets = [shingle_set(t, words) for t in rows["text"]]
        nodes, copies, block = (rows[c].to_numpy() for c in ("node", "copies", "block"))
        links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        # Between two blocks each side looks at the other; inside one block all look at all.
        for i, found in _links(sets, block >= a, block >= a, similarity):
            found = found if a == b else found[block[found] != block[i]]
            links[i] = copies[found].sum()
            for j in np.unique(root[found]):
                x, y = top(i), top(j)
                if x != y:
                    root[max(x, y)] = min(x, y)
        least = {}
        tops = [top(i) for i in range(len(rows))]
        for t, node in zip(tops, nodes):
            least[t] = min(node, least.get(t, node))
        return pd.DataFrame({"node": nodes, "links": links, "root": [least[t] for t in tops], "blocks": rows["blocks"]})

    return dealt.groupBy("component", "a", "b").applyInPandas(verify, "node long, links long, root long, blocks int")


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates, all columns as they were."""
    no_id = F.lit(-(2**63))
    kept = near_groups(docs, id_col, text_col).where("kept").select(F.coalesce("id", no_id).alias("k"), "text_hash").distinct()
    rows = docs.select(
        F.struct(*docs.columns).alias("row"),
        F.coalesce(id_col, no_id).alias("k"),
        F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("text_hash"),
    )
    return rows.join(kept.hint("merge"), ["k", "text_hash"]).dropDuplicates(["k", "text_hash"]).select("row.*")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of near duplicates and its number of links."""
    groups = near_groups(read_table(spark, tables_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "class_id", "n_links", "kept")
