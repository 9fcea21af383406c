"""A Merkle manifest of a dataset: one root digest for all rows, and for every row a proof that it belongs to it.

Each row's fields are hashed to a leaf. The leaves of a source stand in id order; every
three consecutive nodes are hashed to a parent until one is left, the source's subroot. The subroots, in source
order, form one more tree, whose last node is the root.

Trees are worked off by time-forward processing. Nodes carry a label, their level and place, and are
visited in label order; a priority queue hands each node's digest forward to its parent. A second
sweep in reverse order hands each node's proof, the digests of its siblings up to the root, on to its children.
The queue is as large as the data, so Spark's sorted shuffle is its outer part: a tree is cut into blocks
of ``FANOUT ** BLOCK_LEVELS`` leaves, each swept by one task within bounded memory, and the blocks' top nodes are the
leaves of the next, much smaller tree. Nothing but the height of the largest tree reaches Spark's driver.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmlink.session import materialize

FANOUT = 3
BLOCK_LEVELS = 8
#: Rows of a source are numbered in ranges of about this size.
ROWS_PER_RANGE = 200_000


def leaf_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of all fields: each as its length in bytes, a colon and its value, or ``-`` for null."""
    parts = []
    for f in fields:
        text = f.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _sweep_up(digests: list[str], levels: int) -> list[list[str]]:
    """All digests of a block, level by level from its leaves, with ``levels`` levels of parents."""
    queue = [(0, place, digest) for place, digest in enumerate(digests)]  # in label order, so already a heap
    done: list[list[str]] = [[] for _ in range(levels + 1)]
    while queue:
        level, place, digest = heapq.heappop(queue)
        run = [digest]
        while queue and queue[0][0] == level and queue[0][1] // FANOUT == place // FANOUT:
            run.append(heapq.heappop(queue)[2])
        done[level] += run
        if level < levels:
            heapq.heappush(queue, (level + 1, place // FANOUT, sha256("".join(run).encode()).hexdigest()))
    return done


def _sweep_down(done: list[list[str]], siblings: str, path: str) -> list[tuple[str, str]]:
    """The proofs of a block's leaves, from that of its top node."""
    proofs = [(siblings, path)]
    for level in reversed(done[:-1]):
        below = []
        for place, _ in enumerate(level):
            parent = place // FANOUT
            run = level[parent * FANOUT : (parent + 1) * FANOUT]
            at = place % FANOUT
            rest, steps = proofs[parent]
            below.append(("".join(run[:at] + run[at + 1 :]) + rest, f"{at}{len(run)}{steps}"))
        proofs = below
    return proofs


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The sorted rows of a partition, one block (``tree``, ``block``) at a time."""
    held: list[pa.Table] = []
    key = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        keys = list(zip(table["tree"].to_pylist(), table["block"].to_pylist()))
        starts = [i for i, k in enumerate(keys) if i == 0 or k != keys[i - 1]]
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            if held and keys[start] != key:
                yield pa.concat_tables(held)
                held = []
            key = keys[start]
            held.append(table.slice(start, end - start))
    if held:
        yield pa.concat_tables(held)


def _in_blocks(nodes: DataFrame, size: int) -> DataFrame:
    """Nodes with their block, each block whole and in order within one partition."""
    return (
        nodes.withColumn("block", F.expr(f"place div {size}"))
        .repartition("tree", "block")
        .sortWithinPartitions("tree", "block", "place")
    )


def _tops(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The top node of each block, a leaf of the tree above."""
    for block in _blocks(batches):
        height = block["height"][0].as_py()
        levels = min(most, height)
        top = _sweep_up(block["digest"].to_pylist(), levels)[-1][0]
        yield pa.record_batch(
            [
                block["tree"].combine_chunks()[:1],
                block["block"].combine_chunks()[:1],
                pa.array([top]),
                pa.array([height - levels], pa.int32()),
            ],
            names=["tree", "place", "digest", "height"],
        )


def _proofs(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The rows of each block with their proofs; the block's first row brings that of its top node."""
    for block in _blocks(batches):
        done = _sweep_up(block["digest"].to_pylist(), min(most, block["height"][0].as_py()))
        proofs = _sweep_down(done, block["siblings"][0].as_py(), block["path"][0].as_py())
        rows = block.drop_columns(["siblings", "path"])
        rows = rows.append_column("siblings", pa.array([p[0] for p in proofs]))
        yield from rows.append_column("path", pa.array([p[1] for p in proofs])).to_batches()


def _tree_proofs(nodes: DataFrame, block_levels: int) -> tuple[DataFrame, DataFrame]:
    """For leaves (``tree``, ``place``, ``digest`` and more): each tree's ``top`` digest, and the leaves with their proofs.

    ``tree`` may be null; ``place`` counts from 0 without gaps. A proof is ``siblings``, the digests beside the way
    up one after another, and ``path``, two digits a level: the place in the run and the run's length.
    """
    sizes = nodes.groupBy("tree").agg(F.count(F.lit(1)).alias("leaves"))
    # Heights from the sizes: powers of the fan-out below the number of leaves.
    powers = F.array(*[F.lit(FANOUT**i) for i in range(39)])
    sizes = sizes.select(F.col("tree").alias("of"), F.size(F.filter(powers, lambda p: p < F.col("leaves"))).alias("height"))
    levels = [nodes.join(sizes, F.expr("tree <=> of")).drop("of")]
    most = sizes.agg(F.max("height")).first()[0] or 0
    leaves = FANOUT**block_levels
    while True:
        up = _in_blocks(levels[-1].select("tree", "place", "digest", "height"), leaves)
        up = up.mapInArrow(partial(_tops, most=block_levels), "tree string, place long, digest string, height int")
        levels.append(materialize(up, "manifest-nodes"))
        most -= block_levels
        if most <= 0:
            break
    tops = levels.pop()
    above = tops.withColumns({"siblings": F.lit(""), "path": F.lit("")})
    for below in reversed(levels):
        parents = above.select(F.col("tree").alias("t"), (F.col("place") * leaves).alias("first"), "siblings", "path")
        with_parents = _in_blocks(below.join(parents, F.expr("tree <=> t AND place = first"), "left").drop("t", "first"), leaves)
        schema = T.StructType([f for f in with_parents.schema if f.name not in ("siblings", "path")])
        above = with_parents.mapInArrow(partial(_proofs, most=block_levels), schema.add("siblings", "string").add("path", "string")).drop("block")
    return tops.select("tree", F.col("digest").alias("top")), above


def _numbered(rows: DataFrame, rows_per_range: int) -> DataFrame:
    """Rows with ``place``, counted from 0 within each ``tree`` in the order of ``id`` and ``digest``.

    Sorted ranges of rows are written once; a running sum over their sizes, a row for each range and tree, numbers them.
    """
    ranges = max(1, rows.count() // rows_per_range)
    in_order = [F.col("tree").asc_nulls_first(), F.col("id").asc_nulls_first(), F.col("digest")]
    cut = materialize(rows.repartitionByRange(ranges, *in_order).withColumn("range", F.spark_partition_id()), "manifest-leaves")
    earlier = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        cut.groupBy("tree", "range")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("tree").alias("t"), F.col("range").alias("r"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    )
    within = Window.partitionBy("tree", "range").orderBy(*in_order[1:])
    numbered = cut.withColumn("nth", F.row_number().over(within)).join(offsets, F.expr("tree <=> t AND range = r"))
    return numbered.withColumn("place", F.col("before") + F.col("nth") - 1).drop("t", "r", "range", "nth", "before")


def manifest(
    docs: DataFrame,
    leaf: Column,
    id_col: str = "doc_id",
    source_col: str = "source",
    carry: Sequence[str] = (),
    block_levels: int = BLOCK_LEVELS,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Each row of ``docs`` with its place in the manifest and the proof of it.

    Returns ``id``, ``leaf``, ``subroot``, ``root``, ``siblings``, ``path`` (see :func:`folded`) and ``carried``, a struct of
    the ``carry`` columns. Rows without a source form a source of their own, which comes first; so do rows without an id
    within a source. Rows with the same id stand in the order of their leaves, and repeated rows are leaves each. An
    empty table has no root and returns no rows.
    """
    leaves = docs.select(
        F.col(source_col).cast("string").alias("tree"),
        F.col(id_col).alias("id"),
        leaf.alias("digest"),
        (F.struct(*carry) if carry else F.lit(None).cast("string")).alias("carried"),
    )
    leaves = materialize(_numbered(materialize(leaves, "manifest-rows"), rows_per_range), "manifest-places")
    subroots, proofs = _tree_proofs(leaves, block_levels)
    # The tree of the subroots: one leaf a source, in byte order.
    sources = subroots.select(F.lit(None).cast("string").alias("tree"), F.col("tree").alias("id"), F.col("top").alias("digest"))
    roots, upper = _tree_proofs(materialize(_numbered(sources, rows_per_range), "manifest-sources"), block_levels)
    upper = upper.join(roots.withColumnRenamed("tree", "t"), F.expr("tree <=> t")).select(
        F.col("id").alias("s"),
        F.col("digest").alias("subroot"),
        F.col("top").alias("root"),
        F.col("siblings").alias("upper"),
        F.col("path").alias("upper_path"),
    )
    return proofs.join(upper, F.expr("tree <=> s")).select(
        "id",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        F.concat("siblings", "upper").alias("siblings"),
        F.concat("path", "upper_path").alias("path"),
        "carried",
    )


def folded(leaf: Column, siblings: Column, path: Column) -> Column:
    """The root that a leaf and its proof lead to; it is the manifest's root if the leaf is unchanged."""
    start = F.struct(leaf.alias("digest"), F.lit(1).alias("at"))

    def step(state: Column, level: Column) -> Column:
        place = F.substring(path, 1 + 2 * level, 1).cast("int")
        others = F.substring(path, 2 + 2 * level, 1).cast("int") - 1
        left = F.substring(siblings, state["at"], 64 * place)
        right = F.substring(siblings, state["at"] + 64 * place, 64 * (others - place))
        return F.struct(F.sha2(F.concat(left, state["digest"], right), 256).alias("digest"), (state["at"] + 64 * others).alias("at"))

    levels = (F.length(path) / 2).cast("int")
    steps = F.when(levels > 0, F.sequence(F.lit(0), levels - 1)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(steps, start, step)["digest"]


def document_fields(text: Column) -> list[Column]:
    """The fields of ``documents`` that a leaf covers, with ``text`` in place of the stored text."""
    return [F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text]


def verified_documents(docs: DataFrame, received_text: Column) -> DataFrame:
    """Each row of ``documents`` with its proof, and whether the ``received_text`` still leads to the root."""
    received = docs.select("*", leaf_digest(document_fields(received_text)).alias("__received"))
    found = manifest(received, leaf_digest(document_fields(F.col("text"))), carry=["__received"])
    root = folded(F.col("carried.__received"), F.col("siblings"), F.col("path"))
    return found.select(
        F.col("id").alias("doc_id"),
        "leaf",
        "subroot",
        "root",
        F.sha2("siblings", 256).alias("proof_sha256"),
        root.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
