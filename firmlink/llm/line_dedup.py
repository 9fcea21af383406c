"""Near-duplicate lines by a segment-partition edit join.

Two lines within ``EDITS`` edits agree in at least one of ``EDITS`` + 1 segments that
one of them is cut into. Every distinct line files its segments under its length, and probes the
segments of lines as long or slightly shorter with those of its substrings that an alignment
allows. What meets in a bucket is verified with bit-parallel edit distance.

Buckets are not expanded into pairs. Each links its lines to its smallest one, connected
components of these links hold every candidate pair, and a component is verified where its lines are. Templated lines can form
a component too large for one task; it is dealt into blocks, and each pair of blocks is verified on its own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink.llm.shingles import mixed
from firmlink.operators.components import connected_components
from firmlink.session import materialize
from firmlink.sources.tables import read_table

EDITS = 2
#: Shorter lines only match when equal: two edits would change too much of them.
LEAST_CHARS = 20
#: Components are verified together in groups of about so many lines; a larger one is split.
GROUP_LINES = 20_000
#: Lines are hashed in batches of at most so many characters.
BATCH_CHARS = 1_000_000
LETTER_KINDS = 32
#: Of the polynomial that hashes substrings; any large odd number will do.
_BASE = 0xD6E8FEB86659FD93


def shifts(i: int, shorter_by: int, edits: int = EDITS) -> range:
    """How far segment ``i`` of a line can have moved in a line that is ``shorter_by`` chars longer.

    Edits left of the segment number at most ``i`` and those right of it at most ``edits`` - ``i``;
    otherwise an earlier or later segment would match as well.
    """
    return range(max(-i, shorter_by - (edits - i)), min(i, shorter_by + (edits - i)) + 1)


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def buckets(lines: Sequence[str], edits: int = EDITS) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of each line's own segments, and of all that it can share with lines as long or shorter.

    A bucket stands for a line length, a segment of it and the segment's text. Each array has a row per line. Hashes of
    substrings come from running sums over all lines, so a line costs the same number of steps whatever its length.
    """
    sizes, parts = np.array([len(line) for line in lines], np.int64), edits + 1
    if len(lines) > 1 and sizes.sum() > BATCH_CHARS:
        halves = buckets(lines[: len(lines) // 2], edits), buckets(lines[len(lines) // 2 :], edits)
        return tuple(np.concatenate(numbers) for numbers in zip(*halves))
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)
    offsets = np.cumsum(sizes) - sizes
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(_BASE, len(sums))[:-1], out=sums[1:])
    back = _powers(pow(_BASE, -1, 1 << 64), len(sums))
    own, shared = [], []
    for gap in range(edits + 1):
        start = np.zeros(len(sizes), np.int64)
        for i in range(parts):
            size = np.maximum(sizes - gap + i, 0) // parts
            for shift in shifts(i, gap, edits):
                # A place outside the line gives way to the nearest one inside, which is a needless probe but not a wrong one.
                at = offsets + np.clip(start + shift, 0, sizes - size)
                text = (sums[at + size] - sums[at]) * back[at]
                shared.append(mixed(text ^ mixed(((sizes - gap) * parts + i).astype(np.uint64))))
                if not gap and not shift:
                    own.append(shared[-1])
            start += size
    return np.stack(own, axis=1), np.stack(shared, axis=1)


def _common_start(a: str, b: str) -> int:
    """How many characters two texts share at their start, by halving what is not yet known."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def within(a: str, b: str, edits: int = EDITS) -> bool:
    """True if ``edits`` insertions, deletions or substitutions turn ``a`` into ``b``.

    Bit-parallel columns, cut to the diagonals that can matter: bit ``t`` of ``reach[e]`` says that ``e`` edits turn the first
    ``j + t - edits`` characters of ``a`` into the first ``j`` of ``b``. Unlike texts leave no bit after a few characters.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    start = _common_start(a, b)
    a, b = a[start:], b[start:]
    end = _common_start(a[::-1], b[::-1])
    a, b = a[: len(a) - end], b[: len(b) - end]
    band = range(2 * edits + 1)
    full = (1 << len(band)) - 1
    reach = [((2 << e) - 1) << edits & full for e in range(edits + 1)]
    for j, c in enumerate(b):
        match = 0
        for t in band:
            if 0 <= j + t - edits < len(a) and a[j + t - edits] == c:
                match |= 1 << t
        before, reach = reach, [reach[0] & match]
        for e in range(1, edits + 1):
            reach.append((before[e] & match | before[e - 1] | before[e - 1] >> 1 | reach[e - 1] << 1) & full)
        if not reach[-1]:
            return False
    return bool(reach[-1] >> (len(a) - len(b) + edits) & 1)


def letter_counts(lines: Sequence[str]) -> np.ndarray:
    """For each line, how often characters of each of ``LETTER_KINDS`` kinds occur. One edit changes at most two counts, by one."""
    sizes = np.array([len(line) for line in lines], np.int64)
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)
    places = np.repeat(np.arange(len(sizes)) * LETTER_KINDS, sizes) + codes % LETTER_KINDS
    return np.bincount(places, minlength=len(sizes) * LETTER_KINDS).reshape(-1, LETTER_KINDS).astype(np.int32)


def linked(lines: Sequence[str], edits: int = EDITS, sides: np.ndarray | None = None) -> list[int]:
    """For each line, the number of one that stands for all lines linked to it by edits.

    With ``sides``, only lines of different sides are compared.
    """
    root, index = list(range(len(lines))), defaultdict(list)

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    own, shared = (numbers.tolist() for numbers in buckets(lines, edits))
    counts = letter_counts(lines)
    for j in sorted(range(len(lines)), key=lambda j: len(lines[j])):
        met = np.array(list(set().union(*(index.get(bucket, ()) for bucket in set(shared[j])))), np.int64)
        if sides is not None:
            met = met[sides[met] != sides[j]]
        for i in met[np.abs(counts[met] - counts[j]).sum(axis=1) <= 2 * edits].tolist():
            # Lines that are linked already need no other proof.
            if top(i) != top(j) and within(lines[i], lines[j], edits):
                root[top(j)] = top(i)
        for bucket in own[j]:
            index[bucket].append(j)
    return [top(i) for i in range(len(lines))]


def line_classes(lines: DataFrame, edits: int = EDITS) -> DataFrame:
    """(line_hash, class) for the distinct texts of a ``line`` column with ``line_hash``; equal classes are linked by edits."""
    nodes = materialize(lines.where(F.length("line") >= LEAST_CHARS).select("line_hash", "line").distinct(), "lines")

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = np.sort(buckets(batch["line"].to_pylist(), edits)[1], axis=1).view(np.int64)
            fresh = np.diff(numbers, axis=1, prepend=~numbers[:, :1]) != 0
            hashes = np.repeat(batch["line_hash"].to_numpy(), fresh.sum(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(numbers[fresh])], ["line_hash", "bucket"])

    found = nodes.mapInArrow(probe, "line_hash long, bucket long")
    hubs = found.groupBy("bucket").agg(F.min("line_hash").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    edges = found.join(hubs.hint("merge"), "bucket").where("line_hash <> hub").select("line_hash", "hub").distinct()
    candidates = materialize(connected_components(edges, "line_hash", "hub"), "candidates")
    sizes = candidates.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    total, largest = sizes.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.max("size"), F.lit(0))).first()
    groups = max(1, -(-total // GROUP_LINES))
    # A pair of blocks has about GROUP_LINES lines.
    large = sizes.where(F.col("size") > GROUP_LINES).select("component", F.ceil(2 * F.col("size") / GROUP_LINES).cast("int").alias("blocks"))

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        hashes, block = rows["line_hash"].to_numpy(), rows["block"].to_numpy()
        sides = block if rows["a"].iloc[0] != rows["b"].iloc[0] else None
        return pd.DataFrame({"line_hash": hashes, "class": hashes[linked(rows["line"].tolist(), edits, sides)]}).drop_duplicates("line_hash")

    blocks = F.coalesce("blocks", F.lit(1))
    links = (
        nodes.join(candidates.withColumnRenamed("node", "line_hash").hint("merge"), "line_hash")
        .join(F.broadcast(large), "component", "left")
        .withColumn("group", F.when(F.col("blocks").isNull(), F.pmod(F.xxhash64("component"), F.lit(groups))).otherwise(F.col("component")))
        .withColumn("block", F.pmod(F.xxhash64("line_hash"), blocks).cast("int"))
        .select("group", "block", "line_hash", "line", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select("group", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "block", "line_hash", "line")
        .groupBy("group", "a", "b")
        .applyInPandas(verify, "line_hash long, class long")
    )
    if largest <= GROUP_LINES:
        return links
    # Lines of a split component have a link from each pair of blocks.
    return connected_components(links, "line_hash", "class").select(F.col("node").alias("line_hash"), F.col("component").alias("class"))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", edits: int = EDITS) -> DataFrame:
    """For each row of ``docs``, the lines that repeat an earlier line up to ``edits`` edits.

    Returns ``id``, ``n_lines`` and ``repeated``, the sorted 0-based numbers of its repeated lines. The first line of a class, by
    id (null last) and place, stays. Blank lines never count as repeats. A null or empty text has one blank line. Repeated rows are
    answered one by one: the lines of all but one of them are repeats.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.split(F.coalesce(text_col, F.lit("")), "\n").alias("all"))
    lines = rows.select("row", "id", F.size("all").alias("n_lines"), F.posexplode("all").alias("no", "line")).withColumn(
        "line_hash", F.xxhash64("line")
    )
    classes = line_classes(lines, edits)
    placed = materialize(
        lines.select("row", "id", "n_lines", "no", "line_hash", (F.trim("line") == "").alias("blank"))
        .join(classes, "line_hash", "left")
        .withColumn("class", F.coalesce("class", "line_hash")),
        "placed",
    )
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "row", "no")
    first = placed.where("NOT blank").groupBy("class").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return (
        placed.join(first, "class", "left")
        .groupBy("row")
        .agg(
            F.first("id").alias("id"),
            F.first("n_lines").alias("n_lines"),
            F.array_sort(F.collect_list(F.when(~F.col("blank") & (F.col("first") != place), F.col("no")))).alias("repeated"),
        )
        .drop("row")
    )


def documents_with_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its number of lines and those that nearly repeat an earlier line of the corpus."""
    found = repeated_lines(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_lines", F.size("repeated").alias("n_repeated"), "repeated")
