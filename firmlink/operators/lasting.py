"""A company registry that lasts from run to run, and the history of its runs.

The registry's rows lie in hash buckets on the company id. A run writes the buckets that its batch touches anew
and leaves the files of all others as they are. It becomes valid when one row is appended to the run history: that row
names the files of every bucket, the run's model and its figures, so registry, model and history change
together or not at all. A run that stops before leaves files that nothing refers to; the next start does it again. A run
that is in the history is not repeated.

Caller and schedule see to it that one run at a time writes to a registry. Earlier versions stay readable.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmlink.operators.harmonize import REGISTRY_COLUMNS, REGISTRY_SCHEMA, registry_select
from firmlink.operators.registry import KEY, check_unique, repeating_batches
from firmlink.session import materialize

BUCKETS = 10
#: At least so many batches of a backlog become valid together.
BATCHES_PER_RUN = 64
#: They also hold at least this share of the registry's or the backlog's rows, whichever are more.
SHARE_PER_RUN = 1 / 8
ROWS_PER_FILE = 5_000_000

_BUCKET = T.StructType().add("bucket", "integer").add("path", "string").add("rows", "long")
HISTORY_SCHEMA = (
    T.StructType()
    .add("version", "long")
    .add("run", "string")
    .add("committed_at", "timestamp")
    .add("bucket_count", "integer")
    .add("buckets", T.ArrayType(_BUCKET))
    .add("quarantine", "string")
    .add("batch_rows", "long")
    .add("replaced", "long")
    .add("inserted", "long")
    .add("registry_rows", "long")
    .add("model_uri", "string")
    .add("train_rows", "long")
    .add("test_rows", "long")
    .add("positives", "long")
    .add("negatives", "long")
    .add("auc", "double")
)


@dataclass
class Staged:
    """A run's registry as it will be, written but not yet valid."""

    table: DataFrame
    buckets: dict[int, tuple[str, int]]
    figures: dict[str, int] = field(default_factory=dict)


class LastingRegistry:
    """The registry under the folder ``root``, with its run history in the Parquet table ``history``."""

    def __init__(self, spark: SparkSession, root: str, history: str):
        self.spark, self.root, self.history = spark, root.rstrip("/"), history

    def runs(self) -> DataFrame:
        """The run history, a row for each run."""
        try:
            return self.spark.read.schema(HISTORY_SCHEMA).parquet(self.history)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], HISTORY_SCHEMA)

    def last(self) -> Row | None:
        """The history row of the latest run, which the registry now stands at."""
        return self.runs().orderBy(F.col("version").desc()).first()

    def has_run(self, run: str) -> bool:
        return not self.runs().where(F.col("run") == run).isEmpty()

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], REGISTRY_SCHEMA)
        return self.spark.read.schema(REGISTRY_SCHEMA).parquet(*paths)

    def table(self, version: int | None = None) -> DataFrame:
        """The registry, now or as of an earlier version."""
        at = self.last() if version is None else self.runs().where(F.col("version") == version).first()
        return self._read([b["path"] for b in at["buckets"]] if at else [])

    def create_if_absent(self, rows: DataFrame | None = None, buckets: int = BUCKETS) -> None:
        """Start the registry, empty or with ``rows``, unless it exists; never alter it."""
        if self.last() is None:
            rows = self.spark.createDataFrame([], REGISTRY_SCHEMA) if rows is None else rows
            self.commit(self.stage(rows, buckets), "created", bucket_count=buckets)

    def stage(self, batch: DataFrame, buckets: int | None = None) -> Staged:
        """Write what an upsert of ``batch`` by company id changes.

        Batch rows replace rows of the same id whole, NULLs included, or are added; nothing is deleted. A batch that holds an
        id more than once is refused.
        """
        last = self.last()
        count = last["bucket_count"] if last else buckets
        old = {b["bucket"]: (b["path"], b["rows"]) for b in last["buckets"]} if last else {}

        def dealt(rows: DataFrame) -> DataFrame:
            return rows.withColumn("bucket", F.pmod(F.xxhash64(KEY), F.lit(count)).cast("int"))

        batch = materialize(dealt(registry_select(batch)), "upsert-batch")
        batch_rows = batch.count()
        check_unique(batch)
        touched = [r["bucket"] for r in batch.select("bucket").distinct().collect()]  # no more than there are buckets
        before = self._read([old[b][0] for b in touched if b in old])
        kept = dealt(before.join(batch.select(KEY), KEY, "left_anti"))
        path = f"{self.root}/rows-{uuid.uuid4().hex}"
        # One file for a small bucket, and as many as its rows need for a large one.
        files = 1 + (batch_rows + sum(old[b][1] for b in touched if b in old)) // (ROWS_PER_FILE * max(1, len(touched)))
        spread = F.pmod(F.xxhash64(KEY, F.lit("file")), F.lit(files))
        kept.unionByName(batch).repartition("bucket", spread).write.partitionBy("bucket").parquet(path)
        new = dict(old)
        if touched:
            written = self.spark.read.parquet(path).groupBy("bucket").count().collect()
            new |= {r["bucket"]: (f"{path}/bucket={r['bucket']}", r["count"]) for r in written}
        rows, rows_before = (sum(n for _, n in state.values()) for state in (new, old))
        figures = {
            "batch_rows": batch_rows,
            "replaced": batch_rows - (rows - rows_before),
            "inserted": rows - rows_before,
            "registry_rows": rows,
        }
        return Staged(self._read([p for p, _ in new.values()]), new, figures)

    def commit(self, staged: Staged, run: str, **facts: object) -> None:
        """Make a staged run valid: append its row, with ``facts`` for further columns, to the history."""
        last = self.last()
        row = dict.fromkeys(HISTORY_SCHEMA.names) | {"bucket_count": last["bucket_count"] if last else None}
        row |= staged.figures | facts | {"version": last["version"] + 1 if last else 0, "run": run}
        row["buckets"] = [(b, path, rows) for b, (path, rows) in sorted(staged.buckets.items())]
        record = self.spark.createDataFrame([tuple(row[c] for c in HISTORY_SCHEMA.names)], HISTORY_SCHEMA)
        # One row in one file: it appears as a whole, when Spark moves the finished file into the table.
        record.withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(self.history)

    def upsert(self, batch: DataFrame, run: str, **facts: object) -> None:
        """Upsert ``batch`` as the run ``run``, unless that run is in the history."""
        if not self.has_run(run):
            self.commit(self.stage(batch), run, **facts)

    def apply_batches(self, rows: DataFrame, batch: str, at_once: int = BATCHES_PER_RUN) -> None:
        """Upsert the batches in ``rows`` in ascending order of the column ``batch``, from the first unfinished one.

        A batch that holds an id more than once is refused whole: its rows go to :meth:`quarantined`. Of ``at_once`` batches the
        last row of each id is kept, as if they came one by one, and they become valid together. The run is named after the last of
        them, which is where the next call goes on.

        Every run writes most of the registry and reads the backlog, so a run takes more batches while they are small beside these:
        what a backlog costs grows with its rows, not with its rows times its batches.
        """
        kind = rows.schema[batch].dataType
        done = self.runs().where(F.col("run").startswith(f"{batch}=")).select(
            F.max(F.split_part("run", F.lit("="), F.lit(2)).cast(kind)).alias("done")
        )
        done = done.first()["done"]
        pending = rows if done is None else rows.where(F.col(batch) > F.lit(done))
        batches = pending.where(F.col(batch).isNotNull()).groupBy(batch).count().orderBy(batch).collect()  # a row for each batch
        backlog, end = sum(n for _, n in batches), 0
        while end < len(batches):
            least = SHARE_PER_RUN * max(backlog, self.last()["registry_rows"] or 0)
            start, held = end, 0
            while end < len(batches) and (end - start < at_once or held < least):
                held += batches[end][1]
                end += 1
            first, last = batches[start][0], batches[end - 1][0]
            some = pending.where(F.col(batch).between(F.lit(first), F.lit(last)))
            refused = repeating_batches(some, batch)
            quarantine = f"{self.root}/refused-{uuid.uuid4().hex}"
            some.join(refused, batch, "left_semi").write.parquet(quarantine)
            accepted = latest_rows(some.join(refused, batch, "left_anti"), F.col(batch))
            self.commit(self.stage(accepted), f"{batch}={last}", quarantine=quarantine)

    def quarantined(self) -> DataFrame | None:
        """All rows of refused batches, as they were delivered; None if no batches were applied."""
        paths = [r[0] for r in self.runs().where("quarantine IS NOT NULL").select("quarantine").collect()]
        return self.spark.read.parquet(*paths) if paths else None


def latest_rows(rows: DataFrame, order: Column) -> DataFrame:
    """The last row of each company id; partly aggregated before the shuffle, so an id in every batch costs no more."""
    others = [c for c in REGISTRY_COLUMNS if c != KEY]
    latest = rows.groupBy(KEY).agg(F.max_by(F.struct(*others), order).alias("r"))
    return latest.select(KEY, *[F.col(f"r.{c}").alias(c) for c in others])
