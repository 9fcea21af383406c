"""Load delivered JSON-lines files from landing folders into lasting feed tables.

A load takes every file that is new or whose content changed, and leaves all others alone. A file's typed records and its
rejected lines replace those that an earlier version of the file gave. They lie in a folder of their load and become valid when the
load's rows are appended to the load history, all at once. A load that stops before leaves files that nothing refers to, and the
next one takes the same deliveries again, so no file is lost or doubled.

Caller and schedule see to it that one load at a time writes to the same feed tables.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmlink.session import materialize
from firmlink.sources import jsonlines as J
from firmlink.sources.tables import FINANCIAL_RECORD_SCHEMA, SUPPLY_RECORD_SCHEMA

#: A row for each file that a load looked into. ``folder`` holds the file's rows, ``content`` is a hash of its lines.
HISTORY_SCHEMA = (
    T.StructType()
    .add("load", "long")
    .add("file_name", "string")
    .add("size", "long")
    .add("modified", "timestamp")
    .add("content", "long")
    .add("folder", "string")
    .add("records", "long")
    .add("rejected", "long")
)
_PLACE = T.StructType().add("folder", "string").add("file_name", "string").add("line_no", "long")
REJECT_SCHEMA = T.StructType().add("line", "string").add("error", "string")


class FeedTables:
    """The feed tables under the folder ``root``: typed records of both feeds, rejected lines and the history of loads.

    Files are known by their full path. Those under a folder ``supply_chain_data`` hold supply records, those under
    ``financial_chain_data`` financial ones; of any other file only the rejected lines are kept. A file that leaves its landing folder
    keeps its records.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def history(self) -> DataFrame:
        """What each load found in each file that it looked into."""
        try:
            return self.spark.read.schema(HISTORY_SCHEMA).parquet(f"{self.root}/loads")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], HISTORY_SCHEMA)

    def files(self) -> DataFrame:
        """Each loaded file as it stands now."""
        others = [c for c in HISTORY_SCHEMA.names if c != "file_name"]
        last = self.history().groupBy("file_name").agg(F.max_by(F.struct(*others), "load").alias("f"))
        return last.select("file_name", "f.*")

    def supply(self) -> DataFrame:
        """Supply records with ``file_name`` and ``line_no``."""
        return self._rows("supply", SUPPLY_RECORD_SCHEMA)

    def financial(self) -> DataFrame:
        """Financial records with ``file_name`` and ``line_no``."""
        return self._rows("financial", FINANCIAL_RECORD_SCHEMA)

    def rejects(self) -> DataFrame:
        """Lines that are not valid JSON, with the parser's ``error``."""
        return self._rows("rejects", REJECT_SCHEMA)

    def _rows(self, table: str, schema: T.StructType) -> DataFrame:
        files, schema = self.files(), T.StructType(_PLACE.fields + schema.fields)
        folders = [r[0] for r in files.select("folder").distinct().collect()]  # no more than there were loads
        if not folders:
            return self.spark.createDataFrame([], schema).drop("folder")
        rows = self.spark.read.schema(schema).parquet(*[f"{f}/{table}" for f in folders])
        return rows.join(files.select("folder", "file_name"), ["folder", "file_name"], "left_semi").drop("folder")

    def load(self, *landing: str) -> None:
        """Load the files under the folders ``landing``, at any depth, that are new or whose content changed.

        A file whose size and time of modification are those of its last load isn't read again. One that was only touched is read,
        but not loaded. As everywhere in Spark, files whose name starts with ``_`` or ``.`` are ignored.
        """
        listed = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(landing))
        name = J.plain_path(F.col("_metadata.file_path")).alias("file_name")
        found = listed.select(name, F.col("length").alias("size"), F.col("modificationTime").alias("modified"))
        # Spark lists empty files but yields no rows for them; what else is known of them doesn't matter.
        uris = self.spark.createDataFrame([(uri,) for uri in listed.inputFiles()], "uri string")
        seen = uris.select(J.plain_path(F.col("uri")).alias("file_name")).join(found, "file_name", "left").select(
            "file_name",
            F.coalesce("size", F.lit(0)).alias("size"),
            F.coalesce("modified", F.timestamp_seconds(F.lit(0))).alias("modified"),
        )
        known = self.files()
        due = materialize(seen.join(known, ["file_name", "size", "modified"], "left_anti"), "landed-files")
        paths = [r[0] for r in due.select("file_name").collect()]  # Spark lists the paths it reads on the driver too
        if not paths:
            return
        lines = materialize(J.read_lines(self.spark, [J.without_globs(p) for p in paths]), "landed-lines")
        # Lines may come in any order, since each is hashed with its number.
        content = F.bit_xor(F.xxhash64("line_no", "line")).alias("content")
        due = due.join(lines.groupBy("file_name").agg(content), "file_name", "left").fillna(0, ["content"])
        before = known.select("file_name", *[F.col(c).alias(f"old_{c}") for c in ("size", "content", "folder", "records", "rejected")])
        due = due.join(before, "file_name", "left")
        same = F.coalesce((F.col("size") == F.col("old_size")) & (F.col("content") == F.col("old_content")), F.lit(False))
        due = materialize(due.withColumn("same", same), "landed-contents")

        folder = f"{self.root}/load-{uuid.uuid4().hex}"
        changed = lines.join(due.where(~F.col("same")).select("file_name"), "file_name", "left_semi")
        checked = materialize(J.checked_lines(changed), "landed-checks")
        kept = checked.where("ok").drop("ok", "error")
        tables = {
            "supply": J.supply_records(kept),
            "financial": J.financial_records(kept),
            "rejects": checked.where(~F.col("ok")).drop("ok"),
        }
        for name, rows in tables.items():
            rows.select(F.lit(folder).alias("folder"), "*").write.parquet(f"{folder}/{name}")
        self._commit(due, folder)

    def _commit(self, due: DataFrame, folder: str) -> None:
        """Make a load valid: append a row for each file it looked into to the history."""

        def counted(column: str, *tables: str) -> DataFrame:
            # Read one by one: the tables have different columns.
            rows = [self.spark.read.schema(_PLACE).parquet(f"{folder}/{t}").select("file_name") for t in tables]
            rows = rows[0].unionAll(rows[1]) if len(rows) == 2 else rows[0]
            return rows.groupBy("file_name").agg(F.count(F.lit(1)).alias(column))

        last = self.history().agg(F.max("load")).first()[0]
        found = due.join(counted("records", "supply", "financial"), "file_name", "left")
        found = found.join(counted("rejected", "rejects"), "file_name", "left").fillna(0, ["records", "rejected"])
        now = {"load": F.lit(0 if last is None else last + 1)}
        now |= {c: F.when(F.col("same"), F.col(f"old_{c}")).otherwise(F.col(c)) for c in ("records", "rejected")}
        now["folder"] = F.when(F.col("same"), F.col("old_folder")).otherwise(F.lit(folder))
        rows = found.select(*[now.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in HISTORY_SCHEMA.fields])
        # All rows in one file: they appear together, when Spark moves the finished file into the table.
        rows.coalesce(1).write.mode("append").parquet(f"{self.root}/loads")
