"""Where jobs keep the files they write: a folder under the session's checkpoint dir.

On a cluster ``spark.checkpoint.dir`` names a shared folder every executor can
reach. Jobs take a fresh sub-folder per run, so reruns never clean up or
overwrite anything they did not create themselves.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when the session names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/firmlink/{label}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext at the configured checkpoint folder for ``checkpoint()``."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def materialize(df, label: str):
    """Write ``df`` once as Parquet to a fresh folder under the checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the plan a single
    time, and the re-read table gives the optimizer real sizes.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
