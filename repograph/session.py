"""Session helpers shared by the iterative operators and the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
"""Settings the jobs are written for: adaptive execution (runtime coalescing
and skew-join splitting), UTC timestamps, which the archive uses, JSON lines that
may repeat a key, and removal of checkpoints that no plan needs any more."""


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder configured for the session.

    Iterative operators cut their lineage by checkpointing into this shared
    folder, so a lost executor never forces a replay of earlier rounds.  The
    folder comes from ``SparkContext.setCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting; it is never invented here, because a
    machine-local folder would not survive on a cluster.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            sc.setCheckpointDir(folder)
            folder = sc.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (a shared, reliable "
            "folder) before running iterative graph operators"
        )
    return folder


def state_path(spark: SparkSession, name: str) -> str:
    """A folder for resumable state that a later session finds again: below the
    configured checkpoint folder itself, not the part of it that Spark names anew
    for each application."""
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark).rstrip("/").rpartition("/")[0]
    return f"{base.rstrip('/')}/state/{name}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name below the session's checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and read it back.

    Later steps then start from files that outlive a lost executor, and a table
    that is used several times is computed once."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
