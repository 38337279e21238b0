"""Shared working folders for checkpoints, staging and stream state.

Jobs that cut lineage or keep state write under the folder the cluster names
in ``spark.checkpoint.dir``; it must be a shared file system (HDFS, S3, a
cluster mount) so that any executor can read what another wrote and lost
executors can be replaced. Only a session running in local mode, where the
one machine is the whole cluster, gets a fresh folder of its own when the
setting is missing; a cluster session without it is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``; raises if the session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder before running this job")
        configured = tempfile.mkdtemp(prefix="chainlens-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the shared folder (not created until written)."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared folder.

    Iterative jobs call this every few rounds so that plans stay small and a
    lost executor recomputes at most the rounds since the last checkpoint.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
