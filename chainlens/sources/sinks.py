"""Writers for result, snapshot and ingest tables.

Partitioned tables are written with dynamic partition overwrite: a job
replaces exactly the partitions it produces and leaves every other partition
alone. Spark stages the new files and swaps them in at commit, so a reader
never sees a half-written partition and a rerun of the same input gives the
same table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import wraps

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def write_result(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a result table to a new location and return a reader over it."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def storable(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a job write its result: with ``target``, a new folder, and optionally ``partition_by``.

    The job then returns the stored table instead of a plan to work it out.
    """

    @wraps(job)
    def run(*args, target: str | None = None, partition_by: Sequence[str] = (), **parameters) -> DataFrame:
        result = job(*args, **parameters)
        return result if target is None else write_result(result, target, partition_by)

    return run


# Floor for adaptive partition merging in writes that fill many table
# partitions at once (a load spanning many days). Every task opens one file per
# table partition it holds, so when such a write is small, adaptive execution's
# usual 1 MB floor can leave one task creating hundreds of files one after
# another; a lower floor spreads the files over the cluster's cores. Large
# writes are unaffected: their shuffle partitions are far above either floor.
SPREAD_MIN_PARTITION_SIZE = "64k"


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """``path`` as a path of its file system, and that file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    p, fs = hadoop_path(spark, path)
    return fs.exists(p)


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    sort_within: Sequence[str] = (),
    options: dict[str, str] | None = None,
    spread: bool = False,
) -> None:
    """Write ``df`` into the partitioned table at ``path``, replacing only the partitions it holds.

    ``sort_within`` orders rows inside each file (for min/max pruning of point
    lookups); ``options`` are passed to the Parquet writer, for example Bloom
    filters. ``spread`` lowers the floor of adaptive partition merging to
    :data:`SPREAD_MIN_PARTITION_SIZE` for writes that fill many partitions. A
    table that does not exist yet is written directly; an existing one is
    written with dynamic partition overwrite.
    """
    spark = df.sparkSession
    fresh = not path_exists(spark, path)
    settings = {} if fresh else {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    if spread:
        settings["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = SPREAD_MIN_PARTITION_SIZE
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        data = df.sortWithinPartitions(*partition_by, *sort_within) if sort_within else df
        writer = data.write.mode("errorifexists" if fresh else "overwrite").partitionBy(*partition_by)
        for key, value in (options or {}).items():
            writer = writer.option(key, value)
        writer.parquet(path)
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
