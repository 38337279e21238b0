"""Keyed tables kept current from a stream: one row per key, merged once per batch.

Every micro-batch is reduced to one row per key and merged with the table as
the batch before left it; the result is the table's next version, numbered by
the batch. After a stop or a failure, Structured Streaming replays an
unfinished batch with the same number and files. The replay starts from the
same earlier version and gives the same table, so nothing is lost and nothing
is counted twice. Late rows simply change their own key.

A batch rewrites the table, which costs as much as reading it once; by default
a run takes all new files as a single batch. State lives in the table only,
never in executor memory.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from chainlens.sources.builds import Build, build_path, builds, read_build, write_build
from chainlens.sources.sinks import hadoop_path

KEY = "rows"


def run_to_end(
    stream: DataFrame,
    changes: Callable[[DataFrame], DataFrame],
    merge: Mapping[str, Callable[[str], Column]],
    table: str,
    checkpoint: str,
) -> None:
    """Merge every file present now into ``table``, batch by batch, then stop.

    ``changes`` maps a micro-batch to rows of the table's columns, and
    ``merge`` names the aggregate that joins the values of each column; the
    other columns are the key. ``checkpoint`` records which files each batch
    took. It belongs to the table: use both again or neither.
    """
    written: list[Build] = []

    def merge_batch(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        new = changes(batch)
        before = [b for b in builds(spark, table) if b.number < number]
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new.schema.fields)
        rows = new.unionByName(read_build(spark, table, before[-1], schema)) if before else new
        keys = [c for c in new.columns if c not in merge]
        merged = rows.groupBy(*keys).agg(*(join(c).alias(c) for c, join in merge.items()))
        written.append(write_build(merged, table, KEY, number))
        # The version before this one may still be needed for a replay; older ones of this run are not.
        if len(written) > 2:
            path, fs = hadoop_path(spark, build_path(table, written.pop(0)))
            fs.delete(path, True)

    query = stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def read_upserts(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The table after the last batch; empty if there was none yet."""
    versions = builds(spark, table)
    return read_build(spark, table, versions[-1] if versions else None, schema)
