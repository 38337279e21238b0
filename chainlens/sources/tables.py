"""Readers for the raw chain tables.

A table lives at ``<root>/<name>.parquet``; that path may be a single Parquet
file or a folder of Parquet files (for example one file per delivery, which
is how a stream picks up new data). Every
read applies the declared schema from :mod:`chainlens.sources.schemas`, so
Catalyst sees fixed types, prunes unused columns and nested fields, and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.sources.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the data root ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw chain table with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read one raw chain table as a stream of files, in file order.

    ``files_per_batch`` bounds the size of a micro-batch; ``None`` takes all
    files that are present when the batch is planned.
    """
    # By default a file whose modification time is a week behind the newest
    # one's is skipped; late deliveries keep their old times and must count.
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    path = table_path(root, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    # A table stored as one file: stream its folder, keeping only that file name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def scan_chains(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Tag same-shaped per-chain transaction tables with their chain name.

    Gives the shape of ``chain_transactions``: ``chain, hash, block_number,
    block_timestamp``. Each branch is a plain projection, so the union adds no
    shuffle.
    """
    parts = [
        df.select(
            F.lit(chain).alias("chain"),
            F.col("hash"),
            F.col("block_number"),
            F.col("block_timestamp"),
        )
        for chain, df in frames.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
