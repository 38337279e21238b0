"""Stored tables that are replaced as a whole, and never seen half-written.

Every build of a table is a folder of its own. It is put in force by an empty
file in ``_builds`` whose name holds the key of what was built, a number and
the build. Creating a file is atomic: readers see the build before or the new
one, and a build that was stopped is never seen. A build may have no rows.
"""

from __future__ import annotations

from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from chainlens.sources.sinks import hadoop_path


class Build(NamedTuple):
    """A build in force: of what, its number, and its name."""

    key: str
    number: int
    name: str


def builds(spark: SparkSession, table: str) -> list[Build]:
    """All builds that were put in force, oldest number first."""
    path, fs = hadoop_path(spark, f"{table}/_builds")
    names = [status.getPath().getName().rsplit(",", 2) for status in fs.listStatus(path)] if fs.exists(path) else []
    return sorted((Build(key, int(number), name) for key, number, name in names), key=lambda b: (b.number, b.name))


def build_path(table: str, build: Build) -> str:
    """Folder of a build's rows."""
    return f"{table}/{build.key}/build={build.name}"


def write_build(rows: DataFrame, table: str, key: str, number: int, name: str | None = None, options: dict[str, str] | None = None) -> Build:
    """Write ``rows`` as a build of ``key`` and put it in force."""
    spark = rows.sparkSession
    build = Build(key, number, name or uuid4().hex)
    rows.write.options(**options or {}).parquet(build_path(table, build))
    record, fs = hadoop_path(spark, f"{table}/_builds/{build.key},{build.number},{build.name}")
    fs.create(record, False).close()
    return build


def read_build(spark: SparkSession, table: str, build: Build | None, schema: str) -> DataFrame:
    """The rows of a build, or an empty table for none."""
    return spark.createDataFrame([], schema) if build is None else spark.read.schema(schema).parquet(build_path(table, build))
