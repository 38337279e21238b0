"""Session settings the jobs are written for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar days, adaptive execution (runtime
# broadcast of sides that turn out small, skew splitting, partition
# coalescing) and ANSI arithmetic so that an overflowing amount fails loudly.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.nestedSchemaPruning.enabled": "true",
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply :data:`JOB_SETTINGS` to a session builder."""
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    return builder
