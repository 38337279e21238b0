"""Jobs over the nested event logs of the oracle chain (``band_logs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlens.operators import activity
from chainlens.sources.sinks import storable
from chainlens.sources.tables import read_table


@storable
def event_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of event types over all logs, largest first."""
    return activity.event_type_counts(read_table(spark, root, "band_logs"))


def log_types_by_transaction(spark: SparkSession, root: str) -> DataFrame:
    """Count of each event type within each logged transaction."""
    return activity.log_types_by_transaction(read_table(spark, root, "band_logs"))
