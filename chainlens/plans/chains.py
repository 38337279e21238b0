"""Throughput jobs over the transaction rows of eight chains (``chain_transactions``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.operators import activity
from chainlens.sources.sinks import storable
from chainlens.sources.tables import read_table, scan_chains

CHAINS = ("bitcoin", "bitcoin_cash", "ethereum", "ethereum_classic", "dogecoin", "litecoin", "dash", "zcash")


def block_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Throughput of every non-empty block of every chain."""
    return activity.block_throughput(read_table(spark, root, "chain_transactions"))


@storable
def peak_throughput(spark: SparkSession, root: str) -> DataFrame:
    """The highest-throughput block of each chain, fastest chain first."""
    peaks = activity.peak_blocks(activity.block_throughput(read_table(spark, root, "chain_transactions")))
    return peaks.select("chain", "throughput", "time").orderBy(
        F.col("throughput").desc(), F.col("chain").asc()
    )


def chain_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Transactions, active blocks and mean block spacing per chain and UTC day."""
    return activity.chain_daily_activity(read_table(spark, root, "chain_transactions"))


@storable
def chain_comparison_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily transactions, weekly rate and share of eight chains, whose tables are read one by one."""
    rows = read_table(spark, root, "chain_transactions")
    tables = {chain: rows.filter(F.col("chain") == chain).drop("chain") for chain in CHAINS}
    return activity.compare_chains(scan_chains(tables), CHAINS)
