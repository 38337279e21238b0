"""Chain activity: block throughput, peak blocks, daily activity, and event-type histograms of logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.columns import utc_date

SECONDS_PER_DAY = 86400


def block_counts(transactions: DataFrame) -> DataFrame:
    """Rows per ``(chain, block_number)`` with the block's time and UTC day."""
    return transactions.groupBy("chain", "block_number").agg(
        F.count(F.lit(1)).alias("n"), F.min("block_timestamp").alias("time")
    ).withColumn("date", utc_date("time"))


def block_throughput(transactions: DataFrame) -> DataFrame:
    """A block's transactions over that day's mean block time: ``n / (86400 / blocks_that_day)``.

    Blocks are only seen through their transactions, so empty blocks do not
    count towards ``blocks_that_day``. The window counts blocks per chain and
    day, one row per block, which the length of a day bounds.
    """
    blocks = block_counts(transactions)
    per_day = F.count(F.lit(1)).over(Window.partitionBy("chain", "date"))
    return blocks.select(
        "chain",
        "block_number",
        "time",
        (F.col("n") / (F.lit(SECONDS_PER_DAY) / per_day)).alias("throughput"),
    )


def peak_blocks(throughput: DataFrame) -> DataFrame:
    """The fastest block of each chain; ties to the earliest time, then the lowest number.

    A ``min`` over a struct ordered by (negated throughput, time, number) is an
    ordinary aggregate with partial aggregation, so a busy chain never lands
    its whole block list in one task.
    """
    best = throughput.groupBy("chain").agg(
        F.min(F.struct((-F.col("throughput")).alias("neg"), "time", "block_number")).alias("best")
    )
    return best.select(
        "chain",
        (-F.col("best.neg")).alias("throughput"),
        F.col("best.time").alias("time"),
        F.col("best.block_number").alias("block_number"),
    )


def chain_daily_activity(transactions: DataFrame) -> DataFrame:
    """Transactions, active blocks and mean seconds per active block per chain and UTC day."""
    blocks = transactions.groupBy("chain", utc_date("block_timestamp").alias("date"), "block_number").agg(
        F.count(F.lit(1)).alias("n")
    )
    daily = blocks.groupBy("chain", "date").agg(
        F.sum("n").alias("transactions"), F.count(F.lit(1)).alias("blocks")
    )
    return daily.select(
        "chain",
        "date",
        F.col("transactions").cast("long"),
        F.col("blocks").cast("long"),
        (F.lit(SECONDS_PER_DAY) / F.col("blocks")).alias("seconds_per_block"),
    )


WEEK = 7


def compare_chains(transactions: DataFrame, chains: Sequence[str]) -> DataFrame:
    """Transactions of ``chains`` on every day from the first to the last on which any of them has one.

    ``per_second`` is a chain's rate over the seven days that end with this
    one, and ``share`` its part of all chains' transactions in them. Rows are
    counted per chain and day first; what follows has one row for each.
    """
    counts = transactions.groupBy("chain", utc_date("block_timestamp").alias("date")).agg(F.count("*").alias("n"))
    span = counts.agg(F.min("date").alias("first"), F.max("date").alias("last")).filter("first IS NOT NULL")
    names = F.explode(F.array(*map(F.lit, chains))).alias("chain")
    grid = span.select(F.explode(F.sequence("first", "last")).alias("date")).select("date", names)
    daily = grid.join(counts, ["chain", "date"], "left").select("chain", "date", F.coalesce("n", F.lit(0)).alias("transactions"))
    week = Window.partitionBy("chain").orderBy("date").rowsBetween(1 - WEEK, 0)
    recent = daily.withColumn("recent", F.sum("transactions").over(week))
    everyone = F.sum("recent").over(Window.partitionBy("date"))
    share = F.when(everyone > 0, F.col("recent") / everyone)
    return recent.select("chain", "date", "transactions", (F.col("recent") / (WEEK * SECONDS_PER_DAY)).alias("per_second"), share.alias("share"))


def log_events(logs: DataFrame) -> DataFrame:
    """One row per element of ``events``: position, type and number of attributes.

    NULL and empty ``events`` give no row.
    """
    exploded = logs.select(
        "transaction_hash", "block_timestamp", F.posexplode("events").alias("position", "event")
    )
    return exploded.select(
        "transaction_hash",
        "block_timestamp",
        F.col("position").cast("int"),
        F.col("event.type").alias("type"),
        F.coalesce(F.size(F.col("event.attributes")), F.lit(0)).cast("int").alias("attribute_count"),
    )


def event_type_counts(logs: DataFrame) -> DataFrame:
    """Global histogram of event types; a NULL type is its own row. Largest first, ties by type."""
    types = logs.select(F.explode(F.col("events.type")).alias("type"))
    return types.groupBy("type").agg(F.count(F.lit(1)).alias("count")).orderBy(
        F.col("count").desc(), F.col("type").asc_nulls_last()
    )


def log_types_by_transaction(logs: DataFrame) -> DataFrame:
    """Count of each event type within each logged transaction."""
    types = logs.select("transaction_hash", F.explode(F.col("events.type")).alias("type"))
    return types.groupBy("transaction_hash", "type").agg(F.count(F.lit(1)).alias("count"))
