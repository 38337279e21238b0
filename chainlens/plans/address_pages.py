"""One address's balance history for address pages, read from stored tables.

Two tables answer it: the balance snapshot of the first day shown, and a table
of daily changes. Both are sorted by address over their files and carry Bloom
filters, so only files and row groups that can hold the address are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.operators import history
from chainlens.plans import accounts, snapshot
from chainlens.sources.workdir import fresh_dir

DELTAS = "address string, date date, balance_increment decimal(38,0)"


def store_deltas(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Write every address's net change per day to a new table, sorted by address and day."""
    deltas = accounts.daily_deltas(spark, root).select("address", "date", "balance_increment")
    rows = deltas.repartitionByRange("address", "date").sortWithinPartitions("address", "date")
    rows.write.options(**snapshot.LOOKUP_OPTIONS).parquet(table)
    return read_deltas(spark, table)


def read_deltas(spark: SparkSession, table: str) -> DataFrame:
    """The stored daily changes."""
    return spark.read.schema(DELTAS).parquet(table)


def address_history(opening: DataFrame, deltas: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    """``date, balance, change`` of one address on each day from ``start`` to the day before ``as_of``.

    ``opening`` has its ``address, balance`` at the start of ``start``, or no
    row if it had no posting before; the history then starts with its first.
    ``deltas`` may hold earlier days, which the opening balance covers.
    """
    shown = deltas.filter((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(as_of)))
    before = opening.select("address", F.lit(start - dt.timedelta(days=1)).alias("date"), F.col("balance").alias("balance_increment"))
    daily = history.fill_daily(history.balance_intervals(before.unionByName(shown), as_of), start)
    return daily.join(shown, ["address", "date"], "left").select(
        "date", "balance", F.coalesce("balance_increment", F.lit(0)).cast("decimal(38,0)").alias("change")
    )


def balance_history_for_address(
    spark: SparkSession,
    root: str,
    address: str | None = None,
    start: dt.date | str = accounts.ACCOUNT_START,
    as_of: dt.date | str | None = None,
    snapshots: str | None = None,
    deltas: str | None = None,
) -> DataFrame:
    """Balance and change of one address on every day since ``start`` or its first posting.

    ``snapshots`` and ``deltas`` are stored tables that hold the snapshot of
    ``start`` and the daily changes; without them, they are written to new
    folders first. The address is compared exactly. Default: the sender of the
    transaction with the smallest hash.
    """
    start = start if isinstance(start, dt.date) else dt.date.fromisoformat(start)
    as_of = accounts.default_as_of(spark, root) if as_of is None else as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    if snapshots is None:
        snapshots = fresh_dir(spark, "balance_snapshot")
        snapshot.build_snapshot(spark, root, snapshots, start)
    if deltas is None:
        deltas = fresh_dir(spark, "daily_deltas")
        store_deltas(spark, root, deltas)
    if address is None:
        address = next(iter(snapshot.sample_addresses(spark, root, 1)), "")
    own = read_deltas(spark, deltas).filter(F.col("address") == address)
    return address_history(snapshot.lookup(spark, snapshots, start, address), own, start, as_of)
