"""Reports put together from the library's other results, one small row per day or owner."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlens.functions.columns import ISSUANCE_TRACE_TYPES, address_key, is_transfer_call, utc_date
from chainlens.operators import history, ledger, utxo
from chainlens.plans import accounts
from chainlens.sources.builds import builds, read_build, write_build
from chainlens.sources.sinks import storable
from chainlens.sources.tables import read_table
from chainlens.sources.workdir import fresh_dir

REPORT = (
    "date date, issued decimal(38,0), supply decimal(38,0), transactions bigint, failed bigint, burned decimal(38,0), "
    "transfers bigint, volume decimal(38,0), active bigint, holders bigint"
)


def _report_rows(spark: SparkSession, root: str, start: dt.date, as_of: dt.date) -> DataFrame:
    traces, txs = read_table(spark, root, "eth_traces"), read_table(spark, root, "eth_transactions")
    day = utc_date("block_timestamp").alias("date")
    creates = F.col("trace_type").isin(*ISSUANCE_TRACE_TYPES)
    moves = is_transfer_call() & ~creates
    from_traces = traces.groupBy(day).agg(
        F.sum(F.when(creates, F.col("value"))).alias("issued"), F.count(F.when(moves, 1)).alias("transfers"), F.sum(F.when(moves, F.col("value"))).alias("volume")
    )
    from_transactions = txs.groupBy(day).agg(F.count("*").alias("transactions"), F.count(F.when(F.col("receipt_status") == 0, 1)).alias("failed"))
    days = history.calendar(spark, start, as_of - dt.timedelta(days=1))
    daily = [
        from_transactions,
        accounts.fee_burn_by_day(spark, root).select("date", "burned"),
        accounts.approx_daily_active_addresses(spark, root),
        accounts.daily_holder_count(spark, root, start, as_of).withColumnRenamed("address_count", "holders"),
    ]
    # What was issued before the first day shown counts for the supply, so these days go in too.
    issued = from_traces.filter(F.col("date") < F.lit(as_of)).join(days, "date", "full_outer")
    issued = history.cumulative_by_date(issued, "issued", "supply")
    joined = reduce(lambda rows, part: rows.join(part, "date", "left"), daily, days.join(issued, "date", "left"))
    columns = [c.split() for c in REPORT.split(", ")[1:]]
    return joined.select("date", *(F.coalesce(name, F.lit(0)).cast(kind).alias(name) for name, kind in columns))


def daily_account_chain_report(
    spark: SparkSession, root: str, start: dt.date | str = accounts.ACCOUNT_START, as_of: dt.date | str | None = None, table: str | None = None
) -> DataFrame:
    """Key figures of the account chain for every day from ``start`` to the day before ``as_of``.

    The report is kept in ``table`` (default: a new one). A run replaces the
    days it covers and leaves the others; it returns its own days.
    """
    start = start if isinstance(start, dt.date) else dt.date.fromisoformat(start)
    as_of = accounts.default_as_of(spark, root) if as_of is None else as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    table = table or fresh_dir(spark, "account_chain_report")
    covered = (F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(as_of))
    before = builds(spark, table)
    others = read_build(spark, table, before[-1] if before else None, REPORT).filter(~covered)
    build = write_build(_report_rows(spark, root, start, as_of).unionByName(others).coalesce(1), table, "report", len(before))
    return read_build(spark, table, build, REPORT).filter(covered)


def read_report(spark: SparkSession, table: str) -> DataFrame:
    """All days that the report in ``table`` has."""
    before = builds(spark, table)
    return read_build(spark, table, before[-1] if before else None, REPORT)


@storable
def top_utxo_owners(spark: SparkSession, root: str, k: int = 1000) -> DataFrame:
    """Richest owners of the UTXO chain; address keys that are spent together belong to one owner."""
    inputs, outputs = read_table(spark, root, "btc_inputs"), read_table(spark, root, "btc_outputs")
    inputs, outputs = (t.filter(address_key("addresses") != "") for t in (inputs, outputs))
    balances = ledger.ledger_balances(ledger.utxo_ledger(inputs, outputs))
    clusters = utxo.common_input_clusters(inputs).select("address", "cluster")
    owner = F.coalesce("cluster", "address").alias("owner")
    owned = balances.join(clusters, "address", "left").groupBy(owner).agg(F.count("*").alias("addresses"), F.sum("balance").alias("balance"))
    return ledger.top_balances(owned, k, ("owner",))


def miner_concentration_by_day(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Share of each day's blocks, and of its fee income, that the ``k`` leading miners take."""
    miners = accounts.miner_share_by_day(spark, root).select("date", "miner", "blocks", F.coalesce("fee", F.lit(0)).cast("decimal(38,0)").alias("fee"))
    places = {c: F.row_number().over(Window.partitionBy("date").orderBy(F.desc(c))) for c in ("blocks", "fee")}
    ranked = miners.select("*", *(place.alias(f"by_{c}") for c, place in places.items()))
    sums = [F.sum("blocks").alias("blocks"), F.count("*").alias("miners"), F.sum("fee").alias("fee")]
    daily = ranked.groupBy("date").agg(*sums, *(F.sum(F.when(F.col(f"by_{c}") <= k, F.col(c))).alias(f"top_{c}") for c in places))
    fee_share = F.when(F.col("fee") != 0, F.col("top_fee").cast("double") / F.col("fee").cast("double"))
    return daily.select("date", "blocks", "miners", (F.col("top_blocks") / F.col("blocks")).alias("block_share"), fee_share.alias("fee_share"))
