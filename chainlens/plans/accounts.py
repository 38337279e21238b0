"""Account-chain jobs: balances, daily history, holder counts, supply, fees and concentration.

Every job takes the session and the folder holding the raw tables
(``eth_traces``, ``eth_transactions``, ``eth_blocks``) and returns a
DataFrame; nothing is collected. ``as_of`` closes the open balance interval of
every address and is never reported itself; when it is not given, it is the
day after the latest block time in traces and transactions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlens.functions.columns import WEI_PER_ETHER, amount, is_transfer_call, utc_date, wei_to_ether
from chainlens.operators import concentration, history, ledger, lots, profiles, usage
from chainlens.sources.sinks import storable
from chainlens.sources.tables import read_table

ACCOUNT_START = dt.date(2015, 7, 30)


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, root, "eth_traces"),
        read_table(spark, root, "eth_transactions"),
        read_table(spark, root, "eth_blocks"),
    )


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return ledger.account_ledger(*_tables(spark, root))


def default_as_of(spark: SparkSession, root: str) -> dt.date:
    """The day after the latest block time of traces and transactions.

    Reads only the two time columns.
    """
    traces, txs, _ = _tables(spark, root)
    last = (
        traces.select("block_timestamp")
        .unionByName(txs.select("block_timestamp"))
        .agg(F.max(utc_date("block_timestamp")).alias("d"))
        .first()["d"]
    )
    return (last or dt.date.today()) + dt.timedelta(days=1)


def _as_of(spark: SparkSession, root: str, as_of: dt.date | str | None) -> dt.date:
    if as_of is None:
        return default_as_of(spark, root)
    return as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)


@storable
def top_account_balances(spark: SparkSession, root: str, k: int = 1000) -> DataFrame:
    """Richest addresses by net balance in wei after transfers and fees; ties by address."""
    balances = ledger.ledger_balances(_ledger(spark, root))
    return ledger.top_balances(balances, k).select("address", "balance")


def account_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every signed posting of the account chain; miner fees are summed per block."""
    return _ledger(spark, root).select("address", "value", "block_timestamp")


def daily_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Net change of each address on each UTC day it has postings."""
    return history.daily_deltas(_ledger(spark, root))


def balance_intervals(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Running balance per address and posting day, with the next posting day (or ``as_of``)."""
    deltas = history.daily_deltas(_ledger(spark, root))
    return history.balance_intervals(deltas, _as_of(spark, root, as_of)).select(
        "address", "date", "next_date", "balance"
    )


def _intervals(spark: SparkSession, root: str, as_of: dt.date | str | None) -> DataFrame:
    return history.balance_intervals(history.daily_deltas(_ledger(spark, root)), _as_of(spark, root, as_of))


@storable
def daily_account_balances(
    spark: SparkSession,
    root: str,
    start: dt.date | str = ACCOUNT_START,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Closing balance of every address on every day from its first posting (or ``start``) to ``as_of - 1``."""
    return history.fill_daily(_intervals(spark, root, as_of), start)


@storable
def daily_holder_count(
    spark: SparkSession,
    root: str,
    start: dt.date | str = ACCOUNT_START,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Number of addresses with a positive closing balance on each day; days with none are omitted."""
    return history.holder_counts(_intervals(spark, root, as_of), start, threshold=0)


def balance_as_of(spark: SparkSession, root: str, day: dt.date | str | None = None) -> DataFrame:
    """Balance of every address at the end of ``day`` (default: the latest block day)."""
    if day is None:
        day = default_as_of(spark, root) - dt.timedelta(days=1)
    return history.balances_on(_ledger(spark, root), day)


def daily_issuance(spark: SparkSession, root: str) -> DataFrame:
    """Wei issued per UTC day by genesis allocations and mining rewards."""
    return history.daily_issuance(read_table(spark, root, "eth_traces"))


@storable
def daily_supply(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative ether issued through each day that has issuance, as double ether."""
    daily = history.daily_issuance(read_table(spark, root, "eth_traces"))
    cumulative = history.cumulative_by_date(daily, "value", "supply_wei")
    return cumulative.select("date", wei_to_ether(F.col("supply_wei")).alias("supply"))


def miner_fee_income(spark: SparkSession, root: str) -> DataFrame:
    """Fee income of each block's miner: gas used times the price above the base fee.

    Transactions are summed per block before the join, so the join sees one
    row per block on each side.
    """
    txs = read_table(spark, root, "eth_transactions")
    blocks = read_table(spark, root, "eth_blocks")
    priced = F.col("receipt_gas_used").isNotNull() & F.col("receipt_effective_gas_price").isNotNull()
    per_block = txs.groupBy("block_number").agg(
        F.sum(F.when(priced, amount("receipt_gas_used") * amount("receipt_effective_gas_price"))).alias("paid"),
        F.sum(F.when(priced, amount("receipt_gas_used"))).alias("gas"),
    )
    base = F.coalesce(amount("base_fee_per_gas"), F.lit(0).cast("decimal(38,0)"))
    return per_block.join(blocks, per_block.block_number == blocks.number, "inner").select(
        F.col("number"),
        F.col("miner"),
        (F.col("paid") - base * F.col("gas")).cast("decimal(38,0)").alias("fee"),
    )


def fee_burn_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Base fee destroyed per UTC day; transactions without a known block burn their whole fee."""
    txs = read_table(spark, root, "eth_transactions")
    blocks = read_table(spark, root, "eth_blocks").select("number", "base_fee_per_gas")
    per_block_day = txs.groupBy("block_number", utc_date("block_timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(amount("receipt_gas_used")).alias("gas"),
        F.sum(amount("receipt_gas_used") * amount("receipt_effective_gas_price")).alias("paid"),
    )
    joined = per_block_day.join(blocks, per_block_day.block_number == blocks.number, "left")
    burned = F.when(
        F.col("number").isNotNull(),
        F.col("gas") * F.coalesce(amount("base_fee_per_gas"), F.lit(0).cast("decimal(38,0)")),
    ).otherwise(F.col("paid"))
    return joined.groupBy("date").agg(
        F.sum(burned.cast("decimal(38,0)")).alias("burned"),
        F.sum("transactions").alias("transactions"),
    )


def sender_fees_paid(spark: SparkSession, root: str) -> DataFrame:
    """Total gas fees paid by each sender, failed transactions included."""
    txs = read_table(spark, root, "eth_transactions")
    return txs.groupBy(F.col("from_address").alias("address")).agg(
        F.sum(amount("receipt_gas_used") * amount("receipt_effective_gas_price")).alias("fees"),
        F.count(F.lit(1)).alias("transactions"),
    )


def account_gini_by_day(
    spark: SparkSession,
    root: str,
    start: dt.date | str = ACCOUNT_START,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Daily Gini index over addresses holding more than one ether.

    Intervals are thresholded and holders of equal balances counted before
    days are generated.
    """
    intervals = _intervals(spark, root, as_of).filter(F.col("balance") > F.lit(WEI_PER_ETHER))
    return concentration.gini_of_counts(history.balance_counts(intervals, start))


def wealth_top_share_by_day(
    spark: SparkSession,
    root: str,
    start: dt.date | str = ACCOUNT_START,
    as_of: dt.date | str | None = None,
    k: int = 100,
) -> DataFrame:
    """Share of positive wealth held by the ``k`` richest addresses each day."""
    intervals = _intervals(spark, root, as_of).filter(F.col("balance") > 0)
    return concentration.top_share(history.balance_counts(intervals, start), k)


def approx_balance_quantiles(
    spark: SparkSession,
    root: str,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99, 0.999),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate percentiles of positive balances (rank error about ``1/accuracy`` of n).

    One distributed sketch aggregation over the per-address balances; no sort.
    """
    balances = ledger.ledger_balances(_ledger(spark, root)).filter(F.col("balance") > 0)
    qs = [float(q) for q in quantiles]
    values = balances.agg(
        F.percentile_approx(F.col("balance").cast("double"), qs, accuracy).alias("values")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("values").alias("balance"))
    return values.select(F.inline(pairs)).select(
        F.col("quantile").cast("double"), F.col("balance").cast("double")
    )


def approx_daily_active_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Distinct senders and receivers of value-moving traces per UTC day.

    Addresses are first made distinct per day, which partly happens before
    the shuffle, then counted. The counts are exact on quiet and busy days.
    """
    traces = read_table(spark, root, "eth_traces").filter(is_transfer_call())
    sides = traces.select(
        utc_date("block_timestamp").alias("date"),
        F.explode(F.array(F.col("from_address"), F.col("to_address"))).alias("address"),
    ).filter(F.col("address").isNotNull())
    return sides.distinct().groupBy("date").agg(F.count("*").alias("active"))


def miner_share_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day and miner: blocks mined, their share of the day's blocks, and fee income above the base fee.

    Blocks are counted from the blocks table; fee income is summed per block
    from the transactions first, so the join sees one row per block.
    """
    blocks = read_table(spark, root, "eth_blocks").select(
        "number", "miner", utc_date("timestamp").alias("date"), "base_fee_per_gas"
    )
    txs = read_table(spark, root, "eth_transactions")
    priced = F.col("receipt_gas_used").isNotNull() & F.col("receipt_effective_gas_price").isNotNull()
    per_block = txs.groupBy(F.col("block_number").alias("number")).agg(
        F.sum(F.when(priced, amount("receipt_gas_used") * amount("receipt_effective_gas_price"))).alias("paid"),
        F.sum(F.when(priced, amount("receipt_gas_used"))).alias("gas"),
    )
    base = F.coalesce(amount("base_fee_per_gas"), F.lit(0).cast("decimal(38,0)"))
    mined = blocks.join(per_block, "number", "left").select(
        "date", "miner", (F.col("paid") - base * F.col("gas")).cast("decimal(38,0)").alias("fee")
    )
    per_miner = mined.groupBy("date", "miner").agg(
        F.count(F.lit(1)).alias("blocks"), F.sum("fee").alias("fee")
    )
    day_blocks = F.sum("blocks").over(Window.partitionBy("date"))
    return per_miner.select(
        "date", "miner", "blocks", (F.col("blocks") / day_blocks).alias("share"), "fee"
    )


def address_balance_history(
    spark: SparkSession,
    root: str,
    address: str | None = None,
    start: dt.date | str = ACCOUNT_START,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Closing balance of one address on every day from its first posting to ``as_of - 1``.

    The address test is applied to each source before the ledger is built, so
    it reaches the Parquet scans and only that address's rows are read.
    Default address: the sender of the transaction with the smallest hash.
    """
    traces, txs, blocks = _tables(spark, root)
    if address is None:
        first = txs.select("hash", "from_address").orderBy("hash").first()
        address = first and first["from_address"]
    a = F.lit(address)
    transfers = ledger.transfer_postings(
        traces.filter((F.col("from_address") == a) | (F.col("to_address") == a))
    ).filter(F.col("address") == a)
    fees = ledger.sender_fee_postings(txs.filter(F.col("from_address") == a))
    mining = ledger.miner_fee_postings(txs, blocks.filter(F.col("miner") == a))
    postings = transfers.unionByName(fees).unionByName(mining)
    intervals = history.balance_intervals(history.daily_deltas(postings), _as_of(spark, root, as_of))
    return history.fill_daily(intervals, start).select("date", "balance")


def address_profiles(spark: SparkSession, root: str) -> DataFrame:
    """First and last activity, transfers, counterparties, transactions and fees of every address."""
    traces, txs, _ = _tables(spark, root)
    return profiles.address_profiles(traces, txs)


def reconcile_account_chain(spark: SparkSession, root: str) -> DataFrame:
    """Transactions that blocks or traces disagree with; run before balances are built on them."""
    traces, txs, blocks = _tables(spark, root)
    return profiles.reconcile_account_chain(blocks, txs, traces)


def holding_periods(spark: SparkSession, root: str) -> DataFrame:
    """What each address spent, matched with what it received earliest; for tax reports and holding times."""
    return lots.holding_periods(history.daily_deltas(_ledger(spark, root)))


def sender_retention_by_week(spark: SparkSession, root: str) -> DataFrame:
    """How many of each week's new senders are still active in the weeks after."""
    return usage.retention_by_week(read_table(spark, root, "eth_transactions"))


def contract_gas_profile(spark: SparkSession, root: str) -> DataFrame:
    """Gas that each called address burns itself and in the calls it makes, to find costly contracts."""
    return usage.gas_by_contract(read_table(spark, root, "eth_traces"))
