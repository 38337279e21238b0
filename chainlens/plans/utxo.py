"""UTXO-chain jobs: balances per holder key, daily history, Gini index, sampling and integrity checks.

The holder key of an output or input is its address list joined with ',' in
stored order, so ``A,B`` and ``B,A`` are different holders and a multisig
output is not split between its addresses. Flat jobs read ``btc_inputs`` and
``btc_outputs``; dated jobs read the nested ``btc_transactions``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.columns import SATOSHI_PER_COIN, utc_date
from chainlens.operators import concentration, history, ledger, utxo
from chainlens.sources.sinks import storable
from chainlens.sources.tables import read_table

UTXO_START = dt.date(2009, 1, 3)


def default_as_of(spark: SparkSession, root: str) -> dt.date:
    """The day after the latest transaction time of the nested table."""
    last = (
        read_table(spark, root, "btc_transactions")
        .agg(F.max(utc_date("block_timestamp")).alias("d"))
        .first()["d"]
    )
    return (last or dt.date.today()) + dt.timedelta(days=1)


def _as_of(spark: SparkSession, root: str, as_of: dt.date | str | None) -> dt.date:
    if as_of is None:
        return default_as_of(spark, root)
    return as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)


def _flat_ledger(spark: SparkSession, root: str) -> DataFrame:
    return ledger.utxo_ledger(read_table(spark, root, "btc_inputs"), read_table(spark, root, "btc_outputs"))


def _intervals(spark: SparkSession, root: str, as_of: dt.date | str | None) -> DataFrame:
    postings = ledger.nested_utxo_ledger(read_table(spark, root, "btc_transactions"))
    return history.balance_intervals(history.daily_deltas(postings), _as_of(spark, root, as_of))


def utxo_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Signed postings from the flat tables: outputs add value, inputs subtract it."""
    return _flat_ledger(spark, root).select("address", "type", "value")


def nested_utxo_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Signed postings from the nested transactions, with the transaction's time."""
    return ledger.nested_utxo_ledger(read_table(spark, root, "btc_transactions"))


@storable
def top_utxo_balances(spark: SparkSession, root: str, k: int = 1000) -> DataFrame:
    """Richest ``(address list, script type)`` holders in satoshi; ties by address, then type."""
    balances = ledger.ledger_balances(_flat_ledger(spark, root), ("address", "type"))
    return ledger.top_balances(balances, k, ("address", "type")).select("address", "type", "balance")


def daily_utxo_balances(
    spark: SparkSession, root: str, start: dt.date | str = UTXO_START, as_of: dt.date | str | None = None
) -> DataFrame:
    """Closing balance of every holder key on every day from its first posting to ``as_of - 1``."""
    return history.fill_daily(_intervals(spark, root, as_of), start)


def daily_utxo_holder_count(
    spark: SparkSession,
    root: str,
    start: dt.date | str = UTXO_START,
    as_of: dt.date | str | None = None,
    threshold: int = SATOSHI_PER_COIN,
) -> DataFrame:
    """Number of holder keys above ``threshold`` satoshi at the end of each day (a NULL key counts once)."""
    return history.holder_counts(_intervals(spark, root, as_of), start, threshold, count_name="holders")


def _holder_days(spark: SparkSession, root: str, start, as_of) -> tuple[DataFrame, DataFrame]:
    """Dense holder rows above one coin, and the number of holders per day."""
    intervals = _intervals(spark, root, as_of)
    counts = history.holder_counts(intervals, start, SATOSHI_PER_COIN, count_name="holders")
    above = intervals.filter(F.col("balance") > F.lit(SATOSHI_PER_COIN))
    return history.fill_daily(above, start), counts


def hash_sample_holders(
    spark: SparkSession,
    root: str,
    start: dt.date | str = UTXO_START,
    as_of: dt.date | str | None = None,
    target: int = 10000,
) -> DataFrame:
    """Repeatable daily sample of about ``target`` holders of more than one coin."""
    daily, counts = _holder_days(spark, root, start, as_of)
    sampled = concentration.hash_sample(daily, counts, target)
    return sampled.select("date", "address", "balance", "bucket")


@storable
def daily_gini(
    spark: SparkSession,
    root: str,
    start: dt.date | str = UTXO_START,
    as_of: dt.date | str | None = None,
    target: int | None = 10000,
) -> DataFrame:
    """Daily Gini index of holders above one coin, over a repeatable sample on busy days.

    ``target=None`` keeps every holder.
    """
    daily, counts = _holder_days(spark, root, start, as_of)
    sampled = concentration.hash_sample(daily, counts, target)
    return concentration.gini_of_counts(concentration.count_balances(sampled)).select("date", "gini")


def daily_gini_exact(
    spark: SparkSession, root: str, start: dt.date | str = UTXO_START, as_of: dt.date | str | None = None
) -> DataFrame:
    """Exact daily Gini index over every holder above one coin, with the number of holders."""
    intervals = _intervals(spark, root, as_of).filter(F.col("balance") > F.lit(SATOSHI_PER_COIN))
    return concentration.gini_of_counts(history.balance_counts(intervals, start))


def utxo_spend_check(spark: SparkSession, root: str) -> DataFrame:
    """Inputs spending an unknown output, disagreeing with it, or sharing it with another input."""
    return utxo.spend_check(read_table(spark, root, "btc_inputs"), read_table(spark, root, "btc_outputs"))


def reconcile_utxo_views(spark: SparkSession, root: str) -> DataFrame:
    """Keys where the flat input/output tables and the nested transactions disagree."""
    return utxo.reconcile_views(
        read_table(spark, root, "btc_transactions"),
        read_table(spark, root, "btc_inputs"),
        read_table(spark, root, "btc_outputs"),
    )


def utxo_spend_depth(spark: SparkSession, root: str) -> DataFrame:
    """Length of the longest chain of spends behind each transaction."""
    return utxo.spend_depth(read_table(spark, root, "btc_inputs"), read_table(spark, root, "btc_outputs"))


def common_input_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Owner clusters of address keys that are spent together in one transaction."""
    return utxo.common_input_clusters(read_table(spark, root, "btc_inputs"))


def utxo_age_bands_by_day(
    spark: SparkSession,
    root: str,
    start: dt.date | str = UTXO_START,
    as_of: dt.date | str | None = None,
    edges: Sequence[int] = utxo.AGE_EDGES,
) -> DataFrame:
    """Number and value of unspent outputs by age in days, on every day; tells long-held from moving money."""
    inputs, outputs = read_table(spark, root, "btc_inputs"), read_table(spark, root, "btc_outputs")
    if as_of is None:
        times = inputs.select("block_timestamp").unionByName(outputs.select("block_timestamp"))
        last = times.agg(F.max("block_timestamp").cast("date")).first()[0]
        as_of = (last or dt.date.today()) + dt.timedelta(days=1)
    start, as_of = (d if isinstance(d, dt.date) else dt.date.fromisoformat(d) for d in (start, as_of))
    return utxo.age_bands(inputs, outputs, start, as_of, edges)


def owner_payments_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Who pays whom each day, by owner instead of address and without change."""
    return utxo.owner_payments(read_table(spark, root, "btc_inputs"), read_table(spark, root, "btc_outputs"))
