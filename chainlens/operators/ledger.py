"""Double-entry ledgers of account and UTXO chains, and balances from them.

A ledger is a bag of signed postings ``(address, value[, block_timestamp])``
in base units. Every balance, daily history and concentration measure in the
library is an aggregate over one of these ledgers, so the posting rules live
here and only here.

Account chain rules:

* a successful trace whose call type moves value credits its receiver and
  debits its sender; each side is skipped where its address is NULL;
* every transaction's sender pays ``gas_used * effective_gas_price``;
* the block's miner receives ``gas_used * (price - base_fee)``; the base fee
  itself is burned, so the ledger does not sum to zero. A transaction whose
  block is unknown is charged but pays no miner.

UTXO chain rules: outputs credit their address list, inputs debit it; the key
is the list joined in stored order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions.columns import address_key, amount, is_transfer_call, negate

LEDGER_COLUMNS = ("address", "value", "block_timestamp")


def transfer_postings(traces: DataFrame) -> DataFrame:
    """Both sides of every value-moving trace, from a single scan.

    Each eligible trace emits its credit and its debit through one
    ``inline(array(...))`` generator instead of scanning the traces twice.
    """
    sides = F.array(
        F.struct(F.col("to_address").alias("address"), F.col("value").alias("value")),
        F.struct(F.col("from_address").alias("address"), negate(F.col("value")).alias("value")),
    )
    return (
        traces.filter(is_transfer_call())
        .select(F.inline(sides), F.col("block_timestamp"))
        .filter(F.col("address").isNotNull())
    )


def sender_fee_postings(transactions: DataFrame) -> DataFrame:
    """The sender of every transaction pays gas used times effective price.

    Failed transactions pay too. A NULL product gives no posting.
    """
    fee = amount("receipt_gas_used") * amount("receipt_effective_gas_price")
    return transactions.select(
        F.col("from_address").alias("address"),
        negate(fee).alias("value"),
        F.col("block_timestamp"),
    ).filter(F.col("value").isNotNull())


def block_fee_totals(transactions: DataFrame) -> DataFrame:
    """Per block: total ``gas_used * price`` and total gas of priced transactions.

    Summing per block before the join with blocks turns a join of every
    transaction into a join of one row per block; the miner's income is then
    ``paid - base_fee * gas`` exactly, because decimal arithmetic distributes.
    """
    priced = transactions.filter(
        F.col("receipt_gas_used").isNotNull() & F.col("receipt_effective_gas_price").isNotNull()
    )
    return priced.groupBy("block_number", "block_timestamp").agg(
        F.sum(amount("receipt_gas_used") * amount("receipt_effective_gas_price")).alias("paid"),
        F.sum(amount("receipt_gas_used")).alias("gas"),
    )


def miner_fee_postings(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """The miner of each block receives the part of the fees above the base fee.

    One posting per block (and block timestamp). Transactions whose block is
    missing from ``blocks`` drop out of the inner join and pay no miner.
    """
    totals = block_fee_totals(transactions)
    miners = blocks.select(
        F.col("number").alias("block_number"),
        F.col("miner"),
        F.coalesce(amount("base_fee_per_gas"), F.lit(0).cast("decimal(38,0)")).alias("base_fee"),
    )
    return totals.join(miners, "block_number", "inner").select(
        F.col("miner").alias("address"),
        (F.col("paid") - F.col("base_fee") * F.col("gas")).cast("decimal(38,0)").alias("value"),
        F.col("block_timestamp"),
    )


def account_ledger(traces: DataFrame, transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """All postings of the account chain: transfers, sender fees and miner fees."""
    return (
        transfer_postings(traces)
        .unionByName(sender_fee_postings(transactions))
        .unionByName(miner_fee_postings(transactions, blocks))
    )


def utxo_ledger(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Signed postings from flat input and output tables, keyed by address list and type."""
    credits = outputs.select(
        address_key("addresses").alias("address"), F.col("type"), F.col("value")
    )
    debits = inputs.select(
        address_key("addresses").alias("address"), F.col("type"), negate(F.col("value")).alias("value")
    )
    return credits.unionByName(debits)


def nested_utxo_ledger(transactions: DataFrame) -> DataFrame:
    """Signed postings from nested transaction rows, with the transaction's time.

    Both arrays are turned into postings by one generator over one scan; NULL
    arrays count as empty. Only the ``addresses`` and ``value`` fields of the
    elements are read (``outputs.value`` style extraction lets the Parquet
    reader prune the other element fields, which a lambda over whole elements
    would not).
    """
    empty = F.array().cast("array<struct<address:string,value:decimal(38,0)>>")

    def side(arr: str, sign) -> F.Column:
        pairs = F.arrays_zip(F.col(f"{arr}.addresses").alias("a"), F.col(f"{arr}.value").alias("v"))
        return F.coalesce(
            F.transform(pairs, lambda p: F.struct(address_key(p["a"]).alias("address"), sign(p["v"]).alias("value"))),
            empty,
        )

    postings = F.concat(side("outputs", lambda v: v), side("inputs", negate))
    return transactions.select(F.inline(postings), F.col("block_timestamp"))


def ledger_balances(ledger: DataFrame, keys: tuple[str, ...] = ("address",)) -> DataFrame:
    """Net position per key: exact sum of its postings.

    Partial aggregation before the shuffle absorbs hot addresses: each task
    sends one partial sum per key it has seen.
    """
    return ledger.groupBy(*keys).agg(F.sum("value").alias("balance"))


def top_balances(balances: DataFrame, k: int, tie_keys: tuple[str, ...] = ("address",)) -> DataFrame:
    """The ``k`` largest balances, ties broken by the given keys ascending, NULLs last.

    Planned as ``TakeOrderedAndProject``: each task keeps its own top ``k`` and
    only those rows reach the final merge.
    """
    order = [F.col("balance").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_keys]
    return balances.orderBy(*order).limit(int(k))
