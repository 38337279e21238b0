"""Account-chain addresses summarised, and the chain's tables checked against each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions.columns import amount, is_transfer_call


def address_profiles(traces: DataFrame, transactions: DataFrame) -> DataFrame:
    """What every address sent, received, paid and whom it dealt with.

    Rows are summed per pair of addresses first and per address then. That
    makes the count of counterparties exact without holding any set of them,
    and no address is too busy for a task.
    """
    none, no_amount = F.lit(0).cast("long"), amount(F.lit(0))

    def side(mine: str, other: str, incoming: bool) -> F.Column:
        one, value = F.lit(1).cast("long"), F.coalesce("value", no_amount)
        counts = {"transfers_in": none, "received": no_amount, "transfers_out": none, "sent": no_amount}
        counts |= {"transfers_in": one, "received": value} if incoming else {"transfers_out": one, "sent": value}
        return F.struct(F.col(mine).alias("address"), F.col(other).alias("other"), *(c.alias(name) for name, c in counts.items()))

    sides = F.array(side("to_address", "from_address", True), side("from_address", "to_address", False))
    transfers = traces.filter(is_transfer_call()).select("block_timestamp", F.inline(sides)).withColumns({"transactions": none, "fees": no_amount})
    fee = F.coalesce(amount("receipt_gas_used") * amount("receipt_effective_gas_price"), no_amount)
    paid = transactions.select(
        "block_timestamp",
        F.col("from_address").alias("address"),
        F.lit(None).cast("string").alias("other"),
        *(c.alias(name) for c, name in ((none, "transfers_in"), (no_amount, "received"), (none, "transfers_out"), (no_amount, "sent"))),
        F.lit(1).cast("long").alias("transactions"),
        amount(fee).alias("fees"),
    )
    totals = ["transfers_in", "received", "transfers_out", "sent", "transactions", "fees"]
    per_pair = (
        transfers.unionByName(paid)
        .filter(F.col("address").isNotNull())
        .groupBy("address", "other")
        .agg(F.min("block_timestamp").alias("first_seen"), F.max("block_timestamp").alias("last_seen"), *(F.sum(c).alias(c) for c in totals))
    )
    profiles = per_pair.groupBy("address").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count(F.when(F.col("other") != F.col("address"), 1)).alias("counterparties"),
        *(F.sum(c).alias(c) for c in totals),
    )
    amounts = {c: F.col(c).cast("decimal(38,0)") for c in ("received", "sent", "fees")}
    return profiles.withColumns(amounts).select(
        "address", "first_seen", "last_seen", "transfers_in", "received", "transfers_out", "sent", "counterparties", "transactions", "fees"
    )


def reconcile_account_chain(blocks: DataFrame, transactions: DataFrame, traces: DataFrame) -> DataFrame:
    """``transaction_hash, problem`` for every way in which a transaction disagrees with blocks or traces.

    Transactions and traces are tagged, put together by hash and reduced to a
    few facts. The facts are smallest and largest values, which are equal only
    if all values are, so no transaction's traces are ever held together.
    Traces are first counted by the digest of their whole row; that finds
    repeated ones and spreads a transaction with very many traces.

    Where a transaction hash or block number occurs twice, a problem of one of
    the rows is a problem of the hash. Rows without a hash are left out.
    """
    times = blocks.groupBy(F.col("number").alias("block_number")).agg(F.min("timestamp").alias("earliest"), F.max("timestamp").alias("latest"))

    def facts(sender: str, block: str, status: str) -> F.Column:
        return F.struct(F.col(sender).alias("sender"), F.col("value").alias("value"), F.col(block).alias("block"), F.col(status).alias("status"))

    time = F.col("block_timestamp")
    own = facts("from_address", "block_number", "receipt_status")
    no_block = F.col("earliest").isNull()
    known = transactions.join(times, "block_number", "left").select(
        F.col("hash").alias("transaction_hash"),
        own.alias("own"),
        no_block.alias("no_block"),
        (~no_block & ~(time.eqNullSafe(F.col("earliest")) & time.eqNullSafe(F.col("latest")))).alias("block_time"),
    )
    whole = [F.col(c) for c in traces.columns]
    root = F.when(F.col("trace_address").isNull(), facts("from_address", "block_number", "status"))
    rows = traces.select("transaction_hash", root.alias("root"), F.xxhash64(*whole).alias("d1"), F.xxhash64(F.lit(1), *_marked(whole)).alias("d2"))
    seen = rows.groupBy("transaction_hash", "d1", "d2").agg(F.max("root").alias("root"), (F.count("*") > 1).alias("repeated_trace")).drop("d1", "d2")

    tagged = known.unionByName(seen.withColumn("traced", F.lit(True)), allowMissingColumns=True).filter(F.col("transaction_hash").isNotNull())
    flags = {c: F.coalesce(F.max(c), F.lit(False)).alias(c) for c in ("no_block", "block_time", "repeated_trace", "traced")}
    ends = [f(c).alias(f"{name}_{c}") for c in ("own", "root") for name, f in (("least", F.min), ("most", F.max))]
    judged = tagged.groupBy("transaction_hash").agg(*flags.values(), *ends)
    in_table, has_root = F.col("least_own").isNotNull(), F.col("least_root").isNotNull()
    same = reduce(lambda a, b: a & b, (F.col("least_own").eqNullSafe(F.col(c)) for c in ("most_own", "least_root", "most_root")))
    problems = {
        "no_block": F.col("no_block"),
        "block_time": F.col("block_time"),
        "no_root_trace": in_table & ~has_root,
        "root_differs": in_table & has_root & ~same,
        "repeated_trace": F.col("repeated_trace"),
        "unknown_transaction": F.col("traced") & ~in_table,
    }
    found = F.array_compact(F.array(*(F.when(test, F.lit(name)) for name, test in problems.items())))
    return judged.select("transaction_hash", F.explode(found).alias("problem"))


def _marked(columns: list[F.Column]) -> list[F.Column]:
    """Columns with marks for nulls, which hashing alone skips."""
    return [x for c in columns for x in (c.isNull(), c)]
