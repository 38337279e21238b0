"""How addresses and contracts are used: returning senders, and gas by contract."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def retention_by_week(transactions: DataFrame) -> DataFrame:
    """``cohort, week, senders, share``: how many of each week's new senders are active in later weeks.

    A cohort is named by the Monday of the senders' first week; ``week`` counts
    from 0 up to the last week of the table, quiet weeks included. Each sender
    is reduced to its set of weeks before the shuffle, so a busy one costs no
    more than the calendar is long.
    """
    sent = transactions.filter(F.col("from_address").isNotNull())
    weeks = sent.groupBy("from_address").agg(F.collect_set(F.date_trunc("week", "block_timestamp").cast("date")).alias("weeks"))
    active = weeks.select(F.array_min("weeks").alias("cohort"), F.explode("weeks").alias("day"))
    counts = active.groupBy("cohort", "day").agg(F.count("*").alias("senders"))
    # From here on there is one row per pair of weeks.
    last = F.max("day").over(Window.partitionBy())
    cohorts = counts.withColumn("last", last).filter(F.col("day") == F.col("cohort")).select(
        "cohort", F.col("senders").alias("members"), F.explode(F.sequence("cohort", "last", F.expr("interval 7 days"))).alias("day")
    )
    senders = F.coalesce("senders", F.lit(0))
    return cohorts.join(counts, ["cohort", "day"], "left").select(
        "cohort", (F.datediff("day", "cohort") / 7).cast("int").alias("week"), senders.alias("senders"), (senders / F.col("members")).alias("share")
    )


def gas_by_contract(traces: DataFrame) -> DataFrame:
    """``address, calls, failed, gas, own_gas`` of every called address.

    A trace's gas includes that of the calls it makes. ``own_gas`` leaves those
    out: the gas of direct children is summed up under their parent's place in
    the transaction and taken off there. Traces delivered twice count once.
    """
    place = F.coalesce("trace_address", F.lit(""))
    calls = traces.filter(F.col("transaction_hash").isNotNull()).distinct().select(
        "transaction_hash", place.alias("place"), "to_address", "trace_type", "status", F.coalesce("gas_used", F.lit(0)).alias("gas")
    )
    parent = F.regexp_replace("place", ",?[^,]*$", "")
    inner = calls.filter(F.col("place") != "").groupBy("transaction_hash", parent.alias("place")).agg(F.sum("gas").alias("inner"))
    called = calls.filter((F.col("trace_type") == "call") & F.col("to_address").isNotNull())
    return called.join(inner, ["transaction_hash", "place"], "left").groupBy(F.col("to_address").alias("address")).agg(
        F.count("*").alias("calls"),
        F.count(F.when(F.col("status") == 0, 1)).alias("failed"),
        F.sum("gas").alias("gas"),
        F.sum(F.col("gas") - F.coalesce("inner", F.lit(0))).alias("own_gas"),
    )
