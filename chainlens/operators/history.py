"""Balance history: daily deltas, balance intervals, dense daily balances, holder counts.

The history of an address is stored sparsely as half-open intervals
``[date, next_date)`` over which its closing balance is constant. Dense daily
rows are generated from an interval with ``explode(sequence(...))`` inside
the task that holds it; a join of intervals with a calendar would be a
nested loop. Holder counts never densify: they are running sums
of +1/-1 events at interval boundaries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlens.functions.columns import ISSUANCE_TRACE_TYPES, utc_date


def _date(d: dt.date | str) -> F.Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d)).cast("date")


def daily_deltas(ledger: DataFrame) -> DataFrame:
    """Net change of each address per UTC day on which it has postings."""
    return ledger.groupBy("address", utc_date("block_timestamp").alias("date")).agg(
        F.sum("value").alias("balance_increment")
    )


def balance_intervals(deltas: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Running balance per address and the half-open span ``[date, next_date)`` it holds for.

    Deltas dated ``as_of`` or later are dropped, so the last span of every
    address closes at ``as_of``. Both window columns share one window spec and
    therefore one sort. After :func:`daily_deltas` an address has at most one
    row per day, so a window partition is bounded by the length of the
    calendar however hot the address.
    """
    w = Window.partitionBy("address").orderBy("date")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return deltas.filter(F.col("date") < _date(as_of)).select(
        "address",
        "date",
        F.coalesce(F.lead("date").over(w), _date(as_of)).alias("next_date"),
        F.sum("balance_increment").over(running).alias("balance"),
    )


def clip_intervals(intervals: DataFrame, start: dt.date | str) -> DataFrame:
    """Clip spans to begin no earlier than ``start`` and drop spans that become empty."""
    first = F.greatest(F.col("date"), _date(start))
    return intervals.withColumn("first", first).filter(F.col("first") < F.col("next_date"))


def fill_daily(intervals: DataFrame, start: dt.date | str) -> DataFrame:
    """Dense closing balance of every address on every day of its spans from ``start`` on.

    Balances include postings from before ``start``; only the emitted days are
    clipped.
    """
    clipped = clip_intervals(intervals, start)
    days = F.sequence(F.col("first"), F.date_sub(F.col("next_date"), 1))
    return clipped.select("address", F.explode(days).alias("date"), "balance")


def holder_counts(
    intervals: DataFrame,
    start: dt.date | str,
    threshold: int = 0,
    count_name: str = "address_count",
) -> DataFrame:
    """Number of keys with a balance strictly above ``threshold`` on each day.

    Every qualifying span contributes +1 on its first day and -1 on its
    ``next_date``; a running sum over the days that carry events gives the
    count, and each count is spread over the days up to the next event. The
    global window holds one row per event day, which the calendar bounds.
    Days with no holder are omitted.
    """
    spans = clip_intervals(intervals.filter(F.col("balance") > F.lit(threshold)), start)
    events = spans.select(
        F.inline(
            F.array(
                F.struct(F.col("first").alias("day"), F.lit(1).alias("change")),
                F.struct(F.col("next_date").alias("day"), F.lit(-1).alias("change")),
            )
        )
    )
    per_day = events.groupBy("day").agg(F.sum("change").alias("change"))
    w = Window.orderBy("day")
    running = per_day.select(
        "day",
        F.lead("day").over(w).alias("next_day"),
        F.sum("change").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("holders"),
    ).filter((F.col("holders") > 0) & F.col("next_day").isNotNull())
    return running.select(
        F.explode(F.sequence(F.col("day"), F.date_sub(F.col("next_day"), 1))).alias("date"),
        F.col("holders").cast("long").alias(count_name),
    )


def balance_counts(intervals: DataFrame, start: dt.date | str) -> DataFrame:
    """``date, balance, holders``: how many keys have each balance on each day from ``start`` on.

    Keys are counted before days are generated: every span adds one holder to
    its balance on its first day and takes it away on its ``next_date``, and a
    running sum per balance gives the count between two changes. Balances that
    many keys share therefore make one row per day, not one per key and day. A
    window partition holds at most one row per day.
    """
    spans = clip_intervals(intervals, start)
    change = F.inline(
        F.array(
            F.struct(F.col("first").alias("day"), F.lit(1).alias("change")),
            F.struct(F.col("next_date").alias("day"), F.lit(-1).alias("change")),
        )
    )
    per_day = spans.select("balance", change).groupBy("balance", "day").agg(F.sum("change").alias("change"))
    w = Window.partitionBy("balance").orderBy("day")
    running = per_day.select(
        "balance",
        "day",
        F.lead("day").over(w).alias("next_day"),
        F.sum("change").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("holders"),
    ).filter((F.col("holders") > 0) & F.col("next_day").isNotNull())
    days = F.sequence(F.col("day"), F.date_sub(F.col("next_day"), 1))
    return running.select(F.explode(days).alias("date"), "balance", "holders")


def balances_on(ledger: DataFrame, day: dt.date | str) -> DataFrame:
    """Balance of every address with postings dated on or before ``day``."""
    return (
        ledger.filter(utc_date("block_timestamp") <= _date(day))
        .groupBy("address")
        .agg(F.sum("value").alias("balance"))
    )


def daily_issuance(traces: DataFrame) -> DataFrame:
    """Wei created per UTC day by genesis allocations and mining rewards, any status."""
    return (
        traces.filter(F.col("trace_type").isin(*ISSUANCE_TRACE_TYPES))
        .groupBy(utc_date("block_timestamp").alias("date"))
        .agg(F.sum("value").alias("value"))
    )


def cumulative_by_date(daily: DataFrame, value: str, out: str) -> DataFrame:
    """Running total of a one-row-per-day series; the single window partition holds one row per day."""
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn(out, F.sum(value).over(w))


def calendar(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included; empty if ``start > end``."""
    s, e = _date(start), _date(end)
    return spark.range(1).select(
        F.explode(F.when(s <= e, F.sequence(s, e)).otherwise(F.array().cast("array<date>"))).alias("date")
    )
