"""Match what addresses spend with what they received earliest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.columns import negate


def holding_periods(deltas: DataFrame) -> DataFrame:
    """``address, acquired, spent, value``: how much of each day's receipts was spent on which day.

    ``deltas`` has an ``address``, a ``date`` and a ``balance_increment``, at
    most one row per address and day. A positive change is a lot, a negative
    one uses up the oldest lots left. ``spent`` is null for what is left at the
    end, and ``acquired`` is null for what was spent beyond all earlier lots.

    Nothing is matched in a loop. All of an address's lots are laid end to end
    on a line, and so are its covered spends, from the same starting point.
    Where a lot and a spend overlap on that line, the spend uses the lot, so
    the pieces between neighbouring ends are the result. A window partition
    holds at most two rows per day of the calendar, however busy the address.
    """
    zero = F.lit(0).cast("decimal(38,0)")
    by_day = Window.partitionBy("address").orderBy("date")
    so_far, earlier = (by_day.rowsBetween(Window.unboundedPreceding, last) for last in (Window.currentRow, -1))
    change = F.col("balance_increment")
    running = deltas.filter(change != 0).withColumn("balance", F.sum(change).over(so_far))
    # The lowest balance so far, below zero, is all that was ever spent without a lot.
    lowest = F.min(F.least("balance", zero))
    uncovered = F.coalesce(lowest.over(earlier), zero) - lowest.over(so_far)
    days = running.withColumn("uncovered", uncovered.cast("decimal(38,0)")).select(
        "address", "date", "uncovered", F.greatest(change, zero).alias("lot"), (F.greatest(negate(change), zero) - F.col("uncovered")).alias("covered")
    )
    ends = days.select("address", "date", "uncovered", "lot", "covered", F.sum("lot").over(so_far).alias("lot_end"), F.sum("covered").over(so_far).alias("spend_end"))
    line = ends.filter((F.col("lot") > 0) | (F.col("covered") > 0)).select(
        "address",
        F.when(F.col("lot") > 0, F.col("date")).alias("acquired"),
        F.when(F.col("lot") <= 0, F.col("date")).alias("spent"),
        F.when(F.col("lot") > 0, F.col("lot_end")).otherwise(F.col("spend_end")).alias("end"),
    )
    from_last = Window.partitionBy("address").orderBy(F.desc("end"))
    reached = from_last.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = line.select(
        "address",
        F.last("acquired", ignorenulls=True).over(reached).alias("acquired"),
        F.last("spent", ignorenulls=True).over(reached).alias("spent"),
        (F.col("end") - F.coalesce(F.lead("end").over(from_last), zero)).cast("decimal(38,0)").alias("value"),
    )
    unmatched = days.select("address", F.lit(None).cast("date").alias("acquired"), F.col("date").alias("spent"), F.col("uncovered").alias("value"))
    return pieces.unionByName(unmatched).filter(F.col("value") > 0)
