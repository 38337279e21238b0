"""Round trips: transfers that soon lead back to the address they started from.

A walk away from an address leaves a gap between the place it has reached and
the address it must return to. A gap that one edge closes is a round trip.
Each length lengthens the walks by one edge, at the end of the gap that fewer
edges touch: onward from the place reached, or backward from the place to
return to. So a busy address is passed through edge by edge of its quiet
neighbours, and its incoming edges are never paired with all its outgoing
ones. Addresses that already have a shorter round trip take no further part.
Parallel edges of one moment are one row with a count.

Every walk belongs to the era (a span as long as the window) of its first
edge, so its other edges lie in the same era or the next one. All joins
include the era: a busy address is spread over as many groups as the history
has eras, and only edges that are close in time meet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.sources.workdir import cut_lineage

MICROSECOND = dt.timedelta(microseconds=1)


def _numbered(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``address, id`` of every address that both sends and receives, and the counted edges between them by id."""
    edges = edges.filter(F.col("block_timestamp").isNotNull() & (F.col("from_address") != F.col("to_address")))
    senders = edges.select(F.col("from_address").alias("address")).distinct()
    receivers = edges.select(F.col("to_address").alias("address")).distinct()
    # Written before use, as the ids differ if they are worked out twice.
    names = cut_lineage(senders.join(receivers, "address", "left_semi").withColumn("id", F.monotonically_increasing_id()))
    counted = (
        edges.join(names.select(F.col("address").alias("from_address"), F.col("id").alias("source")), "from_address")
        .join(names.select(F.col("address").alias("to_address"), F.col("id").alias("target")), "to_address")
        .groupBy("source", "target", F.unix_micros("block_timestamp").alias("ts"))
        .agg(F.count(F.lit(1)).alias("ways"))
    )
    return names, counted


def _steps(edges: DataFrame, span: int) -> DataFrame:
    """Edges for walks of each era, with the number of edges that leave their target (``onward``) and enter their source (``inward``).

    ``opens`` marks edges of the era itself, with which its walks may start.
    Edges without an edge before or after them are on no round trip.
    """
    era = F.floor(F.col("ts") / F.lit(max(span, 1))).cast("long")
    steps = edges.withColumn("own", era).withColumn("era", F.explode(F.array(F.col("own"), F.col("own") - 1)))
    leaving = steps.groupBy("era", F.col("source").alias("target")).agg(F.count(F.lit(1)).alias("onward"))
    entering = steps.groupBy("era", F.col("target").alias("source")).agg(F.count(F.lit(1)).alias("inward"))
    steps = steps.join(leaving, ["era", "target"]).join(entering, ["era", "source"])
    return steps.select("era", "source", "target", "ts", "ways", "onward", "inward", (F.col("own") == F.col("era")).alias("opens"))


def _lengthened(gaps: DataFrame, steps: DataFrame) -> DataFrame:
    """Walks with one more edge, added at the end of their gap that fewer edges touch."""
    fits = F.col("ts").between(F.col("since"), F.col("until"))
    n = (F.col("n") * F.col("ways")).alias("n")
    after = steps.select("era", F.col("source").alias("here"), "target", "ts", "ways", F.col("onward").alias("next_onward"))
    before = steps.select("era", F.col("target").alias("there"), "source", "ts", "ways", F.col("inward").alias("next_inward"))
    onward = gaps.filter(F.col("onward") <= F.col("inward")).join(after, ["era", "here"]).filter(fits)
    backward = gaps.filter(F.col("onward") > F.col("inward")).join(before, ["era", "there"]).filter(fits)
    return onward.select(
        "era", "address", "first", F.col("target").alias("here"), F.col("ts").alias("since"), "there", "until",
        F.col("next_onward").alias("onward"), "inward", n,
    ).unionByName(
        backward.select(
            "era", "address", "first", "here", "since", F.col("source").alias("there"), F.col("ts").alias("until"),
            "onward", F.col("next_inward").alias("inward"), n,
        )
    )


def round_trips(edges: DataFrame, max_edges: int = 4, window: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """``address, edges, trips, first_sent`` for every address that has a round trip.

    ``edges``: ``from_address, to_address, block_timestamp``; rows without one
    of these, and edges from an address to itself, are ignored. A round trip
    has 2 to ``max_edges`` edges in time order (equal times connect), the last
    one at most ``window`` after the first. ``edges`` is the fewest of any round
    trip of the address, ``trips`` counts those of that length, and
    ``first_sent`` is when the earliest of them starts.
    """
    if max_edges < 2 or window < dt.timedelta(0):
        raise ValueError("round trips need at least two edges and a window that is not negative")
    span = window // MICROSECOND
    names, counted = _numbered(edges)
    steps = cut_lineage(_steps(counted, span))
    gaps = steps.filter("opens").select(
        "era", F.col("source").alias("address"), F.col("ts").alias("first"), F.col("target").alias("here"), F.col("ts").alias("since"),
        F.col("source").alias("there"), (F.col("ts") + span).alias("until"), "onward", "inward", F.col("ways").alias("n"),
    )
    last = steps.select("era", F.col("source").alias("here"), F.col("target").alias("there"), "ts", "ways")
    found = []
    for length in range(2, max_edges + 1):
        if length > 2:
            gaps = _lengthened(gaps.join(found[-1].select(F.col("id").alias("address")), "address", "left_anti"), steps)
            if length < max_edges:
                gaps = cut_lineage(gaps)
        found.append(
            cut_lineage(
                gaps.join(last, ["era", "here", "there"])
                .filter(F.col("ts").between(F.col("since"), F.col("until")))
                .groupBy(F.col("address").alias("id"))
                .agg(F.lit(length).alias("edges"), F.sum(F.col("n") * F.col("ways")).alias("trips"), F.min("first").alias("first"))
            )
        )
    out = found[0]
    for trips in found[1:]:
        out = out.unionByName(trips)
    return out.join(names, "id").select("address", "edges", "trips", F.timestamp_micros("first").alias("first_sent"))
