"""Reachability by time-respecting walks: earliest arrival, fewest hops, multi-source spread.

All three are one semi-naive iteration. ``E_h(v)`` is the earliest time at
which ``v`` can be reached by a walk of at most ``h`` edges;
``E_h(v) = min(E_{h-1}(v), min{ts(u->v) : ts >= E_{h-1}(u)})``. Only addresses
whose ``E`` improved in round ``h - 1`` can improve others in round ``h``, so
each round joins just those addresses with their outgoing edges. The loop
stops when nothing improves.

Addresses are numbered once, so rounds shuffle numbers instead of text. What is
known of an address is the union of all rounds' improvements, and the result is
one aggregation over it. A round that starts from few rows shuffles and writes
only what these offer and improve.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.functions.columns import utc_timestamp
from chainlens.sources.workdir import cut_lineage

# Stand-in for "no lower bound" on the time a walk may start.
EARLIEST = dt.datetime(1, 1, 1)

# A round that starts from at most this many rows sends them to the edges, which then need no shuffle.
MAX_BROADCAST_ROWS = 100_000

# Improvements of so many rounds are put together, so that plans stay small on long chains.
ROUNDS_PER_PART = 16


def _unique_hash(names: DataFrame) -> Callable[[str], Column]:
    """A hash that differs for all addresses of ``names``, so that joins can shuffle it instead of their text."""
    seed = 0
    while True:
        key = partial(F.xxhash64, F.lit(seed))
        if names.groupBy(key("address")).count().filter(F.col("count") > 1).isEmpty():
            return key
        seed += 1


def spread(
    edges: DataFrame,
    sources: DataFrame,
    max_hops: int | None = None,
) -> DataFrame:
    """Earliest arrivals from labelled sources, tracked per (label, address).

    ``edges``: ``from_address, to_address, block_timestamp``. ``sources``:
    ``label, address, arrival`` (the time from which walks may start).
    Returns ``label, address, first_hops, first_arrival, arrival, hops``:
    the fewest edges that reach the address and the earliest arrival among
    walks of that length, and the overall earliest arrival with the fewest
    edges that achieve it. Source rows themselves are included with 0 hops.
    """
    ends = [edges.select(F.col(end).alias("address")) for end in ("from_address", "to_address")]
    # Written before use, as the ids differ if they are worked out twice.
    names = cut_lineage(
        ends[0].union(ends[1]).union(sources.select("address")).distinct().withColumn("id", F.monotonically_increasing_id())
    )
    key = _unique_hash(names)
    steps = cut_lineage(
        edges.filter(F.col("from_address").isNotNull() & F.col("to_address").isNotNull())
        .select(key("from_address").alias("from_key"), key("to_address").alias("to_key"), F.col("block_timestamp").alias("ts"))
        .join(names.select(key("address").alias("from_key"), F.col("id").alias("source")), "from_key")
        .join(names.select(key("address").alias("to_key"), F.col("id").alias("target")), "to_key")
        .select("source", "target", "ts")
    )
    no_time = F.lit(None).cast("timestamp")
    improved = cut_lineage(
        sources.join(names, "address").select("label", "id", "arrival", no_time.alias("old"), F.lit(0).cast("long").alias("hops"))
    )
    known = improved.drop("old")
    h = 0
    while max_hops is None or h < max_hops:
        rows = improved.count()
        if rows == 0:
            break
        h += 1
        changed = improved.select("label", F.col("id").alias("source"), "arrival", "old")
        if rows <= MAX_BROADCAST_ROWS:
            changed = F.broadcast(changed)
        # Edges from the old arrival on were followed when that was found.
        offers = (
            changed.join(steps, "source")
            .filter((F.col("ts") >= F.col("arrival")) & (F.col("old").isNull() | (F.col("ts") < F.col("old"))))
            .select("label", F.col("target").alias("id"), F.col("ts").alias("new"))
        )
        rivals = known
        # Few offers compete with few known arrivals; only those are shuffled.
        if rows <= MAX_BROADCAST_ROWS:
            offers = cut_lineage(offers.groupBy("label", "id").agg(F.min("new").alias("new")))
            if offers.count() <= MAX_BROADCAST_ROWS:
                rivals = known.join(F.broadcast(offers.select("label", "id")), ["label", "id"], "left_semi")
        improved = cut_lineage(
            offers.withColumn("old", no_time)
            .unionByName(rivals.select("label", "id", no_time.alias("new"), F.col("arrival").alias("old")))
            .groupBy("label", "id")
            .agg(F.min("new").alias("arrival"), F.min("old").alias("old"))
            .filter(F.col("arrival").isNotNull() & (F.col("old").isNull() | (F.col("arrival") < F.col("old"))))
            .select("label", "id", "arrival", "old", F.lit(h).cast("long").alias("hops"))
        )
        known = known.unionByName(improved.drop("old"))
        if h % ROUNDS_PER_PART == 0:
            known = cut_lineage(known.repartition("id"))
    best = known.groupBy("label", "id").agg(
        F.min(F.struct("hops", "arrival")).alias("first"), F.min(F.struct("arrival", "hops")).alias("earliest")
    )
    return best.join(names, "id").select(
        "label", "address",
        F.col("first.hops").alias("first_hops"),
        F.col("first.arrival").alias("first_arrival"),
        F.col("earliest.arrival").alias("arrival"),
        F.col("earliest.hops").alias("hops"),
    )


def single_source(edges: DataFrame, source: str, since: dt.datetime | None = None, max_hops: int | None = None) -> DataFrame:
    """:func:`spread` from one address; the source itself is left out of the result."""
    spark = edges.sparkSession
    sources = spark.range(1).select(
        F.lit("").alias("label"), F.lit(source).alias("address"), utc_timestamp(since or EARLIEST).alias("arrival")
    )
    out = spread(edges, sources, max_hops)
    return out.filter(F.col("address") != F.lit(source)).drop("label")
