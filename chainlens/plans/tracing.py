"""Fund-tracing jobs: transfer edges, hubs, time-respecting walks and reachability.

The transfer graph of the Zilliqa-like chain is the union of its transactions
and contract transitions; the account chain's graph is its traces. When no
start or end address is given, a job traces from the busiest sender to the
busiest receiver other than it (most edge rows, ties to the smaller address),
which Spark finds with one aggregation each.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.columns import is_transfer_call, utc_timestamp
from chainlens.operators import paths, rank, reach
from chainlens.operators import round_trips as trips
from chainlens.sources.sinks import storable
from chainlens.sources.tables import read_table

MAX_FAN_OUT = 50
MAX_EDGES = 4


def zil_edges(spark: SparkSession, root: str) -> DataFrame:
    return paths.transfer_edges(read_table(spark, root, "zil_transactions"), read_table(spark, root, "zil_transitions"))


def eth_edges(spark: SparkSession, root: str) -> DataFrame:
    return paths.trace_edges(read_table(spark, root, "eth_traces"))


# Stands for an address where a table has none; no address is empty.
NOBODY = ""


def busiest_sender(edges: DataFrame) -> str:
    """The sender with the most edge rows, ties to the smaller address; empty without edges."""
    row = (
        edges.filter(F.col("from_address").isNotNull())
        .groupBy("from_address")
        .count()
        .orderBy(F.col("count").desc(), F.col("from_address").asc())
        .first()
    )
    return row["from_address"] if row else NOBODY


def busiest_receiver(edges: DataFrame, other_than: str) -> str:
    """The receiver with the most edge rows other than ``other_than``, ties to the smaller address; empty if there is none."""
    row = (
        edges.filter(F.col("to_address").isNotNull() & (F.col("to_address") != F.lit(other_than)))
        .groupBy("to_address")
        .count()
        .orderBy(F.col("count").desc(), F.col("to_address").asc())
        .first()
    )
    return row["to_address"] if row else NOBODY


def _endpoints(edges: DataFrame, start: str | None, end: str | None) -> tuple[str, str]:
    start = start if start is not None else busiest_sender(edges)
    end = end if end is not None else busiest_receiver(edges, start)
    return start, end


def _render_tx(tx: Column, to: Column) -> Column:
    return F.concat(F.lit(" --(tx "), F.substring(tx, 1, 5), F.lit("..)--> "), to)


def transfer_edges(spark: SparkSession, root: str) -> DataFrame:
    """One edge per transaction and per contract transition, repeats kept."""
    return zil_edges(spark, root)


def high_fan_out_addresses(spark: SparkSession, root: str, max_fan_out: int = MAX_FAN_OUT) -> DataFrame:
    """Hub senders: more than ``max_fan_out`` outgoing edge rows over all time."""
    return paths.high_fan_out(zil_edges(spark, root), max_fan_out)


def _walks(edges: DataFrame, later: DataFrame, start: str, end: str, limit: int) -> DataFrame:
    """The first ``limit`` walks of one to four edges by (hops, path), found length by length."""
    later = paths.edges_between(edges, later, start, end, MAX_EDGES)
    weights = paths.completion_weights(later, end, MAX_EDGES - 1)
    parts = [
        paths.first_walks(edges, later, start, end, length, limit, _render_tx, weights).select(
            F.lit(length - 1).cast("long").alias("hops"), "path", "weight"
        )
        for length in range(1, MAX_EDGES + 1)
    ]
    walks = parts[0]
    for part in parts[1:]:
        walks = walks.unionByName(part)
    return paths.expand_weighted(walks, limit).orderBy(F.col("hops").asc(), F.col("path").asc()).limit(int(limit))


def _render_arrow(tx: Column, to: Column) -> Column:
    return F.concat(F.lit(" -> "), to)


@storable
def bounded_paths(
    spark: SparkSession,
    root: str,
    start: str | None = None,
    end: str | None = None,
    max_fan_out: int = MAX_FAN_OUT,
    limit: int = 1000,
) -> DataFrame:
    """Shortest walks of one to four transfers; edges after the first may not leave a hub."""
    edges = zil_edges(spark, root)
    start, end = _endpoints(edges, start, end)
    later = paths.without_hub_senders(edges, paths.high_fan_out(edges, max_fan_out))
    return _walks(edges, later, start, end, limit)


def unpruned_bounded_paths(
    spark: SparkSession, root: str, start: str | None = None, end: str | None = None, limit: int = 1000
) -> DataFrame:
    """Shortest walks of one to four transfers, hubs allowed."""
    edges = zil_edges(spark, root)
    start, end = _endpoints(edges, start, end)
    return _walks(edges, edges, start, end, limit)


def walk_counts_by_length(
    spark: SparkSession,
    root: str,
    start: str | None = None,
    end: str | None = None,
    max_hops: int = MAX_EDGES - 1,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Exact number of walks per length, with and without hub pruning, counted without enumerating them."""
    edges = zil_edges(spark, root)
    start, end = _endpoints(edges, start, end)
    later = paths.without_hub_senders(edges, paths.high_fan_out(edges, max_fan_out))
    between = [paths.edges_between(edges, e, start, end, max_hops + 1) for e in (edges, later)]
    plain, pruned = (paths.count_walks(edges, e, start, end, max_hops + 1) for e in between)

    def per_length(frames: list[DataFrame], name: str) -> DataFrame:
        rows = [f.select(F.lit(h).cast("long").alias("hops"), F.col("walks").cast("long").alias(name)) for h, f in enumerate(frames)]
        out = rows[0]
        for r in rows[1:]:
            out = out.unionByName(r)
        return out

    return per_length(plain, "walks").join(per_length(pruned, "pruned_walks"), "hops")


@storable
def fixed_length_paths(
    spark: SparkSession, root: str, start: str | None = None, end: str | None = None, limit: int = 100
) -> DataFrame:
    """Walks of exactly four traces between two addresses.

    Addresses and ``trace_address`` come from the fourth edge and the time
    from the third, the last one before the walk arrives. Arguments are
    lower-cased; edge addresses compare as stored.
    """
    edges = eth_edges(spark, root)
    start, end = _endpoints(edges, start, end)
    start, end = start.lower(), end.lower()
    later = paths.edges_between(edges, edges, start, end, MAX_EDGES)
    walks = paths.first_walks(edges, later, start, end, MAX_EDGES, limit, _render_arrow)
    return (
        paths.expand_weighted(walks, limit)
        .select(
            F.lit(MAX_EDGES - 1).cast("long").alias("hops"),
            F.col("last_from").alias("from_address"),
            F.lit(end).alias("to_address"),
            F.col("last_trace_address").alias("trace_address"),
            F.col("prev_ts").alias("block_timestamp"),
            "path",
        )
        .orderBy(
            F.col("path").asc_nulls_last(),
            F.col("block_timestamp").asc_nulls_last(),
            F.col("trace_address").asc_nulls_last(),
        )
        .limit(int(limit))
    )


def earliest_arrival_times(
    spark: SparkSession, root: str, source: str | None = None, since: dt.datetime | None = None
) -> DataFrame:
    """Earliest time each address can be reached from ``source``, and the fewest edges achieving it."""
    edges = zil_edges(spark, root)
    source = source if source is not None else busiest_sender(edges)
    out = reach.single_source(edges, source, since)
    return out.select("address", "arrival", "hops")


def hop_distance_from_source(
    spark: SparkSession, root: str, source: str | None = None, max_hops: int | None = None
) -> DataFrame:
    """Fewest time-respecting traces from ``source`` to each address, and the earliest arrival at that length."""
    edges = eth_edges(spark, root)
    source = (source if source is not None else busiest_sender(edges)).lower()
    out = reach.single_source(edges, source, None, max_hops)
    return out.select("address", F.col("first_hops").alias("hops"), "first_arrival")


def _top_senders(edges: DataFrame, n: int) -> list[str]:
    rows = (
        edges.groupBy("from_address").count().orderBy(F.col("count").desc(), F.col("from_address").asc()).limit(n)
    ).collect()
    return [r["from_address"] for r in rows]


def reachable_within_window(
    spark: SparkSession,
    root: str,
    seeds: Sequence[str] | None = None,
    window_start: dt.datetime | None = None,
    window_end: dt.datetime | None = None,
) -> DataFrame:
    """Addresses reachable from any seed by traces inside the window, with the seed reaching them first.

    Ties between seeds go to the smallest seed. Default seeds: the three
    busiest senders; default window: all time.
    """
    edges = eth_edges(spark, root)
    if window_start is not None:
        edges = edges.filter(F.col("block_timestamp") >= utc_timestamp(window_start))
    if window_end is not None:
        edges = edges.filter(F.col("block_timestamp") <= utc_timestamp(window_end))
    seeds = [s.lower() for s in (seeds if seeds is not None else _top_senders(edges, 3))]
    labels = spark.createDataFrame([(s, s) for s in sorted(set(seeds))], "label string, address string")
    sources = labels.withColumn("arrival", utc_timestamp(window_start or reach.EARLIEST))
    out = reach.spread(edges, sources).filter(~F.col("address").isin(*seeds))
    best = out.groupBy("address").agg(F.min(F.struct("arrival", "label")).alias("best"))
    return best.select("address", F.col("best.label").alias("seed"), F.col("best.arrival").alias("arrival"))


def approx_top_receivers(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Heaviest receivers of transfer-graph edges.

    The counts are exact (a partially aggregated group-by, then a top-k merge),
    which meets any error bound an estimate would be held to.
    """
    edges = zil_edges(spark, root)
    counts = edges.groupBy(F.col("to_address").alias("address")).agg(F.count(F.lit(1)).alias("edges"))
    return counts.orderBy(F.col("edges").desc(), F.col("address").asc_nulls_last()).limit(int(k))


def transfer_rank(spark: SparkSession, root: str, damping: float = 0.85) -> DataFrame:
    """Rank of every transfer-graph address by how much traffic leads to it, directly or through others."""
    return rank.transfer_rank(zil_edges(spark, root), damping)


def round_trips(
    spark: SparkSession, root: str, max_edges: int = MAX_EDGES, window: dt.timedelta = dt.timedelta(days=7)
) -> DataFrame:
    """Transfer-graph addresses whose transfers lead back to them within ``window``, a sign of wash trading."""
    return trips.round_trips(zil_edges(spark, root), max_edges, window)


def taint_flow(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    """Share of the value each direct receiver got from a flagged source that it passed on later.

    For every address that received value-moving traces from ``source``:
    ``tainted`` is the value received from it, ``forwarded`` the value the
    address sent on (to anyone) at or after its first tainted receipt, and
    ``share = min(forwarded, tainted) / tainted``. Default source: the busiest
    sender.
    """
    traces = read_table(spark, root, "eth_traces").filter(is_transfer_call())
    if source is None:
        source = busiest_sender(paths.trace_edges(traces))
    source = source.lower()
    received = (
        traces.filter((F.col("from_address") == F.lit(source)) & F.col("to_address").isNotNull())
        .filter(F.col("to_address") != F.lit(source))
        .groupBy(F.col("to_address").alias("address"))
        .agg(F.sum("value").alias("tainted"), F.min("block_timestamp").alias("first_tainted"))
    )
    sent = traces.select(
        F.col("from_address").alias("address"), F.col("value"), F.col("block_timestamp")
    ).join(received.select("address", "first_tainted"), "address").filter(
        F.col("block_timestamp") >= F.col("first_tainted")
    ).groupBy("address").agg(F.sum("value").alias("forwarded"))
    out = received.join(sent, "address", "left").select(
        "address",
        "tainted",
        F.coalesce(F.col("forwarded"), F.lit(0).cast("decimal(38,0)")).alias("forwarded"),
    )
    share = F.when(
        F.col("tainted") > 0,
        F.least(F.col("forwarded"), F.col("tainted")).cast("double") / F.col("tainted").cast("double"),
    )
    return out.select("address", "tainted", "forwarded", share.alias("share"))
