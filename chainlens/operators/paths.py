"""Time-respecting walks through transfer graphs.

A walk is a sequence of edges ``e1..eL`` where each edge leaves the receiver
of the previous one no earlier than it (equal times connect). Revisits are
allowed and parallel edges are separate walks.

Walks grow geometrically with their length, so the enumeration is pruned
exactly before it runs: a backward pass computes, for every address ``v`` and
number of remaining edges ``k``, the latest time ``B_k(v)`` at which a
``k``-edge walk from ``v`` to the target can still start. A partial walk
standing at ``v`` at time ``t`` can be completed in ``k`` edges exactly when
``B_k(v) >= t``. Only completable partial walks are kept, so the work of the
forward pass is bounded by the number of complete walks, not by the
neighbourhood of the start. Counting walks uses no enumeration at all: a
per-edge dynamic program whose inner step is a time-ordered prefix sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.sources.workdir import cut_lineage

EDGE_COLUMNS = ("transaction_id", "block_number", "block_timestamp", "from_address", "to_address")


def transfer_edges(transactions: DataFrame, transitions: DataFrame) -> DataFrame:
    """One edge list from transactions and contract transitions; every row is an edge."""
    tx = transactions.select(
        F.col("id").alias("transaction_id"),
        "block_number",
        "block_timestamp",
        F.col("sender").alias("from_address"),
        F.col("to_addr").alias("to_address"),
    )
    tr = transitions.select(
        "transaction_id",
        "block_number",
        "block_timestamp",
        F.col("addr").alias("from_address"),
        F.col("recipient").alias("to_address"),
    )
    return tx.unionByName(tr)


def trace_edges(traces: DataFrame) -> DataFrame:
    """Edges of the account chain: every trace with both addresses, any status or value."""
    return traces.filter(F.col("from_address").isNotNull() & F.col("to_address").isNotNull()).select(
        F.col("transaction_hash").alias("transaction_id"),
        "block_number",
        "block_timestamp",
        "from_address",
        "to_address",
        "trace_address",
    )


def high_fan_out(edges: DataFrame, max_fan_out: int) -> DataFrame:
    """Senders with strictly more than ``max_fan_out`` outgoing edge rows (not distinct receivers)."""
    return (
        edges.groupBy(F.col("from_address").alias("address"))
        .agg(F.count(F.lit(1)).alias("out_edges"))
        .filter(F.col("out_edges") > int(max_fan_out))
    )


def without_hub_senders(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """Edges that do not leave a hub, as a ``left_anti`` join (not a left join plus ``IS NULL``)."""
    return edges.join(hubs.select(F.col("address").alias("from_address")), "from_address", "left_anti")


def latest_starts(edges: DataFrame, end: str, steps: int) -> list[DataFrame]:
    """``B_1 .. B_steps``: per address, the latest start time of a k-edge walk to ``end``.

    Each step joins the edges with the previous step's (address, latest) table
    on the receiver and keeps edges no later than it; each result has one row
    per address and is checkpointed.
    """
    out: list[DataFrame] = []
    prev = (
        edges.filter(F.col("to_address") == F.lit(end))
        .groupBy(F.col("from_address").alias("address"))
        .agg(F.max("block_timestamp").alias("latest"))
    )
    prev = cut_lineage(prev)
    out.append(prev)
    for _ in range(steps - 1):
        nxt = (
            edges.join(prev, edges.to_address == prev.address)
            .filter(F.col("block_timestamp") <= F.col("latest"))
            .groupBy(F.col("from_address").alias("address"))
            .agg(F.max("block_timestamp").alias("latest"))
        )
        prev = cut_lineage(nxt)
        out.append(prev)
    return out


def latest_within(bounds: list[DataFrame]) -> list[DataFrame]:
    """``C_m = max(B_1 .. B_m)``: latest start of a walk of at most ``m`` edges."""
    out: list[DataFrame] = []
    acc: DataFrame | None = None
    for b in bounds:
        acc = b if acc is None else cut_lineage(
            acc.unionByName(b).groupBy("address").agg(F.max("latest").alias("latest"))
        )
        out.append(acc)
    return out


def edges_between(first_edges: DataFrame, later_edges: DataFrame, start: str, end: str, max_edges: int) -> DataFrame:
    """Those ``later_edges`` that can lie on a walk of at most ``max_edges`` edges from ``start`` to ``end``.

    A pass from the start finds the earliest arrival at every address, and a
    pass from the end the latest time at which it can still be left. An edge
    stays if its sender is reached by then and its receiver can go on. Both
    passes keep one row per address, so parallel edges add nothing to them.
    """
    arrivals = first_edges.filter(F.col("from_address") == F.lit(start)).groupBy(F.col("to_address").alias("from_address")).agg(
        F.min("block_timestamp").alias("_arrival")
    )
    for _ in range(max_edges - 2):
        arrivals = cut_lineage(arrivals)
        onward = later_edges.join(arrivals, "from_address").filter(F.col("block_timestamp") >= F.col("_arrival"))
        reached = onward.groupBy(F.col("to_address").alias("from_address")).agg(F.min("block_timestamp").alias("_arrival"))
        arrivals = arrivals.unionByName(reached).groupBy("from_address").agg(F.min("_arrival").alias("_arrival"))
    reachable = later_edges.join(cut_lineage(arrivals), "from_address").filter(F.col("block_timestamp") >= F.col("_arrival"))
    reachable = reachable.select(*later_edges.columns)
    if max_edges <= 2:
        return cut_lineage(reachable.filter(F.col("to_address") == F.lit(end)))
    departures = latest_within(latest_starts(reachable, end, max_edges - 2))[-1]
    return cut_lineage(_useful_edges(reachable, departures, end))


def _completable(frontier: DataFrame, bound: DataFrame | None, at: str = "at", ts: str = "ts") -> DataFrame:
    if bound is None:
        return frontier.limit(0)
    b = bound.select(F.col("address").alias(at), F.col("latest").alias("_latest"))
    return frontier.join(b, at).filter(F.col(ts) <= F.col("_latest")).drop("_latest")


def _useful_edges(edges: DataFrame, bound: DataFrame | None, end: str) -> DataFrame:
    """Edges that end at the target or from whose receiver a walk can still finish in time."""
    to_end = edges.filter(F.col("to_address") == F.lit(end))
    if bound is None:
        return to_end
    b = bound.select(F.col("address").alias("to_address"), F.col("latest").alias("_latest"))
    onward = edges.join(b, "to_address").filter(F.col("block_timestamp") <= F.col("_latest")).drop("_latest")
    return to_end.unionByName(onward.filter(F.col("to_address") != F.lit(end)))


def bounded_walks(
    first_edges: DataFrame,
    later_edges: DataFrame,
    start: str,
    end: str,
    max_edges: int,
    render_edge,
) -> DataFrame:
    """All walks of 1 to ``max_edges`` edges from ``start`` whose last receiver is ``end``.

    ``first_edges`` supplies the first edge (it must leave ``start``) and
    ``later_edges`` every later one, so a caller can exempt the first edge
    from a rule such as hub pruning. ``render_edge(row_columns)`` returns the
    text appended to the path for one edge. Returns ``hops`` (edges - 1) and
    ``path``; the walk may pass ``end`` and go on.
    """
    within = latest_within(latest_starts(later_edges, end, max_edges - 1)) if max_edges > 1 else []

    def bound(remaining: int) -> DataFrame | None:
        return within[remaining - 1] if remaining >= 1 else None

    seeds = first_edges.filter(F.col("from_address") == F.lit(start))
    frontier = seeds.select(
        F.col("to_address").alias("at"),
        F.col("block_timestamp").alias("ts"),
        F.concat(F.lit(start), render_edge(F.col("transaction_id"), F.col("to_address"))).alias("path"),
    )
    results = []
    for i in range(1, max_edges + 1):
        frontier = cut_lineage(frontier)
        results.append(frontier.filter(F.col("at") == F.lit(end)).select(F.lit(i - 1).cast("long").alias("hops"), "path"))
        remaining = max_edges - i
        if remaining == 0:
            break
        alive = _completable(frontier, bound(remaining))
        useful = _useful_edges(later_edges, bound(remaining - 1), end) if remaining > 1 else later_edges.filter(
            F.col("to_address") == F.lit(end)
        )
        e = useful.select(
            F.col("from_address").alias("at"),
            F.col("to_address").alias("next_at"),
            F.col("block_timestamp").alias("next_ts"),
            F.col("transaction_id").alias("next_tx"),
        )
        frontier = alive.join(e, "at").filter(F.col("next_ts") >= F.col("ts")).select(
            F.col("next_at").alias("at"),
            F.col("next_ts").alias("ts"),
            F.concat(F.col("path"), render_edge(F.col("next_tx"), F.col("next_at"))).alias("path"),
        )
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


# Width of the time buckets of the two-level prefix sum: small enough that one
# hot key's bucket fits a task, large enough that a key has few buckets.
BUCKET_MICROS = 60_000_000


def keyed_prefix_sum(
    incoming: DataFrame,
    outgoing: DataFrame,
    keys: list[str],
    reverse: bool = False,
) -> DataFrame:
    """For each outgoing row, the sum of incoming weights with the same keys and time no later than its own.

    ``incoming`` has ``keys``, ``ts`` and ``w``; ``outgoing`` has ``keys``,
    ``ts`` and payload columns. With ``reverse`` the sum runs over incoming
    times no earlier than the outgoing time instead. Equal times are included.

    The sum is taken in two levels so that a hot key never lands in one task:
    totals per (key, minute) are prefix-summed over minutes in a window with
    one small row per active minute of the key, and inside a minute the
    running sum is taken over a window partitioned by (key, minute).
    """
    sign = -1 if reverse else 1
    t = (F.unix_micros("ts") * F.lit(sign)).alias("t")
    inc = incoming.groupBy(*keys, t).agg(F.sum("w").alias("w")).withColumn(
        "day", F.floor(F.col("t") / F.lit(BUCKET_MICROS))
    )
    wtype = inc.schema["w"].dataType
    payload = [c for c in outgoing.columns if c not in keys]
    out = outgoing.withColumn("t", F.unix_micros("ts") * F.lit(sign)).withColumn(
        "day", F.floor(F.col("t") / F.lit(BUCKET_MICROS))
    )

    day_totals = inc.groupBy(*keys, "day").agg(F.sum("w").alias("w")).select(
        *keys, "day", F.lit(1).alias("kind"), "w"
    )
    day_keys = out.select(*keys, "day").distinct().select(
        *keys, "day", F.lit(0).alias("kind"), F.lit(None).cast(wtype).alias("w")
    )
    wd = Window.partitionBy(*keys).orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before_day = (
        day_keys.unionByName(day_totals)
        .withColumn("prior", F.sum("w").over(wd))
        .filter(F.col("kind") == 0)
        .select(*keys, "day", "prior")
    )

    nulls = [F.lit(None).cast(out.schema[c].dataType).alias(c) for c in payload]
    rows = inc.select(*keys, "day", "t", F.lit(0).alias("kind"), "w", *nulls).unionByName(
        out.select(*keys, "day", "t", F.lit(1).alias("kind"), F.lit(None).cast(wtype).alias("w"), *payload)
    )
    wt = Window.partitionBy(*keys, "day").orderBy("t", "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within = rows.withColumn("within", F.sum("w").over(wt)).filter(F.col("kind") == 1)
    zero = F.lit(0).cast(wtype)
    return within.join(before_day, [*keys, "day"], "left").select(
        *keys, *payload,
        (F.coalesce(F.col("prior"), zero) + F.coalesce(F.col("within"), zero)).alias("sum"),
    )


def time_prefix_sum(incoming: DataFrame, outgoing: DataFrame) -> DataFrame:
    """:func:`keyed_prefix_sum` keyed by ``address``."""
    return keyed_prefix_sum(incoming, outgoing, ["address"])


def count_walks(
    first_edges: DataFrame, later_edges: DataFrame, start: str, end: str, max_edges: int
) -> list[DataFrame]:
    """Exact number of walks from ``start`` ending at ``end`` for 1..``max_edges`` edges.

    ``W_1(e) = 1`` for edges leaving ``start``; ``W_k(e)`` sums ``W_{k-1}`` over
    the edges arriving at ``e``'s sender no later than ``e``. Parallel edges
    are grouped with a multiplicity first. Returns one single-row DataFrame
    per length, with column ``walks`` (decimal, exact).
    """
    dec = "decimal(38,0)"

    def grouped(df: DataFrame) -> DataFrame:
        return df.groupBy("from_address", "to_address", "block_timestamp").agg(
            F.count(F.lit(1)).cast(dec).alias("mult")
        )

    first = grouped(first_edges.filter(F.col("from_address") == F.lit(start)))
    later = cut_lineage(grouped(later_edges))
    weights = first.select("to_address", "block_timestamp", F.col("mult").alias("w"))
    counts = []
    for k in range(1, max_edges + 1):
        weights = cut_lineage(weights)
        counts.append(
            weights.filter(F.col("to_address") == F.lit(end)).agg(
                F.coalesce(F.sum("w"), F.lit(0).cast(dec)).alias("walks")
            )
        )
        if k == max_edges:
            break
        inc = weights.select(F.col("to_address").alias("address"), F.col("block_timestamp").alias("ts"), "w")
        out = later.select(
            F.col("from_address").alias("address"), F.col("block_timestamp").alias("ts"), "to_address", "mult"
        )
        summed = time_prefix_sum(inc, out)
        weights = summed.filter(F.col("sum") > 0).select(
            "to_address", F.col("ts").alias("block_timestamp"), (F.col("sum") * F.col("mult")).cast(dec).alias("w")
        )
    return counts


def _edge_groups(edges: DataFrame) -> DataFrame:
    """Parallel edges with the same (from, to, time) as one row with a multiplicity."""
    dec = "decimal(38,0)"
    return edges.groupBy("from_address", "to_address", "block_timestamp").agg(
        F.count(F.lit(1)).cast(dec).alias("mult")
    )


def completion_weights(later_edges: DataFrame, end: str, steps: int) -> list[DataFrame]:
    """``R_1 .. R_steps``: each later edge group weighted by the walks it starts.

    ``R_k`` has ``address`` (the edge's sender), ``receiver``, ``ts`` and ``w`` = multiplicity
    times the number of ``k``-edge walks that begin with that edge and end at
    ``end``. ``R_1`` weights the edges into ``end``; ``R_k`` sums, for each
    edge, ``R_{k-1}`` over the edges leaving its receiver no earlier than it,
    as a backward time prefix sum.
    """
    groups = cut_lineage(_edge_groups(later_edges))
    weights = groups.filter(F.col("to_address") == F.lit(end)).select(
        F.col("from_address").alias("address"),
        F.col("to_address").alias("receiver"),
        F.col("block_timestamp").alias("ts"),
        F.col("mult").alias("w"),
    )
    out = [cut_lineage(weights)]
    for _ in range(steps - 1):
        points = groups.select(
            F.col("to_address").alias("address"), F.col("block_timestamp").alias("ts"),
            F.col("from_address").alias("sender"), "mult",
        )
        summed = keyed_prefix_sum(out[-1].select("address", "ts", "w"), points, ["address"], reverse=True)
        weights = summed.filter(F.col("sum") > 0).select(
            F.col("sender").alias("address"),
            F.col("address").alias("receiver"),
            "ts",
            (F.col("sum") * F.col("mult")).cast("decimal(38,0)").alias("w"),
        )
        out.append(cut_lineage(weights))
    return out


def _completions(points: DataFrame, weights: DataFrame) -> DataFrame:
    """Attach ``completions``: walks that continue from (``at``, ``ts``) with the edges weighted in ``weights``."""
    q = points.withColumnRenamed("at", "address")
    summed = keyed_prefix_sum(weights.select("address", "ts", "w"), q, ["address"], reverse=True)
    return summed.withColumnRenamed("address", "at").withColumnRenamed("sum", "completions")


def _keep_first_groups(state: DataFrame, budget: int) -> DataFrame:
    """Keep the state rows of the smallest paths whose walks reach the first ``budget`` in path order.

    Paths are totalled (weight times completions), ordered, and kept while the
    walks of all smaller paths number fewer than ``budget``. At most
    ``budget`` paths survive, whatever the number of walks behind them.
    """
    totals = state.groupBy("path").agg(F.sum(F.col("weight") * F.col("completions")).alias("total"))
    # Every path has at least one walk, so only the first ``budget`` paths can
    # be kept: a distributed top-k finds them, and the running total runs over
    # at most ``budget`` rows.
    first = totals.orderBy("path").limit(int(budget))
    w = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    kept = first.withColumn("before", F.coalesce(F.sum("total").over(w), F.lit(0))).filter(
        F.col("before") < F.lit(int(budget))
    )
    return state.join(kept.select("path"), "path", "left_semi")


def first_walks(
    first_edges: DataFrame,
    later_edges: DataFrame,
    start: str,
    end: str,
    length: int,
    budget: int,
    render_edge,
    weights: list[DataFrame] | None = None,
) -> DataFrame:
    """The first ``budget`` walks of exactly ``length`` edges from ``start`` to ``end``, in path order.

    Exact without enumerating every walk. ``completion_weights`` counts, for
    every edge, the walks to ``end`` it can start; the search then extends
    paths one edge at a time and after each step keeps only the smallest
    paths whose walks can still be among the first ``budget`` (at most
    ``budget`` paths). The ``weight`` of a partial path counts the distinct
    edge sequences behind it and is carried by a prefix sum, not by listing
    them. Path order is the order of the rendered edge texts, which equals the
    text order of the whole path as long as the character after an edge text
    sorts below every character inside one (true for ' ' after addresses).

    ``weights`` may pass precomputed :func:`completion_weights` (at least
    ``length - 1`` of them) when several lengths are searched over the same
    edges. Returns rows ``path``, ``prev_ts`` (time of the second-to-last edge, or of
    the only edge), ``last_from``, ``last_trace_address``, ``weight`` (number of
    identical walks the row stands for). Equal walks beyond the first
    ``budget`` may be left out.
    """
    if weights is None:
        weights = completion_weights(later_edges, end, length - 1) if length > 1 else []
    trace = "trace_address" if "trace_address" in first_edges.columns else None

    def edge_cols(df: DataFrame) -> DataFrame:
        return df.select(
            "transaction_id", "block_timestamp", "from_address", "to_address",
            (F.col("trace_address") if trace else F.lit(None).cast("string")).alias("trace_address"),
        )

    seeds = edge_cols(first_edges).filter(F.col("from_address") == F.lit(start))
    if length == 1:
        return seeds.filter(F.col("to_address") == F.lit(end)).select(
            F.concat(F.lit(start), render_edge(F.col("transaction_id"), F.col("to_address"))).alias("path"),
            F.col("block_timestamp").alias("prev_ts"),
            F.col("from_address").alias("last_from"),
            F.col("trace_address").alias("last_trace_address"),
            F.lit(1).cast("decimal(38,0)").alias("weight"),
        )
    state = seeds.groupBy(
        F.concat(F.lit(start), render_edge(F.col("transaction_id"), F.col("to_address"))).alias("path"),
        F.col("to_address").alias("at"),
        F.col("block_timestamp").alias("ts"),
    ).agg(F.count(F.lit(1)).cast("decimal(38,0)").alias("weight"))
    later = edge_cols(later_edges)
    for placed in range(1, length - 1):
        state = _completions(state, weights[length - placed - 1]).filter(F.col("completions") > 0)
        state = cut_lineage(_keep_first_groups(state, budget).drop("completions"))
        # Next edges of every kept path: only edges that start a walk of the
        # remaining length to ``end`` and come no earlier than the path first
        # arrives, and of those per path only the first ``budget`` edge texts (each carries at least one walk, so later ones cannot
        # reach the first ``budget`` walks). The rank filter lets Spark cut
        # every group to ``budget`` rows on the map side before the shuffle,
        # so the edges of a hub never gather in one task.
        completing = weights[length - placed - 1].select(
            F.col("address").alias("from_address"),
            F.col("receiver").alias("to_address"),
            F.col("ts").alias("block_timestamp"),
        )
        arrivals = state.groupBy("path", F.col("at").alias("from_address")).agg(F.min("ts").alias("_arrival"))
        candidates = later.join(completing, ["from_address", "to_address", "block_timestamp"], "left_semi").join(
            arrivals, "from_address"
        ).filter(F.col("block_timestamp") >= F.col("_arrival")).withColumn("segment", render_edge(F.col("transaction_id"), F.col("to_address")))
        first_segments = Window.partitionBy("path").orderBy("segment")
        nxt = candidates.withColumn("_seg_rank", F.dense_rank().over(first_segments)).filter(
            F.col("_seg_rank") <= int(budget)
        ).select(
            "path",
            F.col("from_address").alias("at"),
            F.col("block_timestamp").alias("ts"),
            F.col("to_address").alias("next_at"),
            F.col("transaction_id").alias("next_tx"),
        )
        carried = keyed_prefix_sum(state.select("path", "at", "ts", F.col("weight").alias("w")), nxt, ["path", "at"])
        state = carried.filter(F.col("sum") > 0).groupBy(
            F.concat(F.col("path"), render_edge(F.col("next_tx"), F.col("next_at"))).alias("path"),
            F.col("next_at").alias("at"),
            "ts",
        ).agg(F.sum("sum").cast("decimal(38,0)").alias("weight"))
    state = _completions(state, weights[0]).filter(F.col("completions") > 0)
    state = cut_lineage(_keep_first_groups(state, budget).drop("completions"))
    # A walk that arrives earlier can take every last edge that a later one can,
    # and a later edge serves every walk that an earlier one does. So of one
    # path the first ``budget`` arrivals are enough, and of equal last edges the
    # latest ``budget``; many parallel edges never meet in pairs.
    arriving = Window.partitionBy("path", "at").orderBy("ts")
    state = state.withColumn("_place", F.row_number().over(arriving)).filter(F.col("_place") <= int(budget)).drop("_place")
    last = later.filter(F.col("to_address") == F.lit(end)).select(
        F.col("from_address").alias("at"),
        F.col("block_timestamp").alias("last_ts"),
        render_edge(F.col("transaction_id"), F.lit(end)).alias("segment"),
        F.col("trace_address").alias("last_trace_address"),
    )
    equal = Window.partitionBy("at", "segment", "last_trace_address").orderBy(F.desc("last_ts"))
    last = last.withColumn("_place", F.row_number().over(equal)).filter(F.col("_place") <= int(budget)).drop("_place")
    arrivals = state.groupBy("path", "at").agg(F.min("ts").alias("_arrival"))
    first_segments = Window.partitionBy("path").orderBy("segment")
    last = last.join(arrivals, "at").filter(F.col("last_ts") >= F.col("_arrival")).withColumn("_seg_rank", F.dense_rank().over(first_segments))
    last = last.filter(F.col("_seg_rank") <= int(budget)).drop("_arrival", "_seg_rank")
    return state.join(last, ["path", "at"]).filter(F.col("last_ts") >= F.col("ts")).select(
        F.concat(F.col("path"), F.col("segment")).alias("path"),
        F.col("ts").alias("prev_ts"),
        F.col("at").alias("last_from"),
        "last_trace_address",
        "weight",
    )


def expand_weighted(rows: DataFrame, cap: int) -> DataFrame:
    """Repeat each row ``min(weight, cap)`` times: enough copies for any top-``cap`` taken afterwards."""
    copies = F.least(F.col("weight"), F.lit(int(cap)).cast("decimal(38,0)")).cast("int")
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies))).drop("_copy", "weight")
