"""UTXO integrity and graph operators: spend checks, view reconciliation, spend depth, input clusters.

The graph operators iterate joins over DataFrames: each round is one Spark
job over the rows that changed in the previous round, and lineage is cut with
a reliable checkpoint so that plans stay small and lost executors recompute
at most one round.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.columns import address_key, negate, utc_date
from chainlens.sources.workdir import cut_lineage


def spend_check(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Inputs that spend an unknown output, disagree with it, or share it with another input.

    Rows equal in ``(transaction_hash, index)`` are copies of one input or
    output, so each side is reduced to one row per key first. The first
    matching problem wins, in the order ``unknown_output``, ``mismatch``,
    ``double_spend``.
    """
    ins = inputs.dropDuplicates(["transaction_hash", "index"]).select(
        "transaction_hash", "index", "spent_transaction_hash", "spent_output_index",
        F.col("addresses").alias("in_addresses"), F.col("value").alias("in_value"),
    )
    outs = outputs.dropDuplicates(["transaction_hash", "index"]).select(
        F.col("transaction_hash").alias("spent_transaction_hash"),
        F.col("index").alias("spent_output_index"),
        F.col("addresses").alias("out_addresses"),
        F.col("value").alias("out_value"),
        F.lit(True).alias("found"),
    )
    spenders = ins.groupBy("spent_transaction_hash", "spent_output_index").agg(
        F.count(F.lit(1)).alias("spenders")
    )
    keys = ["spent_transaction_hash", "spent_output_index"]
    joined = ins.join(outs, keys, "left").join(spenders, keys, "left")
    problem = (
        F.when(F.col("found").isNull(), F.lit("unknown_output"))
        .when(
            ~F.col("in_value").eqNullSafe(F.col("out_value"))
            | ~F.col("in_addresses").eqNullSafe(F.col("out_addresses")),
            F.lit("mismatch"),
        )
        .when(F.col("spenders") > 1, F.lit("double_spend"))
    )
    return joined.select("transaction_hash", "index", problem.alias("problem")).filter(
        F.col("problem").isNotNull()
    )


def _element(e, kind: str):
    return F.struct(
        F.lit(kind).alias("kind"), e["index"].alias("index"), e["addresses"].alias("addresses"),
        e["type"].alias("type"), e["value"].alias("value"),
    )


def _nested_elements(transactions: DataFrame) -> DataFrame:
    elements = F.concat(
        F.coalesce(F.transform("inputs", lambda e: _element(e, "input")), F.array()),
        F.coalesce(F.transform("outputs", lambda e: _element(e, "output")), F.array()),
    )
    return transactions.select(F.col("hash").alias("transaction_hash"), F.inline(elements))


def _keyed(df: DataFrame, side: str) -> DataFrame:
    return df.groupBy("transaction_hash", "kind", "index").agg(
        F.count(F.lit(1)).alias(f"{side}_rows"),
        F.first("addresses").alias(f"{side}_addresses"),
        F.first("type").alias(f"{side}_type"),
        F.first("value").alias(f"{side}_value"),
    )


def reconcile_views(transactions: DataFrame, inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Keys where the flat tables and the nested arrays disagree.

    One full outer join on ``(transaction_hash, kind, index)``; a key repeated
    on either side counts as a difference.
    """
    cols = ["transaction_hash", "index", "addresses", "type", "value"]
    flat = inputs.select(*cols, F.lit("input").alias("kind")).unionByName(
        outputs.select(*cols, F.lit("output").alias("kind"))
    )
    nested = _keyed(_nested_elements(transactions), "n")
    flat_k = _keyed(flat, "f")
    joined = nested.join(flat_k, ["transaction_hash", "kind", "index"], "full_outer")
    differs = (
        (F.col("n_rows") > 1)
        | (F.col("f_rows") > 1)
        | ~F.col("n_addresses").eqNullSafe(F.col("f_addresses"))
        | ~F.col("n_type").eqNullSafe(F.col("f_type"))
        | ~F.col("n_value").eqNullSafe(F.col("f_value"))
    )
    status = (
        F.when(F.col("f_rows").isNull(), F.lit("missing_flat"))
        .when(F.col("n_rows").isNull(), F.lit("missing_nested"))
        .when(differs, F.lit("different"))
    )
    return joined.select("transaction_hash", "kind", "index", status.alias("status")).filter(
        F.col("status").isNotNull()
    )


# Pointer jumping halves every remaining chain each round, so this many rounds
# cover any chain that fits in memory; more means the links hold a cycle.
MAX_JUMP_ROUNDS = 64


def _spend_links(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Distinct (parent, child) pairs where the child spends an output of the data set made by the parent."""
    outs = outputs.select(
        F.col("transaction_hash").alias("spent_transaction_hash"),
        F.col("index").alias("spent_output_index"),
    ).distinct()
    return (
        inputs.select("transaction_hash", "spent_transaction_hash", "spent_output_index")
        .join(outs, ["spent_transaction_hash", "spent_output_index"], "left_semi")
        .select(F.col("spent_transaction_hash").alias("parent"), F.col("transaction_hash").alias("child"))
        .distinct()
    )


def _jump_to_anchors(single: DataFrame) -> DataFrame:
    """Follow single-parent links up to the nearest anchor by pointer jumping.

    ``single`` has one row ``(tx, up, dist=1)`` per transaction with exactly
    one parent. Each round replaces a pointer to another single-parent
    transaction by that transaction's pointer and adds its distance, so a
    chain of length ``L`` needs about ``log2(L)`` rounds. Returns ``(tx,
    anchor, dist)``.
    """
    state = cut_lineage(single)
    for _ in range(MAX_JUMP_ROUNDS):
        hop = state.select(F.col("tx").alias("up"), F.col("up").alias("up2"), F.col("dist").alias("dist2"))
        stepped = state.join(hop, "up", "left").select(
            "tx",
            F.coalesce("up2", "up").alias("up"),
            (F.col("dist") + F.coalesce("dist2", F.lit(0).cast("long"))).alias("dist"),
            F.col("up2").isNotNull().alias("moved"),
        )
        stepped = cut_lineage(stepped)
        state = stepped.drop("moved")
        if stepped.filter("moved").isEmpty():
            return state.select("tx", F.col("up").alias("anchor"), "dist")
    raise ValueError("spend links contain a cycle")


def spend_depth(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Longest chain of spends behind every transaction.

    A transaction's depth is 0 when none of its inputs spends an output of the
    data set, else one more than the deepest transaction it spends from.

    Spend graphs are mostly long runs of transactions with a single parent
    (one payment spending the change of the previous one), so the runs are
    contracted first: every single-parent transaction finds, by pointer
    jumping, its nearest *anchor* (a transaction with no parent or with two or
    more) and its distance to it, and its depth is the anchor's depth plus
    that distance. Anchor depths are then a longest-path problem on the much
    smaller graph of anchors, whose edge from ``a`` to junction ``m`` weighs
    one more than the distance from ``a`` to ``m``'s parent. Round ``k`` of
    that pass holds, per anchor, the heaviest path of exactly ``k`` anchor
    edges, so the number of rounds is the number of junctions on the longest
    path, not its length.

    Spends must be acyclic, as on a real chain where a transaction only spends
    earlier outputs; a cycle of single-parent spends raises ``ValueError``.
    """
    links = cut_lineage(_spend_links(inputs, outputs))
    nodes = outputs.select("transaction_hash").unionByName(inputs.select("transaction_hash")).distinct()
    parents = links.groupBy(F.col("child").alias("tx")).agg(F.count(F.lit(1)).alias("parents"))
    single = (
        links.join(parents.filter(F.col("parents") == 1), links.child == parents.tx)
        .select("tx", F.col("parent").alias("up"), F.lit(1).cast("long").alias("dist"))
    )
    chained = _jump_to_anchors(single)

    # Edges between anchors: the parents of each junction, lifted to their anchors.
    lifted = links.join(parents.filter(F.col("parents") >= 2), links.child == parents.tx, "left_semi").join(
        chained.withColumnRenamed("tx", "parent"), "parent", "left"
    )
    anchor_edges = cut_lineage(
        lifted.groupBy(F.coalesce("anchor", "parent").alias("anchor"), F.col("child").alias("junction")).agg(
            F.max(F.coalesce(F.col("dist"), F.lit(0).cast("long")) + 1).alias("weight")
        )
    )
    sources = nodes.join(links.select(F.col("child").alias("transaction_hash")), "transaction_hash", "left_anti")
    frontier = sources.select(F.col("transaction_hash").alias("anchor"), F.lit(0).cast("long").alias("depth"))
    found: list[DataFrame] = []
    rounds = 0
    junctions = None
    while True:
        frontier = cut_lineage(frontier)
        if frontier.isEmpty():
            break
        rounds += 1
        if rounds > MAX_JUMP_ROUNDS:
            # An acyclic graph has at most one round per junction plus the sources' round.
            junctions = junctions if junctions is not None else anchor_edges.select("junction").distinct().count()
            if rounds > junctions + 1:
                raise ValueError("spend links contain a cycle")
        found.append(frontier)
        if len(found) % 8 == 0:
            merged = found[0]
            for part in found[1:]:
                merged = merged.unionByName(part)
            found = [cut_lineage(merged.groupBy("anchor").agg(F.max("depth").alias("depth")))]
        frontier = (
            frontier.join(anchor_edges, "anchor")
            .groupBy(F.col("junction").alias("anchor"))
            .agg(F.max(F.col("depth") + F.col("weight")).alias("depth"))
        )
    # With no transactions at all the loop stops at once; its empty frontier has the right columns.
    anchors = found[0] if found else frontier
    for part in found[1:]:
        anchors = anchors.unionByName(part)
    anchors = cut_lineage(anchors.groupBy("anchor").agg(F.max("depth").alias("depth")))

    below = chained.join(anchors, "anchor").select(
        F.col("tx").alias("transaction_hash"), (F.col("depth") + F.col("dist")).alias("depth")
    )
    return anchors.select(F.col("anchor").alias("transaction_hash"), "depth").unionByName(below)


AGE_EDGES = (0, 1, 7, 30, 90, 180, 365, 730, 1825)


def age_bands(inputs: DataFrame, outputs: DataFrame, start: dt.date, as_of: dt.date, edges: Sequence[int] = AGE_EDGES) -> DataFrame:
    """Unspent outputs by age on every day from ``start`` to the day before ``as_of``.

    Ages are days since the output's day; a band runs from one of ``edges`` up
    to the next, and the last is open. An output is unspent until the first day
    on which an input names it. It enters and leaves each band on known days,
    so the outputs are reduced to changes per band and day, and running sums
    over the calendar give the amounts: no output is repeated for each day.

    Returns ``date, min_age, outputs, value, share``, where ``share`` is of all
    outputs unspent that day.
    """
    spent = inputs.groupBy(F.col("spent_transaction_hash").alias("transaction_hash"), F.col("spent_output_index").alias("index")).agg(
        F.min(utc_date("block_timestamp")).alias("spent")
    )
    born, end = utc_date("block_timestamp"), F.lit(as_of).cast("date")
    lives = (
        outputs.select("transaction_hash", "index", "value", born.alias("born"))
        .join(spent, ["transaction_hash", "index"], "left")
        .groupBy("born", F.least(F.coalesce("spent", end), end).alias("end"))
        .agg(F.count("*").alias("outputs"), F.sum("value").alias("value"))
    )
    # Outputs younger than the first edge are in no band, but count for the shares.
    firsts = sorted({0, *edges})
    bands = F.array(
        *(
            F.struct(F.lit(low).alias("min_age"), F.date_add("born", low).alias("first"), (F.date_add("born", high) if high else F.col("end")).alias("next"))
            for low, high in zip(firsts, [*firsts[1:], None])
        )
    )
    stays = lives.select("outputs", "value", "end", F.inline(bands)).select(
        "min_age", "outputs", "value", F.greatest("first", F.lit(start).cast("date")).alias("first"), F.least("next", "end").alias("next")
    )
    both = F.array(
        F.struct(F.col("first").alias("date"), F.col("outputs").alias("outputs"), F.col("value").alias("value")),
        F.struct(F.col("next").alias("date"), (-F.col("outputs")).alias("outputs"), negate(F.col("value")).alias("value")),
    )
    changes = stays.filter("first < next").select("min_age", F.inline(both)).groupBy("min_age", "date").agg(F.sum("outputs").alias("outputs"), F.sum("value").alias("value"))
    by_day = Window.partitionBy("min_age").orderBy("date")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = changes.select(
        "min_age", "date", F.lead("date").over(by_day).alias("next"), F.sum("outputs").over(so_far).alias("outputs"), F.sum("value").over(so_far).alias("value")
    ).filter("outputs > 0")
    daily = held.select(F.explode(F.sequence("date", F.date_sub("next", 1))).alias("date"), "min_age", "outputs", F.col("value").cast("decimal(38,0)").alias("value"))
    total = F.sum("value").over(Window.partitionBy("date")).cast("double")
    shared = daily.withColumn("share", F.when(total != 0, F.col("value").cast("double") / total))
    return shared.filter(F.col("min_age").isin(*edges))


def _both_directions(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = _both_directions(edges)
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return both.join(least, "a").filter(F.col("b") > F.col("a")).select(
        F.col("b").alias("a"), F.col("m").alias("b")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    both = _both_directions(edges)
    lower = both.filter(F.col("b") <= F.col("a"))
    least = lower.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    members = lower.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
        least.select("a", F.col("m").alias("b"))
    )
    return members.filter(F.col("a") != F.col("b")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Smallest member of every node's connected group, by alternating large-star and small-star.

    ``nodes`` has column ``node``; ``edges`` has columns ``a, b``. The two
    star operations (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014) converge in a logarithmic number of rounds; each round is
    a few aggregations and joins over the edge list, never a pair list.
    Returns ``node, component``; raises if ``max_rounds`` pass without
    convergence rather than return partial groups.
    """
    current = cut_lineage(edges.filter(F.col("a") != F.col("b")).select("a", "b").distinct())
    for _ in range(max_rounds):
        nxt = cut_lineage(_small_star(_large_star(current)))
        if nxt.exceptAll(current).isEmpty() and current.exceptAll(nxt).isEmpty():
            current = nxt
            break
        current = nxt
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # At convergence every group is a star around its smallest member.
    both = _both_directions(current)
    labels = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("component"))
    return (
        nodes.join(labels, nodes.node == labels.a, "left")
        .select("node", F.coalesce(F.col("component"), F.col("node")).alias("component"))
    )


def common_input_clusters(inputs: DataFrame) -> DataFrame:
    """Owner clusters of address keys spent together as inputs of one transaction.

    Each transaction links its input keys to its smallest input key (a star,
    not all pairs); groups are the connected components of those links.
    NULL and empty keys are ignored.
    """
    keyed = inputs.select("transaction_hash", address_key("addresses").alias("key")).filter(
        F.col("key").isNotNull() & (F.col("key") != "")
    )
    per_tx_min = keyed.groupBy("transaction_hash").agg(F.min("key").alias("root"))
    edges = keyed.join(per_tx_min, "transaction_hash").select(F.col("key").alias("a"), F.col("root").alias("b"))
    nodes = keyed.select(F.col("key").alias("node")).distinct()
    comps = connected_components(nodes, edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("address"), F.col("component").alias("cluster"), "size"
    )


def owner_payments(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """``date, payer, payee, payments, value``: what owners pay each other per day, without change.

    Address keys that are spent together belong to one owner, named by its
    smallest key. ``payer`` is null for new coins. Outputs are summed up per
    transaction and key before owners are looked up, which thins out the rows
    of busy keys.
    """
    owners = common_input_clusters(inputs).select(F.col("address").alias("key"), F.col("cluster").alias("owner"))
    key = address_key("addresses").alias("key")
    # All input keys of a transaction have one owner, so any of them names the payer.
    spending = inputs.select("transaction_hash", key).filter(F.col("key") != "").groupBy("transaction_hash").agg(F.min("key").alias("key"))
    payers = spending.join(owners, "key").select("transaction_hash", F.col("owner").alias("payer"))
    paid = outputs.select("transaction_hash", utc_date("block_timestamp").alias("date"), key, "value").filter(F.col("key") != "")
    paid = paid.groupBy("transaction_hash", "date", "key").agg(F.sum("value").alias("value")).join(owners, "key", "left")
    paid = paid.withColumn("payee", F.coalesce("owner", "key")).join(payers, "transaction_hash", "left")
    others = paid.filter(~F.col("payer").eqNullSafe(F.col("payee")))
    each = others.groupBy("date", "payer", "payee", "transaction_hash").agg(F.sum("value").alias("value"))
    return each.groupBy("date", "payer", "payee").agg(F.count("*").alias("payments"), F.sum("value").cast("decimal(38,0)").alias("value"))
