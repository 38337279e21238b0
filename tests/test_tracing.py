import datetime as dt
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chainlens.operators import paths
from chainlens.plans import tracing
from chainlens.plans.reference_sql import reference_sql
from tests import folds
from tests.conftest import data_dir
from tests.oracle import assert_same, rows, spark_rows

@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_transfer_edges_match_reference_sql(spark, scale):
    folder = data_dir(scale)
    assert_same(tracing.transfer_edges(spark, folder), folder, reference_sql("transfer_edges"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_busy_addresses_match_plain_counts(spark, scale):
    folder = data_dir(scale)
    edges = folds.transfer_edges(folder)
    sent, got = Counter(e[0] for e in edges), Counter(e[1] for e in edges)
    assert spark_rows(tracing.high_fan_out_addresses(spark, folder)) == rows((a, n) for a, n in sent.items() if n > 50)
    top = sorted(got.items(), key=lambda x: (-x[1], x[0]))[:100]
    assert spark_rows(tracing.approx_top_receivers(spark, folder)) == rows(top)


def _hubs(edges):
    return frozenset(a for a, n in Counter(e[0] for e in edges).items() if n > 50)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_walk_jobs_match_plain_search(spark, scale):
    folder = data_dir(scale)
    edges = folds.transfer_edges(folder)
    start, end = folds.endpoints(edges)
    free, pruned = (list(folds.walks(edges, start, end, 4, hubs)) for hubs in (frozenset(), _hubs(edges)))

    def paths_of(walks):
        return sorted((len(w) - 1, start + "".join(f" --(tx {e[3][:5]}..)--> {e[1]}" for e in w)) for w in walks)[:1000]

    assert list(map(tuple, tracing.unpruned_bounded_paths(spark, folder).collect())) == paths_of(free)
    assert list(map(tuple, tracing.bounded_paths(spark, folder).collect())) == paths_of(pruned)
    counts = [(h, sum(len(w) == h + 1 for w in free), sum(len(w) == h + 1 for w in pruned)) for h in range(4)]
    assert spark_rows(tracing.walk_counts_by_length(spark, folder)) == rows(counts)


def test_fixed_length_paths_match_plain_search(spark):
    folder = data_dir("sf0.001")
    edges = folds.trace_edges(folder)
    start, end = folds.endpoints(edges)
    found = [w for w in folds.walks(edges, start, end, 4) if len(w) == 4]
    want = [(3, w[3][0], end, w[3][4], w[2][2], " -> ".join([start, *(e[1] for e in w)])) for w in found]
    want.sort(key=lambda r: (r[5], r[4], r[3] is None, r[3] or ""))
    assert spark_rows(tracing.fixed_length_paths(spark, folder)) == rows(want[:100])


def _edge_list(df):
    return [(r["from_address"], r["to_address"], r["block_timestamp"]) for r in df.collect()]


def _brute_levels(edges, sources, max_hops=None):
    """Earliest arrival with at most h edges, level by level, for every label."""
    out = {}
    for label, src, t0 in sources:
        best = {src: t0}
        first = {src: (0, t0)}
        arrival_hops = {src: 0}
        h = 0
        frontier = dict(best)
        while frontier and (max_hops is None or h < max_hops):
            h += 1
            cand = {}
            for f, t, ts in edges:
                if f in frontier and ts >= frontier[f]:
                    if t not in cand or ts < cand[t]:
                        cand[t] = ts
            frontier = {}
            for v, ts in cand.items():
                if v not in best or ts < best[v]:
                    if v not in best:
                        first[v] = (h, ts)
                    best[v] = ts
                    arrival_hops[v] = h
                    frontier[v] = ts
        out[label] = (best, first, arrival_hops)
    return out


def test_earliest_arrival_matches_brute_force(spark):
    folder = data_dir("sf0.01")
    edges = tracing.zil_edges(spark, folder)
    source = tracing.busiest_sender(edges)
    got = spark_rows(tracing.earliest_arrival_times(spark, folder))
    best, _, hops = _brute_levels(_edge_list(edges), [("", source, dt.datetime(1, 1, 1))])[""]
    want = sorted(((v, best[v], hops[v]) for v in best if v != source), key=repr)
    assert got == want


def test_hop_distance_matches_brute_force(spark):
    folder = data_dir("sf0.01")
    edges = tracing.eth_edges(spark, folder)
    source = tracing.busiest_sender(edges).lower()
    got = spark_rows(tracing.hop_distance_from_source(spark, folder))
    _, first, _ = _brute_levels(_edge_list(edges), [("", source, dt.datetime(1, 1, 1))])[""]
    want = sorted(((v, h, ts) for v, (h, ts) in first.items() if v != source), key=repr)
    assert got == want


def test_reachable_within_window_matches_per_seed_search(spark):
    folder = data_dir("sf0.01")
    edges = tracing.eth_edges(spark, folder)
    lo, hi = dt.datetime(2021, 7, 1), dt.datetime(2021, 8, 15)
    seeds = sorted(r["from_address"] for r in edges.groupBy("from_address").count().orderBy("count", ascending=False).limit(3).collect())
    got = spark_rows(tracing.reachable_within_window(spark, folder, seeds, lo, hi))
    window = [e for e in _edge_list(edges) if lo <= e[2] <= hi]
    levels = _brute_levels(window, [(s, s, lo) for s in seeds])
    best = {}
    for s in seeds:
        for v, ts in levels[s][0].items():
            if v in seeds:
                continue
            if v not in best or (ts, s) < best[v]:
                best[v] = (ts, s)
    want = sorted(((v, s, ts) for v, (ts, s) in best.items()), key=repr)
    assert got == want


def test_window_means_the_same_whatever_zone_the_caller_is_in(spark, monkeypatch):
    def reached():
        return {r["address"] for r in tracing.reachable_within_window(spark, data_dir("sf0.01"), None, dt.datetime(2021, 7, 1), dt.datetime(2021, 7, 3)).collect()}

    want = reached()
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert reached() == want and want
    finally:
        monkeypatch.undo()
        time.tzset()


def test_worked_walk_example(spark):
    # Made-up edges: (from, to, time) with a walk that would go back in time.
    raw = [("s", "a", 1), ("a", "t", 1), ("a", "b", 2), ("b", "c", 3), ("c", "t", 4), ("b", "t", 1), ("s", "t", 9)]
    base = dt.datetime(2021, 6, 1)
    df = spark.createDataFrame(
        [(f"tx{i}abcdef", 0, base + dt.timedelta(hours=h), f, t) for i, (f, t, h) in enumerate(raw)],
        "transaction_id string, block_number bigint, block_timestamp timestamp, from_address string, to_address string",
    )
    def render(tx, to):
        return F.concat(F.lit(">"), to)

    walks = sorted(tuple(r) for r in paths.bounded_walks(df, df, "s", "t", 4, render).collect())
    assert walks == [(0, "s>t"), (1, "s>a>t"), (3, "s>a>b>c>t")]
    hubs = paths.high_fan_out(df, 1)
    later = paths.without_hub_senders(df, hubs)
    walks = sorted(tuple(r) for r in paths.bounded_walks(df, later, "s", "t", 4, render).collect())
    assert walks == [(0, "s>t")]
    counts = [r.first()["walks"] for r in paths.count_walks(df, df, "s", "t", 4)]
    assert counts == [1, 1, 0, 1]
    top = []
    for length in range(1, 5):
        rows = paths.expand_weighted(paths.first_walks(df, df, "s", "t", length, 10, render), 10).collect()
        top += sorted((length - 1, r["path"]) for r in rows)
    assert top == [(0, "s>t"), (1, "s>a>t"), (3, "s>a>b>c>t")]


@pytest.mark.parametrize("budget", [1, 3, 7, 50])
def test_first_walks_equal_full_enumeration_prefix(spark, budget):
    folder = data_dir("sf0.01")
    edges = tracing.zil_edges(spark, folder)
    start, end = tracing._endpoints(edges, None, None)

    def render(tx, to):
        return F.concat(F.lit(" --(tx "), F.substring(tx, 1, 5), F.lit("..)--> "), to)

    full = sorted(tuple(r) for r in paths.bounded_walks(edges, edges, start, end, 4, render).collect())
    for length in range(1, 5):
        want = [p for h, p in full if h == length - 1][:budget]
        rows = paths.expand_weighted(paths.first_walks(edges, edges, start, end, length, budget, render), budget)
        got = sorted(r["path"] for r in rows.collect())[:budget]
        assert got == want


def test_early_edges_do_not_use_up_the_places_of_later_ones(spark):
    """Many edges that leave too early to follow the first one must not hide the walk that can."""
    at = dt.datetime(2021, 6, 2)
    rows = [("t0", at, "s", "a")]
    rows += [(f"e{i:02}", at - dt.timedelta(hours=i + 1), "a", "b") for i in range(20)]
    rows += [("z", at + dt.timedelta(hours=1), "a", "b"), ("y", at + dt.timedelta(hours=2), "b", "t")]
    edges = spark.createDataFrame(rows, "transaction_id string, block_timestamp timestamp, from_address string, to_address string")

    def render(tx, to):
        return F.concat(F.lit(" "), tx, F.lit(">"), to)

    found = paths.first_walks(edges, edges, "s", "t", 3, 1, render).collect()
    assert [r["path"] for r in found] == ["s t0>a z>b y>t"]


@pytest.mark.parametrize("named", [False, True])
def test_parallel_edges_never_meet_in_pairs(spark, named):
    """20,000 transfers each way between three addresses make 200 million walks; the first ones are found without them."""
    n, base = 20000, dt.datetime(2021, 6, 1)
    at = F.lit(base) + F.make_dt_interval(secs=F.col("id") * 5)
    parts = [
        spark.range(n).select(F.format_string(f"{f}%05d", "id").alias("transaction_id"), at.alias("block_timestamp"), F.lit(f).alias("from_address"), F.lit(t).alias("to_address"))
        for f, t in [("s", "a"), ("a", "t"), ("x", "t"), ("a", "y")]
    ]
    edges = parts[0].union(parts[1]).union(parts[2]).union(parts[3])

    def render(tx, to):
        return F.concat(F.lit(" "), tx, F.lit(">"), to) if named else F.concat(F.lit(" "), to)

    between = paths.edges_between(edges, edges, "s", "t", 2)
    assert {r[0] for r in between.select("from_address").distinct().collect()} == {"a"} and between.count() == n
    assert paths.count_walks(edges, between, "s", "t", 2)[1].first()["walks"] == n * (n + 1) // 2
    found = paths.expand_weighted(paths.first_walks(edges, between, "s", "t", 2, 10, render), 10).orderBy("path", "prev_ts").limit(10).collect()
    if named:
        assert [r["path"] for r in found] == [f"s s00000>a a{i:05}>t" for i in range(10)]
    else:
        assert [(r["path"], r["prev_ts"]) for r in found] == [("s a t", base)] * 10
