"""Ranks, age bands, profiles, chain comparison and reconciliation against plain Python."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainlens.operators import profiles, rank, utxo as utxo_operators
from chainlens.plans import accounts, chains, tracing, utxo
from chainlens.sources.schemas import TABLE_SCHEMAS
from tests import folds
from tests.conftest import data_dir
from tests.oracle import rows, spark_rows

EDGES = "from_address string, to_address string"


def _solved(edges, damping=0.85):
    names = sorted({a for e in edges for a in e})
    place = {a: i for i, a in enumerate(names)}
    n = len(names)
    step = np.zeros((n, n))
    for a, b in edges:
        step[place[b], place[a]] += 1
    out = step.sum(axis=0)
    step = np.where(out > 0, step / np.maximum(out, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - damping * step, np.full(n, (1 - damping) / n))))


@pytest.mark.parametrize("receivers", [3, rank.RECEIVERS])
def test_rank_equals_dense_solution(spark, monkeypatch, receivers):
    monkeypatch.setattr(rank, "RECEIVERS", receivers)
    rng = np.random.default_rng(0)
    # A hub, a chain with a dead end, a cycle, a self-transfer and repeated edges, all made up.
    edges = [("hub", f"a{i}") for i in range(40)] + [(f"a{i}", "hub") for i in range(0, 40, 3)]
    edges += [(f"c{i}", f"c{i + 1}") for i in range(12)] + [("x", "y"), ("y", "x"), ("z", "z"), ("hub", "x"), ("hub", "x")]
    edges += [(f"a{a}", f"a{b}") for a, b in rng.integers(0, 40, (60, 2))]
    got = dict(map(tuple, rank.transfer_rank(spark.createDataFrame(edges, EDGES)).collect()))
    want = _solved(edges)
    assert got.keys() == want.keys() and abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[a] / want[a] - 1) for a in want) < 1e-3
    assert rank.transfer_rank(spark.createDataFrame([], EDGES)).count() == 0


def test_rank_job_equals_dense_solution(spark):
    folder = data_dir("sf0.01")
    got = dict(map(tuple, tracing.transfer_rank(spark, folder).collect()))
    want = _solved([e[:2] for e in folds.transfer_edges(folder)])
    assert got.keys() == want.keys() and max(abs(got[a] / want[a] - 1) for a in want) < 1e-3


@pytest.mark.parametrize("scale, edges", [("sf0.001", utxo_operators.AGE_EDGES), ("odd", (0, 3, 20)), ("sf0.001", (2, 9))])
def test_age_bands_equal_daily_count(spark, scale, edges):
    folder = data_dir(scale)
    start, as_of = dt.date(2021, 6, 10), dt.date(2021, 9, 20)
    spent = {}
    for r in folds._rows(folder, "btc_inputs", ["spent_transaction_hash", "spent_output_index", "block_timestamp"]):
        key, day = (r["spent_transaction_hash"], r["spent_output_index"]), r["block_timestamp"].date()
        spent[key] = min(day, spent.get(key, day))
    outputs = folds._rows(folder, "btc_outputs", ["transaction_hash", "index", "block_timestamp", "value"])
    want = []
    for day in (start + dt.timedelta(days=i) for i in range((as_of - start).days)):
        bands, total = defaultdict(lambda: [0, 0]), 0
        for o in outputs:
            age = (day - o["block_timestamp"].date()).days
            if age >= 0 and spent.get((o["transaction_hash"], o["index"]), as_of) > day:
                total += int(o["value"])
                if age >= edges[0]:
                    band = bands[max(e for e in edges if e <= age)]
                    band[0] += 1
                    band[1] += int(o["value"])
        want += [(day, e, n, v, v / total if total else None) for e, (n, v) in bands.items()]
    assert spark_rows(utxo.utxo_age_bands_by_day(spark, folder, start, as_of, edges)) == rows(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profiles_equal_fold(spark, scale):
    folder = data_dir(scale)
    times, others, sums = defaultdict(list), defaultdict(set), defaultdict(Counter)
    for t in folds._rows(folder, "eth_traces", ["from_address", "to_address", "value", "status", "call_type", "block_timestamp"]):
        if t["status"] == 1 and t["call_type"] in (None, "call"):
            for mine, other, count, total in ((t["to_address"], t["from_address"], "in", "got"), (t["from_address"], t["to_address"], "out", "sent")):
                if mine is not None:
                    times[mine].append(t["block_timestamp"])
                    others[mine] |= {other} - {None, mine}
                    sums[mine] += Counter({count: 1, total: int(t["value"])})
    for t in folds._rows(folder, "eth_transactions", ["from_address", "block_timestamp", "receipt_gas_used", "receipt_effective_gas_price"]):
        times[t["from_address"]].append(t["block_timestamp"])
        sums[t["from_address"]] += Counter({"txs": 1, "fees": (t["receipt_gas_used"] or 0) * (t["receipt_effective_gas_price"] or 0)})
    want = [(a, min(t), max(t), s["in"], s["got"], s["out"], s["sent"], len(others[a]), s["txs"], s["fees"]) for a, t in times.items() for s in [sums[a]]]
    assert spark_rows(accounts.address_profiles(spark, folder)) == rows(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_chain_comparison_equals_fold(spark, scale):
    folder = data_dir(scale)
    n = Counter((r["chain"], r["block_timestamp"].date()) for r in folds._rows(folder, "chain_transactions", ["chain", "block_timestamp"]) if r["chain"] in chains.CHAINS)
    first, last = min(d for _, d in n), max(d for _, d in n)
    want = []
    for day in (first + dt.timedelta(days=i) for i in range((last - first).days + 1)):
        week = {c: sum(n[c, day - dt.timedelta(days=i)] for i in range(7)) for c in chains.CHAINS}
        total = sum(week.values())
        want += [(c, day, n[c, day], week[c] / 604800, week[c] / total if total else None) for c in chains.CHAINS]
    assert spark_rows(chains.chain_comparison_by_day(spark, folder)) == rows(want)


def test_every_disagreement_is_found(spark):
    at = dt.datetime(2021, 7, 1)

    def table(name, values):
        schema = TABLE_SCHEMAS[name]
        return spark.createDataFrame([[v.get(f.name) for f in schema.fields] for v in values], schema)

    def transaction(h, **other):
        return {"hash": h, "block_number": 1, "block_timestamp": at, "from_address": "a", "value": Decimal(5), "receipt_status": 1} | other

    def trace(h, **other):
        return {"transaction_hash": h, "block_number": 1, "block_timestamp": at, "from_address": "a", "value": Decimal(5), "status": 1} | other

    # Made-up rows: one transaction for each problem, named after it.
    transactions = [transaction(h) for h in ("fine", "no_root_trace", "repeated_trace", "root_differs", "one_root_differs")]
    transactions += [transaction("no_block", block_number=9), transaction("block_time", block_timestamp=at + dt.timedelta(seconds=1))]
    inner = {"trace_address": "0", "from_address": "b"}
    traces = [trace("fine"), trace("fine", **inner), trace("fine", **inner, to_address="c"), trace("no_root_trace", **inner), trace("root_differs", status=0)]
    traces += [trace("one_root_differs"), trace("one_root_differs", value=None), trace("no_block", block_number=9), trace("block_time")]
    traces += [trace("repeated_trace"), trace("repeated_trace", **inner), trace("repeated_trace", **inner), trace("unknown_transaction"), trace(None)]
    found = profiles.reconcile_account_chain(table("eth_blocks", [{"number": 1, "timestamp": at}]), table("eth_transactions", transactions), table("eth_traces", traces))
    problems = ["block_time", "no_block", "no_root_trace", "repeated_trace", "root_differs", "unknown_transaction"]
    assert sorted(map(tuple, found.collect())) == sorted([(p, p) for p in problems] + [("one_root_differs", "root_differs")])


def test_jobs_over_empty_tables_return_nothing(spark, scratch):
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    walks = [tracing.bounded_paths, tracing.unpruned_bounded_paths, tracing.fixed_length_paths, tracing.earliest_arrival_times]
    walks += [tracing.hop_distance_from_source, tracing.reachable_within_window, tracing.taint_flow, tracing.transfer_rank]
    for job in [*walks, accounts.address_balance_history, accounts.address_profiles, accounts.reconcile_account_chain, utxo.utxo_age_bands_by_day, chains.chain_comparison_by_day]:
        assert job(spark, scratch).count() == 0, job.__name__
    assert tracing.walk_counts_by_length(spark, scratch).agg(F.sum("walks")).first()[0] == 0
