from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from chainlens.operators import utxo as utxo_ops
from chainlens.operators.utxo import spend_depth
from chainlens.plans import utxo
from chainlens.plans.reference_sql import reference_sql
from tests.conftest import data_dir
from tests.folds import utxo_balances
from tests.oracle import assert_same, duck_rows, spark_rows

MATCHED = [
    "utxo_spend_check",
    "reconcile_utxo_views",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", MATCHED)
def test_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    assert_same(getattr(utxo, name)(spark, folder), folder, reference_sql(name))


def test_utxo_balances_match_a_fold_over_the_rows(spark):
    folder = data_dir("sf0.01")
    totals = utxo_balances(folder)
    flat = utxo.utxo_ledger(spark, folder).groupBy("address", "type").agg(F.sum("value").alias("value")).collect()
    assert {(r["address"], r["type"]): int(r["value"]) for r in flat} == totals
    by_address = defaultdict(int)
    for (address, _), value in totals.items():
        by_address[address] += value
    nested = utxo.nested_utxo_ledger(spark, folder).groupBy("address").agg(F.sum("value").alias("value")).collect()
    assert {r["address"]: int(r["value"]) for r in nested} == by_address


def test_sample_keeps_keys_across_days(spark):
    folder = data_dir("sf0.01")
    rows = utxo.hash_sample_holders(spark, folder, target=10).collect()
    buckets = {}
    for r in rows:
        buckets.setdefault(r["address"], set()).add(r["bucket"])
    assert all(len(b) == 1 for b in buckets.values())


def test_spend_depth_matches_recursive_sql(spark):
    folder = data_dir("sf0.01")
    got = spark_rows(utxo.utxo_spend_depth(spark, folder))
    want = duck_rows(
        folder,
        """
        WITH RECURSIVE links AS (
            SELECT DISTINCT i.spent_transaction_hash AS parent, i.transaction_hash AS child
            FROM btc_inputs i JOIN btc_outputs o
              ON o.transaction_hash = i.spent_transaction_hash AND o.index = i.spent_output_index
        ),
        nodes AS (SELECT transaction_hash FROM btc_outputs UNION SELECT transaction_hash FROM btc_inputs),
        walk(tx, d) AS (
            SELECT transaction_hash, 0 FROM nodes
            UNION
            SELECT l.child, w.d + 1 FROM walk w JOIN links l ON l.parent = w.tx
        )
        SELECT tx, MAX(d) FROM walk GROUP BY tx
        """,
    )
    assert got == want


def _depth_brute(outputs, inputs):
    made = set(outputs)
    parents = {}
    for tx, spent_tx, spent_index in inputs:
        parents.setdefault(tx, set())
        if (spent_tx, spent_index) in made:
            parents[tx].add(spent_tx)
    memo = {}

    def depth(tx):
        if tx not in memo:
            memo[tx] = max((depth(p) + 1 for p in parents.get(tx, ())), default=0)
        return memo[tx]

    nodes = {tx for tx, _ in outputs} | {tx for tx, _, _ in inputs}
    return sorted((tx, depth(tx)) for tx in nodes)


def test_spend_depth_matches_brute_force_on_chains_and_junctions(spark):
    outputs, inputs = [], []
    # A run of twelve single-parent spends: c00 -> c01 -> ... -> c11.
    for i in range(12):
        outputs += [(f"c{i:02d}", 0), (f"c{i:02d}", 1)]
        if i:
            inputs.append((f"c{i:02d}", f"c{i - 1:02d}", 0))
    # A diamond: d0 feeds d1 and d2, both feed d3; d3 also spends the run's end.
    outputs += [("d0", 0), ("d0", 1), ("d1", 0), ("d2", 0), ("d3", 0)]
    inputs += [("d1", "d0", 0), ("d2", "d0", 1), ("d3", "d1", 0), ("d3", "d2", 0), ("d3", "c11", 0)]
    # A second run hanging off the junction, then a junction of that run and the diamond's root.
    for i in range(5):
        outputs.append((f"e{i}", 0))
        inputs.append((f"e{i}", "d3" if i == 0 else f"e{i - 1}", 0))
    outputs.append(("f", 0))
    inputs += [("f", "e4", 0), ("f", "d0", 0)]
    # Two inputs spending two outputs of one parent, a repeated input row,
    # an input spending an output that does not exist, and a lone transaction.
    outputs.append(("g", 0))
    inputs += [("g", "c05", 0), ("g", "c05", 1), ("g", "c05", 1), ("h", "missing", 0)]
    outputs.append(("lone", 0))

    out_df = spark.createDataFrame(outputs, "transaction_hash string, index long")
    in_df = spark.createDataFrame(
        inputs, "transaction_hash string, spent_transaction_hash string, spent_output_index long"
    )
    got = sorted((r["transaction_hash"], r["depth"]) for r in spend_depth(in_df, out_df).collect())
    assert got == _depth_brute(outputs, inputs)


def test_spend_depth_of_empty_tables_is_empty(spark):
    out_df = spark.createDataFrame([], "transaction_hash string, index long")
    in_df = spark.createDataFrame([], "transaction_hash string, spent_transaction_hash string, spent_output_index long")
    assert spend_depth(in_df, out_df).collect() == []


def test_spend_depth_rejects_a_cycle_of_single_parent_spends(spark, monkeypatch):
    monkeypatch.setattr(utxo_ops, "MAX_JUMP_ROUNDS", 4)
    # Made up for the test: two transactions that spend each other's output, impossible on a real chain.
    out_df = spark.createDataFrame([("a", 0), ("b", 0)], "transaction_hash string, index long")
    in_df = spark.createDataFrame(
        [("a", "b", 0), ("b", "a", 0)], "transaction_hash string, spent_transaction_hash string, spent_output_index long"
    )
    with pytest.raises(ValueError, match="cycle"):
        utxo_ops.spend_depth(in_df, out_df)


def _components_brute(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    out = []
    for members in groups.values():
        smallest = min(members)
        out += [(m, smallest, len(members)) for m in members]
    return sorted(out)


def test_common_input_clusters_match_union_find(spark):
    folder = data_dir("sf0.01")
    got = sorted(tuple(r) for r in utxo.common_input_clusters(spark, folder).collect())
    keyed = duck_rows(
        folder,
        "SELECT transaction_hash, array_to_string(addresses, ',') AS k FROM btc_inputs "
        "WHERE addresses IS NOT NULL AND array_to_string(addresses, ',') <> ''",
    )
    by_tx = {}
    for tx, k in keyed:
        by_tx.setdefault(tx, []).append(k)
    pairs = [(ks[0], k) for ks in by_tx.values() for k in ks[1:]]
    nodes = {k for _, k in keyed}
    assert got == _components_brute(pairs, nodes)
