"""Plan checks: native operators only, no pair-producing joins, filters and pruning reach the scan."""

import pytest

from chainlens.plans import accounts, chains, logs, oracle, utxo
from tests.conftest import data_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF", "BatchEvalPython", "ArrowEvalPython")

JOBS = [
    accounts.top_account_balances,
    accounts.daily_account_balances,
    accounts.daily_holder_count,
    accounts.account_gini_by_day,
    utxo.daily_gini,
    utxo.daily_utxo_balances,
    utxo.top_utxo_balances,
    chains.peak_throughput,
    logs.event_type_counts,
    oracle.latest_oracle_prices,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_forbidden_operators(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    assert not [op for op in FORBIDDEN if op in plan]


def test_top_k_is_planned_without_a_full_sort(spark):
    plan = _plan(accounts.top_account_balances(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan


def test_scans_read_only_needed_columns(spark):
    text = _formatted(spark, accounts.sender_fees_paid(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<from_address:string,receipt_gas_used:bigint,receipt_effective_gas_price:bigint>" in text
    nested = _formatted(spark, utxo.nested_utxo_ledger(spark, data_dir("sf0.01")))
    assert "spent_transaction_hash" not in nested.split("ReadSchema:")[1].split("\n")[0]


def test_script_filter_reaches_the_scan(spark):
    text = _formatted(spark, oracle.oracle_rates(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(request.oracle_script_id), EqualTo(request.oracle_script_id,3)" in text
