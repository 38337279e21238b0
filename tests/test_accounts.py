import pytest
from pyspark.sql import functions as F

from chainlens.plans import accounts
from chainlens.plans.reference_sql import reference_sql
from tests.conftest import data_dir
from tests.folds import account_changes
from tests.oracle import assert_same, duck_rows, rows, spark_rows

SF = "sf0.01"

MATCHED = [
    "daily_issuance",
    "miner_fee_income",
    "fee_burn_by_day",
    "sender_fees_paid",
    "miner_share_by_day",
]


@pytest.mark.parametrize("name", MATCHED)
def test_matches_reference_sql(spark, name):
    folder = data_dir(SF)
    assert_same(getattr(accounts, name)(spark, folder), folder, reference_sql(name))


def test_supply_adds_up_issuance(spark):
    folder = data_dir(SF)
    supply, total = [], 0
    for r in accounts.daily_issuance(spark, folder).orderBy("date").collect():
        total += int(r["value"])
        supply.append((r["date"], total / 10**18))
    assert spark_rows(accounts.daily_supply(spark, folder)) == rows(supply)


def test_balances_sum_to_issuance_minus_burn(spark):
    folder = data_dir(SF)
    total = accounts.account_ledger(spark, folder).agg(F.sum("value")).first()[0]
    traces = spark.read.parquet(f"{folder}/eth_traces.parquet")
    # Conservation only holds over value-moving traces; rewards and genesis rows
    # have no sender, so every transfer credit without a debit is issuance.
    eligible = traces.filter(
        (F.col("status") == 1)
        & (F.col("call_type").isNull() | ~F.col("call_type").isin("delegatecall", "callcode", "staticcall"))
    )
    one_sided = eligible.filter(F.col("from_address").isNull() & F.col("to_address").isNotNull()).agg(
        F.sum("value")
    ).first()[0] or 0
    sunk = eligible.filter(F.col("from_address").isNotNull() & F.col("to_address").isNull()).agg(
        F.sum("value")
    ).first()[0] or 0
    # Unpriced transactions post nothing, so they burn nothing in this sum.
    txs = spark.read.parquet(f"{folder}/eth_transactions.parquet").filter(
        F.col("receipt_effective_gas_price").isNotNull()
    )
    blocks = spark.read.parquet(f"{folder}/eth_blocks.parquet")
    gas = F.col("receipt_gas_used").cast("decimal(38,0)")
    burned = (
        txs.join(blocks, txs.block_number == blocks.number, "left")
        .select(
            F.when(F.col("number").isNotNull(), gas * F.coalesce(F.col("base_fee_per_gas"), F.lit(0)))
            .otherwise(gas * F.col("receipt_effective_gas_price"))
            .alias("burned")
        )
        .agg(F.sum("burned"))
        .first()[0]
    )
    assert total == one_sided - sunk - burned


def test_approx_quantiles_close_to_exact(spark):
    folder = data_dir(SF)
    got = {r["quantile"]: r["balance"] for r in accounts.approx_balance_quantiles(spark, folder).collect()}
    exact = sorted(
        float(balance) for balance in (sum(days.values()) for days in account_changes(folder).values()) if balance > 0
    )
    n = len(exact)
    for q, value in got.items():
        lo = exact[max(0, int(q * n - 0.001 * n) - 1)]
        hi = exact[min(n - 1, int(q * n + 0.001 * n) + 1)]
        assert lo <= value <= hi


def test_approx_active_addresses_close_to_exact(spark):
    folder = data_dir(SF)
    got = dict(spark_rows(accounts.approx_daily_active_addresses(spark, folder)))
    want = dict(
        duck_rows(
            folder,
            """
            SELECT CAST(block_timestamp AS DATE), COUNT(DISTINCT a) FROM (
              SELECT block_timestamp, unnest([from_address, to_address]) AS a FROM eth_traces
              WHERE status = 1 AND (call_type IS NULL OR call_type NOT IN ('delegatecall','callcode','staticcall'))
            ) WHERE a IS NOT NULL GROUP BY 1
            """,
        )
    )
    assert got.keys() == want.keys()
    for day, exact in want.items():
        assert abs(got[day] - exact) <= 0.02 * exact


def test_account_history_matches_a_fold_over_the_rows(spark):
    folder = data_dir(SF)
    changes = account_changes(folder)
    got = {(r["address"], r["date"]): int(r["balance_increment"]) for r in accounts.daily_deltas(spark, folder).collect()}
    assert got == {(address, day): value for address, days in changes.items() for day, value in days.items()}

    totals = {address: sum(days.values()) for address, days in changes.items()}
    richest = sorted(totals.items(), key=lambda item: (-item[1], item[0] or ""))[:50]
    top = accounts.top_account_balances(spark, folder, k=50).collect()
    assert [int(r["balance"]) for r in top] == [balance for _, balance in richest]

    last = max(day for days in changes.values() for day in days)
    holders = {r["date"]: r["address_count"] for r in accounts.daily_holder_count(spark, folder).collect()}
    assert holders[last] == sum(balance > 0 for balance in totals.values())
