"""Small hand-checked examples; every row here is made up for the test."""

import datetime as dt
from decimal import Decimal

from chainlens.operators import activity, history, ledger
from chainlens.sources import schemas
from chainlens.sources.tables import scan_chains

D1 = dt.datetime(2024, 1, 1)


def day(n, hour=0):
    return D1 + dt.timedelta(days=n - 1, hours=hour)


def _traces(spark):
    rows = [
        (day(1), None, "a", 100, 1, None, "genesis"),
        (day(1), "a", "b", 30, 1, "call", "call"),
        (day(1), "a", "b", 7, 1, "delegatecall", "call"),
        (day(3), "b", "c", 9, 0, "call", "call"),
        (day(3), "b", "a", 22, 1, "call", "call"),
        (day(3), None, "m", 5, 1, None, "reward"),
    ]
    data = [
        (1, ts, None, None, f, t, Decimal(v), tt, ct, None, None, 0, 0, None, st)
        for ts, f, t, v, st, ct, tt in rows
    ]
    return spark.createDataFrame(data, schemas.ETH_TRACES)


def _transactions(spark):
    data = [
        ("t1", 1, day(1), 0, "a", "b", Decimal(0), 2, 5, 2, 5, 1),
        ("t2", 2, day(3), 0, "b", "a", Decimal(0), 2, 4, 2, 4, 1),
    ]
    return spark.createDataFrame(data, schemas.ETH_TRANSACTIONS)


def _blocks(spark):
    data = [(1, "h1", day(1), "m", None, 10, 4), (2, "h2", day(3), "m", 3, 10, 4)]
    return spark.createDataFrame(data, schemas.ETH_BLOCKS)


def _account_ledger(spark):
    return ledger.account_ledger(_traces(spark), _transactions(spark), _blocks(spark))


def test_account_balances(spark):
    got = {r["address"]: r["balance"] for r in ledger.ledger_balances(_account_ledger(spark)).collect()}
    assert got == {"a": 82, "m": 17, "b": 0}


def test_daily_balances_and_holder_counts(spark):
    intervals = history.balance_intervals(history.daily_deltas(_account_ledger(spark)), dt.date(2024, 1, 5))
    daily = {(r["address"], r["date"].day): r["balance"] for r in history.fill_daily(intervals, "2024-01-01").collect()}
    assert [daily[("a", d)] for d in range(1, 5)] == [60, 60, 82, 82]
    assert [daily[("b", d)] for d in range(1, 5)] == [30, 30, 0, 0]
    assert [daily[("m", d)] for d in range(1, 5)] == [10, 10, 17, 17]
    counts = sorted((r["date"].day, r["address_count"]) for r in history.holder_counts(intervals, "2024-01-01").collect())
    assert counts == [(1, 3), (2, 3), (3, 2), (4, 2)]


def test_supply_skips_days_without_issuance(spark):
    daily = history.daily_issuance(_traces(spark))
    rows = sorted((r["date"].day, r["supply"]) for r in history.cumulative_by_date(daily, "value", "supply").collect())
    assert rows == [(1, 100), (3, 105)]


def _utxo(spark):
    out_rows = [
        ("tx1", 1, day(1), 0, ["a"], "pubkeyhash", Decimal(10 * 10**8)),
        ("tx2", 2, day(2), 0, ["b"], "pubkeyhash", Decimal(6 * 10**8)),
        ("tx2", 2, day(2), 1, ["a", "b"], "multisig", Decimal(2 * 10**8)),
        ("tx2", 2, day(2), 2, ["b", "a"], "multisig", Decimal(1 * 10**8)),
        ("tx2", 2, day(2), 3, [], "nulldata", Decimal(1 * 10**8)),
    ]
    in_rows = [("tx2", 2, day(2), 0, "tx1", 0, ["a"], "pubkeyhash", Decimal(10 * 10**8))]
    return (
        spark.createDataFrame(in_rows, schemas.BTC_INPUTS),
        spark.createDataFrame(out_rows, schemas.BTC_OUTPUTS),
    )


def test_utxo_top_balances_keep_list_order(spark):
    inputs, outputs = _utxo(spark)
    balances = ledger.ledger_balances(ledger.utxo_ledger(inputs, outputs), ("address", "type"))
    top = [(r["address"], int(r["balance"]) // 10**8) for r in ledger.top_balances(balances, 10, ("address", "type")).collect()]
    assert top == [("b", 6), ("a,b", 2), ("", 1), ("b,a", 1), ("a", 0)]


def test_peak_block_uses_that_days_block_count(spark):
    rows = [("x", f"h{i}", 1, day(1, 1)) for i in range(3)] + [("x", "h3", 2, day(1, 2))]
    rows += [("x", f"h{4 + i}", 3, day(2, 1)) for i in range(5)]
    df = spark.createDataFrame(rows, schemas.CHAIN_TRANSACTIONS)
    peak = activity.peak_blocks(activity.block_throughput(df)).first()
    assert peak["block_number"] == 1 and abs(peak["throughput"] - 3 / 43200) < 1e-15


def test_scan_chains_and_calendar(spark):
    a = spark.createDataFrame([("h1", 1, day(1))], "hash string, block_number bigint, block_timestamp timestamp")
    b = spark.createDataFrame([("h2", 7, day(2))], "hash string, block_number bigint, block_timestamp timestamp")
    tagged = sorted((r["chain"], r["hash"]) for r in scan_chains({"bitcoin": a, "dash": b}).collect())
    assert tagged == [("bitcoin", "h1"), ("dash", "h2")]
    days = [r["date"].day for r in history.calendar(spark, "2024-01-01", "2024-01-03").collect()]
    assert days == [1, 2, 3]
    assert history.calendar(spark, "2024-01-03", "2024-01-01").count() == 0
