"""Reports against plain Python."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from chainlens.plans import accounts, chains, reports
from tests import folds
from tests.conftest import data_dir
from tests.oracle import rows, spark_rows

DAY = dt.timedelta(days=1)


def test_daily_report_equals_fold_and_replaces_its_days(spark, scratch):
    folder, table = data_dir("sf0.01"), f"{scratch}/report"
    first, start, as_of = dt.date(2021, 6, 1), dt.date(2021, 6, 20), dt.date(2021, 7, 10)
    traces = folds._rows(folder, "eth_traces", ["from_address", "to_address", "value", "status", "call_type", "trace_type", "block_timestamp"])
    txs = folds._rows(folder, "eth_transactions", ["block_timestamp", "receipt_status"])
    book = folds.account_changes(folder)
    burned = dict(map(tuple, accounts.fee_burn_by_day(spark, folder).select("date", "burned").collect()))
    want, supply = [], sum(int(t["value"]) for t in traces if t["trace_type"] in ("genesis", "reward") and t["block_timestamp"].date() < first)
    for day in (first + i * DAY for i in range((as_of - first).days)):
        here = [t for t in traces if t["block_timestamp"].date() == day]
        issued = sum(int(t["value"]) for t in here if t["trace_type"] in ("genesis", "reward"))
        supply += issued
        eligible = [t for t in here if t["status"] == 1 and t["call_type"] in (None, "call")]
        moved = [int(t["value"]) for t in eligible if t["trace_type"] not in ("genesis", "reward")]
        active = {t[c] for t in eligible for c in ("from_address", "to_address")} - {None}
        sent = [t["receipt_status"] for t in txs if t["block_timestamp"].date() == day]
        holders = sum(sum(v for d, v in days.items() if d <= day) > 0 for days in book.values())
        want.append((day, issued, supply, len(sent), sent.count(0), burned.get(day, 0), len(moved), sum(moved), len(active), holders))
    late = [r for r in want if r[0] >= start]
    assert spark_rows(reports.daily_account_chain_report(spark, folder, start, as_of, table)) == rows(late)
    assert spark_rows(reports.daily_account_chain_report(spark, folder, first, start + 5 * DAY, table)) == rows(r for r in want if r[0] < start + 5 * DAY)
    assert spark_rows(reports.read_report(spark, table)) == rows(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_owners_equal_union_of_spent_together(spark, scale):
    folder = data_dir(scale)
    owner, spent, balance = {}, defaultdict(list), Counter()

    def find(key):
        while owner.setdefault(key, key) != key:
            key = owner[key]
        return key

    for table, sign in (("btc_outputs", 1), ("btc_inputs", -1)):
        for r in folds._rows(folder, table, ["transaction_hash", "addresses", "value"]):
            key = ",".join(a for a in r["addresses"] or [])
            if key:
                balance[key] += sign * int(r["value"])
                if sign < 0:
                    spent[r["transaction_hash"]].append(key)
    for keys in spent.values():
        for key in keys:
            a, b = sorted((find(keys[0]), find(key)))
            owner[b] = a
    owned = defaultdict(lambda: [0, 0])
    for key, value in balance.items():
        owned[find(key)][0] += 1
        owned[find(key)][1] += value
    want = sorted(((a, n, v) for a, (n, v) in owned.items()), key=lambda r: (-r[2], r[0]))[:50]
    assert spark_rows(reports.top_utxo_owners(spark, folder, 50)) == rows(want)


def test_miner_concentration_equals_fold(spark):
    folder = data_dir("sf0.01")
    fees, by_day = Counter(), defaultdict(lambda: (Counter(), Counter()))
    blocks = folds._rows(folder, "eth_blocks", ["number", "miner", "timestamp", "base_fee_per_gas"])
    base = {b["number"]: b["base_fee_per_gas"] or 0 for b in blocks}
    for t in folds._rows(folder, "eth_transactions", ["block_number", "receipt_gas_used", "receipt_effective_gas_price"]):
        if t["block_number"] in base and t["receipt_effective_gas_price"] is not None:
            fees[t["block_number"]] += t["receipt_gas_used"] * (t["receipt_effective_gas_price"] - base[t["block_number"]])
    for b in blocks:
        count, income = by_day[b["timestamp"].date()]
        count[b["miner"]] += 1
        income[b["miner"]] += fees[b["number"]]
    want = []
    for day, (count, income) in by_day.items():
        top, all_fees = sum(sorted(income.values())[-3:]), sum(income.values())
        want.append((day, sum(count.values()), len(count), sum(sorted(count.values())[-3:]) / sum(count.values()), top / all_fees if all_fees else None))
    assert spark_rows(reports.miner_concentration_by_day(spark, folder)) == rows(want)


def test_results_are_written_where_asked(spark, scratch):
    folder = data_dir("sf0.001")
    stored = accounts.daily_holder_count(spark, folder, target=f"{scratch}/holders")
    assert "holders" in stored.inputFiles()[0] and spark_rows(stored) == spark_rows(accounts.daily_holder_count(spark, folder))
    by_date = accounts.daily_account_balances(spark, folder, target=f"{scratch}/balances", partition_by=["date"])
    assert "date=" in by_date.inputFiles()[0]
    assert spark_rows(by_date.select("address", "date", "balance")) == spark_rows(accounts.daily_account_balances(spark, folder))
    ranked = chains.peak_throughput(spark, folder, target=f"{scratch}/peaks")
    assert ranked.collect() == chains.peak_throughput(spark, folder).collect()
