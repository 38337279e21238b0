"""Holding periods, returning senders, contract gas, owner payments and stray prices against plain Python."""

import datetime as dt
from collections import defaultdict, deque
from decimal import Decimal
from statistics import median

import numpy as np
import pytest

from chainlens.operators import lots, prices, usage
from chainlens.plans import accounts, oracle, utxo
from tests import folds
from tests.conftest import data_dir
from tests.oracle import rows, spark_rows


def _first_in_first_out(changes: dict) -> list[tuple]:
    found = []
    for address, days in changes.items():
        held: deque = deque()
        for day in sorted(days):
            left = -days[day]
            if left < 0:
                held.append([day, -left])
            while left > 0 and held:
                used = min(left, held[0][1])
                found.append((address, held[0][0], day, used))
                left, held[0][1] = left - used, held[0][1] - used
                if not held[0][1]:
                    held.popleft()
            if left > 0:
                found.append((address, None, day, left))
        found += [(address, day, None, value) for day, value in held]
    return found


def test_holding_periods_equal_queue(spark):
    folder = data_dir("sf0.01")
    assert spark_rows(accounts.holding_periods(spark, folder)) == rows(_first_in_first_out(folds.account_changes(folder)))
    # Made-up changes: small amounts, so that lots and spends often end together or overdraw.
    rng = np.random.default_rng(3)
    changes = {f"a{i}": {dt.date(2021, 6, 1) + dt.timedelta(days=d): int(v) for d, v in enumerate(rng.integers(-4, 5, 30))} for i in range(60)}
    table = [(a, day, Decimal(v)) for a, days in changes.items() for day, v in days.items()]
    got = lots.holding_periods(spark.createDataFrame(table, "address string, date date, balance_increment decimal(38,0)"))
    assert spark_rows(got) == rows(_first_in_first_out(changes))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_retention_equals_sets(spark, scale):
    folder = data_dir(scale)
    weeks = defaultdict(set)
    for t in folds._rows(folder, "eth_transactions", ["from_address", "block_timestamp"]):
        day = t["block_timestamp"].date()
        weeks[t["from_address"]].add(day - dt.timedelta(days=day.weekday()))
    last, want = max(max(w) for w in weeks.values()), []
    for cohort in {min(w) for w in weeks.values()}:
        members = [w for w in weeks.values() if min(w) == cohort]
        for week in range((last - cohort).days // 7 + 1):
            active = sum(cohort + dt.timedelta(days=7 * week) in w for w in members)
            want.append((cohort, week, active, active / len(members)))
    assert spark_rows(accounts.sender_retention_by_week(spark, folder)) == rows(want)
    assert usage.retention_by_week(spark.read.parquet(f"{folder}/eth_transactions.parquet").limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_contract_gas_equals_fold(spark, scale):
    table = folds.pq.read_table(f"{data_dir(scale)}/eth_traces.parquet").to_pylist()
    traces = [dict(t) for t in {tuple(t.items()) for t in table if t["transaction_hash"] is not None}]
    inner, want = defaultdict(int), defaultdict(lambda: [0, 0, 0, 0])
    for t in traces:
        t["place"] = tuple((t["trace_address"] or "").split(",")) if t["trace_address"] else ()
        if t["place"]:
            inner[t["transaction_hash"], t["place"][:-1]] += t["gas_used"] or 0
    for t in traces:
        if t["trace_type"] == "call" and t["to_address"] is not None:
            gas = t["gas_used"] or 0
            for i, n in enumerate((1, t["status"] == 0, gas, gas - inner[t["transaction_hash"], t["place"]])):
                want[t["to_address"]][i] += n
    assert spark_rows(accounts.contract_gas_profile(spark, data_dir(scale))) == rows((a, *v) for a, v in want.items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_owner_payments_equal_fold(spark, scale):
    folder = data_dir(scale)
    owner, spent = {}, {}

    def find(key):
        while owner.setdefault(key, key) != key:
            key = owner[key]
        return key

    for r in folds._rows(folder, "btc_inputs", ["transaction_hash", "addresses"]):
        if key := ",".join(a for a in r["addresses"] or [] if a is not None):
            a, b = sorted((find(spent.setdefault(r["transaction_hash"], key)), find(key)))
            owner[b] = a
    paid = defaultdict(lambda: [set(), 0])
    for r in folds._rows(folder, "btc_outputs", ["transaction_hash", "addresses", "value", "block_timestamp"]):
        if key := ",".join(a for a in r["addresses"] or [] if a is not None):
            payer = find(spent[r["transaction_hash"]]) if r["transaction_hash"] in spent else None
            if payer != find(key):
                entry = paid[r["block_timestamp"].date(), payer, find(key)]
                entry[0].add(r["transaction_hash"])
                entry[1] += int(r["value"])
    assert spark_rows(utxo.owner_payments_by_day(spark, folder)) == rows((*k, len(t), v) for k, (t, v) in paid.items())


def _strays(quotes: list[tuple], window: dt.timedelta, limit: float) -> list[tuple]:
    by_symbol, found = defaultdict(list), []
    for q in quotes:
        if q[3] is not None and q[4] is not None:
            by_symbol[q[3]].append(q)
    for symbol, own in by_symbol.items():
        for at, request, position, _, rate in own:
            recent = [q[4] for q in own if at - window <= q[0] < at and np.isfinite(q[4])]
            if recent and (not np.isfinite(rate) or abs(rate - median(recent)) > limit * abs(median(recent))):
                found.append((symbol, at, request, position, rate, median(recent)))
    return found


def test_suspicious_prices_equal_fold(spark):
    folder, day = data_dir("sf0.01"), dt.timedelta(days=1)
    quotes = folds.price_quotes(folder)
    for window, limit in ((day, 0.1), (9 * day, 0.02)):
        want = _strays(quotes, window, limit)
        assert want and spark_rows(oracle.suspicious_prices(spark, folder, window, limit)) == rows(want)
    # Made-up quotes of one symbol with equal times, times exactly one window apart and rates that aren't finite.
    rng, start = np.random.default_rng(1), dt.datetime(2021, 6, 1)
    made = [(start + dt.timedelta(hours=int(h)), i, 0, "X", float(r)) for i, (h, r) in enumerate(zip(rng.integers(0, 90, 200), rng.choice([1, 2, 3, 0, np.inf, np.nan], 200)))]
    table = spark.createDataFrame(made, "block_timestamp timestamp, oracle_request_id bigint, position int, symbol string, rate double")
    assert spark_rows(prices.suspicious_quotes(table, dt.timedelta(hours=6))) == rows(_strays(made, dt.timedelta(hours=6), 0.1))
