"""Daily concentration of wealth against plain Python."""

from collections import defaultdict

import pytest

from chainlens.plans import accounts, utxo
from tests import folds
from tests.conftest import data_dir


def _balances_by_day(changes: dict, above: int) -> dict:
    """Balances over ``above`` on every day from the first to the last change, richest first."""
    days = sorted({day for own in changes.values() for day in own})
    held: dict = defaultdict(int)
    found = {}
    for day in days:
        for key, own in changes.items():
            held[key] += own.get(day, 0)
        found[day] = sorted((b for b in held.values() if b > above), reverse=True)
    return {day: balances for day, balances in found.items() if balances}


def _gini(balances: list[int]) -> float:
    return 1 - sum(b * (2 * r - 1) for r, b in enumerate(balances, 1)) / (len(balances) * sum(balances))


def _same(got, want: dict, column: str) -> None:
    got = {r["date"]: (r[column], r["holders"]) for r in got.collect()}
    assert want.keys() <= got.keys()
    assert all(got[day] == (pytest.approx(value, abs=1e-12), holders) for day, (value, holders) in want.items())


def test_account_wealth_equals_fold(spark):
    folder = data_dir("sf0.001")
    changes = folds.account_changes(folder)
    rich = _balances_by_day(changes, 10**18)
    _same(accounts.account_gini_by_day(spark, folder), {d: (_gini(b), len(b)) for d, b in rich.items() if d >= accounts.ACCOUNT_START}, "gini")
    positive = _balances_by_day(changes, 0)
    shares = {d: (sum(b[:20]) / sum(b), len(b)) for d, b in positive.items() if d >= accounts.ACCOUNT_START}
    _same(accounts.wealth_top_share_by_day(spark, folder, k=20), shares, "share")


def test_utxo_gini_equals_fold(spark):
    folder = data_dir("sf0.01")
    changes: dict = defaultdict(lambda: defaultdict(int))
    for t in folds._rows(folder, "btc_transactions", ["block_timestamp", "inputs", "outputs"]):
        for part, sign in (("outputs", 1), ("inputs", -1)):
            for row in t[part] or []:
                key = None if row["addresses"] is None else ",".join(row["addresses"])
                changes[key][t["block_timestamp"].date()] += sign * int(row["value"])
    want = {d: (_gini(b), len(b)) for d, b in _balances_by_day(changes, 10**8).items()}
    _same(utxo.daily_gini_exact(spark, folder), want, "gini")
    sampled = {r["date"]: r["gini"] for r in utxo.daily_gini(spark, folder).collect()}
    assert all(sampled[d] == pytest.approx(gini, abs=1e-12) for d, (gini, _) in want.items())
