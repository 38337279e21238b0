"""Operators that must stay exact when one key holds most of the rows."""

import datetime as dt
from decimal import Decimal

import pytest
from chainlens.operators.paths import keyed_prefix_sum


def test_prefix_sum_over_a_hot_key_spanning_many_minutes(spark):
    # Made-up weights: one key with rows over three hours, another with a few.
    base = dt.datetime(2021, 6, 1)
    inc = spark.createDataFrame(
        [("hub", base + dt.timedelta(seconds=37 * i), 1) for i in range(300)]
        + [("quiet", base + dt.timedelta(minutes=5), 5)],
        "address string, ts timestamp, w bigint",
    )
    out = spark.createDataFrame(
        [("hub", base + dt.timedelta(seconds=37 * i), i) for i in range(0, 300, 17)]
        + [("quiet", base, -1), ("quiet", base + dt.timedelta(hours=1), -2)],
        "address string, ts timestamp, tag bigint",
    )
    got = {r["tag"]: r["sum"] for r in keyed_prefix_sum(inc, out, ["address"]).collect()}
    assert all(got[i] == i + 1 for i in range(0, 300, 17))
    assert got[-1] == 0 and got[-2] == 5
    back = {r["tag"]: r["sum"] for r in keyed_prefix_sum(inc, out, ["address"], reverse=True).collect()}
    assert all(back[i] == 300 - i for i in range(0, 300, 17))
