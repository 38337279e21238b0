"""Round trips against an enumeration of all walks."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from chainlens.operators.round_trips import round_trips

START = dt.datetime(2021, 6, 1)
SCHEMA = "from_address string, to_address string, block_timestamp timestamp"


def enumerated(edges, max_edges, window):
    """Fewest edges, their number of round trips and the first start, by following every walk."""
    edges = [e for e in edges if None not in e and e[0] != e[1]]
    out = {}
    walks = [(e,) for e in edges]
    for length in range(2, max_edges + 1):
        walks = [w + (e,) for w in walks for e in edges if e[0] == w[-1][1] and w[-1][2] <= e[2] <= w[0][2] + window]
        closed = {}
        for w in walks:
            if w[-1][1] == w[0][0]:
                closed.setdefault(w[0][0], []).append(w[0][2])
        for address, starts in closed.items():
            out.setdefault(address, (length, len(starts), min(starts)))
    return out


def found(spark, edges, max_edges, window):
    rows = round_trips(spark.createDataFrame(edges, SCHEMA), max_edges, window).collect()
    got = {r["address"]: (r["edges"], r["trips"], r["first_sent"]) for r in rows}
    assert len(got) == len(rows)
    return got


@pytest.mark.parametrize(("addresses", "max_edges", "hours"), [(14, 4, 30), (17, 5, 90), (10, 3, 0), (12, 2, 200)])
def test_round_trips_equal_enumeration(spark, addresses, max_edges, hours):
    rng = random.Random(addresses)
    names = [f"a{i}" for i in range(addresses)]
    edges = [(rng.choice(names), rng.choice(names), START + dt.timedelta(hours=rng.randrange(0, 240, 5))) for _ in range(70)]
    edges += edges[:6] + [(None, "a1", START), ("a1", None, START), ("a1", "a2", None)]
    window = dt.timedelta(hours=hours)
    expected = enumerated(edges, max_edges, window)
    assert found(spark, edges, max_edges, window) == expected
    if max_edges == 5:
        assert {row[0] for row in expected.values()} == {2, 3, 4, 5}


def test_window_ends_and_equal_times_count(spark):
    day = dt.timedelta(days=1)
    edges = [("a", "b", START), ("b", "a", START + 7 * day), ("c", "d", START), ("d", "c", START + 7 * day + dt.timedelta(microseconds=1))]
    edges += [("x", "y", START), ("y", "z", START), ("z", "x", START), ("s", "s", START)]
    assert found(spark, edges, 4, 7 * day) == {"a": (2, 1, START), "x": (3, 1, START), "y": (3, 1, START), "z": (3, 1, START)}


def test_no_edges(spark):
    assert found(spark, [], 4, dt.timedelta(days=7)) == {}


def test_busy_address_is_passed_through_in_the_work_of_its_neighbours(spark):
    # Made-up graph: 20,000 rings r -> s -> hub -> r through one hub, which has 400 million pairs of an incoming and an outgoing edge.
    rings = spark.range(20000).select(F.concat(F.lit("r"), "id").alias("r"), F.concat(F.lit("s"), "id").alias("s"), F.lit("hub").alias("hub"))
    at = [F.lit(START + dt.timedelta(hours=h)) for h in range(3)]
    parts = [rings.select(F.col(a).alias("from_address"), F.col(b).alias("to_address"), t.alias("block_timestamp")) for (a, b), t in zip([("r", "s"), ("s", "hub"), ("hub", "r")], at)]
    trips = round_trips(parts[0].union(parts[1]).union(parts[2]), 4, dt.timedelta(days=7))
    got = {tuple(row) for row in trips.groupBy(F.substring("address", 1, 1), "edges", "trips", "first_sent").count().collect()}
    assert got == {("r", 3, 1, START, 20000)}
