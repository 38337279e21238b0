from collections import Counter

import pytest

from chainlens.plans import chains, logs, oracle
from chainlens.plans.reference_sql import reference_sql
from tests.conftest import data_dir
from tests.folds import price_quotes
from tests.oracle import assert_same, rows, spark_rows

JOBS = {
    "block_throughput": chains.block_throughput,
    "peak_throughput": chains.peak_throughput,
    "chain_daily_activity": chains.chain_daily_activity,
    "event_type_counts": logs.event_type_counts,
    "log_types_by_transaction": logs.log_types_by_transaction,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    assert_same(JOBS[name](spark, folder), folder, reference_sql(name))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_jobs_match_plain_decoding(spark, scale):
    folder = data_dir(scale)
    quotes = price_quotes(folder)
    by_name = [(t, i, s, p, r) for t, i, p, s, r in quotes]
    got = oracle.oracle_rates(spark, folder).select("block_timestamp", "oracle_request_id", "symbol", "position", "rate")
    assert spark_rows(got) == rows(by_name)
    newest = sorted(by_name, key=lambda q: (-q[0].timestamp(), q[1], q[3]))[:1000]
    assert spark_rows(oracle.latest_oracle_prices(spark, folder)) == rows((t, i, s, r) for t, i, s, _, r in newest)
    last, daily, number = {}, {}, Counter()
    for t, i, p, s, r in sorted(quotes, key=lambda q: q[:3]):
        last[s] = (s, t, i, r)
        daily[s, t.date()] = r
        number[s, t.date()] += 1
    assert spark_rows(oracle.latest_price_per_symbol(spark, folder)) == rows(last.values())
    assert spark_rows(oracle.daily_symbol_prices(spark, folder)) == rows((*k, r, number[k]) for k, r in daily.items())


def test_peak_order_is_fastest_first(spark):
    rows = chains.peak_throughput(spark, data_dir("sf0.01")).collect()
    values = [r["throughput"] for r in rows]
    assert values == sorted(values, reverse=True)
    assert len({r["chain"] for r in rows}) == len(rows)


def test_event_counts_are_ordered(spark):
    rows = logs.event_type_counts(spark, data_dir("sf0.01")).collect()
    counts = [r["count"] for r in rows]
    assert counts == sorted(counts, reverse=True)


def test_worked_oracle_examples(spark):
    # Made-up requests covering quoted numbers, a zero multiplier, a missing
    # multiplier, unequal lengths, a missing payload and another script.
    rows = [
        (1, 3, '{"symbols":["BTC","ETH"],"multiplier":100}', '{"rates":[250,"50"]}'),
        (2, 3, '{"symbols":["BTC","ETH"],"multiplier":0}', '{"rates":[1,0]}'),
        (3, 3, '{"symbols":["BTC"]}', '{"rates":[1]}'),
        (4, 3, '{"symbols":["BTC","ETH"],"multiplier":100}', '{"rates":[1]}'),
        (5, 3, '{"symbols":["BTC"],"multiplier":100}', None),
        (6, 1, '{"symbols":["BTC"],"multiplier":100}', '{"rates":[1]}'),
    ]
    df = spark.createDataFrame(
        [(i, None, None, {"oracle_script_id": s}, {"calldata": c, "result": r}, "Success") for i, s, c, r in rows],
        "oracle_request_id bigint, block_number bigint, block_timestamp timestamp, "
        "request struct<oracle_script_id:bigint>, decoded_result struct<calldata:string,result:string>, "
        "resolve_status string",
    )
    from chainlens.operators import prices

    got = sorted(
        (r["oracle_request_id"], r["symbol"], r["rate"])
        for r in prices.quotes(prices.parse_requests(df)).collect()
    )
    assert got[0] == (1, "BTC", 2.5) and got[1] == (1, "ETH", 0.5)
    assert got[2][2] == float("inf") and got[3][2] != got[3][2]
    assert got[4] == (3, "BTC", None)
    assert len(got) == 5
