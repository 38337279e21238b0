import datetime as dt
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chainlens.plans import accounts, chains, logs, oracle, tracing, utxo
from chainlens.streaming import jobs, upserts
from tests.conftest import data_dir
from tests.oracle import spark_rows

SF = "sf0.01"

TABLES = [
    "eth_traces", "eth_transactions", "eth_blocks", "band_logs", "oracle_requests",
    "chain_transactions", "zil_transactions", "zil_transitions", "btc_inputs", "btc_outputs",
]


def _deliver(src, folder, name, parts, late_days=None):
    """Write table ``name`` as ``parts`` files in time order, holding back rows of ``late_days``.

    Returns the held-back rows, which the caller delivers later as a late file.
    """
    table = pq.read_table(f"{folder}/{name}.parquet")
    os.makedirs(f"{src}/{name}.parquet", exist_ok=True)
    held = table.slice(0, 0)
    if late_days is not None and "block_timestamp" in table.column_names:
        days = pc.cast(table["block_timestamp"], pa.date32())
        late = pc.and_(pc.greater_equal(days, late_days[0]), pc.less(days, late_days[1]))
        held = table.filter(late)
        table = table.filter(pc.invert(late))
    step = max(1, -(-table.num_rows // parts))
    for i in range(parts):
        chunk = table.slice(i * step, step)
        if chunk.num_rows:
            pq.write_table(chunk, f"{src}/{name}.parquet/part-{i:03d}.parquet")
    return held


@pytest.fixture(scope="module")
def delivered(tmp_path_factory):
    """Source folders: the first delivery with two weeks held back, then the late file."""
    folder = data_dir(SF)
    src = str(tmp_path_factory.mktemp("stream-src"))
    held = {
        name: _deliver(src, folder, name, 3, (dt.date(2021, 6, 20), dt.date(2021, 7, 3)))
        for name in TABLES
        if name != "eth_blocks"
    }
    _deliver(src, folder, "eth_blocks", 1)
    return folder, src, held


def _finish(src, held):
    for name, rows in held.items():
        if rows.num_rows:
            pq.write_table(rows, f"{src}/{name}.parquet/part-late.parquet")


STREAMS = [
    "stream_account_balances",
    "stream_daily_issuance",
    "stream_event_type_counts",
    "stream_latest_price_per_symbol",
    "stream_utxo_balances",
    "stream_daily_transfer_volume",
    "stream_failed_trace_alerts",
    "stream_hub_detection",
    "stream_block_throughput",
    "stream_daily_holder_count",
]


def _expected(spark, name, folder):
    if name == "stream_account_balances":
        return accounts.balance_as_of(spark, folder, dt.date(2100, 1, 1))
    if name == "stream_daily_issuance":
        daily = accounts.daily_issuance(spark, folder)
        from pyspark.sql import Window

        w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return daily.withColumn("supply", F.sum("value").over(w))
    if name == "stream_event_type_counts":
        return logs.event_type_counts(spark, folder)
    if name == "stream_latest_price_per_symbol":
        return oracle.latest_price_per_symbol(spark, folder)
    if name == "stream_utxo_balances":
        b = utxo.utxo_ledger(spark, folder)
        return b.groupBy("address", "type").agg(F.sum("value"))
    if name == "stream_daily_transfer_volume":
        t = spark.read.parquet(f"{folder}/eth_traces.parquet").filter(
            (F.col("status") == 1)
            & (F.col("call_type").isNull() | ~F.col("call_type").isin("delegatecall", "callcode", "staticcall"))
            & ~F.col("trace_type").isin("genesis", "reward")
        )
        return t.groupBy(F.to_date("block_timestamp")).agg(
            F.sum("value"), F.count(F.lit(1)), F.countDistinct("from_address")
        )
    if name == "stream_failed_trace_alerts":
        t = spark.read.parquet(f"{folder}/eth_traces.parquet").filter(F.col("transaction_hash").isNotNull())
        return t.groupBy(F.date_trunc("hour", "block_timestamp")).agg(
            F.count(F.lit(1)), F.count(F.when(F.col("status") == 0, 1)),
            (F.count(F.when(F.col("status") == 0, 1)) / F.count(F.lit(1))),
        )
    if name == "stream_hub_detection":
        e = tracing.zil_edges(spark, folder)
        from pyspark.sql import Window

        w = Window.partitionBy("from_address").orderBy("block_timestamp")
        ranked = e.withColumn("rn", F.row_number().over(w))
        hubs = e.groupBy("from_address").count().filter(F.col("count") > 50)
        return hubs.join(ranked.filter(F.col("rn") == 51), "from_address").select("from_address", "count", "block_timestamp")
    if name == "stream_block_throughput":
        t = chains.block_throughput(spark, folder)
        p = chains.peak_throughput(spark, folder)
        return t.join(p.select("chain", F.col("time").alias("pt"), F.col("throughput").alias("pv")), "chain").select(
            "chain", "block_number", "time", "throughput", ((F.col("time") == F.col("pt")) & (F.col("throughput") == F.col("pv"))).alias("is_peak")
        )
    if name == "stream_daily_holder_count":
        return accounts.daily_holder_count(spark, folder)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_survives_restart_and_late_files(spark, delivered, scratch, name):
    folder, src, held = delivered
    job = getattr(jobs, name)
    table, checkpoint = f"{scratch}/table", f"{scratch}/checkpoint"
    # First run sees the first delivery, one file per batch.
    job(spark, src, table=table, checkpoint=checkpoint, files_per_batch=1).count()
    # Running again with nothing new changes nothing.
    job(spark, src, table=table, checkpoint=checkpoint, files_per_batch=1).count()
    _finish(src, held)
    got = job(spark, src, table=table, checkpoint=checkpoint, files_per_batch=1)
    assert spark_rows(got) == spark_rows(_expected(spark, name, folder))


def test_replayed_batch_changes_nothing_and_keys_stay_single(spark, scratch):
    src, table, checkpoint = f"{scratch}/src", f"{scratch}/table", f"{scratch}/checkpoint"
    schema = "k string, v long"
    counted = []

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
        upserts.run_to_end(stream, lambda b: (counted.append(1), b)[1], {"v": F.sum}, table, checkpoint)
        return sorted(map(tuple, upserts.read_upserts(spark, table, schema).collect()), key=repr)

    for rows in ([("a", 1), ("b", 2)], [("a", 10), (None, 5)], [("c", 7), ("a", 100)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
    want = [("a", 111), ("b", 2), ("c", 7), (None, 5)]
    assert run() == sorted(want, key=repr)
    # As if the job had stopped after writing the last batch, but before noting that it was done.
    last = max(int(f) for f in os.listdir(f"{checkpoint}/commits") if f.isdigit())
    os.remove(f"{checkpoint}/commits/{last}")
    os.remove(f"{checkpoint}/commits/.{last}.crc")
    before = len(counted)
    assert run() == sorted(want, key=repr) and len(counted) == before + 1
