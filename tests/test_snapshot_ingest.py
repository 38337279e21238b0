import datetime as dt
import os
import shutil

import pyarrow.parquet as pq
import pyarrow.compute as pc
from pyspark.sql import functions as F

from chainlens.plans import accounts, address_pages, snapshot
from chainlens.sources.sinks import replace_partitions
from chainlens.sources.tables import read_table
from tests.conftest import data_dir
from tests.folds import account_changes
from tests.oracle import rows, spark_rows

SF = "sf0.01"


def _written(spark, path):
    """Rows written under ``path``; a table with no rows has no data files to read."""
    has_files = any(f.endswith(".parquet") for _, _, files in os.walk(path) for f in files)
    return spark.read.parquet(path) if has_files else None


def _count(spark, path):
    df = _written(spark, path)
    return 0 if df is None else df.count()


def test_build_equals_balances_before_as_of(spark, scratch):
    folder = data_dir(SF)
    as_of = dt.date(2021, 8, 1)
    got = snapshot.build_snapshot(spark, folder, f"{scratch}/snap", as_of)
    want = accounts.balance_as_of(spark, folder, as_of - dt.timedelta(days=1))
    assert spark_rows(got) == spark_rows(want)
    # A rerun replaces the partition whole and changes nothing.
    again = snapshot.build_snapshot(spark, folder, f"{scratch}/snap", as_of)
    assert spark_rows(again) == spark_rows(want)


def test_lookups_are_exact_and_case_sensitive(spark, scratch):
    folder = data_dir(SF)
    as_of = snapshot.default_as_of(spark, folder)
    table = f"{scratch}/snap"
    full = snapshot.build_snapshot(spark, folder, table, as_of)
    address, balance = full.orderBy("address").first()
    assert spark_rows(snapshot.lookup(spark, table, as_of, address)) == [(address, int(balance))]
    assert snapshot.lookup(spark, table, as_of, address.upper()).count() == 0
    batch = snapshot.lookup_batch(spark, table, as_of, [address, address, address.upper(), "nobody"])
    assert sorted(spark_rows(batch), key=repr) == sorted(
        [(address, int(balance)), (address.upper(), None), ("nobody", None)], key=repr
    )


def _copy_tables(dest, names, folder):
    for name in names:
        os.makedirs(f"{dest}/{name}.parquet", exist_ok=True)
        pq.write_table(pq.read_table(f"{folder}/{name}.parquet"), f"{dest}/{name}.parquet/part-0.parquet")


def test_refresh_counts_late_rows_and_equals_rebuild(spark, scratch):
    folder = data_dir(SF)
    src = f"{scratch}/src"
    _copy_tables(src, ["eth_blocks", "eth_transactions"], folder)
    traces = pq.read_table(f"{folder}/eth_traces.parquet")
    days = pc.cast(traces["block_timestamp"], "date32")
    cutoff = dt.date(2021, 7, 10)
    # Traces of two early weeks are held back and delivered after those days were rolled.
    late_mask = pc.and_(pc.greater_equal(days, dt.date(2021, 6, 20)), pc.less(days, dt.date(2021, 7, 3)))
    os.makedirs(f"{src}/eth_traces.parquet")
    pq.write_table(traces.filter(pc.invert(late_mask)), f"{src}/eth_traces.parquet/part-0.parquet")
    table = f"{scratch}/snap"
    snapshot.refresh_through(spark, src, table, dt.date(2021, 7, 1), cutoff)
    pq.write_table(traces.filter(late_mask), f"{src}/eth_traces.parquet/part-1.parquet")
    # The late file keeps a time from before the first snapshot.
    os.utime(f"{src}/eth_traces.parquet/part-1.parquet", (1_600_000_000, 1_600_000_000))
    as_of = dt.date(2021, 7, 14)
    rolled = snapshot.refresh_through(spark, src, table, dt.date(2021, 7, 1), as_of)
    rebuilt = snapshot.build_snapshot(spark, src, f"{scratch}/rebuilt", as_of)
    assert spark_rows(rolled) == spark_rows(rebuilt)
    # Rerunning one day replaces that day only.
    snapshot.refresh_snapshot(spark, src, table, as_of - dt.timedelta(days=1))
    assert spark_rows(snapshot.read_snapshot(spark, table, as_of).select("address", "balance")) == spark_rows(rebuilt)
    assert snapshot.snapshot_days(spark, table)[0] == dt.date(2021, 7, 1)


def test_refresh_survives_replaced_files_gaps_and_late_blocks(spark, scratch):
    folder, src, table = data_dir("sf0.001"), f"{scratch}/src", f"{scratch}/snap"
    _copy_tables(src, ["eth_traces", "eth_transactions"], folder)
    blocks = pq.read_table(f"{folder}/eth_blocks.parquet")
    os.makedirs(f"{src}/eth_blocks.parquet")
    pq.write_table(blocks.slice(0, len(blocks) // 2), f"{src}/eth_blocks.parquet/part-0.parquet")
    first = dt.date(2021, 8, 1)
    day = dt.timedelta(days=1)

    def agrees(as_of):
        fresh = snapshot.build_snapshot(spark, src, f"{scratch}/fresh-{as_of}", as_of)
        return spark_rows(snapshot.refresh_through(spark, src, table, first, as_of)) == spark_rows(fresh)

    snapshot.build_snapshot(spark, src, table, first)
    snapshot.build_snapshot(spark, src, table, first + 2 * day)
    pq.write_table(blocks.slice(len(blocks) // 2), f"{src}/eth_blocks.parquet/part-1.parquet")
    assert agrees(first + 3 * day)
    assert snapshot.snapshot_days(spark, table) == [first + i * day for i in range(4)]
    part = f"{src}/eth_traces.parquet/part-0.parquet"
    shutil.copyfile(part, f"{scratch}/copy")
    shutil.copyfile(f"{scratch}/copy", part)
    assert agrees(first + 4 * day)

def test_unfinished_deliveries_and_builds_are_not_read(spark, scratch):
    folder, src, table = data_dir("sf0.001"), f"{scratch}/src", f"{scratch}/snap"
    _copy_tables(src, snapshot.SOURCES, folder)
    as_of = dt.date(2021, 8, 1)
    want = spark_rows(snapshot.build_snapshot(spark, src, table, as_of))
    for hidden in ("_temporary/0/part-1.parquet", ".staging/part-1.parquet"):
        os.makedirs(os.path.dirname(f"{src}/eth_traces.parquet/{hidden}"))
        shutil.copyfile(f"{src}/eth_traces.parquet/part-0.parquet", f"{src}/eth_traces.parquet/{hidden}")
    assert spark_rows(snapshot.build_snapshot(spark, src, table, as_of)) == want
    # A build that was stopped has written rows, but was never put in force.
    spark.createDataFrame([("x", 1)], "address string, balance int").write.parquet(f"{table}/as_of={as_of}/build=stopped")
    assert spark_rows(snapshot.read_snapshot(spark, table, as_of)) == want


def test_snapshot_is_empty_once_all_postings_are_gone(spark, scratch):
    folder, src, table = data_dir("sf0.001"), f"{scratch}/src", f"{scratch}/snap"
    _copy_tables(src, snapshot.SOURCES, folder)
    as_of = dt.date(2021, 8, 1)
    assert snapshot.build_snapshot(spark, src, table, as_of).count() > 0
    for name in snapshot.SOURCES:
        part = f"{src}/{name}.parquet/part-0.parquet"
        pq.write_table(pq.read_table(part).slice(0, 0), part)
    assert snapshot.build_snapshot(spark, src, table, as_of).count() == 0
    # Rolling an empty day forward works like any other.
    assert snapshot.refresh_snapshot(spark, src, table, as_of).count() == 0
    assert snapshot.snapshot_days(spark, table) == [as_of, as_of + dt.timedelta(days=1)]


def test_address_history_equals_folded_postings(spark, scratch):
    folder = data_dir("sf0.01")
    book = account_changes(folder)
    as_of, snapshots, deltas = dt.date(2021, 9, 1), f"{scratch}/snap", f"{scratch}/deltas"
    address_pages.store_deltas(spark, folder, deltas)
    busy = sorted(book, key=lambda a: -len(book[a]))
    late = next(a for a in busy if min(book[a]) > dt.date(2021, 7, 1))
    for start in (accounts.ACCOUNT_START, dt.date(2021, 7, 1), as_of):
        snapshot.build_snapshot(spark, folder, snapshots, start)
        for address in (busy[0], late, busy[0].upper() + "?"):
            days = book.get(address, {})
            day = max(start, min(days, default=as_of))
            want = []
            while day < as_of:
                want.append((day, sum(v for d, v in days.items() if d <= day), days.get(day, 0)))
                day += dt.timedelta(days=1)
            got = address_pages.balance_history_for_address(spark, folder, address, start, as_of, snapshots, deltas)
            assert spark_rows(got) == rows(want)


def test_address_lookup_skips_files_without_the_address(spark, scratch):
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        stored = address_pages.store_deltas(spark, data_dir("sf0.01"), f"{scratch}/deltas")
    finally:
        spark.conf.unset(merging)
    ranges = stored.groupBy(F.input_file_name().alias("file")).agg(F.min("address").alias("low"), F.max("address").alias("high")).orderBy("low").collect()
    assert len(ranges) > 1 and all(a["high"] <= b["low"] for a, b in zip(ranges, ranges[1:]))
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = stored.filter(F.col("address") == "x")._jdf.queryExecution().explainString(mode)
    assert "EqualTo(address,x)" in plan.split("PushedFilters:")[1].split("\n")[0]


def test_partition_writes_replace_days_and_restore_session_settings(spark, scratch):
    keys = ("spark.sql.sources.partitionOverwriteMode", "spark.sql.adaptive.coalescePartitions.minPartitionSize")
    before = {k: spark.conf.get(k, None) for k in keys}
    table = f"{scratch}/days"
    first = spark.createDataFrame(
        [("2021-06-01", "a", 1), ("2021-06-01", "b", 2), ("2021-06-02", "c", 3)], "date string, key string, v int"
    )
    replace_partitions(first, table, ["date"], spread=True)
    # A second write holds only 2021-06-02 and a new day; 2021-06-01 must stay as it was.
    second = spark.createDataFrame([("2021-06-02", "d", 4), ("2021-06-03", "e", 5)], "date string, key string, v int")
    replace_partitions(second, table, ["date"], spread=True)
    replace_partitions(second, table, ["date"], spread=True)
    got = sorted((str(r["date"]), r["key"], r["v"]) for r in spark.read.parquet(table).collect())
    assert got == [("2021-06-01", "a", 1), ("2021-06-01", "b", 2), ("2021-06-02", "d", 4), ("2021-06-03", "e", 5)]
    assert {k: spark.conf.get(k, None) for k in keys} == before
