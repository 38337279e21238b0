"""Daily balance snapshot of the account chain: build, roll forward one day, and look up.

The snapshot of a day ``d`` holds the balance of every address over all
postings dated before ``d``. Each day is a build of its own (see
:mod:`chainlens.sources.builds`), so a day is replaced whole or not at all.

Rows are range-partitioned and sorted by address, and files carry a Bloom
filter on it, so a lookup skips what can't hold the address.

``_files/<id>`` lists the source files that a build covers. Rolling forward
from ``d`` to ``d + 1`` adds the postings dated ``d`` plus every earlier
posting that a file brought since, whatever that file's time. If a covered file
was replaced or removed, its old postings can't be taken back, so the day is
built from all files again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.columns import utc_timestamp
from chainlens.operators.ledger import account_ledger, ledger_balances, miner_fee_postings
from chainlens.plans.accounts import default_as_of
from chainlens.sources.builds import Build, builds, read_build, write_build
from chainlens.sources.schemas import TABLE_SCHEMAS
from chainlens.sources.sinks import hadoop_path
from chainlens.sources.tables import read_table, table_path
from chainlens.sources.workdir import fresh_dir

SOURCES = ("eth_traces", "eth_transactions", "eth_blocks")
SNAPSHOT_SCHEMA = "address string, balance decimal(38,0)"
FILES_SCHEMA = "source string, path string, modified bigint, length bigint"
LOOKUP_OPTIONS = {
    "parquet.bloom.filter.enabled#address": "true",
    "parquet.bloom.filter.expected.ndv#address": "1000000",
}


class SourceFile(NamedTuple):
    """One data file of a source table, as its file system lists it."""

    source: str
    path: str
    modified: int
    length: int


def source_files(spark: SparkSession, root: str) -> set[SourceFile]:
    """The files that postings come from, from a listing of their folders (no scan).

    Like Spark's readers, it leaves out files and folders below the table
    whose names start with ``_`` or ``.``: an unfinished delivery is no data.
    """
    found = set()
    for name in SOURCES:
        path, fs = hadoop_path(spark, table_path(root, name))
        base = fs.getFileStatus(path).getPath().toString()
        listing = fs.listFiles(path, True)
        while listing.hasNext():
            status = listing.next()
            full = status.getPath().toString()
            below = full[len(base):].strip("/") or status.getPath().getName()
            if not any(part.startswith(("_", ".")) for part in below.split("/")):
                found.add(SourceFile(name, full, status.getModificationTime(), status.getLen()))
    return found


def _read_files(spark: SparkSession, files: Collection[SourceFile], name: str) -> DataFrame:
    """The rows of table ``name`` that lie in ``files``."""
    paths = sorted(f.path for f in files if f.source == name)
    if not paths:
        return spark.createDataFrame([], TABLE_SCHEMAS[name])
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(*paths)


def _builds(spark: SparkSession, table: str) -> dict[dt.date, Build]:
    """The newest build of each day."""
    return {dt.date.fromisoformat(b.key.removeprefix("as_of=")): b for b in builds(spark, table)}


def _write(balances: DataFrame, files: Collection[SourceFile], table: str, as_of: dt.date) -> None:
    """Record the covered files, then write a build and put it in force."""
    spark = balances.sparkSession
    name = uuid4().hex
    spark.createDataFrame(sorted(files), FILES_SCHEMA).write.parquet(f"{table}/_files/{name}")
    rows = balances.select("address", "balance").repartitionByRange("address").sortWithinPartitions("address")
    before = _builds(spark, table).get(as_of)
    write_build(rows, table, f"as_of={as_of}", before.number + 1 if before else 1, name, LOOKUP_OPTIONS)


def read_snapshot(spark: SparkSession, table: str, as_of: dt.date) -> DataFrame:
    """``address, balance`` of one day's snapshot; empty if the day was never built."""
    return read_build(spark, table, _builds(spark, table).get(as_of), SNAPSHOT_SCHEMA)


def build_snapshot(spark: SparkSession, root: str, table: str, as_of: dt.date) -> DataFrame:
    """Build the snapshot of ``as_of`` from all postings dated before it, in place of an earlier build."""
    files = source_files(spark, root)
    ledger = account_ledger(*(_read_files(spark, files, name) for name in SOURCES))
    _write(ledger_balances(ledger.filter(F.col("block_timestamp") < utc_timestamp(as_of))), files, table, as_of)
    return read_snapshot(spark, table, as_of)


def refresh_snapshot(spark: SparkSession, root: str, table: str, day: dt.date) -> DataFrame:
    """Roll the snapshot of ``day`` forward to ``day + 1``; a rerun replaces ``day + 1`` only."""
    following = day + dt.timedelta(days=1)
    build = _builds(spark, table).get(day)
    if build is None:
        return build_snapshot(spark, root, table, following)
    previous = read_snapshot(spark, table, day)
    listed = spark.read.schema(FILES_SCHEMA).parquet(f"{table}/_files/{build.name}").collect()
    covered = {SourceFile(*row) for row in listed}
    files = source_files(spark, root)
    if covered - files:
        return build_snapshot(spark, root, table, following)

    traces, transactions, blocks = (_read_files(spark, files, name) for name in SOURCES)
    new_traces, new_transactions, new_blocks = (_read_files(spark, files - covered, name) for name in SOURCES)
    time = F.col("block_timestamp")
    on_day = account_ledger(traces, transactions, blocks).filter(
        (time >= utc_timestamp(day)) & (time < utc_timestamp(following))
    )
    late = account_ledger(new_traces, new_transactions, blocks)
    if any(f.source == "eth_blocks" for f in files - covered):
        # A miner is paid once both the transaction and its block have arrived.
        late = late.unionByName(miner_fee_postings(_read_files(spark, covered, "eth_transactions"), new_blocks))
    postings = on_day.unionByName(late.filter(time < utc_timestamp(day)))
    rolled = previous.select("address", F.col("balance").alias("value")).unionByName(postings.select("address", "value"))
    _write(ledger_balances(rolled), files, table, following)
    return read_snapshot(spark, table, following)


def snapshot_days(spark: SparkSession, table: str) -> list[dt.date]:
    """The days that have a snapshot."""
    return sorted(_builds(spark, table))


def refresh_through(spark: SparkSession, root: str, table: str, start: dt.date, until: dt.date) -> DataFrame:
    """Bring the table up to the snapshot of ``until``, rolling forward one day at a time.

    Starts from the last snapshot up to ``start``, or builds that of ``start``.
    Days already present are kept, so a stopped run resumes at the first
    missing day; ``until`` itself is always brought up to date.
    """
    present = set(snapshot_days(spark, table))
    day = max((d for d in present if d <= start), default=None)
    if day is None or day == until:
        build_snapshot(spark, root, table, start)
        day = start
    while day < until:
        following = day + dt.timedelta(days=1)
        if following not in present or following == until:
            refresh_snapshot(spark, root, table, day)
        day = following
    return read_snapshot(spark, table, until)


def lookup(spark: SparkSession, table: str, as_of: dt.date, address: str) -> DataFrame:
    """The snapshot row whose address equals ``address`` exactly (case-sensitive); zero or one row."""
    return read_snapshot(spark, table, as_of).filter(F.col("address") == F.lit(address))


def lookup_batch(spark: SparkSession, table: str, as_of: dt.date, addresses: Sequence[str]) -> DataFrame:
    """One row per distinct requested address with its balance, NULL where the snapshot has none.

    The snapshot is first semi-joined with the requests, so only matching rows
    leave the scan; the outer join then runs between two request-sized sides.
    """
    requests = spark.createDataFrame([(a,) for a in addresses], "address string").distinct()
    snap = read_snapshot(spark, table, as_of)
    matched = snap.join(requests, "address", "left_semi")
    return requests.join(matched, "address", "left")


def sample_addresses(spark: SparkSession, root: str, n: int) -> list[str]:
    """Senders of the ``n`` transactions with the smallest hashes: a repeatable set of real addresses."""
    rows = (
        read_table(spark, root, "eth_transactions")
        .select("hash", "from_address")
        .orderBy("hash")
        .limit(n)
        .collect()
    )
    return [r["from_address"] for r in rows]


def balance_snapshot_build(spark: SparkSession, root: str, as_of: dt.date | None = None, table: str | None = None) -> DataFrame:
    """Build the snapshot of ``as_of`` (default: after the latest block day) into ``table``."""
    as_of = as_of or default_as_of(spark, root)
    table = table or fresh_dir(spark, "balance_snapshot")
    return build_snapshot(spark, root, table, as_of)


def balance_snapshot_refresh(
    spark: SparkSession, root: str, as_of: dt.date | None = None, table: str | None = None, days: int = 7
) -> DataFrame:
    """Reach the snapshot of ``as_of`` by building ``as_of - days`` and rolling forward day by day."""
    as_of = as_of or default_as_of(spark, root)
    table = table or fresh_dir(spark, "balance_snapshot")
    return refresh_through(spark, root, table, as_of - dt.timedelta(days=days), as_of)


def balance_lookup(
    spark: SparkSession, root: str, address: str | None = None, as_of: dt.date | None = None, table: str | None = None
) -> DataFrame:
    """Look one address up in the snapshot (built first when no table is given)."""
    as_of = as_of or default_as_of(spark, root)
    if table is None:
        table = fresh_dir(spark, "balance_snapshot")
        build_snapshot(spark, root, table, as_of)
    if address is None:
        address = next(iter(sample_addresses(spark, root, 1)), "")
    return lookup(spark, table, as_of, address)


def balance_lookup_batch(
    spark: SparkSession,
    root: str,
    addresses: Sequence[str] | None = None,
    as_of: dt.date | None = None,
    table: str | None = None,
) -> DataFrame:
    """Look many addresses up at once; by default a few real senders, one upper-cased copy and an unknown one."""
    as_of = as_of or default_as_of(spark, root)
    if table is None:
        table = fresh_dir(spark, "balance_snapshot")
        build_snapshot(spark, root, table, as_of)
    if addresses is None:
        real = sample_addresses(spark, root, 5)
        addresses = real + real[:2] + [a.upper() for a in real[:1]] + ["0xunknown"]
    return lookup_batch(spark, table, as_of, addresses)
