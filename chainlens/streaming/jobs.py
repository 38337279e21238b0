"""Streaming jobs: balances, issuance, event counts, prices, throughput, hubs and alerts kept current.

Each job streams its raw tables (files in arrival order, possibly late or
repeated) into a keyed table with
:func:`chainlens.streaming.upserts.run_to_end`, and returns the current result
from it. The final result after all input has arrived equals the batch job of
the same name, whatever the order of the files and however often the job was
stopped and restarted with the same checkpoint.

Every job takes ``table`` and ``checkpoint`` folders; by default both are new
folders under the session's shared folder, which processes the input afresh.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlens.functions.columns import ISSUANCE_TRACE_TYPES, amount, is_transfer_call, negate, utc_date
from chainlens.operators import activity, history, ledger, prices
from chainlens.plans.accounts import ACCOUNT_START
from chainlens.sources.builds import builds, read_build, write_build
from chainlens.sources.tables import read_table, stream_table
from chainlens.sources.workdir import fresh_dir
from chainlens.streaming.upserts import read_upserts, run_to_end


def _folders(spark: SparkSession, label: str, table: str | None, checkpoint: str | None) -> tuple[str, str]:
    return table or fresh_dir(spark, f"{label}_table"), checkpoint or fresh_dir(spark, f"{label}_checkpoint")


# Account postings ---------------------------------------------------------

ACCOUNT_PARTIALS = (
    "kind string, address string, block_number bigint, date date, "
    "value decimal(38,0), paid decimal(38,0), gas decimal(38,0)"
)


def _account_posting_stream(spark: SparkSession, root: str, files_per_batch: int | None) -> DataFrame:
    """Address postings from traces and sender fees, and per-block fee totals, as one stream."""
    null_dec = F.lit(None).cast("decimal(38,0)")
    traces = ledger.transfer_postings(stream_table(spark, root, "eth_traces", files_per_batch)).select(
        F.lit("address").alias("kind"),
        "address",
        F.lit(None).cast("long").alias("block_number"),
        utc_date("block_timestamp").alias("date"),
        "value",
        null_dec.alias("paid"),
        null_dec.alias("gas"),
    )
    txs = stream_table(spark, root, "eth_transactions", files_per_batch)
    fee = amount("receipt_gas_used") * amount("receipt_effective_gas_price")
    both = F.array(
        F.struct(
            F.lit("address").alias("kind"),
            F.col("from_address").alias("address"),
            F.lit(None).cast("long").alias("block_number"),
            negate(fee).alias("value"),
            null_dec.alias("paid"),
            null_dec.alias("gas"),
        ),
        F.struct(
            F.lit("block").alias("kind"),
            F.lit(None).cast("string").alias("address"),
            F.col("block_number"),
            null_dec.alias("value"),
            fee.alias("paid"),
            amount("receipt_gas_used").alias("gas"),
        ),
    )
    fees = (
        txs.select(F.inline(both), utc_date("block_timestamp").alias("date"))
        .filter(F.col("value").isNotNull() | F.col("paid").isNotNull())
        .select("kind", "address", "block_number", "date", "value", "paid", "gas")
    )
    return traces.unionByName(fees)


def _account_daily_deltas(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Per (address, day) deltas from the table, with miner fees joined to the blocks table as it is now."""
    parts = read_upserts(spark, table, ACCOUNT_PARTIALS)
    direct = parts.filter(F.col("kind") == "address").select("address", "date", F.col("value").alias("balance_increment"))
    per_block = parts.filter(F.col("kind") == "block").select("block_number", "date", "paid", "gas")
    blocks = read_table(spark, root, "eth_blocks").select(
        F.col("number").alias("block_number"),
        "miner",
        F.coalesce(amount("base_fee_per_gas"), F.lit(0).cast("decimal(38,0)")).alias("base_fee"),
    )
    miners = per_block.join(blocks, "block_number").select(
        F.col("miner").alias("address"),
        "date",
        (F.col("paid") - F.col("base_fee") * F.col("gas")).cast("decimal(38,0)").alias("balance_increment"),
    )
    return direct.unionByName(miners).groupBy("address", "date").agg(
        F.sum("balance_increment").alias("balance_increment")
    )


def _run_accounts(spark, root, table, checkpoint, files_per_batch) -> str:
    table, checkpoint = _folders(spark, "account_postings", table, checkpoint)
    run_to_end(_account_posting_stream(spark, root, files_per_batch), lambda rows: rows, dict.fromkeys(("value", "paid", "gas"), F.sum), table, checkpoint)
    return table


def stream_account_balances(
    spark: SparkSession,
    root: str,
    table: str | None = None,
    checkpoint: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Current balance of every address with any posting.

    The balances are also a table of their own, ``<table>/balances``, with one
    row per address. Every run replaces it whole, because the blocks that pay
    miners may have changed since.
    """
    table = _run_accounts(spark, root, table, checkpoint, files_per_batch)
    balances = _account_daily_deltas(spark, root, table).groupBy("address").agg(F.sum("balance_increment").alias("balance"))
    target = f"{table}/balances"
    build = write_build(balances, target, "all", len(builds(spark, target)))
    return read_build(spark, target, build, "address string, balance decimal(38,0)")


def stream_daily_holder_count(
    spark: SparkSession,
    root: str,
    start: dt.date | str = ACCOUNT_START,
    as_of: dt.date | None = None,
    table: str | None = None,
    checkpoint: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Daily count of positive-balance addresses; a late posting changes every day from its own on.

    ``as_of`` defaults to the day after the latest posting day seen.
    """
    table = _run_accounts(spark, root, table, checkpoint, files_per_batch)
    deltas = _account_daily_deltas(spark, root, table)
    if as_of is None:
        last = deltas.agg(F.max("date")).first()[0]
        as_of = (last or dt.date.today()) + dt.timedelta(days=1)
    intervals = history.balance_intervals(deltas, as_of)
    return history.holder_counts(intervals, start, threshold=0)


# Traces -------------------------------------------------------------------


def stream_daily_issuance(
    spark: SparkSession, root: str, table: str | None = None, checkpoint: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Wei issued per day and cumulative supply in wei, from streamed traces."""
    table, checkpoint = _folders(spark, "issuance", table, checkpoint)
    stream = stream_table(spark, root, "eth_traces", files_per_batch).filter(
        F.col("trace_type").isin(*ISSUANCE_TRACE_TYPES)
    )
    run_to_end(stream, history.daily_issuance, {"value": F.sum}, table, checkpoint)
    daily = read_upserts(spark, table, "date date, value decimal(38,0)")
    return history.cumulative_by_date(daily, "value", "supply").select("date", "value", "supply")


def stream_daily_transfer_volume(
    spark: SparkSession, root: str, table: str | None = None, checkpoint: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Value moved, transfer rows and distinct senders per day, from streamed value-moving traces.

    The table is kept per (day, sender) so the distinct count stays exact.
    """
    table, checkpoint = _folders(spark, "transfer_volume", table, checkpoint)
    stream = stream_table(spark, root, "eth_traces", files_per_batch).filter(
        is_transfer_call() & ~F.col("trace_type").isin(*ISSUANCE_TRACE_TYPES)
    )

    def partials(batch: DataFrame) -> DataFrame:
        return batch.groupBy(utc_date("block_timestamp").alias("date"), "from_address").agg(
            F.sum("value").alias("volume"), F.count(F.lit(1)).alias("transfers")
        )

    run_to_end(stream, partials, {"volume": F.sum, "transfers": F.sum}, table, checkpoint)
    per_sender = read_upserts(spark, table, "date date, from_address string, volume decimal(38,0), transfers bigint")
    return per_sender.groupBy("date").agg(
        F.sum("volume").alias("volume"),
        F.sum("transfers").cast("long").alias("transfers"),
        F.count("from_address").alias("senders"),
    )


def stream_failed_trace_alerts(
    spark: SparkSession, root: str, table: str | None = None, checkpoint: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Calls, failed calls and the failed share per UTC hour, from streamed traces with a transaction."""
    table, checkpoint = _folders(spark, "failed_traces", table, checkpoint)
    stream = stream_table(spark, root, "eth_traces", files_per_batch).filter(F.col("transaction_hash").isNotNull())

    def partials(batch: DataFrame) -> DataFrame:
        return batch.groupBy(F.date_trunc("hour", "block_timestamp").alias("hour")).agg(
            F.count(F.lit(1)).alias("calls"), F.count(F.when(F.col("status") == 0, 1)).alias("failed")
        )

    run_to_end(stream, partials, {"calls": F.sum, "failed": F.sum}, table, checkpoint)
    hourly = read_upserts(spark, table, "hour timestamp, calls bigint, failed bigint")
    return hourly.select(
        "hour",
        F.col("calls").cast("long"),
        F.col("failed").cast("long"),
        (F.col("failed") / F.col("calls")).alias("share"),
    )


# Logs, prices, throughput ------------------------------------------------


def stream_event_type_counts(
    spark: SparkSession, root: str, table: str | None = None, checkpoint: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Global histogram of log event types, from streamed logs."""
    table, checkpoint = _folders(spark, "event_types", table, checkpoint)
    stream = stream_table(spark, root, "band_logs", files_per_batch)

    def partials(batch: DataFrame) -> DataFrame:
        return batch.select(F.explode(F.col("events.type")).alias("type")).groupBy("type").agg(
            F.count(F.lit(1)).alias("count")
        )

    run_to_end(stream, partials, {"count": F.sum}, table, checkpoint)
    return read_upserts(spark, table, "type string, count bigint")


def stream_latest_price_per_symbol(
    spark: SparkSession, root: str, table: str | None = None, checkpoint: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Newest quote per symbol; a late, older quote never replaces a newer one."""
    table, checkpoint = _folders(spark, "latest_prices", table, checkpoint)
    stream = stream_table(spark, root, "oracle_requests", files_per_batch)

    def newest(batch: DataFrame) -> DataFrame:
        q = prices.quotes(prices.parse_requests(batch))
        best = q.groupBy("symbol").agg(
            F.max(F.struct("block_timestamp", "oracle_request_id", "position", "rate")).alias("newest")
        )
        return best.select("symbol", "newest")

    run_to_end(stream, newest, {"newest": F.max}, table, checkpoint)
    schema = (
        "symbol string, newest struct<block_timestamp:timestamp,oracle_request_id:bigint,position:int,rate:double>"
    )
    return read_upserts(spark, table, schema).select(
        "symbol",
        F.col("newest.block_timestamp").alias("block_timestamp"),
        F.col("newest.oracle_request_id").alias("oracle_request_id"),
        F.col("newest.rate").alias("rate"),
    )


def stream_block_throughput(
    spark: SparkSession, root: str, table: str | None = None, checkpoint: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Per-block throughput of eight chains with each chain's peak block flagged; late rows update their day."""
    table, checkpoint = _folders(spark, "block_throughput", table, checkpoint)
    stream = stream_table(spark, root, "chain_transactions", files_per_batch)

    def partials(batch: DataFrame) -> DataFrame:
        return batch.groupBy("chain", "block_number").agg(
            F.count(F.lit(1)).alias("n"), F.min("block_timestamp").alias("time")
        )

    run_to_end(stream, partials, {"n": F.sum, "time": F.min}, table, checkpoint)
    blocks = read_upserts(spark, table, "chain string, block_number bigint, n bigint, time timestamp")
    per_day = F.count(F.lit(1)).over(Window.partitionBy("chain", utc_date("time")))
    rated = blocks.select(
        "chain", "block_number", "time", (F.col("n") / (F.lit(activity.SECONDS_PER_DAY) / per_day)).alias("throughput")
    )
    peaks = activity.peak_blocks(rated).select("chain", F.col("block_number").alias("peak_block"))
    return rated.join(peaks, "chain").select(
        "chain", "block_number", "time", "throughput", (F.col("block_number") == F.col("peak_block")).alias("is_peak")
    )


# Transfer graph and UTXO ---------------------------------------------------


def _zil_edge_stream(spark: SparkSession, root: str, files_per_batch: int | None) -> DataFrame:
    tx = stream_table(spark, root, "zil_transactions", files_per_batch).select(
        F.col("sender").alias("from_address"), "block_timestamp"
    )
    tr = stream_table(spark, root, "zil_transitions", files_per_batch).select(
        F.col("addr").alias("from_address"), "block_timestamp"
    )
    return tx.unionByName(tr)


def stream_hub_detection(
    spark: SparkSession,
    root: str,
    max_fan_out: int = 50,
    table: str | None = None,
    checkpoint: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Senders whose outgoing edges exceed ``max_fan_out``, with the time of the edge that passed it.

    The table counts edges per (sender, time). To find the time of the
    ``(max_fan_out + 1)``-th edge only the earliest ``max_fan_out + 1`` times of
    a sender matter, so a per-sender ``row_number`` limit (applied in each
    task before the shuffle) keeps a hub's history from landing in one task.
    """
    table, checkpoint = _folders(spark, "hub_detection", table, checkpoint)

    def partials(batch: DataFrame) -> DataFrame:
        return batch.groupBy("from_address", "block_timestamp").agg(F.count(F.lit(1)).alias("n"))

    run_to_end(_zil_edge_stream(spark, root, files_per_batch), partials, {"n": F.sum}, table, checkpoint)
    per_time = read_upserts(spark, table, "from_address string, block_timestamp timestamp, n bigint")
    totals = per_time.groupBy("from_address").agg(F.sum("n").alias("out_edges")).filter(
        F.col("out_edges") > int(max_fan_out)
    )
    w = Window.partitionBy("from_address").orderBy("block_timestamp")
    earliest = per_time.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= int(max_fan_out) + 1)
    running = earliest.withColumn(
        "seen", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    first = running.filter(F.col("seen") > int(max_fan_out)).groupBy("from_address").agg(
        F.min("block_timestamp").alias("first_exceeded")
    )
    return totals.join(first, "from_address").select(
        F.col("from_address").alias("address"), F.col("out_edges").cast("long"), "first_exceeded"
    )


def stream_utxo_balances(
    spark: SparkSession, root: str, table: str | None = None, checkpoint: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Current balance of every (address list, type) holder from streamed inputs and outputs."""
    table, checkpoint = _folders(spark, "utxo_balances", table, checkpoint)
    stream = ledger.utxo_ledger(
        stream_table(spark, root, "btc_inputs", files_per_batch),
        stream_table(spark, root, "btc_outputs", files_per_batch),
    )
    run_to_end(stream, lambda b: ledger.ledger_balances(b, ("address", "type")), {"balance": F.sum}, table, checkpoint)
    return read_upserts(spark, table, "address string, type string, balance decimal(38,0)")
