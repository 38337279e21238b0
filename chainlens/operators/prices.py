"""Decoding of price-aggregator oracle requests into scaled price quotes.

Calldata holds ``{"symbols": [...], "multiplier": N}`` and the result
``{"rates": [...]}``; numbers may be quoted. Both payloads are parsed with
fixed schemas by Spark's JSON reader, with array elements read as text and
cast afterwards so that a quoted number still reads as a number.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.functions.columns import ieee_divide, utc_date

PRICE_SCRIPT_ID = 3

CALLDATA_SCHEMA = "struct<symbols:array<string>,multiplier:string>"
RESULT_SCHEMA = "struct<rates:array<string>>"

# Length of the spans in which sliding medians are worked out, in windows.
SPAN_WINDOWS = 8


def _to_double(c: Column) -> Column:
    return c.try_cast("double")


def parse_requests(requests: DataFrame, script_id: int = PRICE_SCRIPT_ID) -> DataFrame:
    """Typed ``symbols``, ``multiplier`` and ``rates`` of one script's requests with both payloads.

    The script filter is a nested-field predicate that reaches the Parquet scan.
    """
    rows = requests.filter(
        (F.col("request.oracle_script_id") == script_id)
        & F.col("decoded_result.calldata").isNotNull()
        & F.col("decoded_result.result").isNotNull()
    )
    call = F.from_json(F.col("decoded_result.calldata"), CALLDATA_SCHEMA)
    result = F.from_json(F.col("decoded_result.result"), RESULT_SCHEMA)
    return rows.select(
        "block_timestamp",
        "oracle_request_id",
        call["symbols"].alias("symbols"),
        _to_double(call["multiplier"]).alias("multiplier"),
        F.transform(result["rates"], _to_double).alias("rates"),
    )


def quotes(parsed: DataFrame) -> DataFrame:
    """One row per request and array position: symbol and rate scaled by the multiplier.

    A request whose symbol and rate counts differ is dropped whole, before the
    arrays are zipped (``arrays_zip`` would pad the shorter one). The division
    follows IEEE rules: a zero multiplier gives an infinity or NaN.
    """
    same = parsed.filter(F.size("symbols") == F.size("rates"))
    zipped = same.select(
        "block_timestamp",
        "oracle_request_id",
        "multiplier",
        F.posexplode(F.arrays_zip("symbols", "rates")).alias("position", "pair"),
    )
    return zipped.select(
        "block_timestamp",
        "oracle_request_id",
        F.col("position").cast("int"),
        F.col("pair.symbols").alias("symbol"),
        ieee_divide(F.col("pair.rates"), F.col("multiplier")).alias("rate"),
    )


def _newest() -> Column:
    return F.max(F.struct("block_timestamp", "oracle_request_id", "position", "rate")).alias("newest")


def latest_per_symbol(q: DataFrame) -> DataFrame:
    """Newest quote per symbol: latest time, then highest request id, then highest position."""
    best = q.groupBy("symbol").agg(_newest())
    return best.select(
        "symbol",
        F.col("newest.block_timestamp").alias("block_timestamp"),
        F.col("newest.oracle_request_id").alias("oracle_request_id"),
        F.col("newest.rate").alias("rate"),
    )


def daily_symbol_prices(q: DataFrame) -> DataFrame:
    """Last quote of each symbol on each UTC day, and the number of quotes that day."""
    daily = q.groupBy("symbol", utc_date("block_timestamp").alias("date")).agg(
        _newest(), F.count(F.lit(1)).alias("quotes")
    )
    return daily.select("symbol", "date", F.col("newest.rate").alias("rate"), "quotes")


def newest_quotes(q: DataFrame, limit: int, symbol: str | None = None) -> DataFrame:
    """The first ``limit`` quotes by time descending, then request id and position ascending."""
    if symbol is not None:
        q = q.filter(F.col("symbol") == symbol)
    return q.orderBy(
        F.col("block_timestamp").desc_nulls_last(),
        F.col("oracle_request_id").asc_nulls_last(),
        F.col("position").asc_nulls_last(),
    ).limit(int(limit))


def _medians_before(times: np.ndarray, rates: np.ndarray, window: int) -> np.ndarray:
    """Median of the finite rates up to ``window`` before each time, without those of the time itself; ``times`` ascend."""
    medians, recent = np.full(len(times), np.nan), []
    oldest = newest = 0
    for i, now in enumerate(times):
        while times[newest] < now:
            if np.isfinite(rates[newest]):
                insort(recent, rates[newest])
            newest += 1
        while times[oldest] < now - window:
            if np.isfinite(rates[oldest]):
                del recent[bisect_left(recent, rates[oldest])]
            oldest += 1
        if recent:
            middle = len(recent) // 2
            medians[i] = recent[middle] if len(recent) % 2 else (recent[middle - 1] + recent[middle]) / 2
    return medians


def suspicious_quotes(q: DataFrame, window: timedelta = timedelta(hours=24), limit: float = 0.1) -> DataFrame:
    """Quotes that differ from the median of their symbol's recent ones by more than ``limit`` of it, or aren't finite.

    Recent quotes are those before a quote's own time by at most ``window``; a
    quote without any is left out. Spark has no sliding median that does not
    start anew at every row, so each symbol's time is cut into spans of a few
    windows, and a span is read by one task together with the window before
    it. Its rows are bounded by a symbol's quotes in that time.
    """
    micros = max(1, window // timedelta(microseconds=1))
    known = q.filter(F.col("symbol").isNotNull() & F.col("rate").isNotNull()).withColumn("at", F.unix_micros("block_timestamp"))
    def span(at: Column) -> Column:
        return F.floor(at / F.lit(SPAN_WINDOWS * micros))

    reaches = F.sequence("own", span(F.col("at") + micros))
    placed = known.withColumn("own", span(F.col("at"))).withColumn("span", F.explode(reaches))

    def judge(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at", kind="stable")
        rates = rows["rate"].to_numpy()
        medians = _medians_before(rows["at"].to_numpy(), rates, micros)
        with np.errstate(invalid="ignore"):
            strays = ~np.isfinite(rates) | (np.abs(rates - medians) > limit * np.abs(medians))
        found = strays & ~np.isnan(medians) & (rows["own"] == rows["span"]).to_numpy()
        return rows.assign(median=medians)[found][["symbol", "block_timestamp", "oracle_request_id", "position", "rate", "median"]]

    columns = "symbol string, block_timestamp timestamp, oracle_request_id bigint, position int, rate double, median double"
    found = placed.groupBy("symbol", "span").applyInPandas(judge, columns)
    # Pandas hands NaN back as null; no rate was null before.
    return found.withColumn("rate", F.coalesce("rate", F.lit(float("nan"))))
