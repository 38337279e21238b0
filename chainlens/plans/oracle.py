"""Price jobs over the requests of the price-aggregator oracle script (``oracle_requests``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.columns import utc_timestamp
from chainlens.operators import prices
from chainlens.sources.sinks import storable
from chainlens.sources.tables import read_table


def _quotes(spark: SparkSession, root: str) -> DataFrame:
    return prices.quotes(prices.parse_requests(read_table(spark, root, "oracle_requests")))


def oracle_rates(spark: SparkSession, root: str) -> DataFrame:
    """Every decoded, scaled price quote, one row per request and array position."""
    return _quotes(spark, root)


@storable
def latest_oracle_prices(spark: SparkSession, root: str, symbol: str | None = None, limit: int = 1000) -> DataFrame:
    """The newest ``limit`` quotes, optionally of one symbol; several rows per symbol are normal."""
    return prices.newest_quotes(_quotes(spark, root), limit, symbol).select(
        "block_timestamp", "oracle_request_id", "symbol", "rate"
    )


def latest_price_per_symbol(spark: SparkSession, root: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """The newest quote of each symbol, optionally from requests before ``as_of``."""
    q = _quotes(spark, root)
    if as_of is not None:
        q = q.filter(F.col("block_timestamp") < utc_timestamp(as_of))
    return prices.latest_per_symbol(q)


def daily_symbol_prices(spark: SparkSession, root: str) -> DataFrame:
    """Last quote of each symbol on each UTC day, with the day's number of quotes."""
    return prices.daily_symbol_prices(_quotes(spark, root))


def suspicious_prices(spark: SparkSession, root: str, window: dt.timedelta = dt.timedelta(hours=24), limit: float = 0.1) -> DataFrame:
    """Quotes that stray from the symbol's recent median, to catch faulty or manipulated feeds."""
    return prices.suspicious_quotes(_quotes(spark, root), window, limit)
