"""Column expressions shared by the operators.

All are built from native Spark functions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainlens.sources.schemas import AMOUNT

# Call types that move no value of their own; their traces are not transfers.
NON_TRANSFER_CALL_TYPES = ("delegatecall", "callcode", "staticcall")

# Trace types that create new ether.
ISSUANCE_TRACE_TYPES = ("genesis", "reward")

WEI_PER_ETHER = 10**18
SATOSHI_PER_COIN = 10**8

# Sampling buckets range over [0, 10^8).
HASH_BUCKETS = 10**8


def amount(c: Column | str) -> Column:
    """Cast to the exact amount type before any arithmetic.

    ``bigint * bigint`` can overflow, and Spark's bare ``numeric`` is
    ``decimal(10,0)``; both factors of a fee are widened first.
    """
    return F.col(c).cast(AMOUNT) if isinstance(c, str) else c.cast(AMOUNT)


def negate(c: Column) -> Column:
    """Exact negation of an amount (``0 - x`` keeps all 38 digits)."""
    return F.lit(0).cast(AMOUNT) - c


def is_transfer_call(call_type: Column | str = "call_type", status: Column | str = "status") -> Column:
    """A trace moves value when it succeeded and is not a delegated or static call."""
    call_type = F.col(call_type) if isinstance(call_type, str) else call_type
    status = F.col(status) if isinstance(status, str) else status
    return (status == 1) & (call_type.isNull() | ~call_type.isin(*NON_TRANSFER_CALL_TYPES))


def utc_date(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC (the session zone is pinned to UTC)."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def address_key(addresses: Column | str) -> Column:
    """Holder key of a UTXO address list: joined with ',' in stored order.

    An empty list gives ``''`` and a NULL list gives NULL (``array_join`` keeps
    NULL, unlike ``concat_ws``).
    """
    return F.array_join(F.col(addresses) if isinstance(addresses, str) else addresses, ",")


def hash_bucket(key: Column | str) -> Column:
    """Stable sampling bucket in ``[0, 10^8)``: the first 15 hex digits of MD5, mod 10^8.

    Fifteen hex digits fit in a signed 64-bit integer, so the value is never
    negative. NULL keys give NULL.
    """
    key = F.col(key) if isinstance(key, str) else key
    return F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("long") % F.lit(HASH_BUCKETS)


def ieee_divide(numerator: Column, denominator: Column) -> Column:
    """Division with IEEE-754 results on a zero divisor: +-infinity or NaN.

    Spark's ANSI division fails on zero, so the zero case is written out.
    """
    inf = F.lit(float("inf"))
    return (
        F.when(denominator != 0, numerator / denominator)
        .when(numerator.isNull() | denominator.isNull(), F.lit(None).cast("double"))
        .when(F.isnan(numerator) | (numerator == 0), F.lit(float("nan")))
        .when(numerator > 0, inf)
        .otherwise(-inf)
    )


def wei_to_ether(c: Column) -> Column:
    """Exact wei sum to double ether; the conversion is the last step."""
    return c.cast("double") / F.lit(float(WEI_PER_ETHER))


def utc_timestamp(value: dt.date | dt.datetime | str) -> Column:
    """A time argument as a timestamp; times without a zone are UTC, whatever zone the calling machine is in."""
    if isinstance(value, dt.datetime):
        value = value if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    elif isinstance(value, dt.date):
        value = dt.datetime(value.year, value.month, value.day)
    text = value if isinstance(value, str) else value.isoformat(sep=" ")
    return F.lit(text).cast("timestamp")
