"""Declared schemas of the raw chain tables.

Every reader in the library applies one of these instead of inferring a
schema, so a file with a drifted or missing column fails loudly (or reads the
missing column as NULL) instead of silently changing types. Amounts are whole
base units (wei, satoshi, Qa) held exactly as ``decimal(38,0)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

AMOUNT = T.DecimalType(38, 0)

_S = T.StringType()
_L = T.LongType()
_TS = T.TimestampType()


def _fields(*pairs) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in pairs])


ETH_BLOCKS = _fields(
    ("number", _L),
    ("hash", _S),
    ("timestamp", _TS),
    ("miner", _S),
    ("base_fee_per_gas", _L),
    ("gas_limit", _L),
    ("gas_used", _L),
)

ETH_TRANSACTIONS = _fields(
    ("hash", _S),
    ("block_number", _L),
    ("block_timestamp", _TS),
    ("transaction_index", _L),
    ("from_address", _S),
    ("to_address", _S),
    ("value", AMOUNT),
    ("gas", _L),
    ("gas_price", _L),
    ("receipt_gas_used", _L),
    ("receipt_effective_gas_price", _L),
    ("receipt_status", _L),
)

ETH_TRACES = _fields(
    ("block_number", _L),
    ("block_timestamp", _TS),
    ("transaction_hash", _S),
    ("transaction_index", _L),
    ("from_address", _S),
    ("to_address", _S),
    ("value", AMOUNT),
    ("trace_type", _S),
    ("call_type", _S),
    ("reward_type", _S),
    ("trace_address", _S),
    ("subtraces", _L),
    ("gas_used", _L),
    ("error", _S),
    ("status", _L),
)

_ADDRESSES = T.ArrayType(_S, True)

UTXO_INPUT_ELEMENT = _fields(
    ("index", _L),
    ("spent_transaction_hash", _S),
    ("spent_output_index", _L),
    ("addresses", _ADDRESSES),
    ("type", _S),
    ("value", AMOUNT),
)

UTXO_OUTPUT_ELEMENT = _fields(
    ("index", _L),
    ("addresses", _ADDRESSES),
    ("type", _S),
    ("value", AMOUNT),
)

BTC_TRANSACTIONS = _fields(
    ("hash", _S),
    ("block_number", _L),
    ("block_timestamp", _TS),
    ("is_coinbase", T.BooleanType()),
    ("input_count", _L),
    ("output_count", _L),
    ("fee", AMOUNT),
    ("inputs", T.ArrayType(UTXO_INPUT_ELEMENT, True)),
    ("outputs", T.ArrayType(UTXO_OUTPUT_ELEMENT, True)),
)

BTC_INPUTS = _fields(
    ("transaction_hash", _S),
    ("block_number", _L),
    ("block_timestamp", _TS),
    ("index", _L),
    ("spent_transaction_hash", _S),
    ("spent_output_index", _L),
    ("addresses", _ADDRESSES),
    ("type", _S),
    ("value", AMOUNT),
)

BTC_OUTPUTS = _fields(
    ("transaction_hash", _S),
    ("block_number", _L),
    ("block_timestamp", _TS),
    ("index", _L),
    ("addresses", _ADDRESSES),
    ("type", _S),
    ("value", AMOUNT),
)

CHAIN_TRANSACTIONS = _fields(
    ("chain", _S),
    ("hash", _S),
    ("block_number", _L),
    ("block_timestamp", _TS),
)

ZIL_TRANSACTIONS = _fields(
    ("id", _S),
    ("block_number", _L),
    ("block_timestamp", _TS),
    ("sender", _S),
    ("to_addr", _S),
    ("amount", AMOUNT),
    ("receipt_success", T.BooleanType()),
)

ZIL_TRANSITIONS = _fields(
    ("transaction_id", _S),
    ("block_number", _L),
    ("block_timestamp", _TS),
    ("addr", _S),
    ("recipient", _S),
    ("amount", AMOUNT),
    ("tag", _S),
    ("depth", _L),
)

ORACLE_REQUESTS = _fields(
    ("oracle_request_id", _L),
    ("block_number", _L),
    ("block_timestamp", _TS),
    (
        "request",
        _fields(
            ("oracle_script_id", _L),
            ("ask_count", _L),
            ("min_count", _L),
            ("client_id", _S),
        ),
    ),
    ("decoded_result", _fields(("calldata", _S), ("result", _S))),
    ("resolve_status", _S),
)

LOG_ATTRIBUTE = _fields(("key", _S), ("value", _S))
LOG_EVENT = _fields(("type", _S), ("attributes", T.ArrayType(LOG_ATTRIBUTE, True)))

BAND_LOGS = _fields(
    ("transaction_hash", _S),
    ("block_number", _L),
    ("block_timestamp", _TS),
    ("log_index", _L),
    ("events", T.ArrayType(LOG_EVENT, True)),
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "eth_blocks": ETH_BLOCKS,
    "eth_transactions": ETH_TRANSACTIONS,
    "eth_traces": ETH_TRACES,
    "btc_transactions": BTC_TRANSACTIONS,
    "btc_inputs": BTC_INPUTS,
    "btc_outputs": BTC_OUTPUTS,
    "chain_transactions": CHAIN_TRANSACTIONS,
    "zil_transactions": ZIL_TRANSACTIONS,
    "zil_transitions": ZIL_TRANSITIONS,
    "oracle_requests": ORACLE_REQUESTS,
    "band_logs": BAND_LOGS,
}
