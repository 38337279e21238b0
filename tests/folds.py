"""Balances, quotes and walks worked out row by row in plain Python, for comparison with the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow.parquet as pq


def _rows(folder: str, table: str, columns: list[str]) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{table}.parquet"), columns=columns).to_pylist()


def account_changes(folder: str) -> dict[str, dict[dt.date, int]]:
    """Net change of every account-chain address on every day it has postings."""
    book: dict = defaultdict(lambda: defaultdict(int))
    for t in _rows(folder, "eth_traces", ["from_address", "to_address", "value", "status", "call_type", "block_timestamp"]):
        if t["status"] == 1 and t["call_type"] in (None, "call"):
            for address, sign in ((t["to_address"], 1), (t["from_address"], -1)):
                if address is not None:
                    book[address][t["block_timestamp"].date()] += sign * int(t["value"])
    blocks = {b["number"]: b for b in _rows(folder, "eth_blocks", ["number", "miner", "base_fee_per_gas"])}
    priced = ["from_address", "block_number", "block_timestamp", "receipt_gas_used", "receipt_effective_gas_price"]
    for t in _rows(folder, "eth_transactions", priced):
        gas, price, day = t["receipt_gas_used"], t["receipt_effective_gas_price"], t["block_timestamp"].date()
        if gas is None or price is None:
            continue
        book[t["from_address"]][day] -= gas * price
        if block := blocks.get(t["block_number"]):
            book[block["miner"]][day] += gas * (price - (block["base_fee_per_gas"] or 0))
    return {address: dict(days) for address, days in book.items()}


def utxo_balances(folder: str) -> dict[tuple[str | None, str], int]:
    """Received minus spent value of every address list and script type."""
    book: dict = defaultdict(int)
    for table, sign in (("btc_outputs", 1), ("btc_inputs", -1)):
        for row in _rows(folder, table, ["addresses", "type", "value"]):
            key = None if row["addresses"] is None else ",".join(row["addresses"])
            book[key, row["type"]] += sign * int(row["value"])
    return dict(book)


def price_quotes(folder: str) -> list[tuple]:
    """``(block_timestamp, request id, position, symbol, rate)`` of every usable answer of the price aggregator."""
    quotes = []
    for r in _rows(folder, "oracle_requests", ["oracle_request_id", "block_timestamp", "request", "decoded_result"]):
        payload = r["decoded_result"] or {}
        if (r["request"] or {}).get("oracle_script_id") != 3 or not payload.get("calldata") or not payload.get("result"):
            continue
        call, result = json.loads(payload["calldata"]), json.loads(payload["result"])
        symbols, rates, multiplier = call.get("symbols"), result.get("rates"), call.get("multiplier")
        if symbols is None or rates is None or len(symbols) != len(rates):
            continue
        for position, (symbol, rate) in enumerate(zip(symbols, rates)):
            scaled = None if rate is None or multiplier is None else float(np.float64(rate) / np.float64(multiplier))
            quotes.append((r["block_timestamp"], r["oracle_request_id"], position, symbol, scaled))
    return quotes


def transfer_edges(folder: str) -> list[tuple]:
    """``(from, to, time, transaction, trace place)`` of every edge of the transfer graph."""
    edges = [(r["sender"], r["to_addr"], r["block_timestamp"], r["id"], None) for r in _rows(folder, "zil_transactions", ["sender", "to_addr", "block_timestamp", "id"])]
    columns = ["addr", "recipient", "block_timestamp", "transaction_id"]
    return edges + [(r["addr"], r["recipient"], r["block_timestamp"], r["transaction_id"], None) for r in _rows(folder, "zil_transitions", columns)]


def trace_edges(folder: str) -> list[tuple]:
    """The same for the account chain's calls between two addresses."""
    columns = ["from_address", "to_address", "block_timestamp", "transaction_hash", "trace_address"]
    return [tuple(r[c] for c in columns) for r in _rows(folder, "eth_traces", columns) if r["from_address"] and r["to_address"]]


def endpoints(edges: list[tuple]) -> tuple[str, str]:
    """Busiest sender, and busiest receiver other than it."""
    sent, got = Counter(e[0] for e in edges), Counter(e[1] for e in edges)
    start = min(sent, key=lambda a: (-sent[a], a))
    return start, min((a for a in got if a != start), key=lambda a: (-got[a], a))


def walks(edges: list[tuple], start: str, end: str, longest: int, hubs: frozenset = frozenset()) -> Iterator[list[tuple]]:
    """Every walk of up to ``longest`` edges that never goes back in time nor leaves a hub after its first edge."""
    leaving = defaultdict(list)
    for edge in edges:
        leaving[edge[0]].append(edge)
    # Fewest edges from each address to the end, whatever their times: longer detours need no look.
    away, ring = {end: 0}, {end}
    for steps in range(1, longest + 1):
        ring = {e[0] for e in edges if e[1] in ring} - away.keys()
        away |= dict.fromkeys(ring, steps)

    def follow(walk: list[tuple]) -> Iterator[list[tuple]]:
        at = walk[-1][1]
        if at == end:
            yield walk
        if len(walk) < longest and at not in hubs:
            for edge in leaving[at]:
                if edge[2] >= walk[-1][2] and away.get(edge[1], longest) < longest - len(walk):
                    yield from follow([*walk, edge])

    for edge in leaving[start]:
        yield from follow([edge])
