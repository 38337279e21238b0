"""Prefix trie of conversations: which openings are shared, by how many, and what storing them once saves.

A turn becomes a number, and a conversation a row of numbers. Range partitions
(shards) of these rows are sorted as padded matrices by numpy, and where a row
differs from the one before it in a column or an earlier one, a node of that
depth starts. All nodes of a depth are then aggregated at once.

A node whose rows reach to the first or last row of a shard may go on in the
next one. There are at most two such nodes for each depth and shard. They are
left open, and one pass over them, in order, joins and completes them.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.sources.workdir import fresh_dir

# Turns of a shard, and cells of the matrix that is sorted at once.
SHARD_TURNS = 2_000_000
MATRIX_CELLS = 8_000_000

NODE = "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved long, ends array<long>"
# Open nodes also have their shard, their number in it, a hash of their path, and the length of their last turn.
SHARD = f"{NODE}, is_open boolean, shard int, number long, path long, chars long"
COLUMNS = [c.split()[0] for c in SHARD.split(", ")]
TYPES = [{"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_()}.get(c.split()[1]) for c in SHARD.split(", ")]


def turn_sequences(turns: DataFrame) -> DataFrame:
    """``conv_id, turns`` with each conversation's turns in order, as structs of ``id`` and ``chars``.

    ``id`` is a 62-bit hash of role and text, ``chars`` the text's length in
    code points. Null roles and texts count as empty. A null ``turn`` comes
    first; turns of one number are ordered by role, then text.
    """
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", role, text)))
    rows = turns.groupBy("conv_id").agg(ordered.alias("turns"))
    return rows.select("conv_id", F.transform("turns", lambda t: _turn(t["role"], t["text"])).alias("turns"))


def _turn(role: Column, text: Column) -> Column:
    # Ids are above 0, which marks the end of a row in padded matrices.
    return F.struct((F.shiftrightunsigned(F.xxhash64(role, text), 2) + 1).alias("id"), F.length(text).cast("long").alias("chars"))


def _hash(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class _Rows:
    """Conversations of a shard, as flat turn numbers with offsets."""

    def __init__(self, conv: np.ndarray, ids: np.ndarray, chars: np.ndarray, size: np.ndarray):
        self.conv, self.ids, self.chars, self.size = conv, ids, chars, size
        self.first = np.cumsum(size) - size

    def matrix(self, rows: np.ndarray, start: int, width: int) -> np.ndarray:
        """Columns ``start`` on of ``rows``; places after a row's end are 0, others above it."""
        column = start + np.arange(width)
        inside = column < self.size[rows][:, None]
        at = np.where(inside, self.first[rows][:, None] + column, 0)
        return np.where(inside, self.ids[at], 0) if len(self.ids) else np.zeros(inside.shape, np.int64)

    def sorted(self) -> tuple[np.ndarray, np.ndarray]:
        """Order of the rows by turns, then id, and how many first turns each shares with the one before it."""
        order = np.argsort(self.conv, kind="stable")
        longest = int(self.size.max(initial=0))
        width = max(1, min(longest, MATRIX_CELLS // max(1, len(order))))
        # From the last columns to the first: a stable sort keeps the order of those sorted before.
        for start in reversed(range(0, longest, width)):
            order = order[np.lexsort(self.matrix(order, start, width).T[::-1])]
        shared = np.zeros(len(order), np.int64)
        same = np.ones(max(0, len(order) - 1), bool)
        for start in range(0, longest, width):
            m = self.matrix(order, start, width)
            changed = np.logical_or.accumulate((m[1:] != m[:-1]) | (m[1:] == 0), axis=1)
            shared[1:] += np.where(same, (~changed).sum(axis=1), 0)
            same &= ~changed[:, -1]
        return order, shared


def _shard_nodes(rows: _Rows, shard: int) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard; open ones hold what their complete descendants add up to."""
    order, shared = rows.sorted()
    conv, size, first = rows.conv[order], rows.size[order], rows.first[order]
    n = len(order)
    levels: list[dict[str, np.ndarray]] = []
    alive = np.arange(n)
    path = np.zeros(n, np.uint64)
    for depth in range(int(size.max()) + 1):
        alive = alive[size[alive] >= depth]
        if depth:
            path[alive] = _hash(path[alive] * np.uint64(31) + rows.ids[first[alive] + depth - 1].view(np.uint64))
            starts = np.flatnonzero(shared[alive] < depth)
        else:
            starts = np.zeros(1, np.int64)
        if len(starts) and starts[0]:
            starts = np.append(0, starts)
        row = alive[starts]
        last = alive[np.append(starts[1:], len(alive)) - 1]
        level = {
            "row": row,
            "conv_id": np.minimum.reduceat(conv[alive], starts),
            "n_convs": np.diff(np.append(starts, len(alive))),
            "chars": rows.chars[first[row] + depth - 1] if depth else np.zeros(1, np.int64),
            "open": (row == 0) | (last == n - 1),
            "path": path[row].view(np.int64),
            "ended": np.add.reduceat((size[alive] == depth).astype(np.int64), starts),
            "ends": conv[alive[size[alive] == depth]],
        }
        levels.append(level)
    for level in levels:
        for total in ("n_children", "n_leaves", "saved"):
            level[total] = np.zeros(len(level["row"]), np.int64)
    for depth in reversed(range(len(levels))):
        level = levels[depth]
        done = ~level["open"]
        level["n_leaves"] += done & (level["n_children"] == 0)
        level["saved"] += np.where(done, (level["n_convs"] - 1) * level["chars"], 0)
        if depth:
            above = levels[depth - 1]
            level["parent"] = np.searchsorted(above["row"], level["row"], "right") - 1
            for total, value in (("n_children", 1), ("n_leaves", level["n_leaves"]), ("saved", level["saved"])):
                np.add.at(above[total], level["parent"], np.where(done, value, 0))
    # Open nodes are numbered from the top down, in the order of their rows.
    open_nodes = [(int(r), d, int(i)) for d, level in enumerate(levels) for i in np.flatnonzero(level["open"]) for r in [level["row"][i]]]
    for level in levels:
        level["number"] = np.full(len(level["row"]), -1, np.int64)
    for number, (_, depth, i) in enumerate(sorted(open_nodes)):
        levels[depth]["number"][i] = number
    for depth, level in enumerate(levels):
        count = len(level["row"])
        # A complete node below an open one learns its parent's id later, by the parent's number.
        up, number = np.zeros(count, np.int64), level["number"]
        known = np.zeros(count, bool)
        if depth:
            above, parent = levels[depth - 1], level["parent"]
            up, known = above["conv_id"][parent], ~above["open"][parent]
            number = np.where(level["open"], number, above["number"][parent])
        offsets = np.append(0, np.cumsum(level["ended"])).astype(np.int32)
        values = {
            **{c: pa.array(level[c].astype(np.int64)) for c in ("conv_id", "n_convs", "n_children", "n_leaves", "saved", "path", "chars")},
            "depth": pa.array(np.full(count, depth, np.int32)),
            "parent_conv_id": pa.array(up, mask=~known),
            "ends": pa.ListArray.from_arrays(offsets, level["ends"]),
            "is_open": pa.array(level["open"]),
            "shard": pa.array(np.full(count, shard, np.int32)),
            "number": pa.array(number),
        }
        yield pa.RecordBatch.from_arrays([values[c] for c in COLUMNS], COLUMNS)


def _shard_nodes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = [b for b in batches if b.num_rows]
    if not parts:
        return
    table = pa.Table.from_batches(parts).combine_chunks()
    ids, chars = (table[c].combine_chunks() for c in ("ids", "chars"))
    size = np.diff(ids.offsets.to_numpy()).astype(np.int64)
    rows = _Rows(table["conv_id"].to_numpy(), ids.flatten().to_numpy(), chars.flatten().to_numpy(), size)
    yield from _shard_nodes(rows, table["shard"][0].as_py())


def _join_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join open nodes that continue in the next shard.

    Returns a row for every part with its node's id; the first part of a node
    is no longer open and holds the whole node.
    """
    stack: list[dict] = []
    parts: list[tuple[int, int, dict]] = []

    def close(depth: int) -> None:
        while len(stack) > depth:
            node = stack.pop()
            node["n_leaves"] += not node["n_children"]
            node["saved"] += (node["n_convs"] - 1) * node["chars"]
            if stack:
                node["parent"] = stack[-1]
                stack[-1]["n_children"] += 1
                stack[-1]["n_leaves"] += node["n_leaves"]
                stack[-1]["saved"] += node["saved"]

    for batch in batches:
        ends = batch.column("ends")
        for i, part in enumerate(batch.drop_columns("ends").to_pylist()):
            depth, ended = part["depth"], ends[i].values
            if len(stack) > depth and stack[depth]["path"] == part["path"]:
                node = stack[depth]
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
                for total in ("n_convs", "n_children", "n_leaves", "saved"):
                    node[total] += part[total]
                node["ends"].append(ended)
            else:
                close(depth)
                node = part | {"ends": [ended], "parent": None, "is_open": False}
                stack.append(node)
            parts.append((part["shard"], part["number"], node))
    close(0)
    for shard, number, node in parts:
        ends = pa.concat_arrays(node["ends"])
        node["ends"] = [ends.slice(0, 0)]
        row = node | {"parent_conv_id": node["parent"] and node["parent"]["conv_id"], "shard": shard, "number": number}
        columns = [pa.array([row[c]], t) for c, t in zip(COLUMNS[:7], TYPES)]
        columns += [pa.ListArray.from_arrays(np.array([0, len(ends)], np.int32), ends)]
        columns += [pa.array([row[c]], t) for c, t in zip(COLUMNS[8:], TYPES[8:])]
        node["is_open"] = True
        yield pa.RecordBatch.from_arrays(columns, COLUMNS)


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The trie's nodes, from ``conv_id, turns`` as :func:`turn_sequences` gives them.

    A node stands for the conversations that start with the same ``depth``
    turns and is named by the smallest ``conv_id`` among them. ``n_convs``
    counts them, ``n_children`` the node's children, ``n_leaves`` the childless
    nodes of its subtree, itself included. ``saved`` is what storing each turn
    of the subtree once saves, in characters. ``ends`` lists the conversations
    that have no further turn, in order.

    Conversations with null or empty ``turns`` end at the root. Equal
    conversations share their nodes; a ``conv_id`` that occurs twice counts
    twice. Without conversations there is no node.
    """
    spark = conversations.sparkSession
    turns = F.coalesce("turns", F.array().cast("array<struct<id:bigint,chars:bigint>>"))
    rows = conversations.select("conv_id", turns["id"].alias("ids"), turns["chars"].alias("chars"))
    # Ranges are cut from a sample, so the rows are stored instead of made twice.
    rows = _stored(rows, "conversations")
    total = rows.agg(F.sum(F.size("ids").cast("long"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), ceil(total / SHARD_TURNS))
    ranged = rows.repartitionByRange(shards, "ids", "conv_id").withColumn("shard", F.spark_partition_id())
    nodes = _stored(ranged.mapInArrow(_shard_nodes_of, SHARD), "trie-shards")

    in_order = nodes.filter("is_open").repartition(1).sortWithinPartitions("shard", "number")
    joined = _stored(in_order.mapInArrow(_join_open, SHARD), "trie-joined")
    names = joined.select("shard", "number", F.col("conv_id").alias("named"))
    complete = nodes.filter("NOT is_open").join(names, ["shard", "number"], "left")
    complete = complete.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "named"))
    columns = COLUMNS[:8]
    return complete.select(columns).unionByName(joined.filter("NOT is_open").select(columns))


def _stored(df: DataFrame, label: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
