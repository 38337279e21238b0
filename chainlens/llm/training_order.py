"""Token sequences written in training order, as binary shards of fixed stride.

Every document is cut into sequences of one length. A keyed permutation, a
Feistel network over the numbers below ``documents x sequences``, gives each
sequence a position. Numbers that the network sends out of that range go
through it again until they land inside (cycle-walking), so no two sequences
share a position, and no count or shuffle of the data is needed first. The
global slot of a sequence is its rank by position.

Shards are ranges of positions, each written by one task in order. All records
have the same length, so a trainer reads shards from start to end and resumes
at any slot by seeking to ``row * stride``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.llm.textbytes import mix

ROUNDS = 6
# Spark's text writer ends every record with a separator; one zero byte serves as the record's end.
END = "\x00"
# Fields of an entry of the index, as text.
ENTRY = ("shard", "position", "hash", "doc_id", "part", "n_ids")


def permute(x: np.ndarray, size: int, key: int) -> np.ndarray:
    """Keyed one-to-one mapping of the numbers below ``size`` onto themselves."""
    half = max(1, -(-max(1, (size - 1).bit_length()) // 2))
    low, shift = np.uint64((1 << half) - 1), np.uint64(half)
    out = x.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> shift, out[walking] & low
        for r in range(ROUNDS):
            salt = np.uint64((key * 0x9E3779B97F4A7C15 + r) % (1 << 64))
            left, right = right, left ^ (mix(right * np.uint64(0xD1B54A32D192ED03) + salt) & low)
        out[walking] = (left << shift) | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def _positions(number: Column, count: Column, size: int, key: int) -> Column:
    """Positions of ``count`` sequences numbered from ``number`` on."""

    @F.arrow_udf("array<long>")
    def positions(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for numbers, counts in batches:
            counts = counts.to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(counts)])
            every = np.repeat(numbers.to_numpy(zero_copy_only=False) - ends[:-1], counts) + np.arange(ends[-1])
            yield pa.ListArray.from_arrays(ends.astype(np.int32), permute(every, size, key))

    return positions(number, count)


@dataclass(frozen=True)
class TrainingOrder:
    """A written order: its folder, its index and the bytes from one record to the next."""

    path: str
    index: DataFrame
    stride: int


def write_training_order(
    docs: DataFrame, ids: Column, path: str, length: int, width: int = 2, most_ids: Column | None = None, shard_bytes: int = 1 << 26, key: int = 1
) -> TrainingOrder:
    """Write the sequences of ``docs`` to ``path`` in training order.

    ``ids`` is a binary column with each document's token ids, ``width``
    little-endian bytes for each. A sequence has ``length`` ids; a document's
    last one is filled up with id 0. Null and empty documents have no
    sequences. The order depends on ``doc_id`` and ``key`` alone, not on how
    rows are partitioned, so a rerun writes the same shards. Documents need a
    ``doc_id`` of their own: rows that share one also share positions and are
    told apart by their content; null ids count as one id.

    ``most_ids`` is a column that no document's number of ids exceeds.
    Positions are dealt by it, so with a cheap bound, like a text's bytes, the
    ids are worked out only once: the job that writes the shards writes the
    entries of the index beside them.

    The index has ``slot, doc_id, part, shard, row, n_ids``: record ``row`` of
    the shard's file holds the sequence. File ``part-<shard>`` in the returned
    path is the shard.
    """
    spark = docs.sparkSession
    record = length * width
    most_ids = F.octet_length(ids) / width if most_ids is None else most_ids
    bound = F.ceil(most_ids / length)
    span = docs.select("doc_id", bound.alias("bound")).agg(*(f(c).alias(name) for f, c, name in ((F.min, "doc_id", "low"), (F.max, "doc_id", "high"), (F.max, "bound", "most"), (F.sum, "bound", "all")))).first()
    low, most = span["low"] or 0, span["most"] or 1
    size = ((span["high"] or 0) - low + 2) * most
    if size >= 1 << 62:
        raise ValueError("document ids are spread too widely to number their sequences")
    shards = max(1, -(-(span["all"] or 0) * record // shard_bytes))
    number = F.coalesce(F.col("doc_id") - low + 1, F.lit(0)) * most
    parts = F.coalesce(F.ceil(F.octet_length("ids") / record), F.lit(0)).cast("long")
    tokens = F.substring("ids", F.col("part") * record + 1, F.lit(record))
    filled = F.rpad(tokens, F.lit(record), F.lit(b"\x00"))

    # Positions come before documents are cut, so that Python never holds a document more than once.
    numbered = docs.select("doc_id", ids.alias("ids")).withColumn("positions", _positions(number, parts, size, key))
    # The outer form keeps Spark from working the ids out once more to see which documents have none.
    cut = numbered.select("doc_id", "ids", F.posexplode_outer("positions").alias("part", "position")).filter("part IS NOT NULL")
    shard = F.floor(F.col("position") / (size / shards)).cast("int").alias("shard")
    n_ids = (F.octet_length(tokens) / width).cast("int").alias("n_ids")
    sequences = cut.select("doc_id", "part", "position", shard, n_ids, filled.alias("tokens")).withColumn("hash", F.xxhash64("tokens"))
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ENTRY]
    both = F.array(
        F.struct(F.lit(0).alias("is_shard"), F.concat_ws(",", *fields).cast("binary").alias("record")),
        F.struct(F.lit(1).alias("is_shard"), F.col("tokens").alias("record")),
    )
    rows = sequences.select("shard", "position", "hash", F.inline(both))
    ordered = rows.repartitionById(shards, F.col("shard")).sortWithinPartitions("is_shard", "position", "hash")
    ordered.select("is_shard", F.col("record").cast("string")).write.partitionBy("is_shard").option("lineSep", END).text(path)

    entries = spark.read.schema("value string").option("lineSep", END).text(f"{path}/is_shard=0") if span["all"] else spark.createDataFrame([], "value string")
    parsed = F.split("value", ",")
    rows = entries.select(*(F.when(parsed[i] != "", parsed[i]).cast("long").alias(c) for i, c in enumerate(ENTRY)))
    in_shard = Window.partitionBy("shard").orderBy("position", "hash")
    counts = rows.groupBy("shard").count()
    before = F.coalesce(F.sum("count").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = F.broadcast(counts.select(F.col("shard"), before.alias("start")))
    index = rows.withColumn("row", F.row_number().over(in_shard) - 1).join(starts, "shard")
    index = index.select((F.col("start") + F.col("row")).alias("slot"), "doc_id", *(F.col(c).cast("int") for c in ("part", "shard", "row", "n_ids")))
    return TrainingOrder(f"{path}/is_shard=1", index, record + len(END))
