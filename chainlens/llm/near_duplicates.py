"""Near-duplicate documents by HyperMinHash, banding and exact verification.

A document is the set of its five-word shingles. Its signature has one
register per hash function: the smallest hash, stored as its number of leading
zeros and the ten bits after them (HyperMinHash). Two bytes are enough for any
set size, and equal registers mean equal minima but for a known share of
collisions.

Documents that agree in all registers of a band become candidates. Their
registers then estimate the Jaccard similarity, corrected for collisions, and
pairs that can reach the threshold are compared on their full shingle sets.

No group is ever expanded into all its pairs:

1. Documents with equal sets are one class and go on as one document.
2. In every band group, each member is compared with the group's smallest id.
   This links a group of true copies, however large, in one pair per member.
3. Only members of a group that still lie in different components can have a
   link that was not tested. Their registers are compared inside the task that
   has the group. Members with a likely partner go on to a second task, with
   their full sets, and only confirmed links leave it. Large groups, which
   common passages cause, are cut into blocks of bounded size, and each pair
   of blocks is compared on its own. Every pair of a group is covered, so the
   work still grows with the square of a group, but no task's memory does.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainlens.llm.textbytes import mix, pieces, shingles
from chainlens.operators.utxo import connected_components
from chainlens.sources.workdir import cut_lineage, fresh_dir

SHINGLE_WORDS = 5
PERCENT = 75

# A pair at the threshold misses one band with probability 1 - 0.75**5, and
# all 40 bands with probability 0.00002.
BANDS, BAND_REGISTERS = 40, 5
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
# Four standard deviations of the estimate below the threshold.
ESTIMATE_FLOOR = PERCENT / 100 - 4 * (0.75 * 0.25 / REGISTERS) ** 0.5
# Bounds of each of the two blocks that are compared at once: members, and bytes of their shingle sets.
BLOCK_ROWS = 8192
BLOCK_BYTES = 32 << 20
# Pairs that a task confirms.
TASK_PAIRS = 200_000
MIN_BLOCKS = 6

_seeds = mix(np.arange(1, 2 * REGISTERS + 1, dtype=np.uint64))
FACTORS = (_seeds[:REGISTERS] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
OFFSETS = (_seeds[REGISTERS:] >> np.uint64(32)).astype(np.uint32)


def registers(h: np.ndarray, first: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of consecutive, non-empty spans of shingle hashes."""
    short = (h >> np.uint64(32)).astype(np.uint32)
    smallest = np.empty((REGISTERS, len(first)), np.uint32)
    for i in range(REGISTERS):
        np.minimum.reduceat((short ^ OFFSETS[i]) * FACTORS[i], first, out=smallest[i])
    exponent = np.frexp(smallest.astype(np.float64))[1]
    zeros = (32 - exponent).astype(np.uint64)
    after = (smallest.astype(np.uint64) << (zeros + np.uint64(1))) & np.uint64(0xFFFFFFFF)
    return ((zeros << np.uint64(MANTISSA_BITS)) | (after >> np.uint64(32 - MANTISSA_BITS))).astype(np.uint16).T


def band_keys(codes: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each row of registers."""
    parts = codes.reshape(len(codes), BANDS, BAND_REGISTERS).astype(np.uint64)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(BAND_REGISTERS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return key.view(np.int64)


def _signatures_udf():
    @F.arrow_udf("struct<n:long,set_key:binary,registers:binary,bands:array<long>>")
    def signatures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes, keys, codes, bands = [], [], [], []
            for _, b, offsets in pieces(texts):
                h, first = shingles(b, offsets, SHINGLE_WORDS)
                filled = np.flatnonzero(np.diff(first))
                rows = registers(h, first[filled]) if len(filled) else np.zeros((0, REGISTERS), np.uint16)
                place = dict(zip(filled.tolist(), range(len(filled))))
                own = band_keys(rows)
                for t in range(len(offsets) - 1):
                    if t not in place:
                        sizes.append(0), keys.append(None), codes.append(None), bands.append(None)
                        continue
                    distinct = np.unique(h[first[t] : first[t + 1]])
                    sizes.append(len(distinct))
                    sums = [mix(distinct).sum(), mix(distinct ^ np.uint64(0x5555555555555555)).sum(), np.uint64(len(distinct))]
                    keys.append(np.array(sums, np.uint64).tobytes())
                    codes.append(rows[place[t]].tobytes())
                    bands.append(own[place[t]])
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(codes, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["n", "set_key", "registers", "bands"],
            )

    return signatures


def _shingle_sets_udf():
    @F.arrow_udf("binary")
    def sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = []
            for _, b, offsets in pieces(texts):
                h, first = shingles(b, offsets, SHINGLE_WORDS)
                out += [np.unique(h[lo:hi]).tobytes() for lo, hi in zip(first[:-1].tolist(), first[1:].tolist())]
            yield pa.array(out, pa.binary())

    return sets


def estimated_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from equal registers, corrected for minima that only look equal.

    Different minima of sets of n and m shingles have equal registers with
    probability ln 2 / 2**bits * nm / (n + m)**2.
    """
    # Eight registers are counted at once: the sums of a word's bytes stay below 256.
    equal = (a == b).view(np.uint64).sum(axis=1, dtype=np.uint64)
    share = ((equal * np.uint64(0x0101010101010101)) >> np.uint64(56)) / REGISTERS
    chance = np.log(2) / 2**MANTISSA_BITS * n_a * n_b / (n_a + n_b) ** 2.0
    return (share - chance) / (1 - chance)


def _similar_udf():
    @F.arrow_udf("boolean")
    def similar(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for a, b, n_a, n_b in batches:
            rows = [np.frombuffer(b"".join(x.to_pylist()), np.uint16).reshape(len(x), REGISTERS) for x in (a, b)]
            sizes = [np.asarray(n.to_numpy(zero_copy_only=False), float) for n in (n_a, n_b)]
            yield pa.array(estimated_similarity(*rows, *sizes) >= ESTIMATE_FLOOR)

    return similar


def _alike(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two shingle sets reach the threshold."""
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= PERCENT * (len(x) + len(y) - both)


def _confirmed(pairs: pa.Table, members: pa.Table) -> pa.Table:
    """The rows of ``pairs`` whose sets in ``members`` are at least 75% alike."""
    sets = defaultdict(list)
    for doc_id, packed in zip(members["doc_id"].to_pylist(), members["set"]):
        sets[doc_id].append(np.frombuffer(packed.as_buffer(), np.uint64))

    linked = [any(_alike(x, y) for x in sets[a] for y in sets[b]) for a, b in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist())]
    return pairs.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _likely(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """The pairs ``a, b`` that can reach the threshold by their sizes and registers."""

    def side(name: str) -> DataFrame:
        return signatures.select(F.col("doc_id").alias(name), F.col("n").alias(f"n_{name}"), F.col("registers").alias(f"r_{name}"))

    close = (100 * F.least("n_a", "n_b") >= PERCENT * F.greatest("n_a", "n_b")) & _similar_udf()("r_a", "r_b", "n_a", "n_b")
    return pairs.join(side("b"), "b").join(side("a"), "a").filter(close).select("a", "b")


@contextmanager
def _shingle_sets(docs: DataFrame, needed: DataFrame) -> Iterator[DataFrame]:
    """``doc_id, set`` of the documents in ``needed``, stored until the block ends.

    Sets take more room than their texts, so what the block returns must be
    checkpointed and they are removed with it.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "shingle-sets")
    docs.join(needed, "doc_id", "left_semi").select("doc_id", _shingle_sets_udf()("text").alias("set")).write.parquet(path)
    yield spark.read.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def _linked(likely: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose shingle sets are at least 75% alike, confirmed on the full sets.

    Documents are hashed to blocks, and a task confirms the pairs between two
    blocks. A set travels once to each task that needs it, not once per pair.
    """
    likely = cut_lineage(likely)
    with _shingle_sets(docs, likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()) as sets:
        set_bytes = sets.agg(F.sum(F.length("set").cast("long"))).first()[0] or 0
        blocks = max(MIN_BLOCKS, ceil(set_bytes / BLOCK_BYTES), ceil((likely.count() / TASK_PAIRS) ** 0.5))
        block_a, block_b = (F.pmod(F.xxhash64(side), F.lit(blocks)) for side in ("a", "b"))
        pairs = likely.withColumn("task", block_a * blocks + block_b)
        members = pairs.select(F.col("task").alias("in_task"), F.explode(F.array("a", "b")).alias("doc_id")).distinct().join(sets, "doc_id")
        confirmed = pairs.groupBy("task").cogroup(members.groupBy("in_task")).applyInArrow(_confirmed, "a long, b long")
        return cut_lineage(confirmed)


def _stored(df: DataFrame, label: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def near_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Two documents are linked if the intersection of their shingle sets is at
    least 75% of the union. ``component_id`` is the smallest ``doc_id`` that a
    document reaches over links, and ``kept`` marks the documents that are
    their own. Words are runs of characters other than ASCII white space, with
    A-Z lower-cased. A text of fewer than five words is a single shingle; null
    and empty texts have none and are linked with nothing. Rows that share a
    ``doc_id`` count as one document.
    """
    docs = docs.select("doc_id", F.col(text).alias("text"))
    signed = docs.select("doc_id", _signatures_udf()("text").alias("s")).select("doc_id", "s.*")
    signed = _stored(signed, "signatures")

    # Documents with equal shingle sets are one class, represented by its smallest id.
    classes = cut_lineage(signed.filter(F.col("n") > 0).groupBy("set_key").agg(F.min("doc_id").alias("first")))
    heads = signed.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    bands = heads.select("doc_id", F.explode("bands").alias("band"))
    groups = bands.groupBy("band").agg(F.min("doc_id").alias("a"), F.count("*").alias("members")).filter("members > 1")
    members = _stored(bands.join(cut_lineage(groups), "band"), "band-members")
    links = _linked(_likely(members.filter("doc_id <> a").select("a", F.col("doc_id").alias("b")).distinct(), signed), docs)
    components = cut_lineage(_components(classes, links))

    more = _untested_links(members.filter("members > 2"), components, signed, docs)
    if not more.isEmpty():
        components = cut_lineage(_components(classes, links.union(more)))

    of_class = cut_lineage(
        classes.join(components.withColumnRenamed("doc_id", "first"), "first").select("set_key", "component_id")
    )
    joined = signed.select("doc_id", "n", "set_key").join(of_class, "set_key", "left")
    component: Column = F.coalesce("component_id", "doc_id")
    return joined.select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def _components(classes: DataFrame, links: DataFrame) -> DataFrame:
    nodes = classes.select(F.col("first").alias("node")).distinct()
    return connected_components(nodes, links).select(F.col("node").alias("doc_id"), F.col("component").alias("component_id"))


def _close_members(
    codes: np.ndarray, sizes: np.ndarray, components: np.ndarray, skip: np.ndarray, side: np.ndarray, band: int
) -> Iterator[tuple[int, int]]:
    """Places of members that lie in different components and can reach the threshold.

    Members of two blocks have sides 1 and 2 and are compared across only;
    within one block all have side 0. A pair that shares several bands is
    found in several groups and returned by that of its first common ``band``.
    """
    for i in range(len(codes) - 1):
        if skip[i]:
            continue
        open_pair = (components[i + 1 :] != components[i]) & ~skip[i + 1 :]
        if side[i]:
            open_pair &= side[i + 1 :] != side[i]
        rest = np.flatnonzero(open_pair) + i + 1
        rest = rest[100 * np.minimum(sizes[rest], sizes[i]) >= PERCENT * np.maximum(sizes[rest], sizes[i])]
        if not len(rest):
            continue
        near = rest[estimated_similarity(codes[rest], codes[i], sizes[rest], sizes[i]) >= ESTIMATE_FLOOR]
        common = (codes[near] == codes[i]).reshape(-1, BANDS, BAND_REGISTERS).all(2)
        for j in near[common.argmax(1) == band].tolist():
            yield i, j


def _with_partner(table: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """The rows that take part in a likely pair."""
    return table.take(pa.array(np.unique(np.concatenate([left, right]))))


def _links(table: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """The likely pairs ``a, b`` that the full sets confirm."""
    sets = [np.frombuffer(packed.as_buffer(), np.uint64) for packed in table["set"]]
    linked = np.array([_alike(sets[i], sets[j]) for i, j in zip(left.tolist(), right.tolist())], bool)
    ids = table["doc_id"].to_numpy()
    return pa.table({"a": ids[left[linked]], "b": ids[right[linked]]})


def _compare_groups(keyed: DataFrame, result: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table], schema: StructType | str) -> DataFrame:
    """``result`` of the rows and the places of their likely pairs, for all rows that share a ``key``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted by group; the last group of a batch may go on in the next one.
        held = None
        for batch in chain(batches, [None]):
            parts = [t for t in (held, batch and pa.Table.from_batches([batch])) if t is not None and t.num_rows]
            if not parts:
                continue
            table = pa.concat_tables(parts)
            key = table["key"].to_numpy()
            cuts = np.concatenate([[0], np.flatnonzero(key[1:] != key[:-1]) + 1, [len(key)]])
            held = table.slice(int(cuts[-2])) if batch is not None else None
            codes = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
            sizes, own, skip = (table[c].to_numpy() for c in ("n", "component_id", "skip"))
            first, side = table["first"].to_numpy(), table["side"].to_numpy()
            found = []
            for lo, hi in zip(cuts[:-1].tolist(), cuts[1 : None if held is None else -1].tolist()):
                part = slice(lo, hi)
                pairs = _close_members(codes[part], sizes[part], own[part], skip[part], side[part], first[lo])
                found += [(lo + i, lo + j) for i, j in pairs]
            if found:
                yield from result(table, *np.array(found, np.int64).T).to_batches()

    return keyed.repartition("key").sortWithinPartitions("key", "doc_id").mapInArrow(compare, schema)


def _block_pairs(band: Column, doc_id: Column, blocks: Column) -> Column:
    """``key, side`` of every pair of blocks that a member of a group takes part in."""
    mine = F.pmod(F.xxhash64(doc_id), blocks)

    def pair(other: Column) -> Column:
        key = F.xxhash64(band, F.least(mine, other), F.greatest(mine, other))
        return F.struct(key.alias("key"), F.when(mine == other, 0).when(mine < other, 1).otherwise(2).alias("side"))

    return F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), pair)


def _untested_links(members: DataFrame, components: DataFrame, signed: DataFrame, docs: DataFrame) -> DataFrame:
    """The links ``a, b`` in band groups whose members lie in different components."""
    sizes = signed.groupBy("doc_id").agg(F.max("n").alias("size"))
    placed = members.select("doc_id", "band", "a").join(components.join(sizes, "doc_id"), "doc_id")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("size") * 8 / BLOCK_BYTES))
    spread = placed.groupBy("band").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high"), blocks.alias("blocks"))
    open_groups = cut_lineage(spread.filter("low <> high").select("band", "blocks"))
    rows = cut_lineage(placed.drop("size").join(open_groups, "band"))
    rows = rows.join(signed.select("doc_id", "n", "registers", "bands"), "doc_id")
    place = F.array_position("bands", F.col("band")) - 1
    pairs = F.explode(_block_pairs(F.col("band"), F.col("doc_id"), F.col("blocks"))).alias("k")
    is_first = (F.col("doc_id") == F.col("a")).alias("skip")
    keyed = rows.select(pairs, place.alias("first"), "doc_id", "n", "component_id", is_first, "registers")
    keyed = keyed.select("k.key", "first", "k.side", "doc_id", "n", "component_id", "skip", "registers")

    likely = cut_lineage(_compare_groups(keyed, _with_partner, keyed.schema))
    with _shingle_sets(docs, likely.select("doc_id").distinct()) as sets:
        return cut_lineage(_compare_groups(likely.join(sets, "doc_id"), _links, "a long, b long"))
