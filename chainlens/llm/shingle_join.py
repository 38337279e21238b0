"""Exact Jaccard self-join of documents on word shingles, by PartEnum signatures.

PartEnum (Arasu, Ganti and Kaushik, 2006) turns similarity into equality. Sets
of one band of sizes that are similar enough differ in at most k shingles. The
shingle domain is split into groups of three parts, one group for every two of
those k differences, so in some group at most one part differs. A signature
hashes the set's shingles in two of a group's parts, and the three choices of
two parts are enumerated: similar sets therefore share at least one signature.

Sharing a signature is necessary, not sufficient, and a popular passage can
give many documents the same one. Pairs within such a group are never listed:

1. Every group elects a center, the member that shares most signatures with
   other documents, and each member is compared with the center only. All
   members compared with one center form its star.
2. A member is its center's set plus and minus a few shingles, its edits. Two
   members differ in exactly those edits that only one of them has, so members
   that the center is not similar to are compared by their edits. Stars are cut
   into blocks for this, and a task takes two blocks at most.
3. In very large stars, two members only meet if they have one of their first
   few edits in common, as similar members must unless the center is similar to
   both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.llm.textbytes import mix, pieces, shingles
from chainlens.operators.utxo import connected_components
from chainlens.sources.workdir import cut_lineage, fresh_dir

# Members that one task compares with their center at a time.
STAR_ROWS = 1000
# Bounds of each of the two blocks of a star that are compared at once: members, and bytes of their edits.
BLOCK_ROWS = 4096
BLOCK_BYTES = 32 << 20
# Stars above this size are split by their members' first edits.
LARGE_STAR = 16 * BLOCK_ROWS

PARTS = 3


def most_differences(total: int, percent: int) -> int:
    """The most shingles by which two sets of ``total`` members together can differ and still be similar."""
    return total * (100 - percent) // (100 + percent)


def similar(total: int | np.ndarray, differences: int | np.ndarray, percent: int) -> bool | np.ndarray:
    """Whether sets of ``total`` members together that differ in so many are at least ``percent`` alike."""
    return differences * (100 + percent) <= total * (100 - percent)


def size_bands(largest: int, percent: int) -> list[int]:
    """First size of every band up to ``largest`` and one more; similar sets lie in the same band or in neighbours."""
    firsts = [1]
    while firsts[-1] <= largest:
        low = firsts[-1]
        firsts.append(max(low, low * 10_000 // percent**2) + 1)
    return firsts + [max(firsts[-1], firsts[-1] * 10_000 // percent**2) + 1]


def signatures(hashes: np.ndarray, percent: int, bands: list[int]) -> np.ndarray:
    """PartEnum signatures of a set, given as sorted distinct 64-bit hashes."""
    n = len(hashes)
    own = int(np.searchsorted(bands, n, "right")) - 1
    # A partner in the next band exists only for sets near the upper end of their own.
    joined = [own] + ([own + 1] if 100 * n >= percent * bands[own + 1] else [])
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(1)))])
    out = []
    for band in joined:
        differences = most_differences(2 * (bands[band + 1] - 1), percent)
        if not differences:
            continue  # Only equal sets are similar here.
        groups = differences // 2 + 1
        # Parts are equal ranges of hash values.
        width = (1 << 64) // (PARTS * groups)
        edges = np.arange(1, PARTS * groups, dtype=np.uint64) * np.uint64(width)
        cuts = np.concatenate([[0], np.searchsorted(hashes, edges), [n]])
        part = (total[cuts[1:]] - total[cuts[:-1]]).reshape(groups, PARTS)
        kept = part.sum(axis=1, dtype=np.uint64)[:, None] - part
        place = np.arange(PARTS * groups, dtype=np.uint64).reshape(groups, PARTS)
        out.append(mix(mix(kept) + mix(place + np.uint64((band + 1) << 32))).ravel())
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _signed_udf(width: int, percent: int):
    @F.arrow_udf("struct<n:long,set_key:binary,keys:array<long>>")
    def signed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bands = size_bands(1, percent)
        for texts in batches:
            sizes, sets, keys = [], [], []
            for _, b, offsets in pieces(texts):
                h, first = shingles(b, offsets, width)
                for lo, hi in zip(first[:-1].tolist(), first[1:].tolist()):
                    distinct = np.unique(h[lo:hi])
                    sizes.append(len(distinct))
                    if not len(distinct):
                        sets.append(None), keys.append(np.zeros(0, np.int64))
                        continue
                    if len(distinct) >= bands[-2]:
                        bands = size_bands(len(distinct), percent)
                    sums = [mix(distinct).sum(), mix(distinct ^ np.uint64(0x5555555555555555)).sum(), np.uint64(len(distinct))]
                    sets.append(np.array(sums, np.uint64).tobytes())
                    keys.append(signatures(distinct, percent, bands).view(np.int64))
            ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
            flat = pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int64), *keys]))
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), flat], ["n", "set_key", "keys"])

    return signed


def _compare_udf(width: int, percent: int):
    """Compare the rows of each star with its center; rows come sorted, the center first."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        star, center = None, np.zeros(0, np.uint64)
        for batch in batches:
            stars, centers, nodes = (batch.column(c).to_pylist() for c in ("star", "a", "node"))
            found: list[tuple[int, int, int, bool]] = []
            edits = []
            for start, b, offsets in pieces(batch.column("text")):
                h, first = shingles(b, offsets, width)
                for i, (lo, hi) in enumerate(zip(first[:-1].tolist(), first[1:].tolist()), start):
                    own = np.unique(h[lo:hi])
                    if nodes[i] == centers[i]:
                        star, center = stars[i], own
                        continue
                    if stars[i] != star:
                        raise ValueError("a star lacks its center")
                    at = np.minimum(np.searchsorted(center, own), len(center) - 1)
                    shared = center[at] == own
                    lacks = np.ones(len(center), bool)
                    lacks[at[shared]] = False
                    # Added shingles come first: they are rarer than those that members lack together.
                    edits.append(np.concatenate([own[~shared], ~center[lacks]]).view(np.int64))
                    found.append((centers[i], nodes[i], len(own), similar(len(own) + len(center), len(edits[-1]), percent)))
            if found:
                a, node, n, linked = zip(*found)
                ends = np.cumsum([0, *map(len, edits)], dtype=np.int32)
                columns = [pa.array(a, pa.int64()), pa.array(node, pa.int64()), pa.array(n, pa.int64()), pa.array(linked, pa.bool_())]
                yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(ends, np.concatenate(edits))], ["a", "node", "n", "linked", "edits"])

    return compare


def _with_centers(postings: DataFrame) -> DataFrame:
    """Pairs ``a, node`` of every group's center and its other members, from rows ``key, node``.

    A document has a signature for every few of its shingles, so one group
    holds a small share of the rows, even if all documents are in it.
    """
    members = F.count("*").over(Window.partitionBy("key"))
    grouped = cut_lineage(postings.withColumn("members", members).filter("members > 1"))
    score = grouped.groupBy("node").agg(F.sum("members").alias("score"))
    centers = grouped.join(score, "node").groupBy("key").agg(F.max(F.struct("score", "node"))["node"].alias("a"))
    return grouped.join(centers, "key").filter("a <> node").select("a", "node").distinct()


def _compared(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``a, node, n, linked, edits`` of pairs of a center and a member, stored.

    A star of any size is spread over tasks: the center's text goes to each of
    them, a member's to one. Tasks stream their rows and hold one set at a time.
    """
    pairs = cut_lineage(pairs)
    salts = pairs.groupBy("a").agg(F.ceil(F.count("*") / STAR_ROWS).alias("salts"))
    members = pairs.join(salts, "a").select("a", "node", F.pmod(F.xxhash64("node"), F.col("salts")).alias("salt"))
    heads = salts.select("a", F.col("a").alias("node"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("salts") - 1)).alias("salt"))
    roles = members.unionByName(heads).select("a", "node", F.xxhash64("a", "salt").alias("star"))
    rows = texts.join(roles, "node").repartition("star").sortWithinPartitions("star", "a", F.col("node") != F.col("a"))
    compared = rows.select("star", "a", "node", "text").mapInArrow(
        _compare_udf(width, percent), "a long, node long, n long, linked boolean, edits array<long>"
    )
    path = fresh_dir(pairs.sparkSession, "compared")
    compared.write.parquet(path)
    return pairs.sparkSession.read.parquet(path)


def _link_members(percent: int):
    """Links between members of one or two blocks of a star, as few as connect them."""

    def link(table: pa.Table) -> pa.Table:
        nodes, n, side = (table[c].to_numpy() for c in ("node", "n", "side"))
        linked = table["linked"].to_numpy()
        edits = table["edits"].combine_chunks()
        sizes = np.diff(edits.offsets.to_numpy()).astype(np.int64)
        values = edits.flatten().to_numpy()
        owner = np.repeat(np.arange(len(nodes)), sizes)
        # Members by edit, so that those who share an edit stand together.
        order = np.argsort(values, kind="stable")
        _, code, often = np.unique(values, return_inverse=True, return_counts=True)
        first, holders = np.cumsum(often) - often, owner[order]
        starts = np.cumsum(sizes) - sizes
        group = np.where(linked, -1, np.arange(len(nodes)))
        out = []
        for i in np.flatnonzero(~linked).tolist():
            mine = code[starts[i] : starts[i] + sizes[i]]
            mine = mine[often[mine] > 1]
            shared = np.bincount(np.concatenate([holders[f : f + k] for f, k in zip(first[mine].tolist(), often[mine].tolist())]), minlength=len(nodes)) if len(mine) else 0
            near = similar(n + n[i], sizes + sizes[i] - 2 * shared, percent) & (group != group[i])
            if side[i]:
                near &= side != side[i]
            for g, j in zip(*np.unique(group[near], return_index=True)):
                out.append((nodes[i], nodes[np.flatnonzero(near)[j]]))
                group[group == g] = group[i]
        a, b = zip(*out) if out else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return link


def _links_in_stars(compared: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between members of stars whose center is not similar to both."""
    stars = compared.groupBy("a").agg(F.count("*").alias("members"), F.min("linked").alias("settled"))
    stars = stars.filter("members > 1 AND NOT settled").drop("settled")
    n = F.col("n")
    few = F.floor((n + F.floor(n * 100 / percent)) * (100 - percent) / (100 + percent)).cast("int") + 1
    keys = F.when(F.col("members") > LARGE_STAR, F.slice("edits", F.lit(1), few)).otherwise(F.array(F.lit(0).cast("long")))
    members = compared.join(stars, "a").withColumn("key", F.explode(keys))
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum(F.size("edits").cast("long")) * 8 / BLOCK_BYTES))
    groups = members.groupBy("a", "key").agg(F.count("*").alias("size"), F.min("linked").alias("settled"), blocks.alias("blocks"))
    members = members.join(groups.filter("size > 1 AND NOT settled").select("a", "key", "blocks"), ["a", "key"])

    mine = F.pmod(F.xxhash64("node"), F.col("blocks"))

    def pair(other: Column) -> Column:
        task = F.xxhash64("a", "key", F.least(mine, other), F.greatest(mine, other))
        return F.struct(task.alias("task"), F.when(mine == other, 0).when(mine < other, 1).otherwise(2).alias("side"))

    placed = members.withColumn("at", F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), pair)))
    return placed.select("at.task", "at.side", "node", "n", "linked", "edits").groupBy("task").applyInArrow(_link_members(percent), "a long, b long")


def shingle_join(docs: DataFrame, text: str = "text", width: int = 3, percent: int = 90) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two documents are linked if the intersection of their shingle sets is at
    least ``percent`` of the union; ``component_id`` is the smallest ``doc_id``
    reachable over links, itself included. Shingles are runs of ``width``
    words, which end at ASCII white space and have A-Z lower-cased; a text with
    fewer words is one shingle. Null texts and texts without words have none,
    and are linked with nothing. No similar pair is missed, whatever its size.

    Every row is a document of its own, so rows that share a ``doc_id`` are
    told apart by their texts. Rows with a null id never name a component
    that has other ids. Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.col(text).alias("text"))
    docs = docs.withColumn("node", F.xxhash64("doc_id", "text"))
    path = fresh_dir(spark, "shingle-signatures")
    docs.select("doc_id", "node", _signed_udf(width, percent)("text").alias("s")).select("doc_id", "node", "s.*").write.parquet(path)
    signed = spark.read.parquet(path)

    # Rows with equal sets are one class, and one of them stands for it.
    in_class = F.min("node").alias("head"), F.min("doc_id").alias("least")
    classes = cut_lineage(signed.filter("n > 0").groupBy("set_key").agg(*in_class))
    heads = signed.select("node", "keys").join(classes.select(F.col("head").alias("node")), "node", "left_semi")
    postings = heads.select(F.explode("keys").alias("key"), "node")
    compared = _compared(_with_centers(postings), docs.select("node", "text"), width, percent)
    links = compared.filter("linked").select("a", F.col("node").alias("b")).unionByName(_links_in_stars(compared, percent))

    reached = connected_components(classes.select(F.col("head").alias("node")).distinct(), links)
    labelled = classes.join(reached.withColumnRenamed("node", "head"), "head")
    names = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    of_set = cut_lineage(labelled.join(names, "component").select("set_key", "component_id"))
    return signed.join(of_set, "set_key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
