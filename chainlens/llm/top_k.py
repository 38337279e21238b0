"""Exact top-k search by integer inner product, pruned by MaxScore.

A vector's components are the terms of a document, and a query's components
weigh them. In every block of vectors each term has a lowest and a highest
contribution to a score. Once a query has ``k`` results, its terms are split
by these bounds: the non-essential ones are as many as can't lift a vector to
the k-th best score by themselves. The essential ones are added up for all
vectors of the block, and the others are looked up only for vectors that can
still reach that score. Queries and vectors meet in Spark's shuffle, a block of
queries with a shard of vectors; the k best of every shard are merged. The
result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Vectors whose bounds are taken together.
BLOCK_ROWS = 4096
# Components of the queries that a task holds at once, and of the vectors that it then reads.
QUERY_COMPONENTS = 1 << 22
SHARD_COMPONENTS = 1 << 24
# Whole numbers below this are exact as doubles, whose products are much faster.
EXACT = 2**53
UNSET = -(2**62)


def quantised(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of every component as longs; null if the vector or a component is null or not finite."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(F.coalesce(good, F.lit(False)), F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("long")))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best scores, ties to the smaller id."""
    if len(scores) > k:
        cut = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= cut)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, floors: np.ndarray):
    """The ``k`` best vectors of one block for each query, leaving out the query itself.

    ``floors`` holds each query's k-th best score so far; vectors below it are
    left out. Yields (query's place, ids, scores).
    """
    if np.abs(queries.astype(float)).sum(1).max() * np.abs(vectors.astype(float)).max() < EXACT:
        queries, vectors = queries.astype(float), vectors.astype(float)
    by_term = np.ascontiguousarray(vectors.T)
    at_low, at_high = queries * by_term.min(1), queries * by_term.max(1)
    highest = np.maximum(at_low, at_high)
    lift = highest - np.minimum(at_low, at_high)
    order = np.argsort(-lift, axis=1, kind="stable")
    most = highest.sum(1)
    for q in np.flatnonzero(most >= floors):
        terms, weights = order[q], queries[q]
        rest = np.append(np.cumsum(highest[q, terms][::-1])[::-1], 0)
        lifts = np.append(np.cumsum(lift[q, terms][::-1])[::-1], 0)
        done = min(len(terms), np.count_nonzero(most[q] - lifts[0] + lifts >= floors[q]))
        scores = weights[terms[:done]] @ by_term[terms[:done]]
        alive = np.flatnonzero((scores + rest[done] >= floors[q]) & (ids != query_ids[q]))
        scores = scores[alive]
        step = max(1, (len(terms) - done) // 4)
        while done < len(terms) and len(alive):
            some = terms[done : done + step]
            scores = scores + weights[some] @ by_term[np.ix_(some, alive)]
            done += len(some)
            keep = scores + rest[done] >= floors[q]
            alive, scores = alive[keep], scores[keep]
        if len(alive):
            best = _best(scores, ids[alive], k)
            yield q, ids[alive[best]], scores[best].astype(np.int64)


class _Search:
    """The ``k`` best vectors so far for queries of one length."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray, k: int):
        self.ids, self.weights, self.k = ids, weights, k
        self.floors = np.full(len(ids), UNSET)
        self.found: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def read(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        for at in range(0, len(ids), BLOCK_ROWS):
            block = slice(at, at + BLOCK_ROWS)
            for q, best, scores in search_block(self.weights, self.ids, vectors[block], ids[block], self.k, self.floors):
                if q in self.found:
                    best, scores = (np.append(old, new) for old, new in zip(self.found[q], (best, scores)))
                    top = _best(scores, best, self.k)
                    best, scores = best[top], scores[top]
                if len(best) == self.k:
                    self.floors[q] = scores[-1]
                self.found[q] = best, scores

    def results(self) -> Iterator[pd.DataFrame]:
        if self.found:
            places = np.repeat(list(self.found), [len(best) for best, _ in self.found.values()])
            best, scores = (np.concatenate(column) for column in zip(*self.found.values()))
            yield pd.DataFrame({"query_id": self.ids[places], "vec_id": best, "score": scores})


def _by_length(rows: pd.DataFrame) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(length, ids, matrix)`` of the rows of each length."""
    for n, same in rows.groupby(rows["terms"].map(len)):
        yield n, same["vec_id"].to_numpy(), np.stack(same["terms"].to_numpy()).astype(np.int64).reshape(len(same), n)


def _searcher(k: int):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come ordered by pair of block and shard, the queries of each pair first."""
        pair, queries, searches = None, [], {}
        for batch in batches:
            for (*now, is_vector), rows in batch.groupby(["block", "shard", "is_vector"]):
                if now != pair:
                    yield from chain.from_iterable(s.results() for s in searches.values())
                    pair, queries, searches = now, [], {}
                if not is_vector:
                    queries.append(rows)
                    continue
                if queries:
                    searches = {n: _Search(ids, weights, k) for n, ids, weights in _by_length(pd.concat(queries)) if n}
                    queries = []
                for n, ids, vectors in _by_length(rows):
                    if n in searches:
                        searches[n].read(ids, vectors)
        yield from chain.from_iterable(s.results() for s in searches.values())

    return scan


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10, query_block: int | None = None, shard: int | None = None) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` best other vectors, ties to the smaller id.

    Both tables have ``vec_id`` and an array of longs ``terms``; a row of
    ``vectors`` with the query's own id is left out. Rows with null or no terms
    take no part, and vectors of another length than the query's don't match
    it. Repeated rows of ``vectors`` each count; of queries with one id only the
    smallest vector does. Values must keep every score within 62 bits.

    Each block of about ``query_block`` queries is sent to each shard of about
    ``shard`` vectors and the other way round. By default both follow from the
    length of the vectors, so that a task's memory doesn't grow with the
    tables. Each pair returns at most ``k`` rows per query.
    """
    queries, vectors = (t.filter(F.size("terms") > 0).select("vec_id", "terms") for t in (queries, vectors))
    queries = queries.groupBy("vec_id").agg(F.min("terms").alias("terms"))

    def parts(table: DataFrame, rows: int | None, components: int) -> int:
        size = table.agg(F.count("*").alias("rows"), F.sum(F.size("terms")).alias("components")).first()
        return max(1, -(-size["rows"] // rows) if rows else -(-(size["components"] or 0) // components))

    blocks, shards = parts(queries, query_block, QUERY_COMPONENTS), parts(vectors, shard, SHARD_COMPONENTS)
    # Copies of a row lie in many partitions, so their number keeps them from filling one shard.
    place = F.xxhash64("vec_id", F.spark_partition_id())

    def sent(table: DataFrame, own: str, own_parts: int, other: str, other_parts: int, is_vector: bool) -> DataFrame:
        placed = table.withColumn(own, F.pmod(place, F.lit(own_parts)).cast("int"))
        everywhere = placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))))
        return everywhere.select("block", "shard", F.lit(is_vector).alias("is_vector"), "vec_id", "terms")

    met = sent(queries, "block", blocks, "shard", shards, False).unionByName(sent(vectors, "shard", shards, "block", blocks, True))
    ordered = met.repartition("block", "shard").sortWithinPartitions("block", "shard", "is_vector")
    found = ordered.mapInPandas(_searcher(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
