"""URL filtering against host and path rules with a Bloom filter cascade.

A plain Bloom filter says "maybe listed". A cascade turns that into an exact
answer for a closed set of keys: level 0 encodes the listed keys, level 1
encodes the keys of the corpus that level 0 wrongly accepts, level 2 encodes
the listed keys that level 1 wrongly accepts, and so on until no key is left.
The first level that rejects a key decides its membership. The filters are a
few bits per listed key, so scoring a URL reads them as scalar values and
needs no join and no shuffle.

Everything here is DataFrame functions; no Python runs on the executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.sources.workdir import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# A filter is one value in every task. Lists whose filter would pass this size
# belong in a join, so building one raises an error.
MAX_FILTER_BITS = 1 << 29


@dataclass(frozen=True)
class Level:
    """One Bloom filter: a one-row table with its words, its bits and its hash functions."""

    words: DataFrame
    bits: int
    hashes: int


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty when it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def _position(key: Column, level: int, i: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits).cast("long"))


def _encode(keys: DataFrame, level: int, false_rate: float, count: int) -> Level:
    """Bloom filter over column ``key`` with about ``false_rate`` false positives."""
    hashes = max(1, round(-math.log2(false_rate)))
    bits = 64 * math.ceil(max(64.0, -count * math.log(false_rate) / math.log(2) ** 2) / 64)
    if bits > MAX_FILTER_BITS:
        raise ValueError(f"a filter of {bits} bits is too large to hold in every task; join with the list instead")
    spark = keys.sparkSession
    positions = keys.select(F.explode(F.array(*[_position(F.col("key"), level, i, bits) for i in range(hashes)])).alias("p"))
    ones = positions.select(
        F.floor(F.col("p") / 64).alias("word"),
        F.expr("shiftleft(1L, cast(p % 64 as int))").alias("mask"),
    )
    # Words without a set bit must exist too, so that a word's place is its number.
    blank = spark.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("mask"))
    words = ones.union(blank).groupBy("word").agg(F.bit_or("mask").alias("mask"))
    row = words.agg(F.transform(F.array_sort(F.collect_list(F.struct("word", "mask"))), lambda x: x.mask).alias("words"))
    return Level(cut_lineage(row), bits, hashes)


def _accepts(key: Column, words: Column, level: int, filter_: Level) -> Column:
    test = F.lit(True)
    for i in range(filter_.hashes):
        p = _position(key, level, i, filter_.bits)
        word = F.get(words, F.floor(p / 64).cast("int"))
        test = test & (F.getbit(word, (p % 64).cast("int")) == 1)
    return test


def build_cascade(listed: DataFrame, universe: DataFrame, max_levels: int = 64) -> list[Level]:
    """Filters that answer exactly, for every ``key`` of ``universe``, whether it is in ``listed``.

    Both tables have one column ``key``; nulls are ignored and repeats do no
    harm. The first filter's false-positive rate is chosen so that it wrongly
    accepts about as many keys as are listed, which keeps all levels as small
    as the list. Only keys that a filter accepts are ever shuffled.
    """
    inside = cut_lineage(listed.filter(F.col("key").isNotNull()).distinct())
    n_inside = inside.count()
    if n_inside == 0:
        return []
    n_keys = max(1, universe.count())
    levels = [_encode(inside, 0, min(0.5, max(1e-9, math.sqrt(0.5) * n_inside / n_keys)), n_inside)]
    accepted = with_filters(universe.filter(F.col("key").isNotNull()), levels, "w")
    passed = accepted.filter(_accepts(F.col("key"), F.col("w0"), 0, levels[0])).select("key").distinct()
    encoded, other = inside, cut_lineage(passed.join(inside, "key", "left_anti"))
    while (wrong := other.count()) > 0:
        if len(levels) == max_levels:
            raise RuntimeError(f"the cascade still errs after {max_levels} levels")
        depth = len(levels)
        levels.append(_encode(other, depth, 0.5, wrong))
        held = encoded.withColumn("w", levels[depth].words.scalar())
        encoded, other = other, cut_lineage(held.filter(_accepts(F.col("key"), F.col("w"), depth, levels[depth])).select("key"))
    return levels


def with_filters(df: DataFrame, levels: list[Level], prefix: str) -> DataFrame:
    """``df`` with each level's words as a scalar column ``<prefix><level>``."""
    return df.withColumns({f"{prefix}{i}": level.words.scalar() for i, level in enumerate(levels)})


def is_member(key: Column, levels: list[Level], prefix: str) -> Column:
    """Exact membership of a key of the cascade's universe; needs :func:`with_filters` first."""
    answer = F.lit(len(levels) % 2 == 1)
    for i in reversed(range(len(levels))):
        answer = F.when(_accepts(key, F.col(f"{prefix}{i}"), i, levels[i]), answer).otherwise(F.lit(i % 2 == 1))
    return answer


def _keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """A URL's keys: the host's last labels with the path's first characters, for each shape a rule has."""
    keys = []
    for labels, length in shapes:
        fits = (F.length(path) >= length) & (F.size(F.split(host, r"\.")) >= labels)
        keys.append(F.when(fits, F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, length))))
    return F.filter(F.array(*keys), lambda k: k.isNotNull())


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with columns ``host, path, rule, verdict`` added.

    ``rules`` has columns ``rule`` (a host and a path prefix, like
    ``example.com/en/``) and ``verdict`` (``allow`` or ``block``). A rule fits
    its host and all subdomains when the URL's path starts with the rule's
    path; the longest fitting rule decides. A URL that no rule fits is on no
    list and is allowed, with a null ``rule``.

    Null URLs and URLs without ``://`` have an empty host and path and are
    allowed. Columns of ``pages`` named like an added column are replaced. A
    rule listed with both verdicts blocks. Empty tables give empty results.
    """
    rules = cut_lineage(
        rules.filter(F.col("rule").isNotNull())
        .groupBy(F.col("rule").alias("key"))
        .agg(F.max(F.col("verdict") == "block").alias("blocks"))
    )
    # Bounded by the labels of a host name and the length of a rule's path.
    shape = F.struct(
        F.size(F.split(F.substring_index("key", "/", 1), r"\.")).alias("labels"),
        (F.length("key") - F.length(F.substring_index("key", "/", 1))).alias("length"),
    )
    shapes = sorted((r.s.labels, r.s.length) for r in rules.select(shape.alias("s")).distinct().collect())
    host, path = url_parts(F.col(url))
    judged = pages.withColumns({"host": host, "path": path})
    if not shapes:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    keys = _keys(F.col("host"), F.col("path"), shapes)
    listed = build_cascade(rules.select("key"), judged.select(F.explode(keys).alias("key")))
    blocked = build_cascade(rules.filter("blocks").select("key"), rules.select("key"))
    ready = with_filters(with_filters(judged, listed, "_listed"), blocked, "_blocked")
    fitting = F.filter(keys, lambda k: is_member(k, listed, "_listed"))
    longest = F.array_max(F.transform(fitting, lambda k: F.struct(F.length(k).alias("n"), k.alias("key"))))
    ready = ready.withColumn("rule", longest["key"])
    on_block_list = is_member(F.col("rule"), blocked, "_blocked") if blocked else F.lit(False)
    verdict = F.when(F.col("rule").isNotNull() & on_block_list, "block").otherwise("allow")
    filters = [f"_listed{i}" for i in range(len(listed))] + [f"_blocked{i}" for i in range(len(blocked))]
    return ready.withColumn("verdict", verdict).drop(*filters)
