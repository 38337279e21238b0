"""Mixing the sources of a corpus to target weights by capped water-filling.

Every source has a weight and may be repeated a limited number of times. The
words of the mix are shared by weight; a source whose share is above its cap
stays at the cap and the excess goes to the others by weight, until no source
is above. A source then gives whole repetitions of all its documents, and one
seeded, fractional repetition: documents in the order of a keyed hash, up to
the words still missing, the last of them cut.

Everything here is DataFrame functions; no Python runs on the executors.
Windows only ever run over one row per source, over the 4,096 hash buckets of
a source, and over the rows of the one bucket in which a source's last
repetition ends, so a source holding most of the corpus fills no task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.sources.workdir import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_BITS = 12
MAX_BROADCAST_SOURCES = 50_000


def word_count(text: Column) -> Column:
    """Words of a text between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def source_targets(totals: DataFrame, weight: Column, max_epochs: int = 3) -> DataFrame:
    """``source, source_size`` with the words each source gives to a mix as large as all sources.

    ``weight`` may use the column ``place``, the source's number from 0 in the
    order of code points, null last. With ratio r = cap / weight, a source is
    capped exactly when filling every source up to level r does not use up all
    words; one pass over the sorted ratios therefore equals repeated
    clamping and sharing out.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    rows = totals.withColumn("place", F.row_number().over(by_name) - 1).withColumn("weight", weight.cast("double"))
    rows = rows.withColumn("cap", max_epochs * F.col("source_size").cast("double")).withColumn("ratio", F.col("cap") / F.col("weight"))
    everything = Window.partitionBy()
    up_to = Window.orderBy("ratio").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("words", F.sum("source_size").over(everything).cast("double"))
    level = F.sum("cap").over(up_to) + F.col("ratio") * (F.sum("weight").over(everything) - F.sum("weight").over(up_to))
    rows = rows.withColumn("capped", level <= F.col("words"))
    left = F.col("words") - F.coalesce(F.sum(F.when(F.col("capped"), F.col("cap"))).over(everything), F.lit(0.0))
    share = left * F.col("weight") / F.sum(F.when(~F.col("capped"), F.col("weight"))).over(everything)
    target = F.when(F.col("capped"), F.col("cap")).otherwise(F.least(share, F.col("cap")))
    return rows.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, size: Column, weight: Column, max_epochs: int = 3, seed: int = 17) -> DataFrame:
    """``docs`` (with ``doc_id`` and ``source``) plus ``size, source_size, target, taken``.

    ``taken`` counts the words the mix takes from a document: its size for
    every whole repetition, and part of it in the document where its source's
    last repetition ends. A source's taken words equal its target to within
    rounding. The same table and seed give the same mix, however rows are
    partitioned. Rows that share a ``doc_id``, or lack one, share its place in
    the order and a cut between them in proportion to their sizes. Empty
    documents take part with 0 words. Columns of ``docs`` named like an added
    column are replaced.
    """
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    bucket = F.shiftrightunsigned(F.col("_order"), 64 - BUCKET_BITS)
    sized = docs.withColumn("size", size).withColumn("_order", order)
    buckets = cut_lineage(sized.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words")))
    totals = buckets.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(totals, weight, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    targets = targets.withColumn("_whole", whole)
    missing = F.round(F.col("target") - F.col("_whole") * F.col("source_size")).cast("long")
    targets = cut_lineage(targets.withColumn("missing", missing))

    # The bucket in which the words still missing run out, and the words before it.
    in_order = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = buckets.withColumn("until", F.sum("words").over(in_order))
    last = (
        _on_source(filled, targets.select("source", "missing"))
        .filter((F.col("missing") > F.col("until") - F.col("words")) & (F.col("missing") <= F.col("until")))
        .select("source", F.col("bucket").alias("end_bucket"), (F.col("missing") - F.col("until") + F.col("words")).alias("room"))
    )
    last = cut_lineage(last)
    ids = sized.select("source", "size", "_order")
    tied = (
        _on_source(ids, last).filter(bucket == F.col("end_bucket")).groupBy("source", "_order", "room").agg(F.sum("size").alias("words"))
    )
    in_bucket = Window.partitionBy("source").orderBy(_unsigned("_order")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = (
        tied.withColumn("until", F.sum("words").over(in_bucket))
        .filter((F.col("room") > F.col("until") - F.col("words")) & (F.col("room") <= F.col("until")))
        .select("source", F.col("_order").alias("_end"), (F.col("room") - F.col("until") + F.col("words")).alias("_part"), F.col("words").alias("_of"))
    )
    plan = cut_lineage(_on_source(targets, cut_lineage(ends), "left")).drop("missing")
    before = _unsigned("_order") < _unsigned("_end")
    extra = F.when(before, F.col("size")).when(F.col("_order") == F.col("_end"), F.expr("size * _part div _of")).otherwise(0)
    taken = F.col("_whole") * F.col("size") + F.coalesce(extra, F.lit(0)).cast("long")
    kept = sized.drop("source_size", "target", "taken")
    return _on_source(kept, plan).withColumn("taken", taken).drop("_whole", "_order", "_end", "_part", "_of")


def _unsigned(column: str) -> Column:
    """Order of a long read as unsigned, the order of its leading bits."""
    return F.col(column).bitwiseXOR(F.lit(-(1 << 63)).cast("long"))


def _on_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``source``, where null equals null.

    ``right`` is a stored table with one row per source. It is broadcast when
    its rows are counted to be few, so that a source holding most documents
    moves no rows; beyond that Spark joins as it sees fit.
    """
    right = right.withColumnRenamed("source", "_source")
    if right.count() <= MAX_BROADCAST_SOURCES:
        right = F.broadcast(right)
    return left.join(right, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def mixed_documents(mix: DataFrame, text: str = "text") -> DataFrame:
    """The documents of a mix: every row of ``mix`` once for each time it is taken.

    A last, partial repetition holds the document's first words, joined by
    single spaces. Rows without words are kept once.
    """
    whole = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size"))).otherwise(1).cast("int")
    part = F.when(F.col("size") > 0, F.col("taken") % F.col("size")).otherwise(0).cast("int")
    repeats = F.concat(F.array_repeat(F.lit(0), whole), F.when(part > 0, F.array(part)).otherwise(F.array().cast("array<int>")))
    words = F.slice(F.regexp_extract_all(F.col(text), F.lit(WORD), F.lit(0)), 1, F.greatest(F.col("_cut"), F.lit(1)))
    copies = mix.withColumn("_cut", F.explode(repeats))
    return copies.withColumn(text, F.when(F.col("_cut") > 0, F.array_join(words, " ")).otherwise(F.col(text))).drop("_cut")
