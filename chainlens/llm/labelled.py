"""Bounded training samples for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.sources.workdir import fresh_dir


def crc_remainder(doc_id: Column, divisor: int) -> Column:
    """CRC-32 of the id written as text, modulo ``divisor``: a repeatable way to set rows aside."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def training_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, per_class: int) -> DataFrame:
    """``text, label`` of at most ``per_class`` documents of each class, stored in the shared folder.

    ``usable`` is a condition on the labels' ``doc_id``. Documents are picked
    by the order of a keyed hash of their id, so the sample is the same on
    every run. Null ids, labels and texts are left out.
    """
    known = labels.filter(usable & F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    order = F.xxhash64(F.lit(7), F.col("doc_id"))
    chosen = None
    for value in (0, 1):
        part = known.filter(F.col("label") == value).orderBy(order, "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.union(part)
    # At most 2 * per_class rows of two numbers, whatever the corpus.
    sample = docs.select("doc_id", "text").filter(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id")
    path = fresh_dir(docs.sparkSession, f"sample-{label}")
    sample.select("text", "label").write.parquet(path)
    return docs.sparkSession.read.parquet(path)
