"""Corpus preparation from raw documents to token ids, stage by stage.

Every stage takes the documents that the stage before it kept. Models learn
from the labelled documents of the data folder, whatever a stage is given.

Null texts are scored as empty ones; if kept, they have no token ids and a null
``n_chars``. Rows that share a ``doc_id`` are one document to the stage for
near-duplicates and stay or go together. Without documents the result is empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm import byte_bpe, mixing, queries
from chainlens.llm.near_duplicates import near_duplicates
from chainlens.llm.quality import quality_score
from chainlens.llm.toxicity import toxicity_score
from chainlens.sources.workdir import fresh_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    score = quality_score(F.col("text"), queries.quality_model(spark, sf_dir))
    return docs.withColumn("_score", score).filter(F.col("_score") >= queries.QUALITY_CUT).select(*COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    score = toxicity_score(F.col("text"), queries.toxicity_model(spark, sf_dir))
    return docs.withColumn("_score", score).filter(F.col("_score") < queries.TOXICITY_CUT).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    dropped = near_duplicates(docs).filter(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*COLUMNS)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources weigh 1, 2, 3 in turn; ``n_chars`` follows cut texts."""
    mix = mixing.mix_sources(docs, mixing.word_count(F.col("text")), F.col("place") % 3 + 1)
    mixed = mixing.mixed_documents(mix).withColumn("n_chars", F.length("text").cast("long"))
    return mixed.select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, beside its columns other than the text."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE))
    return byte_bpe.encode_documents(docs, ranks).drop("text")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_by_source),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, storing each stage's result in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
