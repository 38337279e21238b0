"""Ready-made corpus jobs: each takes (spark, data folder) and applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm import byte_bpe, labelled, mixing, near_duplicates, page_wrappers, quality, shingle_join, top_k, toxicity, training_order, url_filter
from chainlens.sources.workdir import fresh_dir

QUALITY_CUT = 0.7
TOXICITY_CUT = 0.5
LABELLED_PER_CLASS = 4000
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SEQUENCE_IDS = 512

URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filter.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def quality_model(spark: SparkSession, folder: str) -> quality.AdditiveModel:
    """Quality model learnt from labelled documents, without those set aside for testing."""
    usable = labelled.crc_remainder(F.col("doc_id"), 4) != 2
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    return quality.fit_quality(labelled.training_sample(docs, labels, "quality", usable, LABELLED_PER_CLASS))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Toxicity model learnt from labelled documents, without those set aside for testing."""
    usable = labelled.crc_remainder(F.col("doc_id"), 5) != 0
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    return toxicity.fit_toxicity(labelled.training_sample(docs, labels, "toxic", usable, LABELLED_PER_CLASS))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it passes the cut."""
    score = quality.quality_score(F.col("text"), quality_model(spark, folder))
    held_out = labelled.crc_remainder(F.col("doc_id"), 4) == 2
    scored = _table(spark, folder, "documents").select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_CUT).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, and whether it reaches the cut."""
    score = toxicity.toxicity_score(F.col("text"), toxicity_model(spark, folder))
    held_out = labelled.crc_remainder(F.col("doc_id"), 5) == 0
    scored = _table(spark, folder, "documents").select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXICITY_CUT).cast("int"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix takes from every document, with sources weighing 1, 2, 3 in turn."""
    docs = _table(spark, folder, "documents")
    return mixing.mix_sources(docs, mixing.word_count(F.col("text")), F.col("place") % 3 + 1).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near-duplicate documents that every document belongs to."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def documents_linked_by_shingles(spark: SparkSession, folder: str) -> DataFrame:
    """Component of documents that share at least 90% of their three-word shingles."""
    return shingle_join.shingle_join(_table(spark, folder, "documents"))


def documents_in_training_order(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of all documents as shards in training order; returns the index of their sequences.

    The shards go to a new folder under the session's shared folder. For
    ``tokenizers``, see :func:`token_ids`.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    ids = byte_bpe.encode_to_bytes(F.col("text"), _ranks(tokenizers))
    path = fresh_dir(spark, "training-order")
    return training_order.write_training_order(docs, ids, path, SEQUENCE_IDS, most_ids=F.octet_length("text")).index


def _ranks(tokenizers: str | None) -> bytes:
    return byte_bpe.read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE))


def token_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to.

    ``tokenizers`` is the folder of the rank file; by default the one that
    the environment variable TOKENIZER_DIR names.
    """
    ranks = _ranks(tokenizers)
    encoded = byte_bpe.encode_documents(_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    decoded = byte_bpe.decode_documents(encoded, ranks)
    listed = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    texts = page_wrappers.main_text(pages).select("page_id", "url", "text")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 highest-scoring other vectors of every hundredth vector."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", top_k.quantised(F.col("embedding")).alias("terms"))
    found = top_k.top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors, 10)
    return found.withColumn("rank", F.col("rank").cast("int"))
