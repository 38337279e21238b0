"""The whole corpus pipeline, and both classifiers on labelled documents that they did not learn from."""

import os
import re

import numpy as np
import pytest

import corpus_pipeline
from chainlens.llm import byte_bpe, mixing, queries
from tests.conftest import data_dir


def _labels(spark, folder):
    rows = spark.read.parquet(f"{folder}/labels.parquet").collect()
    return {r["doc_id"]: (r["quality"], r["toxic"]) for r in rows}


@pytest.mark.parametrize(("job", "column"), [(queries.document_quality, 0), (queries.document_toxicity, 1)])
def test_classifiers_on_held_out_labels(spark, job, column):
    folder = data_dir("sf0.1")
    labels = _labels(spark, folder)
    held_out = [r for r in job(spark, folder).filter("held_out").collect() if r["doc_id"] in labels]
    truth = np.array([labels[r["doc_id"]][column] for r in held_out])
    score = np.array([r["score"] for r in held_out])
    assert ((score >= 0) & (score <= 1)).all()
    pairs = score[truth == 1][:, None] - score[truth == 0][None, :]
    assert ((pairs > 0) + (pairs == 0) / 2).mean() >= 0.9
    assert (np.array([r["predicted"] for r in held_out]) == truth).mean() >= 0.9


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pipeline_keeps_good_documents_and_encodes_them(spark, scale):
    folder = data_dir(scale)
    texts = {}
    for row in spark.read.parquet(f"{folder}/documents.parquet").collect():
        texts.setdefault(row["doc_id"], []).append(row["text"] or "")
    encoded = corpus_pipeline.run(spark, folder).collect()
    codec = byte_bpe.BytePairCodec(byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE)))
    assert encoded
    for row in encoded:
        text = codec.decode(np.array(row["token_ids"], np.int64)).decode()
        assert len(text) == (row["n_chars"] or 0)
        # A repetition that the mix cuts short holds the document's first words.
        words = re.findall(mixing.WORD, text)
        assert any(text == whole or text == " ".join(re.findall(mixing.WORD, whole)[: len(words)]) for whole in texts[row["doc_id"]])
    labels = _labels(spark, folder)
    kept = [labels[i] for i in {r["doc_id"] for r in encoded} & labels.keys()]
    assert np.mean([label == (1, 0) for label in kept]) >= 0.9


def test_pipeline_without_documents(spark, scratch):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{data_dir('odd')}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
