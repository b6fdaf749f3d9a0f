"""Corpus jobs on the test tables: what the operators' settings achieve there."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from collabscope.llm import jobs
from collabscope.llm.texts import SAMPLE_TEXT_CHARS, labelled_texts


def test_toxic_documents_are_found_on_held_out_rows(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    scores = jobs.document_toxicity(spark, tables)
    assert scores.columns == ["doc_id", "held_out", "score", "predicted"]
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    found = scores.where("held_out").join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted").alias("share"))
    shares = {r["toxic"]: r["share"] for r in found.collect()}
    assert shares[1] >= 0.75 and shares[0] < 0.01


def test_long_texts_are_learnt_from(spark):
    long = "".join(f"{i} " for i in range(20_000))
    documents = spark.createDataFrame([(1, long), (2, "short"), (3, None)], "doc_id long, text string")
    sample = spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "doc_id long, label int")
    texts, labels = labelled_texts(documents, sample)
    by_size = sorted(zip(map(len, texts), labels, texts))
    assert [row[:2] for row in by_size] == [(0, 0), (5, 0), (SAMPLE_TEXT_CHARS, 1)]
    assert by_size[2][2].decode() in long
