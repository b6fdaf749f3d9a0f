"""Corpus jobs of (spark, tables_dir) over the tables ``documents``, ``labels`` and ``embeddings``.

Each applies one operator of this package to its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collabscope.llm import (
    filter_audit,
    hard_negatives,
    language_model,
    nearest,
    packing,
    pieces,
    quality_classifier,
    quality_rules,
    repeats,
    sharding,
    simhash,
    toxicity,
)
from collabscope.llm.texts import id_bucket
from collabscope.sources.tables import read_table


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out from learning."""
    documents, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model = quality_classifier.train_quality(documents, labels, id_bucket("doc_id", 5) != 0)
    scores = quality_classifier.quality_scores(documents, model, threshold=0.3)
    return scores.select("doc_id", (id_bucket("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the ids is held out from learning."""
    documents, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model = toxicity.train_toxicity(documents, labels, id_bucket("doc_id", 3) != 1)
    scores = toxicity.toxicity_scores(documents, model, threshold=0.7)
    return scores.select("doc_id", (id_bucket("doc_id", 3) == 1).alias("held_out"), "score", "predicted")


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    documents, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return quality_rules.judge(documents, quality_rules.train_rules(documents, labels))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), words=4, bits=4)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that also occur elsewhere."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(documents, length=400).select("doc_id", "repeats.*", "text")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), size=2048)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors, among all others, to every fiftieth vector id."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, k=5)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shard of at most 64 MiB of text for every document."""
    return sharding.shard_documents(read_table(spark, tables_dir, "documents"), limit=64 << 20)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they give its text again."""
    return pieces.encode_documents(read_table(spark, tables_dir, "documents"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source's documents, in every order of applying them."""
    documents, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return filter_audit.audit_filters(documents, labels, filter_audit.text_conditions())


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten hard negatives for each of the five positives of every hundredth vector id.

    Labels are noisy: every seventh id counts under the next of the ten labels.
    """
    vectors = read_table(spark, tables_dir, "embeddings")
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(vectors.withColumn("label", noisy), F.col("vec_id") % 100 == 0)


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document; a fifth of the ids is held out from learning."""
    scores = language_model.score_texts(read_table(spark, tables_dir, "documents"), id_bucket("doc_id", 5) != 1)
    return scores.select("doc_id", (id_bucket("doc_id", 5) == 1).alias("held_out"), *scores.columns[1:])
