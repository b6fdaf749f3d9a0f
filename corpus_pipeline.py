"""A training corpus from raw documents, stage by stage.

Documents that the quality classifier or the quality rules reject go, one
document of each group of near duplicates stays, long strings that still repeat
are removed, and what is left is packed into token sequences. Every stage is
written as Parquet in the session's shared folder and read again by the next, so
a lost executor costs part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from collabscope.llm import packing, quality_classifier, quality_rules, repeats, simhash
from collabscope.llm.texts import id_bucket, score_column
from collabscope.session import new_work_dir
from collabscope.sources.sinks import write_stage
from collabscope.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier scores 0.3 or higher."""
    documents, labels = (read_table(spark, sf_dir, t) for t in ("documents", "labels"))
    model = quality_classifier.train_quality(documents, labels, id_bucket("doc_id", 5) != 0)
    return docs.where(score_column(model.score) >= 0.3)


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    documents, labels = (read_table(spark, sf_dir, t) for t in ("documents", "labels"))
    return docs.where(quality_rules.keeps(quality_rules.train_rules(documents, labels)) > 0)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; one without an id only if all lack it.

    Different texts count as different documents, even with the same id or none.
    """
    named = docs.withColumn("__id", F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", F.xxhash64("text").alias("text")))
    groups = simhash.near_duplicates(named.select(F.col("__id").alias("doc_id"), "text"), words=4, bits=4)
    firsts = groups.where("doc_id = component_id").select(F.col("doc_id").alias("__id"))
    same = Window.partitionBy("__id").orderBy("doc_id")
    kept = named.join(firsts, "__id", "left_semi").withColumn("__copy", F.row_number().over(same))
    return kept.where("__copy = 1").select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without the 200-byte strings that also occur elsewhere; passages of 50 words are often that short."""
    left = repeats.remove_repeats(docs.withColumnsRenamed({"repeats": "__repeats"}), length=200).drop("repeats")
    left = left.withColumnsRenamed({"__repeats": "repeats"})
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns) if "n_chars" in docs.columns else left


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2,048 tokens."""
    return packing.pack_documents(docs, size=2048)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("quality rules", keep_by_rules),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns what the last one does."""
    folder = new_work_dir(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_stage(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
