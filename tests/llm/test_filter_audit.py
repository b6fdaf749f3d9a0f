"""What text filters remove, against SQL over the same tables and counts worked out by hand."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from collabscope.llm.filter_audit import FILTER_INTERACTIONS_SQL, audit_filters, repeated_texts, text_conditions
from collabscope.llm.jobs import filter_interactions

LABELS = "doc_id long, quality int, toxic int"


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_equals_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    con = duckdb.connect()
    for table in ("documents", "labels"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{tables}/{table}.parquet'")
    want = con.execute(FILTER_INTERACTIONS_SQL)
    columns = [c[0] for c in want.description]
    got = filter_interactions(spark, tables)
    assert got.columns == columns
    assert sorted(map(tuple, got.collect())) == sorted(want.fetchall())


def test_orders_of_two_filters(spark):
    documents = spark.createDataFrame(
        [(1, "ab", "x", 0), (2, "ab", "x", 0), (3, "#", "x", 0), (4, "#", None, 0), (5, None, "y", 0), (5, None, "y", 0)],
        "doc_id long, text string, source string, failed int",
    )
    labels = spark.createDataFrame([(2, 1, 0), (4, None, 1), (4, 0, None), (None, 1, 1)], LABELS)
    got = {
        (r["part"], r["filter_order"], r["step"]): tuple(r[3:])
        for r in audit_filters(documents, labels, {"D": F.col("text").contains("#")}).collect()
    }
    assert len(got) == 3 * 2 * 2
    # kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley
    assert got["x", "DE", 1] == (2, 1, 0, 1, 0, 0, 2)
    assert got["x", "DE", 2] == (1, 1, 0, 1, 1, 0, 2)
    # Document 4 repeats the text of 3, which lies in another part and is removed itself.
    assert got["", "DE", 1] == (0, 1, 0, 0, 0, 1, 1)
    assert got["", "DE", 2] == (0, 0, 1, 0, 0, 0, 1)
    assert got["", "ED", 1] == (0, 1, 0, 0, 0, 1, 1)
    # Equal rows count one by one and don't repeat each other.
    assert got["y", "ED", 2] == (2, 0, 0, 0, 0, 0, 0)


def test_text_that_fills_the_table(spark):
    documents = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "same words").otherwise(F.col("id").cast("string")).alias("text"),
    )
    texts = documents.withColumn("hash", F.xxhash64("text"))
    assert repeated_texts(texts).agg(F.count("*"), F.min("doc_id")).first() == (13_332, 2)
    # Different texts under one hash are no repeats.
    assert repeated_texts(documents.withColumn("hash", F.lit(1).cast("long"))).count() == 13_332


def test_empty_tables_and_long_texts(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], LABELS)
    assert audit_filters(empty, labels, text_conditions()).count() == 0
    long = empty.unionAll(spark.createDataFrame([(None, "word " * 400_000, "x")], empty.schema))
    steps = audit_filters(long, labels, text_conditions()).where("filter_order = 'ABCDE'").orderBy("step").collect()
    assert [r["removed"] for r in steps] == [0, 1, 0, 0, 0]
