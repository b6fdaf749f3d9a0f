"""Harmonizing, scoping, deduplicating, merging and numbering export records.

Records here are made up for the tests.
"""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from collabscope.functions import squish, to_int
from collabscope.operators import records as rec


def test_harmonize_renames_drops_and_passes_through(spark):
    df = spark.createDataFrame([("x", "y", "z"), ("x", "y", "z")], "DOI string, Drop_Me string, Other string")
    out = rec.harmonize_columns(df, {"doi": "doi_key", "drop_me": "IGNORE"})
    assert out.columns == ["doi_key", "other"]
    assert out.count() == 2


def test_collaboration_label_is_a_substring_test(spark):
    df = spark.createDataFrame(
        [("Bern, Switzerland; Delhi, India",), ("Indiana Univ, USA; Basel, SWITZERLAND",), ("Delhi, India",), ("Paris",), (None,)],
        "t string",
    )
    labels = [r[0] for r in df.select(rec.collaboration_label(F.col("t"))).collect()]
    assert labels == ["Both", "Both", "India", "None", "None"]
    whole = [r[0] for r in df.select(rec.collaboration_label(F.col("t"), whole_word=True)).collect()]
    assert whole == ["Both", "Swiss", "India", "None", "None"]


def test_to_int_reads_whole_numbers_only(spark):
    vals = ["12", "12.0", " 7 ", "abc", "", None, "12.5", "99999999999", "-3", "e123"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    assert [r[0] for r in df.select(to_int("v")).collect()] == [12, 12, 7, None, None, None, None, None, -3, None]


def test_squish_collapses_unicode_white_space(spark):
    df = spark.createDataFrame([("  a \t b  c  ",)], "v string")
    assert df.select(squish("v")).first()[0] == "a b c"


WOS_SCHEMA = "doi string, times_cited string, orcids string, page_count string, author_keywords string, article_title string"


def test_wos_dedupe_compares_citations_as_numbers(spark):
    rows = [
        ("10.1/A", "9", "0000-1", "5", "k", "low citations"),
        ("10.1/a", "10", None, "5", "k", "most citations"),
        ("10.1/a", "x", "9999", "5", "k", "not a number"),
        ("10.2/b", "3", "0000-0001", "5", "k", "smaller orcid"),
        ("10.2/b", "3", "0000-0002", "5", "k", "greater orcid"),
        (None, "100", None, None, None, "no doi"),
    ]
    out = rec.dedupe_wos_by_citations(spark.createDataFrame(rows, WOS_SCHEMA))
    got = {r["doi"]: (r["article_title"], r["times_cited"], r["n_records"]) for r in out.collect()}
    assert got == {"10.1/a": ("most citations", 10, 3), "10.2/b": ("greater orcid", 3, 2)}


def test_scopus_dedupe_treats_the_marker_as_missing(spark):
    schema = "doi string, abstract string, times_cited string, year string, page_count string, article_title string"
    rows = [
        ("10.1/a", "[No abstract available]", "50", "2010", None, "marker"),
        ("10.1/a", "Real text", "1", "2012", None, "has abstract"),
        ("10.2/b", None, "4", "2011", None, "later"),
        ("10.2/b", None, "4", "2009", None, "earlier"),
    ]
    out = rec.dedupe_scopus_by_completeness(spark.createDataFrame(rows, schema))
    got = {r["doi"]: (r["article_title"], r["abstract"], r["year"]) for r in out.collect()}
    assert got == {"10.1/a": ("has abstract", "Real text", 2012), "10.2/b": ("earlier", None, 2009)}


def test_assign_ids_are_consecutive_in_key_order(spark):
    keys = [f"10.{i % 97}/{i}" for i in range(500)]
    df = spark.createDataFrame([(k,) for k in keys], "doi string").repartition(7)
    out = rec.assign_ids(df, "doi", "pub_num").collect()
    got = sorted((r["pub_num"], r["doi"]) for r in out)
    assert [g[0] for g in got] == list(range(1, 501))
    assert [g[1] for g in got] == sorted(keys)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="abc/.0123", min_size=1, max_size=6), min_size=1, max_size=40, unique=True),
       st.integers(min_value=1, max_value=9))
def test_assign_ids_ignore_partitioning(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "doi string").repartition(parts)
    got = sorted((r["pub_num"], r["doi"]) for r in rec.assign_ids(df, "doi", "pub_num").collect())
    assert got == list(zip(range(1, len(keys) + 1), sorted(keys)))


@pytest.mark.parametrize(
    "start,end,want",
    [(2001, 2003, [2001, 2002, 2003]), (2003, None, [2003, 2004]), (None, 2000, [2000]), (2002, 2002, [2002]), (2004, 2001, [])],
)
def test_filter_years_bounds(spark, start, end, want):
    df = spark.createDataFrame([(y,) for y in [2000, 2001, 2002, 2003, 2004, None]], "year int")
    assert sorted(r[0] for r in rec.filter_years(df, start, end).collect()) == want


def test_document_types_kept(spark):
    types = ["Article", "Article; Early Access", "Review", "Review; Early Access", "Book Chapter", "Book chapter",
             "Retracted Article", "Editorial Material; Book Chapter", "Letter", None]
    df = spark.createDataFrame([(t,) for t in types], "document_type string")
    kept = [r[0] for r in rec.filter_document_types(df).collect()]
    assert kept == ["Article", "Article; Early Access", "Review", "Book chapter", "Editorial Material; Book Chapter"]


def test_merge_labels_provenance_and_reconciles(spark):
    w = spark.createDataFrame(
        [("d1", "2005", "10", "W title", None, "w-kw"), ("d2", "2003", None, "only w", "Article", None)],
        "doi string, year string, page_count string, article_title string, document_type string, author_keywords string",
    )
    s = spark.createDataFrame(
        [("d1", 2004, "12", None, "Article", "s-kw"), ("d3", None, "x", "only s", "Review", "s3")],
        "doi string, year int, page_count string, article_title string, document_type string, author_keywords string",
    )
    out = rec.merge_sources(w, s)
    cols = ["doi", "datasource", "year", "page_count", "article_title", "document_type", "author_keywords"]
    got = sorted(tuple(r[c] for c in cols) for r in out.collect())
    assert got == [
        ("d1", "Both", 2004, 12, "W title", "Article", "w-kw"),
        ("d2", "WoS", 2003, None, "only w", "Article", None),
        ("d3", "Scopus", None, None, "only s", "Review", "s3"),
    ]


def test_split_duplicates(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "k string")
    rep, uniq = rec.split_duplicates(df, "k")
    assert sorted(r[0] for r in rep.collect()) == ["a", "a"]
    assert sorted(r[0] is None for r in uniq.collect()) == [False, True, True]


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["10.1/A", "10.1/a", "10.2/b", None]), st.sampled_from(["1", "2", "x", None]),
                          st.sampled_from(["o1", "o2", None]), st.sampled_from(["5", None])), min_size=1, max_size=12),
       st.integers(min_value=1, max_value=6))
def test_dedupe_is_idempotent_and_ignores_partitioning(spark, rows, parts):
    data = [(d, c, o, p, None, f"t{i}") for i, (d, c, o, p) in enumerate(rows)]
    df = spark.createDataFrame(data, WOS_SCHEMA)
    cols = ["doi", "times_cited", "orcids", "article_title"]
    once = sorted(tuple(r[c] for c in cols) for r in rec.dedupe_wos_by_citations(df).collect())
    again = sorted(tuple(r[c] for c in cols) for r in rec.dedupe_wos_by_citations(df.repartition(parts)).collect())
    assert once == again
    twice = rec.dedupe_wos_by_citations(rec.dedupe_wos_by_citations(df).drop("n_records").withColumn(
        "times_cited", F.col("times_cited").cast("string")))
    assert sorted(tuple(r[c] for c in cols) for r in twice.collect()) == once


def test_provenance_counts_add_up_to_distinct_dois(spark, small_dir):
    from collabscope.plans.corpus import Corpus

    c = Corpus(spark, small_dir)
    merged = c.merged_all().groupBy("datasource").count().collect()
    counts = {r["datasource"]: r["count"] for r in merged}
    w = c.wos_winners.select("doi")
    s = c.scopus_winners.select("doi")
    assert counts.get("Both", 0) + counts.get("WoS", 0) == w.count()
    assert counts.get("Both", 0) + counts.get("Scopus", 0) == s.count()
    assert sum(counts.values()) == w.union(s).distinct().count()


def test_identical_records_are_counted_once_without_shuffling_them_whole_for_it(spark):
    # Made up: copies, rows that differ only in a dropped column or in which cell is null, and one without a DOI.
    text = "Univ A, Switzerland; Inst B, India"
    rows = [
        ("10.1/A", "t", text, "1", None, "x"), ("10.1/A", "t", text, "1", None, "x"), ("10.1/a", "t", text, None, "1", "x"),
        ("10.1/a", "t", text, "1", None, "y"), ("10.2/b", None, text, None, None, None), ("10.2/b", None, text, None, None, None),
        ("10.2/b", "t", "Univ A, Switzerland", None, None, None), (None, "t", text, "1", None, "x"),
    ]
    raw = spark.createDataFrame(rows, "doi string, orcids string, addresses string, times_cited string, page_count string, note string")
    raw = raw.withColumn("author_keywords", F.lit("k")).repartition(3)
    mapping = {"addresses": "addresses_w", "note": "IGNORE"}
    removed, marked = (
        rec.dedupe_wos_by_citations(rec.scoped_records(raw, mapping, "addresses_w", mark_copies=mark)) for mark in (False, True)
    )
    assert removed.columns == marked.columns
    assert sorted(marked.collect()) == sorted(removed.collect())
    assert {row.doi: row.n_records for row in marked.collect()} == {"10.1/a": 3, "10.2/b": 1}
    plan = marked._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate [" in line and "addresses" in line]
