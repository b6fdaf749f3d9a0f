"""Keyword, category and search operators on hand-built rows.

Titles, names and searches here are made up for the tests.
"""

from __future__ import annotations

import random
from pyspark.sql import functions as F
from collabscope.operators import trends as tr

FREQ_SCHEMA = "period string, keyword string, freq bigint"


def test_top_keywords_caps_only_the_later_period(spark):
    rows = [
        ("2000-2004", "a", 40), ("2000-2004", "b", 10), ("2000-2004", "c", 1),
        ("2020-2024", "x", 100), ("2020-2024", "y", 100), ("2020-2024", "z", 30), ("2020-2024", "w", 1),
    ]
    out = tr.top_keywords(spark.createDataFrame(rows, FREQ_SCHEMA))
    got = sorted((r["period"], r["rank"], r["keyword"], r["freq"]) for r in out.collect())
    assert got == [
        ("2000-2004", 1, "a", 40), ("2000-2004", 2, "b", 10),
        ("2020-2024", 1, "x", 30), ("2020-2024", 2, "y", 30), ("2020-2024", 3, "z", 30),
    ]


def test_top_keywords_leaves_a_single_frequency_alone(spark):
    rows = [("2020-2024", "only", 7), ("2020-2024", "also", 7)]
    got = sorted((r["keyword"], r["freq"]) for r in tr.top_keywords(spark.createDataFrame(rows, FREQ_SCHEMA)).collect())
    assert got == [("also", 7), ("only", 7)]


def test_top_keywords_keeps_at_most_k(spark):
    rows = [("2000-2004", f"k{i:03d}", 50) for i in range(150)]
    out = tr.top_keywords(spark.createDataFrame(rows, FREQ_SCHEMA), k=100)
    assert out.count() == 100
    assert sorted(r["rank"] for r in out.collect()) == list(range(1, 101))


def test_keyword_tokens_rewrite_and_drop_in_the_later_period(spark):
    papers = spark.createDataFrame(
        [(1, 2001, "Humans;  ARTICLE ; ;Climate   Change", None, None),
         (2, 2021, "Humans; article; humanship; Glacier", None, None),
         (3, 2010, "ignored", None, None),
         (4, 2022, None, "Plus Word", "index word")],
        "pub_num long, year int, author_keywords string, kp string, ik string",
    ).select("pub_num", "year", "author_keywords",
             F.struct(F.col("kp").alias("keywords_plus_wos")).alias("w"),
             F.struct(F.col("ik").alias("index_keywords_scopus")).alias("s"))
    got = sorted((r["pub_num"], r["period"], r["keyword"]) for r in tr.keyword_tokens(papers).collect())
    assert got == [
        (1, "2000-2004", "article"), (1, "2000-2004", "climate change"), (1, "2000-2004", "humans"),
        (2, "2020-2024", "glacier"), (2, "2020-2024", "human"), (2, "2020-2024", "humanhip"),
        (4, "2020-2024", "plus word"),
    ]


def test_consecutive_ranges(spark):
    from collabscope.operators.institutions import consecutive_ranges

    df = spark.createDataFrame([("u", y) for y in [1, 2, 3, 7, 9, 10]] + [("v", 5)], "inst string, year int")
    got = sorted(tuple(r) for r in consecutive_ranges(df, ["inst"], "year").collect())
    assert got == [("u", 1, 3), ("u", 7, 7), ("u", 9, 10), ("v", 5, 5)]


PAPERS = [
    # pub_num, year, doi, title, affiliations, w_afn, w_abstract, s_abstract, wos_categories
    (1, 2010, "10.1/glacier", "Glacier Melt", "ETH Zurich; IIT Delhi", "Sharma, A", "ice", None, "Geology"),
    (2, 2015, "10.2/x", "Monsoon", "Univ Bern; IISc", "Rao, V", None, "rain patterns", "Meteorology"),
    (3, None, None, None, None, None, None, None, None),
    (4, 2020, "10.4/y", "Solar %cells_", "EPFL; IIT Bombay", "Kumar, R; Sharma, B", "pv", "sun", "Energy"),
]
CRIT = [
    # query_id, title, authors, abstract, affiliations, doi, wos_categories, year_from, year_to
    (1, " glacier ", None, None, None, None, None, None, None),
    (2, None, "SHARMA", None, ["iit"], None, None, 2011, None),
    (3, None, None, None, None, None, None, None, None),
    (4, "   ", "", None, ["  ", "bern", "iisc"], None, "", None, None),
    (5, None, None, "rain", None, None, None, 2016, 2014),
    (6, "%cells_", None, None, None, None, None, None, None),
    (7, None, None, None, None, "10.", "e", 2010, 2015),
    (8, None, None, None, ["bern", "iit madras"], None, None, None, None),  # one phrase from each export
]


def _papers(spark, rows=PAPERS):
    df = spark.createDataFrame(
        rows,
        "pub_num long, year int, doi string, article_title string, affiliations string, w_afn string, "
        "w_abstract string, s_abstract string, wos_categories string",
    )
    return df.select(
        "pub_num", "year", "doi", "article_title", "affiliations",
        F.col("w_afn").alias("author_full_names"), F.col("s_abstract").alias("abstract_s"),
        F.struct(F.col("wos_categories"), F.col("w_afn").alias("author_full_names"), F.lit(None).cast("string").alias("authors"),
                 F.col("w_abstract").alias("abstract"), F.col("affiliations")).alias("w"),
        F.struct(F.lit(None).cast("string").alias("author_full_names"), F.lit(None).cast("string").alias("authors"),
                 F.col("s_abstract").alias("abstract"),
                 F.when(F.col("pub_num") == 2, "Physics Dept, IIT Madras").alias("affiliations")).alias("s"),
    )


def _criteria(spark, rows=CRIT):
    return spark.createDataFrame(
        rows,
        "query_id long, title string, authors string, abstract string, affiliations array<string>, doi string, "
        "wos_categories string, year_from int, year_to int",
    )


def _brute(paper, crit):
    pub, year, doi, title, aff, afn, wab, sab, cat = paper
    scopus_aff = "Physics Dept, IIT Madras" if pub == 2 else None
    _, q_title, q_auth, q_abs, q_aff, q_doi, q_cat, y0, y1 = crit

    def term(t):
        return t.strip().lower() if t is not None and t.strip() else None

    def has(v, t):
        return v is not None and t in v.lower()

    ok = True
    if term(q_title):
        ok &= has(title, term(q_title))
    if term(q_auth):
        ok &= has(afn, term(q_auth))
    if term(q_abs):
        ok &= any(has(v, term(q_abs)) for v in (wab, sab, title))
    for p in q_aff or []:
        if term(p):
            ok &= has(aff, term(p)) or has(scopus_aff, term(p))
    if term(q_doi):
        ok &= has(doi, term(q_doi))
    if term(q_cat):
        ok &= has(cat, term(q_cat))
    if y0 is not None:
        ok &= year is not None and year >= y0
    if y1 is not None:
        ok &= year is not None and year <= y1
    return ok
