"""Hot keys: one DOI or one search holding a large share of the rows still gives whole, exact results.

Records and searches here are made up for the tests.
"""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from collabscope.operators import records as rec
from collabscope.operators import skew
from collabscope.sources.sinks import read_csv_export

WOS_SCHEMA = "doi string, times_cited string, orcids string, page_count string, author_keywords string, article_title string"


def test_hot_doi_keeps_one_winner_and_counts_every_record(spark):
    hot = [("10.9/hot", str(i), None, None, None, f"t{i}") for i in range(3000)]
    cold = [(f"10.1/{i}", "1", None, None, None, f"c{i}") for i in range(6000)]
    df = spark.createDataFrame(hot + cold, WOS_SCHEMA).repartition(16)
    out = rec.dedupe_wos_by_citations(df)
    assert out.count() == 6001
    h = out.filter(F.col("doi") == "10.9/hot").first()
    assert (h["times_cited"], h["n_records"], h["article_title"]) == (2999, 3000, "t2999")


def test_an_institution_with_half_of_all_rows_is_dealt_to_many_tasks(spark):
    rows = spark.range(40_000).selectExpr("id", "if(id % 2 = 0, 'ETH', concat('i', id)) institution", "if(id % 7 = 0, null, 'CH') country")
    names = rows.select("institution", "country").distinct().withColumn("name", F.concat("institution", F.lit("!")))
    keys = ["institution", "country"]
    dealt, copied = skew.deal_heavy_keys(rows, names, keys, tasks=16)
    sizes = dealt.where("institution = 'ETH' AND country = 'CH'").groupBy("__part").count().collect()
    assert len(sizes) == 16 and max(r["count"] for r in sizes) < 1500
    assert copied.count() < names.count() + 40
    want = sorted(map(tuple, rows.join(names, keys, "left").collect()), key=str)
    for limit in (0, 10**6):
        assert sorted(map(tuple, skew.join_lookup(rows, names, keys, limit).collect()), key=str) == want
