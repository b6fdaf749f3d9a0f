"""Categories learnt from words: right where words tell, the most frequent one where they don't; and those of journals.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from collabscope.operators.disciplines import papers_of_one_category, predict_categories, text_features
from collabscope.operators.trends import issn_keys
from collabscope.plans import analysis_jobs, imports

TOPICS = {"Physics": ["quark", "lepton", "boson", "photon"], "Medicine": ["fever", "vaccine", "dose"], "Law": ["court", "statute"]}
FILLER = [f"filler{i}" for i in range(80)]


def _papers(spark, telling: int, n: int = 400):
    """Papers with ``telling`` words of their field; every tenth has no category."""
    rng, rows = random.Random(3), []
    for i in range(n):
        topic = rng.choices(list(TOPICS), [5, 3, 2])[0]
        words = rng.choices(TOPICS[topic], k=telling) + rng.choices(FILLER, k=15)
        rows.append((i, "; ".join(words[:1]), " ".join(words), None if i % 10 == 0 else topic, topic))
    frame = spark.createDataFrame(rows, "pub_num long, keywords string, abstract string, category string, truth string")
    return frame.withColumn("words", text_features("keywords", "abstract"))


def test_words_that_tell_are_learnt(spark, scratch):
    papers = _papers(spark, telling=3)
    found, accuracy = predict_categories(papers.select("pub_num", "words", "category"), scratch)
    right = found.join(papers, "pub_num").select(F.avg((F.col("predicted_category") == F.col("truth")).cast("int")), F.count("*"))
    assert right.first()[0] > 0.9 and right.first()[1] == 40
    assert accuracy.share_right > 0.9 > accuracy.share_most_frequent
    assert found.where("probability > 0 AND probability <= 1").count() == 40


def test_words_that_tell_nothing_give_the_most_frequent(spark, scratch):
    _, accuracy = predict_categories(_papers(spark, telling=0).select("pub_num", "words", "category"), scratch)
    assert accuracy.share_right >= accuracy.share_most_frequent - 0.05


@pytest.mark.parametrize("categories, answer", [([], (None, None)), (["Law"], ("Law", 1.0))])
def test_few_categories(spark, scratch, categories, answer):
    rows = [(1, ["a"], None), (2, [], None)] + [(3 + i, ["a"], c) for i, c in enumerate(categories)]
    found, accuracy = predict_categories(spark.createDataFrame(rows, "pub_num long, words array<string>, category string"), scratch)
    assert sorted(map(tuple, found.collect())) == [(1, *answer), (2, *answer)]
    assert accuracy.n_papers == 0


def test_texts_are_not_broadcast_to_learn_from(spark, scratch):
    spark.range(4).selectExpr("id pub_num", "array('a', 'b') words").write.parquet(f"{scratch}/papers")
    areas = spark.createDataFrame(
        [(0, "a", "Law"), (0, "b", "Law"), (1, "a", "Law"), (1, "c", "Physics"), (2, "d", None), (3, "d", None), (3, "c", "Physics")],
        "pub_num long, research_area string, broad_category string",
    )
    found = papers_of_one_category(spark.read.parquet(f"{scratch}/papers"), areas)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [(0, ["a", "b"], "Law"), (3, ["a", "b"], "Physics")]


def test_text_features(spark):
    frame = spark.createDataFrame([("Ab c;  AB  C ;; é", "Éa été-x été"), (None, None)], "k string, a string")
    assert [r[0] for r in frame.select(text_features("k", "a")).collect()] == [["; ab c", "; é", "été"], []]


def test_every_multidisciplinary_paper_gets_a_category(spark, small_dir, scratch):
    found = analysis_jobs.classify_multidisciplinary(spark, small_dir, scratch)
    journals = imports.Corpus(spark, small_dir).analysed()
    asked = journals.where("datasource != 'Scopus' AND w.wos_categories = 'Multidisciplinary Sciences'")
    assert found.select("pub_num").exceptAll(asked.select("pub_num")).isEmpty()
    assert found.count() == asked.count() > 0
    names = {r[0] for r in spark.read.parquet(f"{small_dir}/research_areas.parquet").select("broad_category").distinct().collect()}
    assert {r[0] for r in found.select("predicted_category").distinct().collect()} <= names
    report = spark.read.parquet(f"{scratch}/accuracy").first()
    assert report["n_papers"] > 0 and report["share_right"] == report["share_most_frequent"]


def _issns(text):
    return {"".join(i.split()).replace("-", "").upper() for i in re.split("[;,]", text or "")} - {""}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_papers_only_in_scopus_get_the_categories_of_their_journal(spark, data_root, folder, scratch):
    tables = os.path.join(data_root, folder)
    got = {r["pub_num"]: tuple(r)[1:] for r in analysis_jobs.categorize_scopus_papers(spark, tables, scratch).collect()}
    papers = spark.read.parquet(f"{scratch}/papers").collect()
    areas = {}
    for r in analysis_jobs.classify_areas(spark, tables).collect():
        areas.setdefault(r["pub_num"], []).append((r["research_area"], r["broad_category"]))
    wos = [(areas.get(p["pub_num"], []), _issns(p["issn_w"])) for p in papers if p["datasource"] != "Scopus"]
    want = {}
    for p in papers:
        if p["datasource"] == "Scopus":
            same = [found for found, issns in wos if issns & _issns(p["issn_s"])]
            counts = Counter(area for found in same for area in found)
            names = sorted({broad for (_, broad), n in counts.items() if broad and 2 * n > len(same)})
            want[p["pub_num"]] = (p["year"], len(same), "; ".join(names) or None)
    assert got == want and any(w[2] for w in want.values())


def test_issn_keys(spark):
    frame = spark.createDataFrame([("1234-567x; 1234567X,,\u00a02222 - 3333 ",), ("",), (None,)], "issn string")
    assert [r[0] for r in frame.select(issn_keys("issn")).collect()] == [["1234567X", "22223333"], [], []]
