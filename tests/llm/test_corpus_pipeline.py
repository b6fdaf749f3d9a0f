"""Stages of the corpus pipeline on hand-built documents."""

from __future__ import annotations

import random

from corpus_pipeline import keep_one_of_each_group, remove_repeated_passages


def test_one_text_of_each_group_stays_whatever_the_ids(spark):
    rng = random.Random(1)
    one, other, third, fourth = (" ".join(f"w{rng.randrange(500)}" for _ in range(80)) for _ in range(4))
    rows = [(7, one), (7, other), (9, one), (42, third), (None, None), (None, fourth), (None, third), (8, other), (7, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(7, one), (7, other), (42, third), (None, None), (None, fourth)], key=str)


def test_a_passage_of_55_words_goes_from_both_documents(spark):
    rng = random.Random(2)
    one, other, shared = (" ".join(f"w{rng.randrange(900)}" for _ in range(n)) for n in (90, 70, 55))
    rows = [(1, f"{one} {shared}", 0, "x"), (2, f"{shared} {other}", 0, "y"), (3, None, 0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, repeats string")
    left = remove_repeated_passages(spark, docs, "")
    assert left.columns == docs.columns
    kept = {r["doc_id"]: r for r in left.collect()}
    assert (kept[1]["text"].strip(), kept[2]["text"].strip(), kept[3]["text"]) == (one, other, None)
    assert (kept[1]["n_chars"], kept[1]["repeats"]) == (len(kept[1]["text"]), "x")
