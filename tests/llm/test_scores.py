"""Document scores: accuracy on held-out rows, odd rows, and statistics against plain counting.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from collabscope.llm.quality_classifier import quality_scores, train_quality
from collabscope.llm.quality_rules import judge, train_rules
from collabscope.llm.toxicity import toxicity_scores, train_toxicity

PLAIN = [f"{a}{b}" for a in ("wat", "moun", "riv", "gar", "lett", "stor", "wint", "brid") for b in ("er", "tain", "den", "ing", "ow", "el")]
ABUSE = ["grobnak", "fleezwit", "snorkdum", "blathead", "zwibber"]
SPAM = ["CLICK", "BUY", "$$$", "NOW!!!", "|", "###", "FREE", "WIN!!!"]


def _prose(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(900):
        good, toxic = i % 2, int(i % 3 == 0)
        words = _prose(rng, PLAIN if good else SPAM, 120).split()
        if toxic:
            for _ in range(12):
                words.insert(rng.randrange(len(words)), rng.choice(ABUSE))
        rows.append((i, " ".join(words), "x"))
        labels.append((i, good, toxic))
    documents = spark.createDataFrame(rows, "doc_id long, text string, score string")
    return documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def odd(spark):
    texts = [None, "", " \n\t", "one", PLAIN[0] * 200_000, "same", "same"]
    ids = [1, 2, 3, 4, None, 6, 6]
    return spark.createDataFrame(list(zip(ids, texts, ["x"] * 7)), "doc_id long, text string, predicted string")


def _share_right(scores, labels, label):
    both = scores.join(labels, "doc_id").where("doc_id % 5 = 0")
    return both.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]


@pytest.mark.parametrize("train, score, label", [
    (train_quality, quality_scores, "quality"), (train_toxicity, toxicity_scores, "toxic"),
])
def test_scores_hold_on_unseen_rows(corpus, odd, train, score, label):
    documents, labels = corpus
    model = train(documents, labels, F.col("doc_id") % 5 != 0)
    assert _share_right(score(documents, model, 0.5), labels, label) > 0.95
    rows = score(odd, model, 0.5).collect()
    assert len(rows) == 7 and all(0 <= r["score"] <= 1 for r in rows)
    assert rows[0]["score"] == rows[1]["score"] and rows[5] == rows[6]
    assert score(odd.limit(0), model, 0.5).count() == 0


def test_scores_without_labels(corpus, odd):
    documents, labels = corpus
    for train, score in ((train_quality, quality_scores), (train_toxicity, toxicity_scores)):
        rows = score(odd, train(documents, labels.limit(0), F.lit(True)), 0.5).collect()
        assert len(rows) == 7 and all(0 <= r["score"] <= 1 for r in rows)


def _counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_rules_count_like_plain_python(spark, corpus, odd):
    documents, labels = corpus
    trees = train_rules(documents, labels)
    rng = random.Random(8)
    texts = ["".join(rng.choice("ab \n  é#|\x0b\x1c") for _ in range(rng.randrange(400))) for _ in range(60)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").unionByName(odd.select("doc_id", "text"))
    for row, found in zip(rows.collect(), judge(rows, trees).collect()):
        n = _counted(row["text"])
        assert (found["n_words"], found["word_chars"], found["n_symbols"], found["n_dup_lines"], found["n_repeat_words"]) == n
        assert found["base_failed"] == (n[0] < 50 or 100 * n[4] > 50 * n[0])
        assert not (found["base_failed"] and found["kept"])


def test_rules_keep_good_documents(corpus):
    documents, labels = corpus
    kept = judge(documents, train_rules(documents, labels)).join(labels, "doc_id")
    wrong = kept.where("NOT base_failed AND kept != (quality = 1)").count()
    assert wrong < 20
