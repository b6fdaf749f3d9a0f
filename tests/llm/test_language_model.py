"""Language-model scores against the same model in plain dictionaries."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from collabscope.llm import language_model as lm
from collabscope.llm.elias_fano import EliasFano


def words_of(text: str | None) -> list[str]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), " end"]


def by_hand(rows, learn, order: int):
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every row."""
    counts, after = Counter(), defaultdict(Counter)
    for i, text in rows:
        if learn(i):
            tokens = words_of(text)
            counts.update(tokens)
            for n in range(1, order):
                padded = [" start"] * n + tokens
                for at, word in enumerate(tokens):
                    after[tuple(padded[at : at + n])][word] += 1
    total = sum(counts.values())
    for i, text in rows:
        tokens, base, score = words_of(text), 0.0, 0.0
        for at, word in enumerate(tokens):
            p = (counts[word] + 0.5) / (total + 0.5 * (len(counts) + 1))
            base += math.log10(p)
            for n in range(1, order):
                seen = after.get(tuple(([" start"] * n + tokens)[at : at + n]))
                if seen:
                    size = sum(seen.values())
                    p = max(seen[word] - 0.75, 0) / size + 0.75 * len(seen) / size * p
            score += math.log10(p)
        yield i, len(tokens), sum(counts[w] > 0 for w in tokens), total, base, score


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = [f"w{n}" for n in range(60)] + ["ÄÖ", "The", "THE", "x y", "\x1f"]
    weights = [1 / (n + 1) for n in range(len(words))]
    texts = [rng.choice([" ", "\n", "\t\x0b "]).join(rng.choices(words, weights, k=rng.randrange(1, 80))) for _ in range(150)]
    texts += [None, "", " \n ", "w1 " * 5000, texts[0], texts[0]]
    return list(enumerate(texts)) + [(0, texts[0])]


@pytest.mark.parametrize("order", [2, 3])
def test_equals_plain_dictionaries(spark, rows, order, monkeypatch):
    monkeypatch.setattr(lm, "PART_TOKENS", 900)
    monkeypatch.setattr(lm, "SLICE_TOKENS", 2000)
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("part", F.lit("x"))
    got = sorted(map(tuple, lm.score_texts(frame, F.col("doc_id") % 3 != 0, order).collect()))
    want = sorted(by_hand(rows, lambda i: i % 3 != 0, order))
    assert [g[:4] for g in got] == [w[:4] for w in want]
    for g, w in zip(got, want):
        assert g[4] == pytest.approx(w[4], rel=1e-9)
        # Probabilities are stored in steps of 1/4096 of a power of two.
        assert g[5] == pytest.approx(w[5], abs=1e-4 * w[1])


def test_frequent_words_are_spread_over_slices(spark, monkeypatch):
    monkeypatch.setattr(lm, "SLICE_TOKENS", 1000)
    monkeypatch.setattr(lm, "FREQUENT", 1500)
    rng = random.Random(6)
    rows = [(i, " ".join(f"the w{rng.randrange(3000)}" for _ in range(40))) for i in range(150)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    corpus = lm.corpus_totals(frame.withColumn("learn", F.lit(True)))
    assert [*corpus.frequent.values()] == [6000]
    learnt = lm.score_texts(frame, F.col("doc_id") % 3 != 0).collect()
    for got, want in zip(sorted(map(tuple, learnt)), sorted(by_hand(rows, lambda i: i % 3 != 0, 2))):
        assert got[:4] == want[:4]
        # What such a word leaves to unseen followers is scaled up from those of one slice.
        assert got[5] == pytest.approx(want[5], abs=0.01 * want[1])


def test_held_out_texts_are_likelier_than_by_word_counts(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    scores = lm.score_texts(documents, F.col("doc_id") % 5 != 1).where("doc_id % 5 = 1 AND n_tokens > 1")
    assert scores.select((F.sum("score") > F.sum("base_score"))).first()[0]


def test_nothing_to_learn_from(spark):
    frame = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    rows = lm.score_texts(frame, F.lit(False)).collect()
    assert sorted(tuple(r)[1:] for r in rows) == [(1, 0, 0, 0.0, 0.0), (3, 0, 0, 0.0, 0.0)]
    assert lm.score_texts(frame.limit(0), F.lit(True)).count() == 0


def test_rising_numbers():
    rng = np.random.default_rng(1)
    for values in ([], [0], [7, 7, 7], [2**64 - 1], rng.integers(0, 2**63, 999), rng.integers(0, 99, 999), rng.integers(0, 2**40, 70_000)):
        values = np.sort(np.array(values, np.uint64))
        packed = EliasFano(values)
        places = rng.permutation(len(values))
        assert (packed[places] == values[places]).all()
        wanted = np.concatenate([values, values + np.uint64(1), rng.integers(0, 2**63, 50).astype(np.uint64)])
        first = rng.integers(0, len(values) + 1, len(wanted))
        found = packed.successor(wanted, first, np.full(len(wanted), len(values)))
        assert (found == np.maximum(first, np.searchsorted(values, wanted))).all()
    assert packed.nbytes < 4.5 * len(values)
