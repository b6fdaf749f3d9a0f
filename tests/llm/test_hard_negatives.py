"""Hard negatives against scores of all pairs, worked out one by one."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from collabscope.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<double>, label int"


def by_hand(rows, every: int, positives: int = 5, negatives: int = 10):
    """All pairs of the usable rows, in plain Python."""
    rows = [r for r in rows if None not in r and all(x is not None and math.isfinite(x) for x in r[1])]
    rows = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows}
    found = set()
    for a, (vector, label) in rows.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, kind) for i, (v, kind) in rows.items() if i != a)
        for score, p, _ in [s for s in scored if s[2] == label][:positives]:
            hard = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score][:negatives]
            found |= {(a, p, rank, i, -score, -s) for rank, (s, i, _) in enumerate(hard, 1)}
    return found


def test_scores_are_inner_products():
    rng = np.random.default_rng(3)
    numbers = rng.integers(-300, 300, (50, 24))
    planes = hn.bit_planes(numbers, 10)
    assert (hn.whole_numbers(planes) == numbers).all()
    assert (hn.scores(planes, hn.subset_sums(numbers[:7])) == numbers @ numbers[:7].T).all()


def test_equals_all_pairs_with_odd_rows(spark, monkeypatch):
    rng = np.random.default_rng(5)
    # Few different components, so many scores tie; one label holds most rows.
    vectors = rng.choice([-0.3, 0.0, 0.1, 0.25], (300, 11)) + 0.05
    rows = [(i, v.tolist(), int(rng.choice([1, 1, 1, 2, 3]))) for i, v in enumerate(vectors)]
    rows += [
        (400, None, 1), (410, [0.1] * 11, None), (None, [0.1] * 11, 1), (420, [None] + [0.1] * 10, 1),
        (430, [float("nan")] * 11, 1), (440, [float("inf")] * 11, 1), (450, [0.0] * 11, 2), (460, [0.2] * 11, 9),
    ]
    monkeypatch.setattr(hn, "BLOCK_VECTORS", 90)
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", 7)
    frame = spark.createDataFrame(rows + rows[:40], SCHEMA).withColumn("planes", F.lit("x")).repartition(3)
    got = [tuple(r) for r in hn.hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got))
    assert set(got) == by_hand(rows, 10)


def test_few_rows_and_none(spark):
    rows = [(0, [1.0, 0.5], 1), (1, [0.5], 1), (2, [0.25, 0.25], 2), (3, [1e9, 0.0], 1), (4, [], 2)]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in hn.hard_negatives(frame, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 256 * 128, 64 * 384)]
    assert hn.hard_negatives(frame.limit(0), F.col("vec_id") == 0).count() == 0
