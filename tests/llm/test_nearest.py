"""Neighbours found by hashing against all of them."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from collabscope.llm import nearest


def test_rotation_keeps_lengths_and_angles():
    vectors = np.random.default_rng(1).normal(size=(20, 16))
    turned = nearest.rotate(vectors, 3)
    assert np.allclose(turned @ turned.T, vectors @ vectors.T)


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 24))
    vectors[1500:1600] = vectors[7]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(5000, None, "x"), (5050, [0.0] * 24, "x"), (5100, [math.nan] * 24, "x"), (5150, [None] * 24, "x")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, place string")
    got = {}
    for r in nearest.nearest_neighbours(frame.repartition(4), F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = 0
    assert set(got) == set(range(0, 3000, 50))
    for query, answers in got.items():
        answers.sort()
        scores = units @ units[query]
        scores[query] = -2
        best = np.lexsort((np.arange(3000), -np.round(scores, 12)))[:5]
        assert [a[0] for a in answers] == [1, 2, 3, 4, 5]
        assert all(abs(scores[v] - s) < 1e-12 for _, v, s in answers)
        found += len({v for _, v, _ in answers} & set(best.tolist()))
    assert found >= 0.9 * 5 * len(got)
    assert [v for _, v, _ in sorted(got[1500])] == [7, 1501, 1502, 1503, 1504]


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "sf0.1"])
def test_recall_where_neighbours_lie_far_apart(spark, data_root, tables):
    frame = spark.read.parquet(os.path.join(data_root, tables, "embeddings.parquet")).select("vec_id", "embedding")
    rows = frame.toPandas()
    ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["embedding"].to_numpy()).astype(float)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = units @ units.T
    np.fill_diagonal(scores, -2)
    best = np.argsort(-scores, axis=1)[:, :5]
    true = {(query, vec) for query, row in zip(ids.tolist(), ids[best].tolist()) for vec in row}
    got = nearest.nearest_neighbours(frame, F.lit(True)).select("query_id", "vec_id").collect()
    assert len(true & {tuple(r) for r in got}) >= 0.95 * len(true)


def test_blocks_and_few_vectors(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_VECTORS", 3)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 2)
    frame = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(12)], "vec_id long, embedding array<double>")
    got = nearest.nearest_neighbours(frame, F.lit(True), k=2, probes=4).collect()
    assert {(r["query_id"], r["rank"]): r["vec_id"] for r in got}[(11, 1)] == 10
    assert len(got) == 24
    assert nearest.nearest_neighbours(frame.limit(0), F.lit(True)).count() == 0
    assert nearest.nearest_neighbours(frame.limit(1), F.lit(True)).count() == 0


def test_few_vectors_of_many_dimensions_all_come_out(spark):
    vectors = np.random.default_rng(3).normal(size=(6, 64))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    for few in (6, 4):
        got = nearest.nearest_neighbours(frame.where(F.col("vec_id") < few), F.lit(True)).collect()
        pairs = {(r["query_id"], r["vec_id"]) for r in got}
        assert pairs == {(q, v) for q in range(few) for v in range(few) if q != v}
        assert len(got) == len(pairs)
        assert {r["rank"] for r in got} == set(range(1, few))
