"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation (random signs and a fast Hadamard transform, three times over)
spreads a unit vector over all axes; its hash is the signed axis it lies nearest
to. Every vector is filed under one axis in each of several tables. A query also
looks under the next nearest axes of every table, and all vectors found there are
compared with it exactly. Where these are too few, the query is compared with all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from collabscope.session import new_work_dir
from collabscope.sources.sinks import write_stage

# Finds over nine in ten of the true neighbours even where they lie as far apart as a cosine of 0.3.
TABLES = 8
PROBES = 16
SEED = 7

# Vectors of an axis that a task compares at once, and queries that it holds beside them.
BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 2_000


def _width(dimensions: int) -> int:
    return 1 << max(0, dimensions - 1).bit_length()


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """The table's pseudo-rotation of rows whose width is a power of two."""
    width = vectors.shape[1]
    rng = np.random.default_rng([SEED, table])
    for _ in range(3):
        vectors = vectors * rng.choice([-1.0, 1.0], width)
        step = 1
        while step < width:
            pairs = vectors.reshape(len(vectors), -1, 2, step)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2)
            vectors = vectors.reshape(len(pairs), width)
            step *= 2
        vectors = vectors / np.sqrt(width)
    return vectors


def nearest_axes(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """Numbers of the nearest signed axes of each row, nearest first."""
    width = _width(vectors.shape[1])
    padded = np.zeros((len(vectors), width))
    padded[:, : vectors.shape[1]] = vectors
    turned = rotate(padded, table)
    return np.argsort(-np.concatenate([turned, -turned], axis=1), axis=1, kind="stable")[:, :probes]


def _unit(column: pd.Series) -> np.ndarray:
    vectors = np.stack(column.to_numpy()).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _filed(vectors: DataFrame, tables: int, probes: int) -> DataFrame:
    """One row for each vector, table and probed axis; the axis is numbered within its table."""

    def filed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            units = _unit(batch["embedding"])
            for table in range(tables):
                axes = nearest_axes(units, table, probes)
                yield batch.loc[batch.index.repeat(axes.shape[1])].assign(
                    place=(axes + table * 2 * _width(units.shape[1])).ravel().astype(np.int32)
                )

    return vectors.mapInPandas(filed, "vec_id long, embedding array<double>, place int")


def exact_cosine(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosine of one vector with each row, in double precision and the same whatever else is in ``vectors``."""
    products = (vectors * query).sum(axis=1)
    return products / (np.sqrt((query * query).sum()) * np.sqrt((vectors * vectors).sum(axis=1)))


def _best(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest rows of ``vectors`` to each query among one block of candidates."""
    found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
    if not len(queries) or not len(vectors):
        return found[0]
    ids, raw = vectors["vec_id"].to_numpy(), np.stack(vectors["embedding"].to_numpy())
    units, asked = _unit(vectors["embedding"]), _unit(queries["embedding"])
    for start in range(0, len(queries), 256):
        rough = asked[start : start + 256] @ units.T
        for row, scores in enumerate(rough, start):
            query = queries["vec_id"].iat[row]
            scores[ids == query] = -np.inf
            # What ties with the last place up to rounding is compared exactly.
            last = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
            near = np.flatnonzero((scores >= last - 1e-12) & (scores > -np.inf))
            exact = exact_cosine(queries["embedding"].iat[row], raw[near])
            order = np.lexsort((ids[near], -exact))[:k]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][order], "score": exact[order]}))
    return pd.concat(found[1:])


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) without null, zero or not wholly finite vectors."""
    doubles = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return doubles.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def _compared(filed: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest vectors of ``filed`` to each query of ``asked`` among those under the same places."""

    def blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
        return rows.groupBy("place").agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    # How many blocks each axis is cut into, on either side; there are as many rows as axes.
    grid = blocks(filed, BLOCK_VECTORS, "v_blocks").join(blocks(asked, BLOCK_QUERIES, "q_blocks"), "place")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row goes to one of its side's blocks, once for every block of the other side."""
        mine = F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
        return rows.join(F.broadcast(grid), "place").select("place", "vec_id", "embedding", mine, every)

    pairs = dealt(asked, "q_blocks", "v_blocks").groupBy("place", "q_blocks", "v_blocks").cogroup(
        dealt(filed, "v_blocks", "q_blocks").groupBy("place", "q_blocks", "v_blocks")
    ).applyInPandas(
        lambda queries, found: _best(queries, found, k),
        "query_id long, vec_id long, score double",
    )
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.distinct().withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 5, tables: int = TABLES, probes: int = PROBES,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` nearest vectors found for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; queries are its rows that
    ``is_query`` picks. Nearness is the largest cosine, ties go to the smaller id,
    and a query isn't its own neighbour. Null and zero vectors and those with null
    or not finite components take no part; all others have the same length. An
    axis with many vectors is compared in blocks, by several tasks. Of equal
    vectors only the ``k`` + 1 smallest ids can be an answer, so the rest are not filed.
    A query that finds fewer than ``k`` vectors under its axes is compared with all.
    """
    usable = usable_vectors(vectors)
    alike = Window.partitionBy("embedding").orderBy("vec_id")
    answers = usable.withColumn("__copy", F.row_number().over(alike)).where(F.col("__copy") <= k + 1).drop("__copy")
    queries = usable.where(is_query)
    folder = new_work_dir(vectors.sparkSession, "nearest")
    found = write_stage(_compared(_filed(answers, tables, 1), _filed(queries, tables, probes), k), f"{folder}/found")
    complete = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = queries.join(complete, "vec_id", "left_anti")
    if short.isEmpty():
        return found
    one_place = [F.lit(0).alias("place"), *(F.col(c).alias(c) for c in ("vec_id", "embedding"))]
    everywhere = _compared(answers.select(one_place), short.select(one_place), k)
    return found.join(complete.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").unionByName(everywhere)
