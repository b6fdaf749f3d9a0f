"""Hard negatives for contrastive training, from exact integer scores.

Vectors are scaled to whole numbers and stored as bit planes: one byte holds one
bit of eight components. An anchor has a table for every eight components with the
sums of all 256 subsets of them. Its inner product with a vector is then a matter of
looking up the vector's bytes, plane by plane, and doubling the sum in between.
Anchors and vectors meet in blocks of bounded size, first those of the same label,
which gives the positives, then all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from collabscope.session import new_work_dir
from collabscope.sources.sinks import write_stage

SCALE = 256
# Scaled components stay below this, so that sums over 2**14 components fit into 64 bits.
LARGEST = 1 << 24

# Vectors and anchors that a task compares at once, and how many of each are in one matrix of scores.
BLOCK_VECTORS = 20_000
BLOCK_ANCHORS = 1_000
ANCHORS_AT_ONCE = 64
VECTORS_AT_ONCE = 4_096

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def bit_planes(numbers: np.ndarray, planes: int) -> np.ndarray:
    """Rows of whole numbers as bytes (row, plane, eight components); the last plane is the sign."""
    bits = numbers[:, None, :] >> np.arange(planes)[None, :, None] & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")


def whole_numbers(planes: np.ndarray) -> np.ndarray:
    """The numbers that ``bit_planes`` took apart, filled up with zeros to full bytes."""
    bits = np.unpackbits(planes, axis=2, bitorder="little").astype(np.int64)
    weights = 1 << np.arange(planes.shape[1])
    weights[-1] *= -1
    return (bits * weights[None, :, None]).sum(axis=1)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each eight components of the anchors the sums of all their subsets: (group, subset, anchor)."""
    groups = anchors.reshape(len(anchors), -1, 8)
    return np.stack([_BITS @ groups[:, g].T for g in range(groups.shape[1])])


def scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products (vector, anchor) of vectors in bit planes with the anchors of ``subset_sums``."""
    found = np.empty((len(planes), sums.shape[2]), np.int64)
    for start in range(0, len(planes), VECTORS_AT_ONCE):
        part = planes[start : start + VECTORS_AT_ONCE]
        total = np.zeros((len(part), sums.shape[2]), np.int64)
        for plane in reversed(range(part.shape[1])):
            total += total
            for group, subsets in enumerate(sums):
                if plane == part.shape[1] - 1:
                    total -= subsets[part[:, plane, group]]
                else:
                    total += subsets[part[:, plane, group]]
        found[start : start + VECTORS_AT_ONCE] = total
    return found


def _first(values: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest allowed values, highest first, ties in their order."""
    at = np.flatnonzero(allowed)
    if len(at) > k:
        least = np.partition(values[at], -k)[-k]
        at = at[values[at] >= least]
    return at[np.argsort(-values[at], kind="stable")[:k]]


def _planes(column: pa.ChunkedArray, shape: tuple[int, int]) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), *shape)


def packed_vectors(vectors: DataFrame) -> tuple[DataFrame, tuple[int, int]]:
    """``vec_id``, ``label`` and ``planes`` (bytes) of the usable rows, and the planes' shape.

    The shape, (planes, bytes of a plane), is the least that holds every component.
    """
    doubles = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    whole = F.transform("embedding", lambda x: F.floor(x * SCALE))
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < LARGEST / SCALE, F.lit(False)))
    usable = doubles.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & fits)
    usable = usable.select("vec_id", "label", whole.cast("array<int>").alias("numbers"))
    size = usable.agg(
        F.max(F.size("numbers")), F.max(F.array_max("numbers")), F.min(F.array_min("numbers")),
    ).first()
    length, highest, lowest = (int(v or 0) for v in size)
    shape = (max(highest, -lowest - 1).bit_length() + 1, max(1, -(-length // 8)))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["numbers"]
            sizes = np.diff(lists.offsets.to_numpy())
            numbers = np.zeros((len(batch), shape[1] * 8), np.int32)
            numbers[np.arange(numbers.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
            planes = bit_planes(numbers, shape[0])
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array([p.tobytes() for p in planes], pa.binary())],
                names=["vec_id", "label", "planes"],
            )

    kinds = [f"{c} {usable.schema[c].dataType.simpleString()}" for c in ("vec_id", "label")]
    return usable.mapInArrow(packed, f"{', '.join(kinds)}, planes binary"), shape


def _compared(
    anchors: DataFrame, vectors: DataFrame, by: Column, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
) -> DataFrame:
    """``compare`` applied to every block of anchors with every block of vectors that have the same ``by``."""
    # New names for the columns of one side: both may come from the same table.
    anchors = anchors.select(by.alias("place"), *(F.col(c).alias(c) for c in anchors.columns))
    vectors = vectors.select(by.alias("place"), *vectors.columns)

    def blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
        return rows.groupBy("place").agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    grid = blocks(anchors, BLOCK_ANCHORS, "a_blocks").join(blocks(vectors, BLOCK_VECTORS, "v_blocks"), "place")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row goes to one of its side's blocks, once for every block of the other side."""
        mine = F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
        return rows.join(grid, "place").select(*rows.columns, mine, every)

    keys = ["place", "a_blocks", "v_blocks"]
    pairs = dealt(anchors, "a_blocks", "v_blocks").groupBy(keys).cogroup(dealt(vectors, "v_blocks", "a_blocks").groupBy(keys))
    return pairs.applyInArrow(compare, schema)


def _block_scores(anchors: pa.Table, vectors: pa.Table, shape: tuple[int, int]) -> Iterator[tuple[int, np.ndarray]]:
    """Each anchor's row number and its scores with all vectors."""
    planes = _planes(vectors["planes"], shape)
    for start in range(0, len(anchors), ANCHORS_AT_ONCE):
        part = anchors["planes"].slice(start, ANCHORS_AT_ONCE)
        found = scores(planes, subset_sums(whole_numbers(_planes(part, shape))))
        for row, column in enumerate(found.T, start):
            yield row, np.ascontiguousarray(column)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
    least_percent: int = 30, most_percent: int = 90,
) -> DataFrame:
    """The best-scoring rows of other labels for each anchor and each of its positives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; anchors are its rows that
    ``is_anchor`` (on ``vec_id`` or ``label``) picks. A score is the inner product of
    two vectors whose components are multiplied by ``SCALE`` and rounded down. An
    anchor's positives are its first rows of the same label. Negatives score between
    ``least_percent`` and ``most_percent`` of what the positive does. The higher
    score comes first, ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows without id or label, null vectors
    and those with null, not finite or huge components (``LARGEST``) take no part. Short vectors
    are filled up with zeros. Of rows with the same id one counts: the one with the
    smallest label, then the smallest bytes. Other columns are ignored.
    """
    packed, shape = packed_vectors(vectors)
    one = packed.groupBy("vec_id").agg(F.min(F.struct("label", "planes")).alias("row")).select("vec_id", "row.*")
    folder = new_work_dir(vectors.sparkSession, "hard-negatives")
    packed = write_stage(one, f"{folder}/packed")
    anchors = packed.where(is_anchor)
    ids = packed.schema["vec_id"].dataType.simpleString()

    def nearest_alike(asked: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        names, own, found = rows["vec_id"].to_numpy(), asked["vec_id"].to_numpy(), []
        for anchor, values in _block_scores(asked, rows, shape) if len(rows) else ():
            at = _first(values, names != own[anchor], positives)
            found.append((np.full(len(at), own[anchor]), names[at], values[at]))
        return _table(found, ["anchor_id", "positive_id", "positive_score"], own.dtype)

    alike = _compared(anchors, packed, F.col("label"), nearest_alike, f"anchor_id {ids}, positive_id {ids}, positive_score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = alike.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    lists = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("positive_scores")
    )
    asking = write_stage(anchors.join(lists, "vec_id"), f"{folder}/positives")

    def nearest_others(asked: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        names, own, found = rows["vec_id"].to_numpy(), asked["vec_id"].to_numpy(), []
        labels, kinds = rows["label"].to_numpy(), asked["label"].to_numpy()
        wanted = list(zip(asked["positive_ids"].to_pylist(), asked["positive_scores"].to_pylist()))
        for anchor, values in _block_scores(asked, rows, shape) if len(rows) else ():
            other = labels != kinds[anchor]
            for positive, score in zip(*wanted[anchor]):
                within = other & (100 * values >= least_percent * score) & (100 * values <= most_percent * score)
                at = _first(values, within, negatives)
                size = len(at)
                found.append((np.full(size, own[anchor]), np.full(size, positive), names[at], np.full(size, score), values[at]))
        return _table(found, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"], own.dtype)

    others = _compared(
        asking, packed, F.lit(0), nearest_others,
        f"anchor_id {ids}, positive_id {ids}, negative_id {ids}, positive_score long, negative_score long",
    )
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = others.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _table(found: list[tuple[np.ndarray, ...]], names: list[str], ids: np.dtype) -> pa.Table:
    kinds = [np.int64 if name.endswith("score") else ids for name in names]
    columns = list(zip(*found)) or [()] * len(names)
    return pa.table({n: np.concatenate([np.empty(0, k), *c]).astype(k) for n, k, c in zip(names, kinds, columns)})
