"""Joins with lookup tables in which single keys may hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collabscope.sources.tables import LOOKUP_ROW_LIMIT

# Tasks that the rows of a heavy key are dealt to, and the most keys that are treated so.
HEAVY_TASKS = 32
HEAVY_KEYS = 256


def heavy_keys(rows: DataFrame, keys: Sequence[str], tasks: int = HEAVY_TASKS) -> list[int]:
    """Hashes of the keys that hold more than one in ``tasks * 4`` of the rows; there are at most that many.

    A sketch of bounded size finds them in one pass. It counts a little too much or
    too little; that changes how rows are dealt, not what the join gives.
    """
    top = F.expr(f"approx_top_k(__key, {min(HEAVY_KEYS, tasks * 4)}, {HEAVY_KEYS * 16})")
    found, total = rows.select(F.xxhash64(*keys).alias("__key")).agg(top, F.count("*")).first()
    return [item["item"] for item in found or [] if item["count"] * tasks * 4 > total]


def deal_heavy_keys(rows: DataFrame, lookup: DataFrame, keys: Sequence[str], tasks: int = HEAVY_TASKS) -> tuple[DataFrame, DataFrame]:
    """Both tables with ``__part``: rows of a heavy key have one of ``tasks`` parts, its lookup row has each."""
    heavy = F.xxhash64(*keys).isin(heavy_keys(rows, keys, tasks))
    part = F.when(heavy, F.pmod(F.xxhash64(*rows.columns), F.lit(tasks))).otherwise(0).cast("int")
    parts = F.explode(F.sequence(F.lit(0), F.when(heavy, tasks - 1).otherwise(0)))
    return rows.withColumn("__part", part), lookup.withColumn("__part", parts)


def join_lookup(rows: DataFrame, lookup: DataFrame, keys: Sequence[str], limit: int = LOOKUP_ROW_LIMIT) -> DataFrame:
    """``rows`` left-joined with ``lookup``, which has each key once.

    A lookup table of up to ``limit`` rows is broadcast. A larger one is joined by
    shuffles, with heavy keys dealt to several tasks; ``rows`` are then read twice.
    """
    if lookup.count() <= limit:
        return rows.join(F.broadcast(lookup), list(keys), "left")
    dealt, copied = deal_heavy_keys(rows, lookup, keys)
    return dealt.join(copied, [*keys, "__part"], "left").drop("__part")
