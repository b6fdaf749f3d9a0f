"""Connected components of a graph whose links are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collabscope.session import ensure_checkpoint_dir


def _hook_larger(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node among it and its neighbours."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _hook_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    others = links.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return others.unionAll(lowest.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of the links (a, b).

    Two kinds of step take turns until every node has one link, to its
    component's smallest node. Each turn shortens the paths by a constant factor
    and is checkpointed. Nodes without links, and links to themselves, don't appear.
    """
    ensure_checkpoint_dir(links.sparkSession)
    now = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now = now.distinct().checkpoint()
    while True:
        several = now.groupBy("a").count().where("count > 1")
        chained = now.join(now.select(F.col("a").alias("b")), "b", "left_semi")
        if several.select("a").unionAll(chained.select("a")).isEmpty():
            break
        now = _hook_smaller(_hook_larger(now)).checkpoint()
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
