"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``; a component is named by its smallest id.

    Every round hangs each node, and all its larger neighbours, on the smallest
    node it can see, until only stars around the smallest ids remain.  Links are
    counted and joined, never gathered, and each round is checkpointed.
    """
    edges = _directed(links).checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        hung = both.where("other > node").join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
        hung = _directed(hung)
        # Below each node: tie its smaller neighbours and itself to the smallest of them.
        least = hung.groupBy("a").agg(F.min("b").alias("least"))
        tied = hung.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = _directed(tied).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    stars = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())


def _directed(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller id, without self-links."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
