"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.storage import stored


def _distinct(edges: DataFrame) -> DataFrame:
    return edges.filter("a <> b").distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node either points to one other or is only pointed to."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(edges.select("b", F.lit(0), F.lit(1))).groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ends.filter("up > 1 or up = 1 and down = 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) is connected with.

    Returns ``node`` and ``component`` for every node but those that are their
    component's smallest.  Large-star and small-star steps take turns until each
    component is a star; a node's neighbours are never gathered, only their
    smallest is known.
    """
    now = stored(_distinct(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))))
    while not _are_stars(now):
        # Larger neighbours of a node point to the smallest of its neighbourhood.
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = _distinct(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        # Smaller neighbours of a node, and the node, point to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        joined = large.join(least, "a")
        now = stored(_distinct(joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
