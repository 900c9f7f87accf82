"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: columns ``node``, ``root``.

    ``edges`` has columns ``a`` and ``b``, in any order and with repeats.
    Every round points each node's larger neighbours, then its smaller ones,
    at the smallest node around it, until only stars remain.  Both steps are
    an aggregate and a join, so a node with very many edges is combined
    before the shuffle and split by the skew join.
    """
    ordered = edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    stars, before = stored(ordered.distinct(), "stars"), None
    while (state := _state(stars)) != before:
        before = state
        both = stars.union(stars.select("root", "node"))
        smallest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        larger = both.where("root > node").join(smallest, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        smallest = larger.groupBy("node").agg(F.min("root").alias("least"))
        others = larger.join(smallest, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        stars = stored(others.union(smallest).distinct(), "stars")
    return stars.union(stars.select("root", "root").distinct())


def _state(stars: DataFrame) -> tuple:
    """Count and checksum of the edges."""
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
