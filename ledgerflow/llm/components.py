"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node that has an edge, with the smallest node it can reach.

    ``edges`` has long columns ``a`` and ``b``. Alternating large-star and
    small-star steps point every node at the smallest node it knows of, until
    nothing changes; the number of steps grows with the logarithm of the
    number of nodes. Every step works on narrow id pairs and its result is
    written to the checkpoint folder.

    Returns ``node`` and ``component``. Loops and null ids are ignored.
    """
    def undirected(pairs: DataFrame) -> DataFrame:
        both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
        return pairs.select(both.alias("e")).select("e.a", "e.b")

    def star(pairs: DataFrame, keep) -> DataFrame:
        # Link each node's neighbours, and the node, to the smallest of them.
        near = pairs.groupBy("a").agg(F.min("b").alias("low"))
        near = near.select("a", F.least("a", "low").alias("low"))
        linked = pairs.join(near, "a").where(keep).select(F.col("b").alias("a"), F.col("low").alias("b"))
        return linked.where("a <> b")

    now = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now = now.distinct().checkpoint()
    before = None
    while True:
        now = star(undirected(now), F.col("b") > F.col("a")).distinct()
        own = now.groupBy("a").agg(F.min("b").alias("b"))
        now = star(now, F.lit(True)).unionByName(own).where("a <> b").distinct().checkpoint()
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
