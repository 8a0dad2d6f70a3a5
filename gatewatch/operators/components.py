"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewatch.session import written


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns ``a`` and ``b``) with the smallest id that it reaches.

    Ids may be numbers or texts; texts are ordered by code point.
    Returns ``id`` and ``component``. Links are rewired in turns: each node hands the smallest node it knows to
    its larger neighbours, then to its smaller ones, until every component is a star around
    its smallest node. The number of turns grows with the logarithm of the longest path.
    Nodes without links are not returned.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        hubs = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("hub"))
        large = both.where("b > a").join(hubs, "a").select(F.col("b").alias("a"), F.col("hub").alias("b"))
        large = written(large.distinct(), "large-stars")
        hubs = large.groupBy("a").agg(F.min("b").alias("hub"))
        small = large.join(hubs, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("hub").alias("b"))
        edges = written(small.where("a <> b").distinct(), "small-stars")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            nodes = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
            return nodes.union(edges.select("b", "b").distinct())
        before = after
