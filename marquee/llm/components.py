"""Connected components of a graph of any size, by links that are tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import stored


def connected(links: DataFrame, name: str) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the smallest node that it is connected to.

    Alternates two steps until nothing changes: every node passes its larger neighbours
    to its smallest one, then every node does so with its smaller ones. Long chains
    halve with each round, links never grow in number, and a node with very many links
    costs its smallest neighbour only partial minima. Nodes are longs.
    """
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, name), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("m")).select("of", F.least("of", "m").alias("m"))
        large = both.filter("b > a").join(least, F.col("a") == F.col("of")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        least = large.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("m"))
        small = large.join(least, F.col("a") == F.col("of"))
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b").union(least.select("of", "m")).distinct()
        edges = stored(small, name)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        before = now
