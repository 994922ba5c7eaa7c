"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendsight.llm.common import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row per linked node: ``node`` and ``root``, the smallest node it can reach.

    Every round points the larger neighbours of each node at its smallest neighbour, then
    does the same for the smaller ones, which at least halves long chains. Nodes with many
    links are reduced to a minimum before the shuffle, and the links never leave Spark. Links
    with a null end and links from a node to itself say nothing and are ignored.
    """
    edges = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())
    edges, before = stored(edges, "links"), None
    while True:
        n, total = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if (n, total) == before or not n:
            break
        before = (n, total)
        ends = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
        low = ends.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = ends.where("v > u").join(low, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = (large.join(least, "hi").select(F.explode(F.array(F.struct("hi", F.col("m").alias("lo")),
                                                                  F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("e"))
                 .select("e.*").where("hi != lo").distinct())
        edges = stored(small, "links")
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(
        edges.select("lo", "lo").distinct())
