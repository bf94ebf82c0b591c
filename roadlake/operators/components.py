"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.sources.tables import stored


def digest(links: DataFrame) -> tuple:
    """A few numbers that change when the table of links does."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """Find the smallest node that each node of ``links`` (a, b) can reach: node, component.

    Nodes can be of any type that sorts. Each round connects a node's larger neighbours, then its
    smaller ones, to the smallest node near it, until every node is linked to its component's
    smallest; the number of rounds grows with the logarithm of the longest path. Nulls and links
    from a node to itself don't count. No step gathers a node's neighbours, however many it has.
    """
    links = (links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    links = stored(links)
    before = digest(links)
    while True:
        both = links.union(links.select("b", "a"))
        near = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        links = both.where("b > a").join(near, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        near = links.groupBy("a").agg(F.min("b").alias("low"))
        links = stored(links.join(near, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .union(near.select("a", "low")).distinct())
        now = digest(links)
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = now
