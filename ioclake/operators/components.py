"""Connected components of links between ids of any type that has an order, by repeated joins of the links alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ioclake.tables import write_table


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes of ``links`` (a, b).

    Each round first ties every larger neighbour of a node to the smallest node
    near it, then every node to its own smallest neighbour, until all links are
    stars.  The rounds grow with the logarithm of the longest chain.  Every
    round is written to the shared folder, so a lost executor repeats one round
    at most.  Joins on a node with very many links are split by adaptive execution.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = write_table(links.where("a <> b").select(larger, smaller).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        near = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        tied = both.join(near, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        tied = write_table(tied.where("a <> b").distinct(), "links")
        least = tied.groupBy("a").agg(F.min("b").alias("least"))
        own = tied.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        edges = write_table(own.select(larger, smaller).union(least.select("a", F.col("least").alias("b"))).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select("b", "b").distinct())
