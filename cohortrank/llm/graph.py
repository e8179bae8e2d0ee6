"""Connected components of an edge table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cohortrank.session import cut_lineage


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges(a, b)``; root is the smallest node that can be reached.

    Each step hangs the neighbours of a node on the smallest of them, first the larger
    neighbours, then the smaller ones, until the edges form stars. The number of steps
    grows with the logarithm of the longest path. Steps are written to the checkpoint
    folder. Edges with a null end and edges from a node to itself link nothing; such a
    self-edge still lists its node.
    """
    given = edges.where("a is not null and b is not null").select("a", "b").distinct()
    given = cut_lineage(given)
    links = given.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        links = both.join(least, "a").where("b > a and b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = links.distinct()
        least = links.groupBy("a").agg(F.min("b").alias("root"))
        near = links.join(least, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = cut_lineage(near.union(least.select("a", "root")).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    nodes = given.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return nodes.join(links.select(F.col("a").alias("node"), F.col("b").alias("root")), "node", "left").select(
        "node", F.coalesce("root", "node").alias("root")
    )
