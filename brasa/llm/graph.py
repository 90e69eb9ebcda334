"""Connected components of large sparse graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasa.llm.store import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) of every linked node but the roots, from undirected ``links`` (a, b).

    The root is the smallest node. Each round hangs all larger neighbours of a node, then all
    smaller ones, on the least node it sees, until every component is a star. The number of
    edges never grows, and a hub's edges are reduced before they are shuffled.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        wide = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("least"))
        hung = wide.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(least.withColumnRenamed("least", "b").unionByName(hung).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
