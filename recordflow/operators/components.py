"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked item with the smallest item it is connected to.

    ``links`` has the columns ``a`` and ``b`` (any ordered type; null ends are ignored).
    Returns ``item`` and ``component`` for each item that has a link, the smallest
    included. In turns, every item's larger and smaller neighbours are attached to its
    smallest neighbour until nothing changes, which takes a number of passes about
    logarithmic in the size of the largest component. Each pass is checkpointed.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        edges = smaller.distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    members = edges.select(F.col("a").alias("item"), F.col("b").alias("component"))
    return members.unionByName(edges.select(F.col("b").alias("item"), F.col("b").alias("component")).distinct())
