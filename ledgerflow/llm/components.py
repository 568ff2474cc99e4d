"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import stored


def _contract(links: DataFrame, larger_only: bool) -> DataFrame:
    """Attach the neighbours of every node to its smallest neighbour (or itself)."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    lowest = lowest.withColumn("low", F.least("a", "low"))
    moved = links.join(lowest, "a")
    if larger_only:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
        lowest.select("a", F.col("low").alias("b"))).where("a <> b")


def components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable) for every node with an edge.

    ``edges`` has columns ``a`` and ``b``; direction, loops and repeats do not matter. Each round writes
    its edges to the shared checkpoint folder. The graph becomes one star per component after a number of
    rounds that grows with the logarithm of the longest path; no node's neighbours are ever gathered.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _contract(both, larger_only=True).where("a <> b").distinct()
        links = stored(_contract(large, larger_only=False).distinct(), "links")
