"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlens.llm.storage import stored


def _towards_least(edges: DataFrame) -> DataFrame:
    """Links the larger neighbours of each node to its least neighbour."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least"))
    least = least.select("high", F.least("high", "least").alias("least"))
    larger = both.where("low > high").join(least, "high")
    return larger.select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()


def _lowered(edges: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the least of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    others = edges.join(least, "high").where("low != least").select(F.col("low").alias("high"), "least")
    return others.unionByName(least).withColumnRenamed("least", "low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node reached) of every node in
    ``links`` (``low``, ``high``).

    Alternates the two steps of the star algorithm (Kiveris et al., 2014) until
    every component is a star around its least node, which takes a number of
    rounds that is logarithmic in the graph's size. Links never leave the
    executors; each round is written to the checkpoint folder.
    """
    edges = links.select(F.greatest("low", "high").alias("high"), F.least("low", "high").alias("low"))
    edges = stored(edges.where("low != high").distinct())
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")))
    before, now = None, edges.select(mark).first()
    while now != before:
        edges = stored(_lowered(_towards_least(edges)))
        before, now = now, edges.select(mark).first()
    nodes = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.unionByName(edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
