"""Connected components of a link table, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguestat.session import shared_dir


def connected_components(links: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node in ``links``: the smallest node it reaches.

    Each step hangs a node's larger neighbours, then its smaller ones, from
    the smallest node around it.  Long chains fold up in a number of steps
    that grows with the logarithm of their length, so there is no cap on
    steps.  Neighbour lists are never collected: a step is two ``min``
    aggregates and their joins, and its edges are checkpointed to the shared
    folder.  Null ends and links of a node to itself are ignored.
    """
    shared_dir(links.sparkSession)
    edges = _oriented(links.select(F.col(src).alias("node"), F.col(dst).alias("parent"))).checkpoint(eager=True)
    while not _is_star_forest(edges):
        both = edges.unionByName(edges.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
        nearest = both.groupBy("node").agg(F.min("parent").alias("low"))
        raised = (both.join(nearest, "node").filter(F.col("parent") > F.col("node"))
                  .select(F.col("parent").alias("node"), F.least("node", "low").alias("parent")).distinct())
        lowest = raised.groupBy("node").agg(F.min("parent").alias("low"))
        lowered = raised.join(lowest, "node").select(F.col("parent").alias("node"), F.col("low").alias("parent"))
        edges = _oriented(lowered.unionByName(lowest.withColumnRenamed("low", "parent"))).checkpoint(eager=True)
    roots = edges.select(F.col("parent").alias("node")).distinct()
    return edges.withColumnRenamed("parent", "component").unionByName(
        roots.select("node", F.col("node").alias("component")))


def _oriented(edges: DataFrame) -> DataFrame:
    """Each edge once, from the larger node to the smaller."""
    return (edges.filter(F.col("node") != F.col("parent"))
            .select(F.greatest("node", "parent").alias("node"), F.least("node", "parent").alias("parent")).distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every node hangs from one parent that hangs from nothing."""
    ends = edges.select("node", F.lit(1).alias("hangs"), F.lit(0).alias("holds")).unionByName(
        edges.select(F.col("parent").alias("node"), F.lit(0).alias("hangs"), F.lit(1).alias("holds")))
    roles = ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return roles.filter((F.col("hangs") > 1) | ((F.col("hangs") > 0) & (F.col("holds") > 0))).isEmpty()
