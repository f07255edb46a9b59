"""Connected components of a graph kept as a table of links.

Alternates two steps until nothing changes: every node hands its larger
neighbours (large-star), then its smaller ones (small-star), to the smallest
node it knows. Each step is a grouped minimum and a join, so no component is
ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollkeep.llm.stored import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _step(links: DataFrame, large: bool) -> DataFrame:
    sides = _both_ways(links) if large else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = stored(sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "components")
    joined = sides.join(least.hint("merge"), "a")
    moved = joined.where("b > a" if large else "b < a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not large:
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def _only_stars(links: DataFrame) -> bool:
    """Whether every node is either a centre or linked to one smaller centre."""
    seen = links.groupBy("a").agg(F.count("*").alias("n"), F.min("b").alias("b"))
    centres = links.select(F.col("b").alias("a")).distinct()
    return seen.where("n > 1 OR b > a").isEmpty() and seen.join(centres.hint("merge"), "a", "left_semi").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node of ``links`` (a, b).

    Nodes appear only if a link names them. Links with a null end are ignored.
    """
    links = stored(links.select("a", "b").where("a != b").distinct(), "components")
    while not _only_stars(links):
        links = stored(_step(_step(links, large=True), large=False), "components")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
