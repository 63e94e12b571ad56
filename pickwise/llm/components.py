"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.session import work_area


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (long columns ``a`` and ``b``); the root is the component's smallest node.

    Alternates the two star operations: each node's larger neighbours, then its
    smaller ones, are hung on the smallest neighbour. The number of rounds grows
    with the logarithm of the longest chain, and no round has more edges than
    the first. Neighbours are combined before they are shuffled, so a node with
    very many edges doesn't gather in one task.
    """
    work_area(edges.sparkSession)
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while state != (state := _state(links)):
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hang(both).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.where("a != b").distinct()
        small = _hang(large)
        links = small.select(F.col("b").alias("a"), F.col("root").alias("b")).union(small.select("a", F.col("root").alias("b")))
        links = links.where("a != b").distinct().checkpoint()
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _hang(links: DataFrame) -> DataFrame:
    """Each edge with the smallest of its first node and that node's neighbours."""
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return links.join(smallest, "a")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
