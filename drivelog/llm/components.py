"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivelog.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``).

    Each pass points the neighbours of every node at the smallest of them, first the larger
    neighbours and then the smaller ones, until nothing changes; that takes a number of passes
    that grows with the logarithm of the longest path. Minima are combined before the shuffle, so
    a node with very many links is no burden. Null ends and links of a node with itself are left
    out, and so are nodes without other links.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(edges, "links")
    before = None
    while (state := _state(edges)) != before:
        before = state
        both = edges.union(edges.select("b", "a"))
        edges = _towards_least(both, F.col("b") > F.col("a"))
        edges = stored(_towards_least(edges, F.lit(True)), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", F.col("b").alias("component")).distinct()
    )


def _towards_least(edges: DataFrame, which: Column) -> DataFrame:
    """Link neighbours ``b`` of each ``a``, and ``a`` itself, with the smallest node among them all."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = edges.where(which).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).where("a != b").distinct()


def _state(edges: DataFrame) -> tuple:
    """The same for equal tables of links."""
    sums = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    return tuple(sums.first())
