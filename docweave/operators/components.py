"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.session import cut_lineage


def _rewire(edges: DataFrame, larger: bool) -> DataFrame:
    """Point every node's larger (or its smaller) neighbours at the smallest
    node next to it."""
    both = edges.union(edges.select("b", "a"))
    if not larger:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = both.groupBy("a").agg(F.min("b").alias("low"))
    lowest = lowest.select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
    joined = both.join(lowest, both["a"] == lowest["node"])
    moved = joined.where(F.col("b") > F.col("a")) if larger else joined
    out = moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not larger:
        out = out.union(lowest.select("node", "low"))
    return out.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(a, b)`` with the smallest node it reaches.

    Returns ``node, component`` for the nodes that have an edge to another
    node.  Edges are rewired towards the smallest node, first from each node's
    larger neighbours and then from its smaller ones, until every component is
    a star.  The number of passes grows with the logarithm of the longest
    chain, and no node's neighbours are ever gathered in one row.
    """
    edges = cut_lineage(edges.select("a", "b").where(F.col("a") != F.col("b")))
    before = None
    while True:
        edges = cut_lineage(_rewire(_rewire(edges, larger=True), larger=False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
