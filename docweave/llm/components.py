"""Groups of documents connected by links, directly or in chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docweave.session import cut_lineage

SLOTS = 64


def _with_smallest(links: DataFrame) -> DataFrame:
    """``links(a, b)`` with ``low``, the smallest of ``a`` and all its ``b``.

    A document may hold a large share of all links, so each finds the smallest
    in 64 slots, which then agree on one.
    """
    slotted = links.withColumn("slot", F.pmod(F.xxhash64("b"), F.lit(SLOTS)))
    lows = slotted.groupBy("a", "slot").agg(F.min("b").alias("low"))
    lows = lows.select("a", "slot", F.least("a", F.min("low").over(Window.partitionBy("a"))).alias("low"))
    return slotted.join(lows, ["a", "slot"]).select("a", "b", "low")


def _pull_up(links: DataFrame) -> DataFrame:
    """Link each document's larger neighbours to the smallest one beside it."""
    found = _with_smallest(links.union(links.select("b", "a")))
    return found.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _pull_down(links: DataFrame) -> DataFrame:
    """Link each document and its smaller neighbours to the smallest of them."""
    found = _with_smallest(links)
    pairs = found.select(F.col("b").alias("a"), F.col("low").alias("b")).union(found.select("a", "low"))
    return pairs.where("a != b").distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """Label every document in ``links(a, b)`` with the smallest id it reaches.

    Returns ``id, component`` for documents that are linked to another.  Links
    are pulled towards the smallest id until each group is a star around it;
    the number of passes grows with the logarithm of the longest chain.
    """
    ordered = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    ordered, before = cut_lineage(ordered.distinct(), "links"), None
    while True:
        ordered = cut_lineage(_pull_down(_pull_up(ordered)), "links")
        now = ordered.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return ordered.toDF("id", "component")
        before = now
