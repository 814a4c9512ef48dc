"""Data-quality summaries over loaded exports and their rejects."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reject_report(rejects: DataFrame) -> DataFrame:
    """Rejected lines counted per ``source`` and ``reason``."""
    return rejects.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("lines"))


def duplicate_keys(tables: Mapping[str, DataFrame], key: Mapping[str, str]) -> DataFrame:
    """Ids held by more than one row, per table.

    ``tables`` maps a source name to rows that carry the raw ``line`` next to
    their typed columns; ``key[source]`` names the id column.  One row per
    (source, id) held by two rows or more: ``rows`` counts them and
    ``variants`` counts their distinct raw lines (1 means exact repeats).
    Lines are counted by a 128-bit hash, before anything is shuffled.
    """
    lines = [df.select(F.lit(source).alias("source"), F.col(key[source]).alias("id"), F.md5("line").alias("line")) for source, df in tables.items()]
    counted = reduce(DataFrame.unionByName, lines).groupBy("source", "id", "line").agg(F.count("*").alias("rows"))
    return counted.groupBy("source", "id").agg(F.sum("rows").alias("rows"), F.count("*").alias("variants")).where("rows > 1")


def approx_distinct_ids(tables: Mapping[str, DataFrame], key: Mapping[str, str], rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct ids per table, by HyperLogLog++ sketches
    merged across partitions (``rsd`` is the relative standard deviation)."""
    parts = [
        df.agg(F.approx_count_distinct(key[source], rsd).cast("bigint").alias("distinct_ids")).select(
            F.lit(source).alias("source"), "distinct_ids"
        )
        for source, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)
