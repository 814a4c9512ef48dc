"""Tables kept in buckets of a text key, so that merging new rows rewrites only
the buckets they fall into.

Buckets are partition folders.  Any reader of partitioned Parquet can read the
tables; :func:`read_keyed` leaves the bucket column out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.session import cut_lineage
from docweave.sources.store import Target

BUCKET = "bucket"
# Part of the tables' layout: changing it needs every table written anew.
BUCKETS = 256


def _dealt(rows: DataFrame, key: str) -> DataFrame:
    """Rows with their bucket, dealt out so that each bucket is one file
    unless it is large."""
    return rows.withColumn(BUCKET, F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")).hint("rebalance", BUCKET)


def replace_keyed(rows: DataFrame, target: Target, key: str = "customerid") -> None:
    """Create the table if it is missing and replace all of its rows."""
    _dealt(rows, key).write.mode("overwrite").partitionBy(BUCKET).parquet(target.path)


def read_keyed(spark: SparkSession, target: Target, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(target.path).select(*schema.names)


def merge_keyed(rows: DataFrame, keys: DataFrame, target: Target, key: str = "customerid") -> int:
    """Replace the rows of all ``keys`` (a table with column ``key``) by
    ``rows`` and return the number of buckets written.  Keys without rows lose
    theirs; the files of other buckets are not touched."""
    spark = rows.sparkSession
    table = spark.read.parquet(target.path)
    if BUCKET not in table.columns:
        raise ValueError(f"the table is not kept in buckets: {target.path}")
    keys = keys.select(key).distinct()
    touched = [r[0] for r in keys.select(F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")).distinct().collect()]
    current = table.where(F.col(BUCKET).isin(touched)).select(*rows.columns)
    merged = cut_lineage(_dealt(current.join(keys, key, "left_anti").unionByName(rows), key), "merged")
    merged.hint("rebalance", BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(target.path)
    filled = {r[0] for r in merged.select(BUCKET).distinct().collect()}
    for bucket in set(touched) - filled:
        merged.drop(BUCKET).limit(0).write.mode("overwrite").parquet(f"{target.path}/{BUCKET}={bucket}")
    return len(touched)
