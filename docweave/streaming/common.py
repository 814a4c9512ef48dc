"""Building blocks for exactly-once streaming loads into file tables.

Structured Streaming runs each micro-batch through ``foreachBatch`` and
records its progress in a checkpoint folder; after a stop, the next run
replays the last unfinished batch with the same batch id.  The writers here
make that replay harmless: every batch writes into its own ``_batch``
partition with dynamic partition overwrite, so a replay replaces its earlier
partial output instead of adding to it.  A batch is recorded in a
``_commits`` table after all of its tables are written, and readers only see
committed batches, so a batch's rows appear in every table or in none.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "_batch"
COMMITS = "_commits"


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType | str,
    pattern: str | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Files arriving in ``folder`` as a stream: all of them, or with
    ``pattern`` those of the tables it names.

    A table may be one file or a folder of part files.  A stream's path must
    be a folder or a pattern, so a plain name is turned into a pattern that
    matches only itself.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if pattern:
        exact = pattern if any(c in pattern for c in "*?[{") else f"{pattern[:-1]}[{pattern[-1]}]"
        folder = f"{folder.rstrip('/')}/{exact}"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as batch ``batch_id`` of the table at ``path``, replacing
    whatever an earlier attempt of the same batch wrote."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def commit_batch(spark: SparkSession, root: str, batch_id: int) -> None:
    """Record batch ``batch_id`` as complete."""
    write_batch(spark.range(1).select(F.lit(True).alias("done")), f"{root}/{COMMITS}", batch_id)


def create_tables(spark: SparkSession, root: str, schemas: Mapping[str, T.StructType]) -> None:
    """Make sure every table and the commit table exist, possibly empty."""
    for name, schema in {**schemas, COMMITS: T.StructType([T.StructField("done", T.BooleanType())])}.items():
        empty = spark.createDataFrame([], schema).withColumn(BATCH, F.lit(None).cast("bigint"))
        empty.write.mode("append").partitionBy(BATCH).parquet(f"{root}/{name}")


def read_committed(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """The rows of table ``name`` written by committed batches."""
    with_batch = T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())])
    rows = spark.read.schema(with_batch).parquet(f"{root}/{name}")
    commits = spark.read.schema(f"done BOOLEAN, {BATCH} BIGINT").parquet(f"{root}/{COMMITS}").select(BATCH)
    return rows.join(commits, BATCH, "left_semi")


def run_to_completion(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
) -> None:
    """Process everything available now, batch by batch, then stop.

    Progress is kept in ``checkpoint``; a later run with the same checkpoint
    resumes after the last completed batch.
    """
    query = (
        stream.writeStream.foreachBatch(handle_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
