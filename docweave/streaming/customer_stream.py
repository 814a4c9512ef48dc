"""Keep the three customer tables current from a stream of documents."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from docweave.plans import insurance as I
from docweave.session import fresh_path
from docweave.streaming.common import (
    commit_batch,
    create_tables,
    read_committed,
    read_stream,
    run_to_completion,
    write_batch,
)

REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("customerid", T.StringType()),
        T.StructField("doc", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
SCHEMAS = {**I.TABLE_SCHEMAS, "rejects": REJECTS_SCHEMA}


def append_customer_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    """Split one batch of raw documents into the three tables and the rejects.

    The batch is decoded once and kept while the four outputs are written;
    the batch is then committed, which makes its rows visible everywhere.
    """
    decoded = I.decode_documents(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = I.valid(decoded)
        for name, build in I.TABLE_BUILDERS.items():
            write_batch(build(good), f"{root}/{name}", batch_id)
        write_batch(I.invalid(decoded), f"{root}/rejects", batch_id)
        commit_batch(spark, root, batch_id)
    finally:
        decoded.unpersist()


def load_customer_stream(
    spark: SparkSession,
    source_folder: str,
    root: str,
    checkpoint: str,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append every document arriving in ``source_folder`` to the tables
    under ``root``, with progress kept in ``checkpoint``."""
    create_tables(spark, root, SCHEMAS)
    stream = read_stream(spark, source_folder, "doc STRING", pattern, max_files_per_trigger=max_files_per_trigger)
    run_to_completion(stream, lambda df, i: append_customer_batch(df.sparkSession, root, df, i), checkpoint)


def customer_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The committed rows of table ``name`` (``customers``, ``addresses``,
    ``policies`` or ``rejects``)."""
    return read_committed(spark, root, name, SCHEMAS[name]).select(*SCHEMAS[name].names)


def stream_customer_tables(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Stream the ``policy_docs`` collection export in ``base`` into the three
    tables and return the final policies table."""
    root = root or fresh_path(spark, "customer-stream")
    load_customer_stream(spark, base, root, f"{root}/_checkpoint", pattern="policy_docs.parquet")
    return customer_table(spark, root, "policies")
