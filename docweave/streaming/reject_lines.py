"""Validate transaction lines as they stream in; quarantine the bad ones."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from docweave.plans.bank import TRANS
from docweave.session import fresh_path
from docweave.sources.delimited import REJECTS_SCHEMA, TableSpec, parse_lines
from docweave.streaming.common import (
    commit_batch,
    create_tables,
    read_committed,
    read_stream,
    run_to_completion,
    write_batch,
)


def append_line_batch(spark: SparkSession, root: str, spec: TableSpec, batch: DataFrame, batch_id: int) -> None:
    """Type one batch of raw lines: good rows to ``root/<table>``, malformed
    lines to ``root/quarantine``; then commit the batch."""
    lines = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        loaded = parse_lines(lines, spec)
        write_batch(loaded.good, f"{root}/{spec.name}", batch_id)
        write_batch(loaded.rejects, f"{root}/quarantine", batch_id)
        commit_batch(spark, root, batch_id)
    finally:
        lines.unpersist()


def load_line_stream(
    spark: SparkSession,
    spec: TableSpec,
    source_folder: str,
    root: str,
    checkpoint: str,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Type every line of export ``spec`` arriving in ``source_folder``."""
    create_tables(spark, root, {spec.name: spec.schema, "quarantine": REJECTS_SCHEMA})
    stream = read_stream(spark, source_folder, "line STRING", pattern, max_files_per_trigger=max_files_per_trigger)
    run_to_completion(stream, lambda df, i: append_line_batch(df.sparkSession, root, spec, df, i), checkpoint)


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The committed quarantined lines with their reasons."""
    return read_committed(spark, root, "quarantine", REJECTS_SCHEMA).select("line", "reason")


def stream_reject_lines(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Stream the transaction export in ``base``; return the quarantine."""
    root = root or fresh_path(spark, "transaction-stream")
    load_line_stream(spark, TRANS, base, root, f"{root}/_checkpoint", pattern=f"{TRANS.name}.parquet")
    return quarantine(spark, root)
