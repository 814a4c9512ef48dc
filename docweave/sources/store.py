"""Where documents and tables are written: collections and warehouse tables.

A :class:`Target` names a Spark data source: a format, its options, and a
folder path or a catalog table.  File formats (JSON Lines, Parquet) are the
defaults and are what the tests exercise.  Any other Spark connector, such as
a document-store or warehouse connector on the cluster's classpath, is used
by passing its format name and options through unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from docweave.session import cut_lineage


@dataclass(frozen=True)
class Target:
    """A collection or table to write to or read from.

    ``path`` is a folder for file formats; ``table`` a catalog table name
    (``database.table``) used instead of a path; ``options`` are passed to
    the writer and the reader as they are.
    """

    format: str = "parquet"
    path: str | None = None
    table: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)


def collection(root: str, database: str, name: str, fmt: str = "json", **options: str) -> Target:
    """A document collection ``database.name``.

    With a file format it is the folder ``root/database/name``.  With a
    document-store connector, ``root`` is passed as the connection URI and
    the database and collection as options.
    """
    if fmt in ("json", "parquet", "orc", "avro"):
        return Target(format=fmt, path=f"{root.rstrip('/')}/{database}/{name}", options=dict(options))
    merged = {"connection.uri": root, "database": database, "collection": name, **options}
    return Target(format=fmt, options=merged)


def warehouse_table(root: str, dataset: str, name: str, fmt: str = "parquet", catalog: bool = False) -> Target:
    """A warehouse table ``dataset.name``: a folder under ``root``, or with
    ``catalog`` the session catalog table of that name."""
    if catalog:
        return Target(format=fmt, table=f"{dataset}.{name}")
    return Target(format=fmt, path=f"{root.rstrip('/')}/{dataset}/{name}")


def majority_acknowledged(target: Target) -> Target:
    """``target`` with writes acknowledged by a majority of replicas.

    For a document-store connector this is its write-concern option; for
    files the job commit already makes the write durable before it returns.
    """
    if target.format in ("json", "parquet", "orc", "avro"):
        return target
    return Target(target.format, target.path, target.table, {**target.options, "writeConcern.w": "majority"})


def _writer(df: DataFrame, target: Target, mode: str):
    writer = df.write.format(target.format).mode(mode)
    for key, value in target.options.items():
        writer = writer.option(key, value)
    return writer


def _create_dataset(df: DataFrame, target: Target) -> None:
    """Create the dataset that a named table belongs to, if it is missing."""
    dataset, _, _ = target.table.rpartition(".")
    if dataset:
        df.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS {dataset}")


def append(df: DataFrame, target: Target) -> None:
    """Append ``df``'s rows to ``target``.  A rerun appends again: nothing
    is replaced and no id is generated by this job."""
    writer = _writer(df, target, "append")
    if target.table:
        _create_dataset(df, target)
        writer.saveAsTable(target.table)
    elif target.path:
        writer.save(target.path)
    else:
        writer.save()


def replace(df: DataFrame, target: Target, isolate: bool = False) -> None:
    """Create ``target`` if missing and replace all of its rows by ``df``.

    Writing the same rows twice leaves one copy; writing no rows leaves the
    table empty with its schema.  With ``isolate`` the rows are first
    materialised in the checkpoint folder, which is needed when ``df`` reads
    the very table it replaces.
    """
    if isolate:
        df = cut_lineage(df)
    writer = _writer(df, target, "overwrite")
    if target.table:
        _create_dataset(df, target)
        writer.saveAsTable(target.table)
    elif target.path:
        writer.save(target.path)
    else:
        writer.save()


def read(spark: SparkSession, target: Target, schema: T.StructType | str | None = None) -> DataFrame:
    """Read ``target`` back, with a declared schema when given."""
    if target.table:
        return spark.table(target.table)
    reader = spark.read.format(target.format)
    if schema is not None:
        reader = reader.schema(schema)
    for key, value in target.options.items():
        reader = reader.option(key, value)
    return reader.load(target.path) if target.path else reader.load()
