"""Splitting nested documents into flat, keyed tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def extract_root(df: DataFrame, key: Column, columns: Sequence[str | Column], key_name: str) -> DataFrame:
    """One row per document: the parent key, then root ``columns``."""
    return df.select(key.alias(key_name), *columns)


def flatten_struct(df: DataFrame, key: Column, path: str, key_name: str) -> DataFrame:
    """One row per document: the parent key, then the fields of record ``path``
    (NULL fields when the record is NULL)."""
    return df.select(key.alias(key_name), F.col(f"{path}.*"))


def unnest_array(df: DataFrame, key: Column, path: str, key_name: str) -> DataFrame:
    """One row per element of list ``path``, carrying the parent key.

    An empty or NULL list gives no row; no position is kept.
    """
    return df.select(key.alias(key_name), F.inline(F.col(path)))


def conform(df: DataFrame, schema: T.StructType, conversions: Mapping[str, Column] | None = None) -> DataFrame:
    """Fit ``df`` to a declared table ``schema``: exactly its column names,
    order and types.  ``conversions`` gives the expression for a column
    that needs more than a cast (for example an instant written as text)."""
    conversions = conversions or {}
    return df.select(
        *[conversions.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def fan_out(df: DataFrame, outputs: Mapping[str, Callable[[DataFrame], DataFrame]]) -> dict[str, DataFrame]:
    """Derive several tables from one input: ``outputs`` maps a table name
    to a function of ``df``.  Materialise ``df`` first (for example with a
    checkpoint) when the tables are written by separate jobs, so that the
    input is read once."""
    return {name: build(df) for name, build in outputs.items()}
