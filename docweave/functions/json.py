"""Records to JSON document text and back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def rows_to_json(df: DataFrame, columns: list[str] | None = None) -> Column:
    """Each row as one JSON object text, keys in column order.

    NULL fields are omitted, while empty strings, empty lists and empty
    records are kept; nested records and lists are written as JSON objects
    and arrays.
    """
    names = columns or df.columns
    return F.to_json(F.struct(*[F.col(c) for c in names]))


def json_to_rows(df: DataFrame, column: str, schema: T.StructType) -> DataFrame:
    """Parse JSON object texts in ``column`` into the columns of ``schema``.

    Keys map to the columns of the same name; missing keys give NULL and
    unknown keys are ignored.  Integers are read into the declared width.
    """
    parsed = F.from_json(F.col(column), schema)
    return df.select(parsed.alias("_doc")).select(*[F.col("_doc")[f.name].alias(f.name) for f in schema.fields])
