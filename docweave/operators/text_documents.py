"""Nested documents built as JSON text.

Where documents end up as JSON, their lists never need to exist as nested
rows.  Each child row becomes text before it is shuffled, and lists are joined
from texts: first pieces of a list, by several tasks, then the list.  A parent
with a large share of all children costs its text in memory, not an object per
child.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.functions.json import rows_to_json


def list_texts(children: Mapping[str, DataFrame], key: str, pieces: int = 16) -> DataFrame:
    """One row per ``key`` with, per child table, the JSON objects of its rows
    joined by commas; NULL where a table has no row for the key.

    All tables share one shuffle.  Rows are dealt into ``pieces`` pieces per
    key by a hash of their text, so no task joins all rows of a frequent key.
    """
    rows = [child.select(key, F.lit(name).alias("list"), rows_to_json(child).alias("text")) for name, child in children.items()]
    piece = F.pmod(F.hash("text"), F.lit(pieces)).alias("piece")
    joined = F.array_join(F.collect_list("text"), ",").alias("text")
    parts = reduce(DataFrame.unionByName, rows).groupBy(key, "list", piece).agg(joined)
    lists = [F.array_join(F.collect_list(F.when(F.col("list") == name, F.col("text"))), ",") for name in children]
    return parts.groupBy(key).agg(*[F.when(text != "", text).alias(name) for name, text in zip(children, lists)])


def with_fields(record: Column, fields: Mapping[str, Column]) -> Column:
    """The JSON object text ``record``, which must hold a field, with more
    fields at its end, given as JSON text; NULL ones are left out."""
    more = [F.coalesce(F.concat(F.lit(f',"{name}":'), text), F.lit("")) for name, text in fields.items()]
    return F.concat(record.substr(F.lit(1), F.length(record) - 1), *more, F.lit("}"))
