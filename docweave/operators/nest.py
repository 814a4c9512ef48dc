"""Nesting tables into documents.

* :func:`collect_children` groups child rows into one list per key.
* :func:`embed_many` attaches those lists to parent rows (left join), with an
  empty list where a parent has no child.
* :func:`embed_one` attaches matching child rows as one record each (left
  join); a parent with several matches gives several rows, and one with none
  gets an empty record or NULL.
* :func:`collect_children_in_parts` cuts each key's list into numbered parts
  of bounded length, for stores that limit the size of one document.
* :func:`summarize_children` is the bounded counterpart of
  :func:`collect_children` for questions about sizes and totals only: it
  aggregates each key to one small row with partial (map-side) aggregation,
  so a hot key never builds a list.

The child is grouped or packed *before* the join, so that several child
tables never multiply each other and an unmatched side stays distinguishable
from an empty one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

EMPTY = "empty"
NULL = "null"


def _key_column(df: DataFrame, key: str | Column) -> Column:
    """A key given as a column name, a dotted path into a struct, or a Column."""
    if isinstance(key, Column):
        return key
    head, *rest = key.split(".")
    column = df[head]
    for part in rest:
        column = column[part]
    return column


def _as_list(key: str | Column | Sequence[str | Column]) -> list[str | Column]:
    """One key column or several, as a list."""
    return [key] if isinstance(key, (str, Column)) else list(key)


def empty_record(schema: T.StructType) -> Column:
    """A struct of ``schema`` whose fields are all NULL (written as ``{}``)."""
    return F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def empty_list(element: T.DataType) -> Column:
    """An empty array of ``element``."""
    return F.array().cast(T.ArrayType(element))


def collect_children(
    child: DataFrame, key: str | Sequence[str], name: str, sort: bool = False, fields: Sequence[str] | None = None
) -> DataFrame:
    """One row per distinct ``key`` (one column or several) of ``child`` with
    ``name``, the list of all child rows carrying that key as structs of their
    columns (all of them, or ``fields``).

    Repeated rows give repeated elements; lists are never empty.  With
    ``sort`` the elements are ordered by the whole struct, which makes
    documents reproducible.  Partial lists are built before the shuffle.
    """
    element = F.struct(*[F.col(c) for c in (fields or child.columns)])
    listed = F.collect_list(element)
    if sort:
        listed = F.array_sort(listed)
    return child.groupBy(*_as_list(key)).agg(listed.alias(name))


def embed_many(
    parent: DataFrame,
    child: DataFrame,
    key: str | Sequence[str],
    name: str,
    sort: bool = False,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """``parent`` with a list column ``name`` of the ``child`` rows sharing
    ``key`` (one column or several); an empty list where there are none.

    Each parent row is kept once, repeats included; child rows whose key
    matches no parent are dropped.
    """
    keys = {k: f"_child_{k}" for k in _as_list(key)}
    lists = collect_children(child, key, name, sort, fields).withColumnsRenamed(keys)
    element = lists.schema[name].dataType.elementType
    joined = parent.join(lists, reduce(and_, [parent[k] == lists[c] for k, c in keys.items()]), "left")
    return joined.select(
        *[parent[c] for c in parent.columns],
        F.coalesce(lists[name], empty_list(element)).alias(name),
    )


def embed_one(
    parent: DataFrame,
    child: DataFrame,
    parent_key: str | Column | Sequence[str | Column],
    child_key: str | Sequence[str],
    name: str,
    missing: str = EMPTY,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """``parent`` with a struct column ``name`` holding a matching ``child`` row
    (all of its columns, or ``fields``).

    ``parent_key`` may be a dotted path into an already embedded record, so
    joins can be chained on nested keys; several keys are matched in order.
    A parent row with several matches gives one row per match.  Without a
    match the record is empty (all fields NULL) when ``missing`` is
    ``"empty"``, or NULL when it is ``"null"``.
    """
    keys = {f"_child_{k}": p for k, p in zip(_as_list(child_key), _as_list(parent_key), strict=True)}
    packed = child.select(*[child[k].alias(f"_child_{k}") for k in _as_list(child_key)], F.struct(*(fields or child.columns)).alias(name))
    joined = parent.join(packed, reduce(and_, [_key_column(parent, p) == packed[k] for k, p in keys.items()]), "left")
    record = packed[name]
    if missing == EMPTY:
        record = F.coalesce(record, empty_record(packed.schema[name].dataType))
    elif missing != NULL:
        raise ValueError(f"unknown policy for missing records: {missing}")
    return joined.select(*[parent[c] for c in parent.columns], record.alias(name))


def summarize_children(parts: Sequence[DataFrame], key: str | Sequence[str], measures: Mapping[str, str]) -> DataFrame:
    """Per ``key`` (one column or several), aggregate several child tables in a
    single shuffle.

    Each part holds ``key`` and some of the ``measures`` columns, already
    computed per child row (``1`` to count rows, cents to sum money...).  The
    parts are stacked and grouped once; ``measures`` maps each column to an
    aggregate function name (``sum``, ``max``, ``min``).  Partial aggregation
    runs before the shuffle, so a key with billions of children still becomes
    one small row.  A measure with no child is NULL; callers fill defaults
    after their join.
    """
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    functions = {"sum": F.sum, "max": F.max, "min": F.min, "count": F.count}
    return stacked.groupBy(*([key] if isinstance(key, str) else key)).agg(*[functions[how](F.col(c)).alias(c) for c, how in measures.items()])


def collect_children_in_parts(
    child: DataFrame, key: str, name: str, max_elements: int, fields: Sequence[str] | None = None
) -> DataFrame:
    """Like :func:`collect_children`, but each key's list is cut into parts of
    at most ``max_elements`` elements, numbered ``part`` from 1 per key.

    Meant for stores that bound the size of one document.  Each key first
    gets about ``ceil(count / max_elements)`` hash buckets from a per-key
    count (aggregated map-side); its rows are spread over them by a hash of
    the whole row and dealt out by key and bucket, so a key holding a third
    of all rows is collected by many tasks.  Within a bucket, rows are
    numbered to cut it into parts that never exceed the bound.  The parts of
    a key are numbered from the sizes of its buckets, without moving a list.
    Together the parts hold every row exactly once.
    """
    columns = list(fields or child.columns)
    counts = child.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).withColumnRenamed(key, "_count_key")
    with_counts = child.join(counts, child[key] == counts["_count_key"])
    buckets = F.ceil(F.col("_rows") / F.lit(max_elements))
    bucketed = with_counts.select(
        *[child[c] for c in child.columns],
        F.pmod(F.xxhash64(*[child[c] for c in child.columns]), buckets).alias("_bucket"),
    )
    sizes = bucketed.groupBy(key, "_bucket").agg(F.ceil(F.count(F.lit(1)) / F.lit(max_elements)).alias("_slices"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col(key).alias("_offset_key"), F.col("_bucket").alias("_offset_bucket"), F.coalesce(F.sum("_slices").over(before), F.lit(0)).alias("_before")
    )
    bucketed = bucketed.repartition(key, "_bucket")
    order = [F.col(c) for c in child.columns]
    within = Window.partitionBy(key, "_bucket").orderBy(*order)
    numbered = bucketed.withColumn("_slice", F.floor((F.row_number().over(within) - 1) / F.lit(max_elements)))
    parts = numbered.groupBy(key, "_bucket", "_slice").agg(
        F.collect_list(F.struct(*[F.col(c) for c in columns])).alias(name)
    )
    numbered = parts.join(offsets, (parts[key] == offsets["_offset_key"]) & (parts["_bucket"] == offsets["_offset_bucket"]))
    return numbered.select(key, (F.col("_before") + F.col("_slice") + 1).cast("int").alias("part"), name)
