"""Reports on the quality and the shape of the customer document collection."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.functions import extjson as X
from docweave.plans import insurance as I
from docweave.plans.insurance_jobs import decoded, read_collection

# Member, how it is read, and whether a valid document must have it.
_ROOT = (
    ("_id", X.object_id_at, True),
    ("region", X.int_at, False),
    ("firstname", X.string_at, False),
    ("lastname", X.string_at, False),
    ("cell", X.long_at, False),
    ("email", X.string_at, False),
    ("yob", X.instant_at, True),
    ("gender", X.string_at, False),
)
_ADDRESS = (
    ("number", X.int_at, True),
    ("street", X.string_at, False),
    ("city", X.string_at, False),
    ("state", X.string_at, False),
    ("zip", X.string_at, False),
)
_POLICY = (
    ("policyType", X.string_at, False),
    ("policyNum", X.string_at, False),
    ("nextRenewalDt", X.instant_at, True),
    ("model", X.string_at, False),
    ("year", X.int_at, True),
    ("value", X.int_at, True),
)


def _breaks(doc: Column, where: str, read, required: bool) -> Column:
    value = read(doc, where)
    return value.isNull() if required else X.wrong_type(doc, where, value)


def broken_path(v: Column) -> Column:
    """The first member, in document order, that makes a parsed document
    invalid; ``doc`` if it is no JSON object, NULL if nothing is wrong."""
    policies = X.elements_at(v, X.path("policies"))
    checks = [("doc", ~X.is_object_at(v))]
    checks += [(n, _breaks(v, X.path(n), read, required)) for n, read, required in _ROOT]
    checks += [("address", ~X.is_object_at(v, X.path("address")))]
    checks += [(f"address.{n}", _breaks(v, X.path("address", n), read, required)) for n, read, required in _ADDRESS]
    checks += [("policies", policies.isNull() | F.exists(policies, lambda e: ~X.is_object_at(e)))]
    for n, read, required in _POLICY:
        checks.append((f"policies.{n}", F.exists(policies, lambda e: _breaks(e, X.path(n), read, required))))
    return F.coalesce(*[F.when(broken, F.lit(name)) for name, broken in checks])


def customer_rejects_report(spark: SparkSession, base: str) -> DataFrame:
    """Invalid customer documents counted by the first member at fault."""
    invalid = I.invalid(decoded(spark, base)).select(X.parse_document(F.col("doc")).alias("_v"))
    reasons = invalid.select(broken_path(F.col("_v")).alias("reason"))
    return reasons.groupBy("reason").agg(F.count(F.lit(1)).alias("documents"))


def typed_paths(document: dict) -> Iterator[tuple[str, str]]:
    """Yield the path and type of every value inside a JSON object.

    An object whose only key starts with ``$`` encodes one value, and that key
    is its type.
    """
    names = {str: "string", bool: "boolean", type(None): "null", int: "integer", float: "number"}
    open_values = list(document.items())
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, list):
            yield path, "array"
            open_values += [(f"{path}[]", item) for item in value]
        elif isinstance(value, dict):
            only = next(iter(value)) if len(value) == 1 else ""
            yield path, only if only.startswith("$") else "object"
            if not only.startswith("$"):
                open_values += [(f"{path}.{key}", item) for key, item in value.items()]
        else:
            yield path, names[type(value)]


def _count_types(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Only the form of a number matters, so its digits are not converted.
    reader = json.JSONDecoder(parse_int=lambda _: 0, parse_float=lambda _: 0.0, strict=False)
    for batch in batches:
        values, documents = Counter(), Counter()
        for text in batch.column(0).to_pylist():
            found = Counter(typed_paths(reader.decode(text)))
            values.update(found)
            documents.update(found.keys())
        rows = [(*[s.encode("utf-8", "replace").decode() for s in key], n, documents[key]) for key, n in values.items()]
        columns = zip(*rows) if rows else ((), (), (), ())
        types = (pa.string(), pa.string(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["path", "type", "values", "documents"])


def document_field_types(spark: SparkSession, base: str) -> DataFrame:
    """Every field path of the collection with the types it holds, and how many
    values and documents have them.

    Variants normalise numbers, so ``1.0`` and ``1`` could not be told apart
    there; the texts are read in Arrow batches, and each batch is counted
    before the shuffle.
    """
    docs = read_collection(spark, base).where(X.is_object_at(X.parse_document(F.col("doc"))))
    counted = docs.mapInArrow(_count_types, "path string, type string, values bigint, documents bigint")
    return counted.groupBy("path", "type").agg(F.sum("values").alias("values"), F.sum("documents").alias("documents"))
