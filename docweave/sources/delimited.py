"""Delimited text exports: scanning raw lines and typing them into tables.

A :class:`TableSpec` declares an export's columns in file order.  Loading a
table cuts each line into fields, casts every field by its declared type and
splits the result into good typed rows and rejected raw lines with a reason.
Nothing is inferred, and no row is dropped silently.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.functions.casts import typed
from docweave.functions.fields import field, split_fields
from docweave.operators.project import project_once
from docweave.session import cut_lineage

_SPARK_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "string": T.StringType(),
}

REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

SHORT = "short"


@dataclass(frozen=True)
class TableSpec:
    """An export's name and its ``(column, type)`` pairs in file order.

    ``nullable`` names columns whose empty text is read as NULL instead of
    making the line invalid; by default none are.  ``sep`` is the single
    character between fields.
    """

    name: str
    columns: tuple[tuple[str, str], ...]
    nullable: frozenset[str] = frozenset()
    sep: str = "\t"

    @property
    def names(self) -> list[str]:
        return [name for name, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, _SPARK_TYPES[t]) for n, t in self.columns])

    @property
    def ddl(self) -> str:
        return ", ".join(f"{n} {t.upper()}" for n, t in self.columns)


@dataclass(frozen=True)
class Loaded:
    """The two outputs of loading one export."""

    good: DataFrame
    rejects: DataFrame


def read_lines(spark: SparkSession, path: str, fmt: str = "parquet", column: str = "line") -> DataFrame:
    """Read one export as raw text lines in a single ``line`` column.

    ``fmt="parquet"`` reads a table holding one line per row in ``column``;
    ``fmt="text"`` reads plain text files, one row per line.  No header,
    quote or escape handling is done and no line is skipped.
    """
    if fmt == "text":
        lines = spark.read.schema("value STRING").text(path).select(F.col("value").alias("line"))
    else:
        lines = spark.read.schema(f"`{column}` STRING").format(fmt).load(path).select(F.col(column).alias("line"))
    return lines


def export_path(base: str, table: str, fmt: str = "parquet") -> str:
    """The location of export ``table`` under ``base``."""
    suffix = {"parquet": ".parquet", "text": ".tsv"}.get(fmt, "")
    return f"{base.rstrip('/')}/{table}{suffix}"


def scan_delimited(
    spark: SparkSession, base: str, tables: Sequence[str], fmt: str = "parquet"
) -> DataFrame:
    """All lines of several exports under ``base``, tagged with ``source``.

    One row per input line, blank, header and repeated lines included.
    """
    parts = [
        read_lines(spark, export_path(base, t, fmt), fmt).select(F.lit(t).alias("source"), "line")
        for t in tables
    ]
    return reduce(DataFrame.unionByName, parts)


def _parsed(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Lines with their typed fields and a ``reason`` that is NULL for good
    lines: ``short`` for too few fields, else the first failing column."""
    cut = lines.select("line", split_fields(F.col("line"), spec.sep).alias("_fields"))
    values: list[Column] = []
    texts: list[Column] = []
    for position, (name, type_name) in enumerate(spec.columns):
        text = field(F.col("_fields"), position)
        if name in spec.nullable:
            text = F.when(text != "", text)
            texts.append(text.alias("_text_" + name))
        values.append(typed(text, type_name).alias(name))
    n_fields = F.coalesce(F.size("_fields"), F.lit(0))
    typed_rows = project_once(cut, F.col("line"), n_fields.alias("_n"), *values, *texts)

    failures: list[Column] = []
    for name, type_name in spec.columns:
        if name in spec.nullable:
            bad = F.col(name).isNull() & F.col("_text_" + name).isNotNull()
        elif type_name != "string":
            bad = F.col(name).isNull()
        else:
            continue
        failures.append(F.when(bad, F.lit(name)))
    required = max((i + 1 for i, (n, _) in enumerate(spec.columns) if n not in spec.nullable), default=0)
    reason = F.when(F.col("_n") < required, F.lit(SHORT)).otherwise(
        F.coalesce(*failures, F.lit(None).cast("string"))
    )
    return typed_rows.withColumn("reason", reason)


def stage_export(spark: SparkSession, base: str, spec: TableSpec, fmt: str = "parquet") -> Loaded:
    """Load export ``spec.name`` by parsing it once into a staged table, from
    which both outputs are then read.  Raw lines are staged only for rejects."""
    parsed = _parsed(read_lines(spark, export_path(base, spec.name, fmt), fmt), spec)
    line = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    staged = cut_lineage(parsed.select(*spec.names, line, "reason"))
    rejects = staged.where("reason is not null").select(F.lit(spec.name).alias("source"), "line", "reason")
    return Loaded(good=staged.where("reason is null").select(*spec.names), rejects=rejects)


def parse_lines(lines: DataFrame, spec: TableSpec, keep_line: bool = False) -> Loaded:
    """Type the raw ``line`` column of ``lines`` by ``spec``.

    Good rows carry the declared columns and types, with no NULL outside the
    ``nullable`` columns, plus the raw ``line`` when ``keep_line`` is set.
    Rejected rows carry ``source``, the raw ``line`` and the ``reason``.
    Every line lands in exactly one of the two.
    """
    parsed = _parsed(lines, spec)
    good = parsed.where(F.col("reason").isNull()).select(*spec.names, *(["line"] if keep_line else []))
    rejects = parsed.where(F.col("reason").isNotNull()).select(
        F.lit(spec.name).alias("source"), "line", "reason"
    )
    return Loaded(good=good, rejects=rejects)


def load_delimited(
    spark: SparkSession,
    base: str,
    spec: TableSpec,
    fmt: str = "parquet",
    on_error: str = "quarantine",
    keep_line: bool = False,
) -> Loaded:
    """Load export ``spec.name`` under ``base`` into typed rows.

    ``on_error`` decides what happens to malformed lines: ``quarantine``
    (default) returns them in ``rejects``; ``drop`` returns an empty
    ``rejects``; ``fail`` makes any action on ``good`` raise when a malformed
    line is met.
    """
    loaded = parse_lines(read_lines(spark, export_path(base, spec.name, fmt), fmt), spec, keep_line)
    if on_error == "quarantine":
        return loaded
    if on_error == "drop":
        return Loaded(loaded.good, loaded.rejects.limit(0))
    if on_error == "fail":
        parsed = _parsed(read_lines(spark, export_path(base, spec.name, fmt), fmt), spec)
        message = F.concat(F.lit(f"malformed line in {spec.name}: "), F.col("reason"))
        checked = parsed.where(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(message)))
        return Loaded(checked.select(*spec.names, *(["line"] if keep_line else [])), loaded.rejects.limit(0))
    raise ValueError(f"unknown error policy: {on_error}")
