"""Building small export tables for tests."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

BANK_TABLES = ["fin_district", "fin_client", "fin_disp", "fin_card", "fin_account", "fin_loan", "fin_order", "fin_trans"]


def write_lines(spark: SparkSession, folder: str, table: str, lines: list[str]) -> None:
    """Write ``lines`` as export ``table`` (one raw line per row) under ``folder``."""
    spark.createDataFrame([(line,) for line in lines], "line STRING").coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/{table}.parquet"
    )


def write_exports(spark: SparkSession, folder: str, tables: dict[str, list[str]]) -> None:
    """Write every bank export; tables not given are written empty."""
    for table in BANK_TABLES:
        write_lines(spark, folder, table, tables.get(table, []))


def write_documents(spark: SparkSession, folder: str, docs: list[str]) -> None:
    spark.createDataFrame([(d,) for d in docs], "doc STRING").coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/policy_docs.parquet"
    )


def canonical(value):
    """JSON value with lists sorted, for comparing documents whose lists are multisets."""
    if isinstance(value, dict):
        return {k: canonical(v) for k, v in value.items()}
    if isinstance(value, list):
        return sorted((canonical(v) for v in value), key=lambda v: json.dumps(v, sort_keys=True))
    return value
