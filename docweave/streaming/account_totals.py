"""Per-account transaction totals maintained while transaction lines stream in.

The totals are a stateful streaming aggregation keyed by ``account_id``: the
state store keeps one small row per account, so its size follows the number
of accounts, not the number of lines, and a clearing account with a large
share of all lines costs no more than any other.  No watermark is set: a line
arriving months late still updates its account.  Each micro-batch emits the
accounts it changed (update mode) into that batch's partition of the totals
table; the current total of an account is its row from the latest batch.  Now
and then the current totals are written as a snapshot, so that readers need only
that and the batches after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.plans.bank import ACCOUNT, TRANS, amount_cents
from docweave.session import fresh_path
from docweave.sources.delimited import load_delimited, parse_lines
from docweave.streaming.common import (
    BATCH,
    COMMITS,
    commit_batch,
    create_tables,
    read_committed,
    read_stream,
    run_to_completion,
    write_batch,
)

# Batches after which a new snapshot is written.
SNAPSHOT_BATCHES = 20

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.IntegerType()),
        T.StructField("n_transactions", T.LongType()),
        T.StructField("amount_cents", T.LongType()),
        T.StructField("last_trans_date", T.DateType()),
    ]
)


def running_totals(transactions: DataFrame) -> DataFrame:
    """Count, cents and latest date of typed transactions per account."""
    return transactions.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.sum(amount_cents(F.col("amount"))).alias("amount_cents"),
        F.max("trans_date").alias("last_trans_date"),
    )


def load_totals_stream(
    spark: SparkSession,
    source_folder: str,
    root: str,
    checkpoint: str,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Fold every transaction line arriving in ``source_folder`` into the
    per-account totals under ``root``; malformed lines count nowhere."""
    create_tables(spark, root, {"totals": TOTALS_SCHEMA, "snapshots": TOTALS_SCHEMA})
    lines = read_stream(spark, source_folder, "line STRING", pattern, max_files_per_trigger=max_files_per_trigger)
    totals = running_totals(parse_lines(lines, TRANS).good)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{root}/totals", batch_id)
        commit_batch(batch.sparkSession, root, batch_id)

    run_to_completion(totals, handle, checkpoint, output_mode="update")
    _, after = _last_snapshot(spark, root)
    newest = _newest(spark, f"{root}/{COMMITS}")
    if newest is not None and newest - after >= SNAPSHOT_BATCHES:
        write_batch(current_totals(spark, root), f"{root}/snapshots", newest)


def _newest(spark: SparkSession, path: str) -> int | None:
    return spark.read.schema(f"_unread BOOLEAN, {BATCH} BIGINT").parquet(path).agg(F.max(BATCH)).first()[0]


def _last_snapshot(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    """The last snapshot and the batch it includes; an empty one and -1 if
    there is none."""
    at = _newest(spark, f"{root}/snapshots")
    at = -1 if at is None else at
    with_batch = T.StructType([*TOTALS_SCHEMA.fields, T.StructField(BATCH, T.LongType())])
    return spark.read.schema(with_batch).parquet(f"{root}/snapshots").where(F.col(BATCH) == at), at


def current_totals(spark: SparkSession, root: str) -> DataFrame:
    """The latest committed total of every account seen so far."""
    snapshot, after = _last_snapshot(spark, root)
    updates = read_committed(spark, root, "totals", TOTALS_SCHEMA).where(F.col(BATCH) > after).unionByName(snapshot)
    latest: Column = F.max_by(F.struct(*TOTALS_SCHEMA.names[1:]), F.col(BATCH))
    return updates.groupBy("account_id").agg(latest.alias("_t")).select("account_id", "_t.*")


def totals_for_accounts(accounts: DataFrame, totals: DataFrame) -> DataFrame:
    """One row per distinct account id of ``accounts`` with its totals; zero
    counts and cents and no date for accounts without transactions."""
    ids = accounts.select("account_id").distinct()
    joined = ids.join(totals, "account_id", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "account_id",
        F.coalesce("n_transactions", zero).alias("n_transactions"),
        F.coalesce("amount_cents", zero).alias("amount_cents"),
        "last_trans_date",
    )


def stream_account_totals(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Stream the transaction export in ``base`` into per-account totals and
    return them for every account of the account export."""
    root = root or fresh_path(spark, "account-totals")
    load_totals_stream(spark, base, root, f"{root}/_checkpoint", pattern=f"{TRANS.name}.parquet")
    accounts = load_delimited(spark, base, ACCOUNT).good
    return totals_for_accounts(accounts, current_totals(spark, root))
