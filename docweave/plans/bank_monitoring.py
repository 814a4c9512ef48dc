"""Checks on account movements: balances that do not add up, odd payments.

Both look at days, not at single transactions, before anything is put in order
per account.  An account with a large share of all transactions therefore costs
no more than the days it was used on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docweave.plans.bank import TRANS, amount_cents
from docweave.sources.delimited import load_delimited


def balance_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Days on which an account's exported balance does not follow from its
    last one and the day's amounts, in cents.  Lines sent again count once.

    A day closes with the balance of its last transaction by id.
    """
    trans = load_delimited(spark, base, TRANS).good.distinct()
    last = F.max(F.struct("transaction_id", "balance"))["balance"]
    days = trans.groupBy("account_id", "trans_date").agg(
        F.sum(amount_cents(F.col("amount"))).alias("amount_cents"), amount_cents(last).alias("balance_cents")
    )
    previous = F.lag("balance_cents").over(Window.partitionBy("account_id").orderBy("trans_date"))
    days = days.withColumn("previous_cents", previous)
    days = days.withColumn("missing_cents", F.col("balance_cents") - F.col("previous_cents") - F.col("amount_cents"))
    columns = ["account_id", "trans_date", "previous_cents", "amount_cents", "balance_cents", "missing_cents"]
    return days.where("missing_cents != 0").select(*columns)


def unusual_transactions(spark: SparkSession, base: str, factor: int = 10, least: int = 5, days: int = 365) -> DataFrame:
    """Payments above ``factor`` times the average of the account's payments in
    the ``days`` before, if there were at least ``least``.  Payments of the same
    day are no part of that history."""
    trans = load_delimited(spark, base, TRANS).good.where("amount < 0")
    payments = trans.select("transaction_id", "account_id", "trans_date", (-amount_cents(F.col("amount"))).alias("payment_cents"))
    daily = payments.groupBy("account_id", "trans_date").agg(F.count("*").alias("n"), F.sum("payment_cents").alias("cents"))
    before = Window.partitionBy("account_id").orderBy(F.unix_date("trans_date")).rangeBetween(-days, -1)
    history = daily.select("account_id", "trans_date", F.sum("n").over(before).alias("n_before"), F.sum("cents").over(before).alias("cents_before"))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    above = exact("payment_cents") * exact("n_before") > exact("cents_before") * factor
    columns = [*payments.columns, "n_before", "cents_before"]
    return payments.join(history.where(F.col("n_before") >= least), ["account_id", "trans_date"]).where(above).select(*columns)
