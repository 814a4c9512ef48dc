"""Reports over the bank exports: statements, lending and connected clients.

Each function takes a session and the folder of the exports and returns a
DataFrame over all well-formed rows.  Transactions are first summed per account
and day or month, so an account with a large share of them costs no more than
the days it was used on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docweave.operators.components import connected_components
from docweave.operators.nest import summarize_children
from docweave.plans import bank
from docweave.plans.bank import BankTables, amount_cents
from docweave.plans.bank_jobs import dropped_rows
from docweave.session import cut_lineage, run_together
from docweave.sources.delimited import TableSpec, load_delimited, scan_delimited, stage_export


def _good(spark: SparkSession, base: str, *specs: TableSpec) -> list[DataFrame]:
    return [load_delimited(spark, base, spec).good for spec in specs]


def _or_zero(value: Column, kind: str = "bigint") -> Column:
    return F.coalesce(value, F.lit(0)).cast(kind)


def account_statements(spark: SparkSession, base: str) -> DataFrame:
    """Monthly statements of every account in cents, from the month of its
    first transaction to that of its last, quiet months included."""
    accounts, trans = _good(spark, base, bank.ACCOUNT, bank.TRANS)
    cents = amount_cents(F.col("amount"))
    monthly = (
        trans.join(accounts.select("account_id"), "account_id", "left_semi")
        .select("account_id", F.trunc("trans_date", "month").alias("month"), cents.alias("cents"))
        .groupBy("account_id", "month")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.greatest("cents", F.lit(0))).alias("credits"),
            F.sum(F.least("cents", F.lit(0))).alias("debits"),
        )
    )
    by_month = Window.partitionBy("account_id").orderBy("month")
    running = monthly.withColumn("closing", F.sum(F.col("credits") + F.col("debits")).over(by_month))
    last_quiet = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.col("month"))
    # Each active month is followed by the quiet months up to the next active one.
    months = running.withColumn("until", last_quiet).select(
        "*", F.posexplode(F.expr("sequence(month, until, interval 1 month)")).alias("quiet", "at")
    )

    def active(value: str) -> Column:
        return F.when(F.col("quiet") == 0, F.col(value)).otherwise(F.lit(0).cast("bigint"))

    return months.select(
        "account_id",
        F.col("at").alias("month"),
        active("n").alias("n_transactions"),
        (F.col("closing") - active("credits") - active("debits")).alias("opening_cents"),
        active("credits").alias("credits_cents"),
        active("debits").alias("debits_cents"),
        F.col("closing").alias("closing_cents"),
    )


def loan_applicant_history(spark: SparkSession, base: str) -> DataFrame:
    """Every loan with the sums of its account's transactions before the day
    it was granted."""
    loans, trans = _good(spark, base, bank.LOAN, bank.TRANS)
    amount = F.col("amount")
    moves = trans.select(
        "account_id",
        F.col("trans_date").alias("day"),
        F.lit(1).alias("n"),
        F.greatest(amount, F.lit(0.0)).alias("credit"),
        F.least(amount, F.lit(0.0)).alias("debit"),
        F.col("balance").alias("lowest"),
        F.struct("transaction_id", "balance").alias("latest"),
    )
    grants = loans.select("account_id", F.col("granted_date").alias("day"))
    measures = {"n": "sum", "credit": "sum", "debit": "sum", "lowest": "min", "latest": "max"}
    days = summarize_children([moves, grants], ["account_id", "day"], measures)
    before = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    history = days.select(
        F.col("account_id"),
        F.col("day").alias("granted_date"),
        _or_zero(F.sum("n").over(before)).alias("n_transactions"),
        _or_zero(F.sum("credit").over(before), "double").alias("credits"),
        _or_zero(F.sum("debit").over(before), "double").alias("debits"),
        F.min("lowest").over(before).alias("lowest_balance"),
        F.last("latest", ignorenulls=True).over(before)["balance"].alias("last_balance"),
    )
    return loans.select("loan_id", "account_id", "granted_date", "status").join(history, ["account_id", "granted_date"]).select(
        "loan_id", "account_id", "granted_date", "status",
        "n_transactions", "credits", "debits", "lowest_balance", "last_balance",
    )


def _loans_per_account(loans: DataFrame) -> DataFrame:
    return loans.groupBy("account_id").agg(F.count(F.lit(1)).alias("loans"), F.sum("amount").alias("loan_amount"))


def district_lending(spark: SparkSession, base: str) -> DataFrame:
    """Clients, accounts and loans of each district beside its population and
    unemployment.  A loan belongs to the district of its account; districts
    that only clients or accounts name have no name of their own."""
    districts, clients, accounts, loans = _good(spark, base, bank.DISTRICT, bank.CLIENT, bank.ACCOUNT, bank.LOAN)
    people = clients.select("district_id", "client_id").distinct().select("district_id", F.lit(1).alias("clients"))
    held = accounts.select("district_id", "account_id").distinct().join(_loans_per_account(loans), "account_id", "left")
    held = held.select("district_id", F.lit(1).alias("accounts"), "loans", "loan_amount")
    measures = {"clients": "sum", "accounts": "sum", "loans": "sum", "loan_amount": "sum"}
    totals = summarize_children([people, held], "district_id", measures)
    return districts.distinct().join(totals, "district_id", "full").select(
        "district_id",
        "district_name",
        "num_inhabitants",
        "unemployment_rate96",
        *[_or_zero(F.col(c)).alias(c) for c in ("clients", "accounts", "loans")],
        _or_zero(F.col("loan_amount"), "double").alias("loan_amount"),
    )


def connected_clients(spark: SparkSession, base: str) -> DataFrame:
    """Clients grouped by shared accounts, directly or in chains, with the
    loans of each group.  ``group_id`` is the group's smallest client id.

    Each holder of an account is linked to the account's smallest client only,
    so an account with many holders gives one link per holder.
    """
    clients, disps, accounts, loans = _good(spark, base, bank.CLIENT, bank.DISP, bank.ACCOUNT, bank.LOAN)
    clients = clients.select("client_id").distinct()
    holders = disps.select("client_id", "account_id").distinct().join(clients, "client_id", "left_semi")
    holders = cut_lineage(holders.join(accounts.select("account_id"), "account_id", "left_semi"))
    first = holders.groupBy("account_id").agg(F.min("client_id").alias("b"))
    links = holders.join(first, "account_id").select(F.col("client_id").alias("a"), "b")
    owner = connected_components(links).toDF("client_id", "component")
    groups = clients.join(owner, "client_id", "left").select("client_id", F.coalesce("component", "client_id").alias("group_id"))
    groups = cut_lineage(groups)

    # All holders of an account are in one group, that of its smallest client.
    lent = first.join(_loans_per_account(loans), "account_id", "left").withColumnRenamed("b", "client_id")
    lent = lent.join(groups, "client_id").select("group_id", F.lit(1).alias("accounts"), "loans", "loan_amount")
    members = groups.select("group_id", F.lit(1).alias("clients"))
    measures = {"clients": "sum", "accounts": "sum", "loans": "sum", "loan_amount": "sum"}
    totals = summarize_children([members, lent], "group_id", measures)
    return groups.join(totals, "group_id").select(
        "client_id",
        "group_id",
        *[_or_zero(F.col(c)).alias(c) for c in ("clients", "accounts", "loans")],
        _or_zero(F.col("loan_amount"), "double").alias("loan_amount"),
    )


def audit_client_load(spark: SparkSession, base: str) -> DataFrame:
    """Account for every line behind the client documents: per export, how
    many lines were rejected, left out for want of a parent or placed, and how
    often the documents hold its rows.  Raw lines are counted on their own, so
    the other counts must add up to them."""
    specs = bank.CLIENT_SPECS
    staged = run_together(*[lambda s=s: stage_export(spark, base, s) for s in specs])
    tables = BankTables.from_loaded({s.name: x for s, x in zip(specs, staged)})
    one = F.lit(1)
    parts = [scan_delimited(spark, base, [s.name for s in specs]).select("source", one.alias("lines"))]
    parts += [x.rejects.select("source", one.alias("rejected")) for x in staged]
    parts += [x.good.select(F.lit(s.name).alias("source"), one.alias("valid")) for s, x in zip(specs, staged)]
    parts += [dropped_rows(tables).select("source", one.alias("left_out"))]

    account = F.col("account")
    held = {
        bank.CLIENT: F.count(one),
        bank.DISP: F.count("disp.disp_id"),
        bank.CARD: F.count("card.card_id"),
        bank.ACCOUNT: F.count("account"),
        bank.LOAN: F.sum(account["n_loans"]),
        bank.ORDER: F.sum(account["n_orders"]),
        bank.TRANS: F.sum(account["n_transactions"]),
    }
    copies = bank.document_sizes(tables).agg(
        F.array(*[F.struct(F.lit(s.name).alias("source"), n.alias("copies")) for s, n in held.items()]).alias("held")
    )
    parts += [copies.select(F.inline("held"))]
    measures = {c: "sum" for c in ("lines", "rejected", "left_out", "valid", "copies")}
    counts = summarize_children(parts, "source", measures)
    zero = {c: _or_zero(F.col(c)) for c in measures}
    placed = (zero["valid"] - zero["left_out"]).alias("placed")
    listed = spark.createDataFrame([(s.name,) for s in specs], "source string")
    return listed.join(counts, "source", "left").select(
        "source", *[zero[c].alias(c) for c in ("lines", "rejected", "left_out")], placed, zero["copies"].alias("copies")
    )
