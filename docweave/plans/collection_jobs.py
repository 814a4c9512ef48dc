"""Jobs on the collection of client documents as a whole.

Where only sizes or differences matter, the documents are not built: sums per
account stand for their lists.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docweave.functions.dates import document_date
from docweave.functions.json import rows_to_json
from docweave.operators.nest import NULL, embed_one
from docweave.plans import bank
from docweave.plans.bank import BankTables
from docweave.session import cut_lineage, fresh_path, run_together
from docweave.sources import store

RANGES = 64
# Ids are 32-bit integers; ids that share their upper half form a block.
BLOCK_BITS = 16
IDS = ["client_id", "disp_id", "card_id"]


def collection_ranges(spark: SparkSession, base: str, ranges: int = RANGES) -> DataFrame:
    """Cut the client documents into ``ranges`` ranges of client ids with about
    equal content: one for each document and one for each element of its lists.

    Content before each id is summed up within blocks of 65536 ids and over
    the blocks, so no task orders all clients.
    """
    account = F.col("account")
    elements = F.coalesce(account["n_loans"] + account["n_orders"] + account["n_transactions"], F.lit(0))
    sizes = bank.document_sizes(BankTables.from_exports(spark, base)).select("client_id", elements.alias("elements"))
    clients = sizes.groupBy("client_id").agg(F.count("*").alias("documents"), F.sum("elements").alias("elements"))
    clients = clients.withColumn("weight", F.col("documents") + F.col("elements")).withColumn("block", F.shiftright("client_id", BLOCK_BITS))
    clients = cut_lineage(clients, "client-weights")

    earlier = lambda window, order: F.coalesce(F.sum("weight").over(window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = clients.groupBy("block").agg(F.sum("weight").alias("weight"))
    every = Window.partitionBy(F.lit(0))
    blocks = blocks.select("block", earlier(every, "block").alias("before"), F.sum("weight").over(every).alias("whole"))
    placed = clients.withColumn("within", earlier(Window.partitionBy("block"), "client_id")).join(blocks, "block")
    exact = lambda c: c.cast("decimal(30,0)")
    placed = placed.withColumn("range_id", F.floor(exact(F.col("before") + F.col("within")) * ranges / exact(F.col("whole"))).cast("int"))
    return placed.groupBy("range_id").agg(
        F.min("client_id").alias("first_client_id"),
        F.max("client_id").alias("last_client_id"),
        F.count("*").alias("clients"),
        F.sum("documents").alias("documents"),
        F.sum("elements").alias("elements"),
    )


def _prints(text: Column) -> list[Column]:
    """Two independent 64-bit hashes of a text, whose sums over a list do not
    depend on its order but count repeats."""
    return [F.xxhash64(text, F.lit(seed)).cast("decimal(20,0)") for seed in (0, 1)]


def document_prints(tables: BankTables) -> DataFrame:
    """The ids of every client document with two hashes of its content
    (``p0``, ``p1``), equal for documents that differ only in list order."""
    lists = {"loan": tables.loans, "order": tables.orders, "transaction": tables.trans}
    children = None
    for name, child in lists.items():
        first, second = _prints(F.concat(F.lit(name), rows_to_json(child)))
        part = child.select("account_id", first.alias("p0"), second.alias("p1"))
        children = part if children is None else children.unionByName(part)
    sums = children.groupBy("account_id").agg(F.count("*").alias("n"), F.sum("p0").alias("p0"), F.sum("p1").alias("p1"))
    accounts = embed_one(tables.accounts, sums, "account_id", "account_id", "children", missing=NULL)
    rows = bank.join_on_nested_key(bank.client_rows(tables), accounts)
    first, second = _prints(rows_to_json(rows))
    return rows.select("client_id", F.col("disp.disp_id"), F.col("card.card_id"), first.alias("p0"), second.alias("p1"))


def compare_documents(earlier: BankTables, later: BankTables) -> DataFrame:
    """The ids of client documents that were added, removed or changed between
    two states of the tables, with the number of documents in each.

    Documents with the same ids are compared as a whole, whatever their order.
    """
    signed = lambda tables, sign: document_prints(tables).select(
        *IDS, *[(F.col(p) * sign).alias(p) for p in ("p0", "p1")], F.lit(int(sign < 0)).alias("earlier"), F.lit(int(sign > 0)).alias("later")
    )
    both = signed(earlier, -1).unionByName(signed(later, 1)).groupBy(*IDS)
    both = both.agg(F.sum("p0").alias("p0"), F.sum("p1").alias("p1"), F.sum("earlier").alias("earlier_documents"), F.sum("later").alias("later_documents"))
    change = F.when(F.col("earlier_documents") == 0, "added").when(F.col("later_documents") == 0, "removed").otherwise("changed")
    differ = (F.col("p0") != 0) | (F.col("p1") != 0) | (F.col("earlier_documents") != F.col("later_documents"))
    return both.where(differ).select(*IDS, change.alias("change"), "earlier_documents", "later_documents")


def tables_until(tables: BankTables, day: datetime.date) -> BankTables:
    """The tables without accounts, cards, loans and transactions dated after
    ``day``, much like an export of that day."""
    dated = {"accounts": "create_Date", "cards": "issued_date", "loans": "granted_date", "trans": "trans_date"}
    kept = {name: getattr(tables, name) for name in tables.__dataclass_fields__}
    return BankTables(**{name: df.where(F.col(dated[name]) <= F.lit(day)) if name in dated else df for name, df in kept.items()})


def client_document_changes(spark: SparkSession, base: str, since: datetime.date = datetime.date(1997, 12, 31)) -> DataFrame:
    """Client documents that were added, removed or changed after ``since``."""
    tables = BankTables.staged(spark, base)
    return compare_documents(tables_until(tables, since), tables)


# Back into tables ----------------------------------------------------------------


def _typed(df: DataFrame, spec) -> DataFrame:
    """The columns of ``spec``, with document texts read as dates again."""
    return df.select(*[(document_date(F.col(n)) if t == "date" else F.col(n)).alias(n) for n, t in spec.columns])


def restore_tables(documents: DataFrame, root: str) -> dict[str, store.Target]:
    """Split nested client documents into seven typed tables under ``root``,
    replacing earlier contents.

    Clients, dispositions, cards and accounts hold each different row once.
    An account's loans, orders and transactions are taken from one of its
    documents, so they are as often in the table as in that document's list.
    Documents may come in parts (:func:`docweave.plans.bank.client_document_parts`).
    """
    if bank.PART not in documents.columns:
        documents = documents.withColumn(bank.PART, F.lit(0))
    numbered = cut_lineage(documents.withColumn("document", F.monotonically_increasing_id()), "documents")
    account = numbered.where("account is not null").select("document", bank.PART, "account.*")
    one_each = account.groupBy("account_id", bank.PART).agg(F.min("document").alias("document")).select("document")
    # Lists are chosen before they are split, so that no task receives all elements of a long one.
    lists = lambda name: account.select("document", name).join(one_each, "document", "left_semi").select(F.inline(name))
    parts = {
        "clients": (bank.CLIENT, numbered.select(*bank.CLIENT.names).distinct()),
        "dispositions": (bank.DISP, numbered.select("disp.*").where("disp_id is not null").distinct()),
        "cards": (bank.CARD, numbered.select("card.*").where("card_id is not null").distinct()),
        "accounts": (bank.ACCOUNT, account.select(*bank.ACCOUNT.names).distinct()),
        "loans": (bank.LOAN, lists("loan")),
        "orders": (bank.ORDER, lists("order")),
        "transactions": (bank.TRANS, lists("transaction")),
    }
    targets = {name: store.warehouse_table(root, "bank", name) for name in parts}
    run_together(*[lambda n=n, s=s, df=df: store.replace(_typed(df, s), targets[n]) for n, (s, df) in parts.items()])
    return targets


def restore_bank_tables(spark: SparkSession, base: str, warehouse_root: str | None = None) -> DataFrame:
    """Split the client documents back into the seven bank tables and return
    the transactions table as written.

    Every export is parsed once, and long documents are handled in parts.
    """
    documents = bank.client_document_parts(BankTables.staged(spark, base))
    targets = restore_tables(documents, warehouse_root or fresh_path(spark, "warehouse"))
    return store.read(spark, targets["transactions"], bank.TRANS.schema)
