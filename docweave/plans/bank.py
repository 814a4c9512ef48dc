"""The bank model: eight delimited exports nested into client documents.

A disposition links a client to an account; a card belongs to a
disposition; loans, standing orders and transactions belong to an account.
Districts are referenced by id and never embedded.

A client document holds the client, one disposition, one card and the
disposition's account with its loan, order and transaction lists.  There is
one document per (client, disposition, card) combination, because
dispositions and cards are joined without being grouped.  Missing parts
follow three distinct rules: an unmatched disposition or card is an empty
record (``{}``), an account without children has empty lists (``[]``), and a
disposition naming a missing account leaves the account out (NULL).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.functions.dates import dates_as_document_text, document_date_text
from docweave.functions.json import rows_to_json
from docweave.operators.nest import NULL, embed_many, embed_one, summarize_children
from docweave.operators.text_documents import list_texts, with_fields
from docweave.session import cut_lineage, run_together
from docweave.sources.delimited import Loaded, TableSpec, load_delimited, stage_export

# Column names and types of the eight exports, in file order.  The spellings
# ``create_Date`` and ``muncipalities`` are part of the document format.
DISTRICT = TableSpec(
    "fin_district",
    (
        ("district_id", "int"),
        ("district_name", "string"),
        ("region", "string"),
        ("num_inhabitants", "bigint"),
        ("num_muncipalities_gt499", "int"),
        ("num_muncipalities_500to1999", "int"),
        ("num_muncipalities_2000to9999", "int"),
        ("num_muncipalities_gt10000", "int"),
        ("num_cities", "int"),
        ("ratio_urban", "double"),
        ("average_salary", "double"),
        ("unemployment_rate95", "double"),
        ("unemployment_rate96", "double"),
        ("num_entrep_per1000", "int"),
        ("num_crimes95", "int"),
        ("num_crimes96", "int"),
    ),
)
CLIENT = TableSpec(
    "fin_client", (("client_id", "int"), ("birth_date", "date"), ("gender", "string"), ("district_id", "int"))
)
DISP = TableSpec(
    "fin_disp", (("disp_id", "int"), ("client_id", "int"), ("account_id", "int"), ("disp_type", "string"))
)
CARD = TableSpec(
    "fin_card", (("card_id", "int"), ("disp_id", "int"), ("card_type", "string"), ("issued_date", "date"))
)
ACCOUNT = TableSpec(
    "fin_account", (("account_id", "int"), ("district_id", "int"), ("create_Date", "date"), ("frequency", "string"))
)
LOAN = TableSpec(
    "fin_loan",
    (
        ("loan_id", "int"),
        ("account_id", "int"),
        ("granted_date", "date"),
        ("amount", "double"),
        ("duration", "int"),
        ("payments", "double"),
        ("status", "string"),
    ),
)
ORDER = TableSpec(
    "fin_order",
    (
        ("order_id", "int"),
        ("account_id", "int"),
        ("bank_to", "string"),
        ("account_to", "int"),
        ("amount", "double"),
        ("category", "string"),
    ),
)
TRANS = TableSpec(
    "fin_trans",
    (
        ("transaction_id", "int"),
        ("account_id", "int"),
        ("trans_date", "date"),
        ("amount", "double"),
        ("balance", "double"),
        ("trans_type", "string"),
        ("operation", "string"),
        ("category", "string"),
        ("other_bank_id", "string"),
        ("other_account_id", "int"),
    ),
)

BANK_SPECS = (DISTRICT, CLIENT, DISP, CARD, ACCOUNT, LOAN, ORDER, TRANS)
SPEC_BY_NAME = {spec.name: spec for spec in BANK_SPECS}
CLIENT_SPECS = tuple(spec for spec in BANK_SPECS if spec is not DISTRICT)

# Order of the top-level keys of a client document.
CLIENT_DOCUMENT_KEYS = ("client_id", "district_id", "gender", "birth_date", "account", "disp", "card")


@dataclass(frozen=True)
class BankTables:
    """Typed good rows of the seven exports that make client documents."""

    clients: DataFrame
    disps: DataFrame
    cards: DataFrame
    accounts: DataFrame
    loans: DataFrame
    orders: DataFrame
    trans: DataFrame

    @classmethod
    def from_loaded(cls, loaded: dict[str, Loaded]) -> BankTables:
        return cls(
            clients=loaded[CLIENT.name].good,
            disps=loaded[DISP.name].good,
            cards=loaded[CARD.name].good,
            accounts=loaded[ACCOUNT.name].good,
            loans=loaded[LOAN.name].good,
            orders=loaded[ORDER.name].good,
            trans=loaded[TRANS.name].good,
        )

    @classmethod
    def from_exports(cls, spark: SparkSession, base: str, fmt: str = "parquet") -> BankTables:
        """Load the seven exports under ``base`` (malformed lines set aside)."""
        return cls.from_loaded({s.name: load_delimited(spark, base, s, fmt) for s in CLIENT_SPECS})

    @classmethod
    def staged(cls, spark: SparkSession, base: str) -> BankTables:
        """The tables of :meth:`from_exports` for jobs that read them more than
        once: each export is parsed once and written to the shared folder."""
        loaded = run_together(*[lambda s=s: stage_export(spark, base, s) for s in CLIENT_SPECS])
        return cls.from_loaded({s.name: x for s, x in zip(CLIENT_SPECS, loaded)})

    @classmethod
    def from_landed(cls, spark: SparkSession, root: str) -> BankTables:
        """Read the typed tables written by :func:`docweave.plans.bank_jobs.land_bank_tables`."""
        read = {s.name: spark.read.schema(s.schema).parquet(f"{root}/{s.name}") for s in CLIENT_SPECS}
        return cls(
            read[CLIENT.name], read[DISP.name], read[CARD.name], read[ACCOUNT.name],
            read[LOAN.name], read[ORDER.name], read[TRANS.name],
        )

    def map(self, fn) -> BankTables:
        """Apply ``fn`` to every table."""
        return BankTables(*(fn(getattr(self, f)) for f in self.__dataclass_fields__))


def embed_disposition(clients: DataFrame, disps: DataFrame) -> DataFrame:
    """Client rows with their ``disp`` record: one row per matching
    disposition, an empty record when there is none."""
    return embed_one(clients, disps, "client_id", "client_id", "disp")


def embed_card(client_disps: DataFrame, cards: DataFrame) -> DataFrame:
    """Client rows with the ``card`` of their disposition, keyed by the nested
    ``disp.disp_id``: one row per card, an empty record when there is none."""
    return embed_one(client_disps, cards, "disp.disp_id", "disp_id", "card")


def client_rows(tables: BankTables) -> DataFrame:
    """Clients with their disposition and card records, before the account."""
    return embed_card(embed_disposition(tables.clients, tables.disps), tables.cards)


# Numbers the parts of an account, from 0.
PART = "part"


def large_accounts(children: Sequence[DataFrame], rows_per_part: int) -> DataFrame:
    """The accounts (``_large``) with more than ``rows_per_part`` rows in
    ``children``, and into how many parts (``_parts``) to cut them."""
    ids = reduce(DataFrame.unionByName, [child.select("account_id") for child in children])
    counts = ids.groupBy("account_id").agg(F.ceil(F.count(F.lit(1)) / rows_per_part).cast("int").alias("_parts"))
    return counts.where("_parts > 1").withColumnRenamed("account_id", "_large")


def repeat_for_parts(df: DataFrame, account_id: Column, large: DataFrame) -> DataFrame:
    """Each row of ``df`` once for every ``part`` of its account."""
    joined = df.join(large, account_id == large["_large"], "left")
    parts = F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)
    return joined.withColumn(PART, F.explode(parts)).drop("_large", "_parts")


def deal_to_parts(child: DataFrame, large: DataFrame) -> DataFrame:
    """Each row of ``child`` in one ``part`` of its account, by a hash of the row."""
    joined = child.join(large, child["account_id"] == large["_large"], "left")
    own = F.pmod(F.hash(*[child[c] for c in child.columns]), F.coalesce("_parts", F.lit(1)))
    return joined.withColumn(PART, own).drop("_large", "_parts")


def account_documents(tables: BankTables, sort: bool = False, key: str | Sequence[str] = "account_id") -> DataFrame:
    """Accounts with their ``loan``, ``order`` and ``transaction`` lists.

    One row per account row; lists are empty, never NULL, when an account
    has no children.  With ``sort`` list elements are ordered by their whole
    record so that documents are reproducible.  ``key`` names the columns that
    accounts and children share.
    """
    accounts = embed_many(tables.accounts, tables.loans, key, "loan", sort, LOAN.names)
    accounts = embed_many(accounts, tables.orders, key, "order", sort, ORDER.names)
    return embed_many(accounts, tables.trans, key, "transaction", sort, TRANS.names)


def join_on_nested_key(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Attach ``account`` records by the ``disp.account_id`` nested in each
    row; NULL where the account is missing or the disposition is empty."""
    return embed_one(rows, accounts, "disp.account_id", "account_id", "account", missing=NULL)


def client_documents(tables: BankTables, date_text: bool = True, sort: bool = False) -> DataFrame:
    """The nested client documents.

    With ``date_text`` every date is written in the documents' text form
    (``Jan 5, 1996 12:00:00 AM``); otherwise dates stay typed.  List order
    is free; ``sort`` orders elements by their whole record, which makes
    reruns byte-identical at the cost of sorting every list.
    """
    if date_text:
        tables = tables.map(dates_as_document_text)
    rows = client_rows(tables)
    documents = join_on_nested_key(rows, account_documents(tables, sort))
    return documents.select(*CLIENT_DOCUMENT_KEYS)


def client_document_parts(tables: BankTables, rows_per_part: int = 10_000) -> DataFrame:
    """The rows of :func:`client_documents`, with long lists spread over several
    rows.

    A document whose account has more than ``rows_per_part`` loans, orders and
    transactions comes in parts, numbered by ``part`` from 0.  Each repeats the
    document's records and holds about that many list elements; together they
    hold every element once.  Documents of the same account are cut alike.  So
    a clearing account is nested by many tasks, and no row grows with it.
    """
    tables = tables.map(dates_as_document_text)
    children = {name: getattr(tables, name) for name in ("loans", "orders", "trans")}
    large = cut_lineage(large_accounts(list(children.values()), rows_per_part), "large-accounts")
    rows = client_rows(tables)
    rows = repeat_for_parts(rows, rows["disp.account_id"], large)
    dealt = {name: deal_to_parts(child, large) for name, child in children.items()}
    accounts = repeat_for_parts(tables.accounts, tables.accounts["account_id"], large)
    accounts = account_documents(replace(tables, accounts=accounts, **dealt), key=["account_id", PART])
    fields = [c for c in accounts.columns if c != PART]
    documents = embed_one(rows, accounts, ["disp.account_id", PART], ["account_id", PART], "account", NULL, fields)
    return documents.select(*CLIENT_DOCUMENT_KEYS, PART)


def account_texts(tables: BankTables) -> DataFrame:
    """The rows of :func:`account_documents` as ``account_id`` and JSON text
    (``json``), with dates as document text, built without nested lists."""
    tables = tables.map(dates_as_document_text)
    lists = list_texts({"loan": tables.loans, "order": tables.orders, "transaction": tables.trans}, "account_id")
    lists = lists.withColumnRenamed("account_id", "_list_key")
    accounts = tables.accounts.select("account_id", rows_to_json(tables.accounts).alias("_record"))
    joined = accounts.join(lists, accounts["account_id"] == lists["_list_key"], "left")
    fields = {name: F.concat(F.lit("["), F.coalesce(name, F.lit("")), F.lit("]")) for name in ("loan", "order", "transaction")}
    return joined.select("account_id", with_fields(F.col("_record"), fields).alias("json"))


def client_document_texts(tables: BankTables) -> DataFrame:
    """The rows of :func:`client_documents` as ``client_id`` and JSON text
    (``json``), built without nested lists."""
    rows = client_rows(tables.map(dates_as_document_text))
    accounts = account_texts(tables).select(F.col("account_id").alias("_account_id"), F.col("json").alias("_account"))
    joined = rows.join(accounts, F.col("disp.account_id") == F.col("_account_id"), "left")
    fields = {"account": F.col("_account"), "disp": F.to_json("disp"), "card": F.to_json("card")}
    root = rows_to_json(rows, [key for key in CLIENT_DOCUMENT_KEYS if key not in fields])
    return joined.select("client_id", with_fields(root, fields).alias("json"))


def amount_cents(amount: Column) -> Column:
    """Money in whole cents: amount times 100, rounded half away from zero.
    An amount beyond 64 bits of cents counts as nothing."""
    return F.coalesce(F.round(amount * 100).try_cast("bigint"), F.lit(0).cast("bigint"))


def account_sizes(tables: BankTables) -> DataFrame:
    """Accounts with the sizes and the transaction total of their lists.

    The same numbers a client document's lists give, computed without
    building any list: the three child tables are counted in one shuffle with
    map-side partial aggregation, so a clearing account with a large share of
    all transactions costs one row.
    """
    parts = [
        tables.loans.select("account_id", F.lit(1).alias("n_loans")),
        tables.orders.select("account_id", F.lit(1).alias("n_orders")),
        tables.trans.select(
            "account_id", F.lit(1).alias("n_transactions"), amount_cents(F.col("amount")).alias("amount_cents")
        ),
    ]
    measures = {"n_loans": "sum", "n_orders": "sum", "n_transactions": "sum", "amount_cents": "sum"}
    sums = summarize_children(parts, "account_id", measures).withColumnRenamed("account_id", "_sum_key")
    joined = tables.accounts.join(sums, tables.accounts["account_id"] == sums["_sum_key"], "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "account_id",
        *[F.coalesce(F.col(m).cast("bigint"), zero).alias(m) for m in measures],
    )


def document_sizes(tables: BankTables) -> DataFrame:
    """One row per client document with its records and list sizes.

    Columns: ``client_id``, ``disp`` and ``card`` records, and ``account``,
    a record of ``account_id``, ``n_loans``, ``n_orders``,
    ``n_transactions`` and ``amount_cents`` that is NULL exactly when the
    document has no account.  Row for row this matches
    :func:`client_documents`, but its size per row is bounded.
    """
    rows = client_rows(tables).select("client_id", "disp", "card")
    return join_on_nested_key(rows, account_sizes(tables))


def profile_from_sizes(sizes: DataFrame) -> DataFrame:
    """Per document: ids, list sizes and the transaction total in cents."""
    return sizes.select(
        "client_id",
        F.col("disp.disp_id").alias("disp_id"),
        F.col("card.card_id").alias("card_id"),
        F.col("account.account_id").alias("account_id"),
        F.col("account.n_loans").alias("n_loans"),
        F.col("account.n_orders").alias("n_orders"),
        F.col("account.n_transactions").alias("n_transactions"),
        F.col("account.amount_cents").alias("amount_cents"),
    )


def profile_documents(documents: DataFrame) -> DataFrame:
    """The same profile read out of nested documents, e.g. ones read back
    from a store: list sizes with ``size`` and the cents with ``aggregate``."""
    account = F.col("account")
    cents = F.aggregate(
        account["transaction"], F.lit(0).cast("bigint"), lambda acc, t: acc + amount_cents(t["amount"])
    )
    return documents.select(
        "client_id",
        F.col("disp.disp_id").alias("disp_id"),
        F.col("card.card_id").alias("card_id"),
        account["account_id"].alias("account_id"),
        F.when(account.isNotNull(), F.size(account["loan"]).cast("bigint")).alias("n_loans"),
        F.when(account.isNotNull(), F.size(account["order"]).cast("bigint")).alias("n_orders"),
        F.when(account.isNotNull(), F.size(account["transaction"]).cast("bigint")).alias("n_transactions"),
        F.when(account.isNotNull(), cents).alias("amount_cents"),
    )


def unnest_transactions(documents: DataFrame) -> DataFrame:
    """Nested client documents, e.g. read back from a store, split into one
    row per embedded transaction with the client, disposition and card ids."""
    flat = documents.select(
        "client_id",
        F.col("disp.disp_id").alias("disp_id"),
        F.col("card.card_id").alias("card_id"),
        F.inline(F.col("account.transaction")),
    )
    return flat.select("client_id", "disp_id", "card_id", "transaction_id", "account_id", "trans_date", "amount")


def document_transactions(tables: BankTables, rows_per_part: int = 100_000) -> DataFrame:
    """The rows :func:`unnest_transactions` gives for :func:`client_documents`,
    computed without building any list: client rows joined to the
    transactions of their disposition's account.

    An account with more than ``rows_per_part`` transactions is cut into parts
    by a hash of the transaction, and its client rows are repeated for each
    part, so a clearing account is joined by many tasks.
    """
    rows = client_rows(tables).select(
        "client_id",
        F.col("disp.disp_id").alias("disp_id"),
        F.col("card.card_id").alias("card_id"),
        F.col("disp.account_id").alias("_account_id"),
    )
    placed = rows.join(tables.accounts.select(F.col("account_id").alias("_account_id")), "_account_id")
    trans = tables.trans.select(
        "transaction_id", "account_id", document_date_text(F.col("trans_date")).alias("trans_date"), "amount"
    )
    large = large_accounts([tables.trans], rows_per_part)
    placed = repeat_for_parts(placed, placed["_account_id"], large)
    trans = deal_to_parts(trans, large)
    joined = placed.join(trans, (placed["_account_id"] == trans["account_id"]) & (placed[PART] == trans[PART]))
    return joined.select("client_id", "disp_id", "card_id", "transaction_id", "account_id", "trans_date", "amount")
