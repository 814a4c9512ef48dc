"""Bank jobs over a base path holding the eight exports.

Each function takes a session and the folder of the exports (one table per
export, one raw text line per row) and returns a DataFrame.  Jobs that write
take their targets as arguments and default to a fresh folder under the
session's checkpoint folder.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from docweave.functions.casts import lenient_date, lenient_double, strict_integer
from docweave.functions.dates import document_date_text
from docweave.functions.fields import field, split_fields
from docweave.functions.json import json_to_rows, rows_to_json
from docweave.operators import quality
from docweave.operators.nest import collect_children, collect_children_in_parts, embed_many
from docweave.plans import bank
from docweave.plans.bank import BANK_SPECS, DISTRICT, BankTables
from docweave.session import cut_lineage, fresh_path, run_together
from docweave.sources import store
from docweave.sources.delimited import (
    TableSpec,
    export_path,
    load_delimited,
    read_lines,
    scan_delimited,
    stage_export,
)

_log = logging.getLogger(__name__)

BANK_TABLE_NAMES = tuple(spec.name for spec in BANK_SPECS)


def _tables(spark: SparkSession, base: str) -> BankTables:
    return BankTables.from_exports(spark, base)


def _lines(spark: SparkSession, base: str, table: str) -> DataFrame:
    return read_lines(spark, export_path(base, table))


# Scanning, cutting and typing ----------------------------------------------


def raw_lines(spark: SparkSession, base: str) -> DataFrame:
    """All lines of the eight exports, unchanged, tagged with their table."""
    return scan_delimited(spark, base, BANK_TABLE_NAMES)


def transaction_fields(spark: SparkSession, base: str) -> DataFrame:
    """Each transaction line with its tab-separated fields and their count."""
    fields = split_fields(F.col("line"))
    return _lines(spark, base, bank.TRANS.name).select("line", fields.alias("fields"), F.size(fields).alias("n_fields"))


def _raw_field(spark: SparkSession, base: str, table: str, position: int) -> DataFrame:
    """The raw text of field ``position`` (0-based) of lines long enough to hold it."""
    fields = split_fields(F.col("line"))
    return (
        _lines(spark, base, table)
        .select(fields.alias("_fields"))
        .where(F.size("_fields") > position)
        .select(field(F.col("_fields"), position).alias("raw"))
    )


def loan_durations(spark: SparkSession, base: str) -> DataFrame:
    """The loan ``duration`` field read as a strict 32-bit integer."""
    raw = _raw_field(spark, base, bank.LOAN.name, 4)
    return raw.select("raw", strict_integer(F.col("raw"), "int").alias("duration"))


def transaction_amounts(spark: SparkSession, base: str) -> DataFrame:
    """The transaction ``amount`` field read with the lenient number rules."""
    raw = _raw_field(spark, base, bank.TRANS.name, 3)
    return raw.select("raw", lenient_double(F.col("raw")).alias("amount"))


def transaction_dates(spark: SparkSession, base: str) -> DataFrame:
    """The transaction ``trans_date`` field read with the lenient day rules."""
    raw = _raw_field(spark, base, bank.TRANS.name, 2)
    return raw.select("raw", lenient_date(F.col("raw")).alias("trans_date"))


def typed_rows(spec: TableSpec):
    """A job returning the good typed rows of export ``spec``."""

    def job(spark: SparkSession, base: str, rejects_root: str | None = None) -> DataFrame:
        loaded = stage_export(spark, base, spec)
        rejects = _rejects(rejects_root or fresh_path(spark, spec.name))
        store.replace(loaded.rejects, rejects)
        _log.info("malformed lines of %s are in %s", spec.name, rejects.path)
        return loaded.good

    job.__name__ = job.__qualname__ = f"typed_{spec.name}"
    job.__doc__ = (
        f"Good typed rows of {spec.name}.  Malformed lines are written with their reason to ``rejects`` under "
        "``rejects_root``, or to a new folder, which is logged."
    )
    return job


def _rejects(root: str) -> store.Target:
    return store.Target("parquet", f"{root.rstrip('/')}/rejects")


load_districts = typed_rows(bank.DISTRICT)
load_clients = typed_rows(bank.CLIENT)
load_dispositions = typed_rows(bank.DISP)
load_cards = typed_rows(bank.CARD)
load_accounts = typed_rows(bank.ACCOUNT)
load_loans = typed_rows(bank.LOAN)
load_orders = typed_rows(bank.ORDER)
load_transactions = typed_rows(bank.TRANS)


def rejected_lines(spark: SparkSession, base: str, target_root: str | None = None) -> DataFrame:
    """Split every export into a table of typed rows and one shared
    ``rejects`` table, and return the rejected lines with table and reason."""
    root = target_root or fresh_path(spark, "landed")
    write_bank_tables(spark, base, root)
    return store.read(spark, _rejects(root), "source STRING, line STRING, reason STRING")


def write_bank_tables(spark: SparkSession, base: str, root: str) -> None:
    """Write the eight typed tables and the shared ``rejects`` table under
    ``root``, replacing earlier contents.  Every export is parsed once."""
    loaded = run_together(*[lambda spec=spec: stage_export(spark, base, spec) for spec in BANK_SPECS])
    rejects = reduce(DataFrame.unionByName, [item.rejects for item in loaded])
    run_together(
        *[lambda s=s, x=x: store.replace(x.good, store.Target("parquet", f"{root.rstrip('/')}/{s.name}")) for s, x in zip(BANK_SPECS, loaded)],
        lambda: store.replace(rejects, _rejects(root)),
    )


def land_bank_tables(spark: SparkSession, base: str, target_root: str | None = None) -> DataFrame:
    """Write the eight typed tables and one shared ``rejects`` table under
    ``target_root``, replacing earlier contents, and return per export the
    number of rows in its typed table and in the rejects table."""
    root = (target_root or fresh_path(spark, "landed")).rstrip("/")
    write_bank_tables(spark, base, root)
    return landed_counts(spark, root)


def landed_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each landed typed table and of the rejects table, per export."""
    rejects = spark.read.parquet(f"{root}/rejects").groupBy("source").agg(F.count(F.lit(1)).alias("rejected"))
    goods = None
    for spec in BANK_SPECS:
        part = (
            spark.read.schema(spec.schema)
            .parquet(f"{root}/{spec.name}")
            .agg(F.count(F.lit(1)).alias("good"))
            .select(F.lit(spec.name).alias("source"), "good")
        )
        goods = part if goods is None else goods.unionByName(part)
    return goods.join(rejects, "source", "left").select(
        "source", "good", F.coalesce("rejected", F.lit(0).cast("bigint")).alias("rejected")
    )


# Nesting ---------------------------------------------------------------------


def _good(spark: SparkSession, base: str, *specs: TableSpec) -> list[DataFrame]:
    """The good rows of just the exports that a job needs."""
    return [load_delimited(spark, base, spec).good for spec in specs]


def collect_loans(spark: SparkSession, base: str) -> DataFrame:
    """Valid loans grouped into one list per account id."""
    return collect_children(load_delimited(spark, base, bank.LOAN).good, "account_id", "loan")


def collect_orders(spark: SparkSession, base: str) -> DataFrame:
    """Valid standing orders grouped into one list per account id."""
    return collect_children(load_delimited(spark, base, bank.ORDER).good, "account_id", "order")


def collect_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Valid transactions grouped into one list per account id."""
    return collect_children(load_delimited(spark, base, bank.TRANS).good, "account_id", "transaction")


def account_transaction_parts(spark: SparkSession, base: str, max_elements: int = 1000) -> DataFrame:
    """Valid transactions grouped per account into numbered lists of at most
    ``max_elements`` elements, so that no document exceeds a store's size
    limit; the clearing account's parts are collected by many tasks."""
    trans = load_delimited(spark, base, bank.TRANS).good
    return collect_children_in_parts(trans, "account_id", "transaction", max_elements)


def embed_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Accounts with their list of transactions (empty when none)."""
    accounts, children = _good(spark, base, bank.ACCOUNT, bank.TRANS)
    return embed_many(accounts, children, "account_id", "transaction")


def account_documents(spark: SparkSession, base: str) -> DataFrame:
    """Accounts with their loan, order and transaction lists as top-level
    documents: one JSON text per account row, dates in document text form."""
    return bank.account_texts(_tables(spark, base))


def embed_loans(spark: SparkSession, base: str) -> DataFrame:
    """Accounts with their list of loans (empty when none)."""
    accounts, children = _good(spark, base, bank.ACCOUNT, bank.LOAN)
    return embed_many(accounts, children, "account_id", "loan")


def embed_orders(spark: SparkSession, base: str) -> DataFrame:
    """Accounts with their list of standing orders (empty when none)."""
    accounts, children = _good(spark, base, bank.ACCOUNT, bank.ORDER)
    return embed_many(accounts, children, "account_id", "order")


def embed_disposition(spark: SparkSession, base: str) -> DataFrame:
    """Clients with one disposition record per row (empty when none)."""
    return bank.embed_disposition(*_good(spark, base, bank.CLIENT, bank.DISP))


def embed_card(spark: SparkSession, base: str) -> DataFrame:
    """Client rows with their disposition's card record (empty when none)."""
    clients, disps, cards = _good(spark, base, bank.CLIENT, bank.DISP, bank.CARD)
    return bank.embed_card(bank.embed_disposition(clients, disps), cards).select("client_id", "disp", "card")


def join_on_nested_key(spark: SparkSession, base: str) -> DataFrame:
    """Client rows joined to accounts by the nested ``disp.account_id``."""
    clients, disps, accounts = _good(spark, base, bank.CLIENT, bank.DISP, bank.ACCOUNT)
    joined = bank.join_on_nested_key(bank.embed_disposition(clients, disps), accounts)
    return joined.select("client_id", F.col("disp.disp_id").alias("disp_id"), "account")


def client_documents(spark: SparkSession, base: str) -> DataFrame:
    """The nested client documents built from the seven exports."""
    return bank.client_documents(_tables(spark, base))


def client_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per client document: ids, list sizes and transaction total in cents."""
    return bank.profile_from_sizes(bank.document_sizes(_tables(spark, base)))


def default_unmatched(spark: SparkSession, base: str) -> DataFrame:
    """Per client document, which parts were filled by the defaults for
    unmatched sides: empty records, empty lists or a missing account."""
    sizes = bank.document_sizes(_tables(spark, base))

    def all_null(record: str, names: list[str]):
        return F.expr(" AND ".join(f"{record}.{n} IS NULL" for n in names))

    account = F.col("account")
    return sizes.select(
        "client_id",
        F.col("disp.disp_id").alias("disp_id"),
        F.col("card.card_id").alias("card_id"),
        account["account_id"].alias("account_id"),
        all_null("disp", bank.DISP.names).alias("disp_empty"),
        all_null("card", bank.CARD.names).alias("card_empty"),
        account.isNull().alias("account_missing"),
        (account["n_loans"] == 0).alias("loans_empty"),
        (account["n_orders"] == 0).alias("orders_empty"),
        (account["n_transactions"] == 0).alias("transactions_empty"),
    )


def unnest_client_documents(spark: SparkSession, base: str) -> DataFrame:
    """Client documents split back into flat transaction rows: one row per
    transaction embedded in each document, with the client, disposition
    and card ids.  Computed by joining, so no list is built."""
    return bank.document_transactions(BankTables.staged(spark, base))


def largest_documents(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """The ``top`` client documents with the most embedded list elements."""
    sizes = bank.document_sizes(_tables(spark, base))
    account = F.col("account")
    n_elements = F.coalesce(account["n_loans"] + account["n_orders"] + account["n_transactions"], F.lit(0))
    ranked = sizes.select(
        "client_id",
        F.col("disp.disp_id").alias("disp_id"),
        F.col("card.card_id").alias("card_id"),
        account["account_id"].alias("account_id"),
        n_elements.cast("bigint").alias("n_elements"),
    )
    order = [
        F.col("n_elements").desc(),
        F.col("client_id").asc_nulls_first(),
        F.col("disp_id").asc_nulls_first(),
        F.col("card_id").asc_nulls_first(),
    ]
    return ranked.orderBy(*order).limit(top)


def document_size_quantiles(
    spark: SparkSession, base: str, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of the transaction-list length of client
    documents that have an account (relative rank error ``1/accuracy``)."""
    sizes = bank.document_sizes(_tables(spark, base)).where(F.col("account").isNotNull())
    estimate = F.percentile_approx(F.col("account.n_transactions"), list(quantiles), accuracy)
    row = sizes.agg(estimate.alias("_values"))
    zipped = F.arrays_zip(F.array(*[F.lit(q) for q in quantiles]).alias("q"), F.col("_values").alias("n"))
    return row.select(F.inline(zipped)).select(
        F.col("q").cast("double").alias("q"), F.col("n").cast("bigint").alias("n_transactions")
    )


# Quality reports -------------------------------------------------------------


def reject_report(spark: SparkSession, base: str) -> DataFrame:
    """Rejected lines counted per export and reason."""
    return quality.reject_report(rejected_lines(spark, base))


def duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Ids held by more than one valid row, per export."""
    tables = {s.name: load_delimited(spark, base, s, keep_line=True).good for s in BANK_SPECS}
    return quality.duplicate_keys(tables, {s.name: s.names[0] for s in BANK_SPECS})


def approx_distinct_ids(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct ids among the valid rows of each export."""
    tables = {s.name: load_delimited(spark, base, s).good for s in BANK_SPECS}
    return quality.approx_distinct_ids(tables, {s.name: s.names[0] for s in BANK_SPECS})


def dangling_dispositions(spark: SparkSession, base: str) -> DataFrame:
    """Dispositions of existing clients naming an account that is missing."""
    tables = _tables(spark, base)
    placed = tables.disps.join(tables.clients.select("client_id"), "client_id", "left_semi")
    return placed.join(tables.accounts.select("account_id"), "account_id", "left_anti").select(
        "disp_id", "client_id", "account_id"
    )


def dropped_children(spark: SparkSession, base: str) -> DataFrame:
    """Valid rows that no client document holds because a parent is missing."""
    return dropped_rows(BankTables.staged(spark, base))


def dropped_rows(t: BankTables) -> DataFrame:
    """The rows of ``t`` that no client document holds, as ``source``, ``id``
    and ``parent_id``.

    A disposition is placed when its client exists; an account when a placed
    disposition names it; cards, loans, orders and transactions when their
    disposition or account is placed.
    """
    placed_disps = t.disps.join(t.clients.select("client_id"), "client_id", "left_semi")
    placed_disps = cut_lineage(placed_disps.select("disp_id", "account_id"))
    placed_accounts = cut_lineage(
        t.accounts.join(placed_disps.select("account_id"), "account_id", "left_semi").select("account_id").distinct()
    )
    disp_keys = placed_disps.select("disp_id")

    def orphans(df: DataFrame, source: str, id_col: str, parent: str | None, keys: DataFrame | None, key: str):
        left = df.join(keys, key, "left_anti") if keys is not None else df
        parent_id = F.col(parent) if parent else F.lit(None).cast("int")
        return left.select(F.lit(source).alias("source"), F.col(id_col).alias("id"), parent_id.alias("parent_id"))

    parts = [
        orphans(t.disps, "fin_disp", "disp_id", "client_id", t.clients.select("client_id"), "client_id"),
        orphans(t.accounts, "fin_account", "account_id", None, placed_disps.select("account_id"), "account_id"),
        orphans(t.cards, "fin_card", "card_id", "disp_id", disp_keys, "disp_id"),
        orphans(t.loans, "fin_loan", "loan_id", "account_id", placed_accounts, "account_id"),
        orphans(t.orders, "fin_order", "order_id", "account_id", placed_accounts, "account_id"),
        orphans(t.trans, "fin_trans", "transaction_id", "account_id", placed_accounts, "account_id"),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


# Dates and JSON text ---------------------------------------------------------


def loan_grant_dates(spark: SparkSession, base: str) -> DataFrame:
    """Valid loans' grant dates with their document text form."""
    loans = load_delimited(spark, base, bank.LOAN).good
    return loans.select("loan_id", "granted_date", document_date_text(F.col("granted_date")).alias("granted_text"))


def district_json(spark: SparkSession, base: str) -> DataFrame:
    """Each valid district row as the JSON text of its document."""
    districts = load_delimited(spark, base, DISTRICT).good
    return districts.select("district_id", rows_to_json(districts).alias("json"))


def districts_from_json(spark: SparkSession, base: str) -> DataFrame:
    """District JSON texts parsed back into typed rows (a lossless round trip)."""
    texts = district_json(spark, base)
    return json_to_rows(texts, "json", DISTRICT.schema)


# Writing documents -----------------------------------------------------------


def district_collection(store_root: str, fmt: str = "json") -> store.Target:
    """The ``test.districts`` collection, acknowledged by a majority."""
    return store.majority_acknowledged(store.collection(store_root, "test", "districts", fmt))


def client_collection(store_root: str, fmt: str = "json") -> store.Target:
    """The ``test.clients`` collection, acknowledged by a majority."""
    return store.majority_acknowledged(store.collection(store_root, "test", "clients", fmt))


def sink_district_documents(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """Append the valid district rows to ``test.districts`` and return the
    collection's content."""
    target = district_collection(store_root or fresh_path(spark, "store"))
    store.append(load_delimited(spark, base, DISTRICT).good, target)
    return store.read(spark, target, DISTRICT.schema)


def district_documents(
    spark: SparkSession, base: str, store_root: str | None = None, rejects_root: str | None = None
) -> DataFrame:
    """Load the district export, set malformed lines aside, append the
    documents to ``test.districts`` and return the documents written."""
    root = store_root or fresh_path(spark, "store")
    loaded = stage_export(spark, base, DISTRICT)
    store.append(loaded.rejects, _rejects(rejects_root or root))
    store.append(loaded.good, district_collection(root))
    return loaded.good


def write_client_documents(tables: BankTables, target: store.Target, mode: str = "append") -> int:
    """Write the client documents to ``target`` and return their number,
    counted on the way.

    The rows stay nested, because writers encode them piece by piece; whole
    documents as text would need several times the memory.
    """
    written = Observation("clients")
    documents = bank.client_documents(tables).observe(written, F.count(F.lit(1)).alias("n"))
    {"append": store.append, "overwrite": store.replace}[mode](documents, target)
    return written.get["n"]


def sink_client_documents(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """Append the client documents to ``test.clients`` and return the
    collection's content read back as nested documents."""
    target = client_collection(store_root or fresh_path(spark, "store"))
    tables = _tables(spark, base)
    write_client_documents(tables, target)
    return store.read(spark, target, bank.client_documents(tables).schema)


# The client id is the first key of every client document.
CLIENT_ID_FIRST = r'^\{"client_id":(-?[0-9]+)'


def export_client_documents(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Write the client documents as JSON Lines into ``folder`` (replacing its
    files) and return each written text with its client id."""
    target = store.Target("json", folder or fresh_path(spark, "client-documents"))
    write_client_documents(_tables(spark, base), target, "overwrite")
    texts = spark.read.schema("value STRING").text(target.path)
    return texts.select(F.regexp_extract("value", CLIENT_ID_FIRST, 1).cast("int").alias("client_id"), F.col("value").alias("json"))


def bank_documents_job(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """The bank load: from the exports under ``base``, append district
    documents, then client documents, to the store, and report what was
    written.

    The exports are first landed as typed tables plus a rejects table, which
    cuts lineage: the documents are built from the landed tables, so a lost
    executor recomputes from them, not from the raw text.  Districts are
    written before client documents are planned, so they stay written if the
    client part fails.  Documents are counted while they are written.  A
    rerun appends both collections again.
    """
    root = (store_root or fresh_path(spark, "store")).rstrip("/")
    landed = f"{root}/landed"
    land_bank_tables(spark, base, landed)
    districts = Observation("districts")
    store.append(
        spark.read.schema(DISTRICT.schema).parquet(f"{landed}/{DISTRICT.name}").observe(
            districts, F.count(F.lit(1)).alias("n")
        ),
        district_collection(root),
    )
    clients = write_client_documents(BankTables.from_landed(spark, landed), client_collection(root))
    written = spark.createDataFrame(
        [("districts", districts.get["n"]), ("clients", clients)], "collection STRING, documents BIGINT"
    )
    rejects = spark.read.parquet(f"{landed}/rejects").agg(F.count(F.lit(1)).alias("documents"))
    return written.unionByName(rejects.select(F.lit("rejects").alias("collection"), "documents"))
