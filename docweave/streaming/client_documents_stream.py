"""Keep the client document collection current while the exports stream in.

The seven exports that make client documents arrive as one tagged stream of
raw lines.  Each micro-batch types its lines per export and appends them to
landed tables (malformed lines to a shared quarantine), exactly once.  When
the stream has caught up, the keys of new rows are followed up to the clients
whose documents hold them, and only these clients' documents are built anew and
merged into the collection, which then reflects every line landed so far.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docweave.plans import bank
from docweave.plans.bank import CLIENT_SPECS, BankTables
from docweave.session import cut_lineage, fresh_path, remove_paths
from docweave.sources import store
from docweave.sources.delimited import REJECTS_SCHEMA, parse_lines
from docweave.sources.keyed import merge_keyed, read_keyed, replace_keyed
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

SOURCE = "_source"
# Records the last batch that the collection reflects.
REFRESHED = "_refreshed"


def tagged_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The seven exports' lines in ``folder`` as one stream, tagged by export."""
    parts = [
        read_stream(spark, folder, "line STRING", f"{spec.name}.parquet", max_files_per_trigger=max_files_per_trigger)
        .select(F.lit(spec.name).alias(SOURCE), "line")
        for spec in CLIENT_SPECS
    ]
    stream = parts[0]
    for part in parts[1:]:
        stream = stream.unionByName(part)
    return stream


def append_export_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    """Type one batch of tagged lines into the landed tables and quarantine."""
    staged = fresh_path(spark, "batch")
    batch.write.parquet(staged)
    lines = spark.read.schema(batch.schema).parquet(staged)
    try:
        rejects = None
        for spec in CLIENT_SPECS:
            loaded = parse_lines(lines.where(F.col(SOURCE) == spec.name).select("line"), spec)
            write_batch(loaded.good, f"{root}/{spec.name}", batch_id)
            rejects = loaded.rejects if rejects is None else rejects.unionByName(loaded.rejects)
        write_batch(rejects, f"{root}/quarantine", batch_id)
        commit_batch(spark, root, batch_id)
    finally:
        remove_paths(spark, [staged])


def landed_tables(spark: SparkSession, root: str, after: int = -1) -> BankTables:
    """The committed landed rows of the seven exports, of all batches or of
    those after one."""
    read = {s.name: read_committed(spark, root, s.name, s.schema).where(F.col(BATCH) > after).select(*s.names) for s in CLIENT_SPECS}
    return BankTables(*(read[s.name] for s in CLIENT_SPECS))


def affected_clients(tables: BankTables, changed: BankTables) -> DataFrame:
    """The clients whose documents hold any of the ``changed`` rows."""
    children = (changed.accounts, changed.loans, changed.orders, changed.trans)
    accounts = reduce(DataFrame.union, [t.select("account_id") for t in children]).distinct()
    holders = [
        changed.clients,
        changed.disps,
        tables.disps.join(accounts, "account_id", "left_semi"),
        tables.disps.join(changed.cards.select("disp_id"), "disp_id", "left_semi"),
    ]
    return reduce(DataFrame.union, [t.select("client_id") for t in holders]).distinct()


def tables_behind(tables: BankTables, clients: DataFrame) -> BankTables:
    """The rows that the documents of some ``clients`` are made of."""
    disps = tables.disps.join(clients, "client_id", "left_semi")
    accounts = cut_lineage(disps.select("account_id").distinct())
    of_accounts = lambda t: t.join(accounts, "account_id", "left_semi").select(*t.columns)
    return BankTables(
        clients=tables.clients.join(clients, "client_id", "left_semi"),
        disps=disps,
        cards=tables.cards.join(disps.select("disp_id"), "disp_id", "left_semi"),
        **{name: of_accounts(getattr(tables, name)) for name in ("accounts", "loans", "orders", "trans")},
    )


def refresh_documents(spark: SparkSession, root: str, collection: store.Target) -> int | None:
    """Bring the collection up to the last committed batch.

    The first run builds all documents and returns None.  Later ones build
    those of the clients that new rows concern and return their number.  A run
    that was cut short is repeated by the next one.
    """
    last = lambda table: spark.read.schema(f"done BOOLEAN, {BATCH} BIGINT").parquet(f"{root}/{table}").agg(F.max(BATCH)).first()[0]
    done, newest = last(REFRESHED), last(COMMITS)
    tables, clients = landed_tables(spark, root), None
    if done is None:
        replace_keyed(bank.client_documents(tables), collection, "client_id")
    elif newest > done:
        clients = cut_lineage(affected_clients(tables, landed_tables(spark, root, after=done)))
        merge_keyed(bank.client_documents(tables_behind(tables, clients)), clients, collection, "client_id")
    if newest is not None:
        write_batch(spark.range(1).select(F.lit(True).alias("done")), f"{root}/{REFRESHED}", newest)
    return None if done is None else clients.count() if clients else 0


def load_exports(spark: SparkSession, base: str, root: str) -> None:
    """Land all lines that arrived in ``base`` since the last run."""
    done = T.StructType([T.StructField("done", T.BooleanType())])
    tables = {s.name: s.schema for s in CLIENT_SPECS}
    create_tables(spark, root, {**tables, "quarantine": REJECTS_SCHEMA, REFRESHED: done})
    run_to_completion(
        tagged_line_stream(spark, base),
        lambda df, i: append_export_batch(df.sparkSession, root, df, i),
        f"{root}/_checkpoint",
    )


def stream_client_documents(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Land the seven exports in ``base`` as a stream, refresh the client
    document collection, and return the profile read from the written
    documents."""
    root = root or fresh_path(spark, "client-stream")
    load_exports(spark, base, root)
    collection = store.collection(root, "test", "clients", "parquet")
    refresh_documents(spark, root, collection)
    return bank.profile_documents(read_keyed(spark, collection, document_schema(spark)))


def document_schema(spark: SparkSession):
    """The schema of text-dated client documents, for reading them back."""
    empty = BankTables(*(spark.createDataFrame([], s.schema) for s in CLIENT_SPECS))
    return bank.client_documents(empty).schema
