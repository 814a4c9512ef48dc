"""Streaming loads: batches, restarts and replays give the batch results."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from docweave.plans import bank_jobs, insurance_jobs
from docweave.plans.bank import TRANS
from docweave.streaming import account_totals, customer_stream, reject_lines
from docweave.streaming.common import read_committed


def _split_into_files(source, folder, parts, names=None):
    """Copy a one-file table into ``parts`` single files ``part-<i>.parquet``
    in ``folder``, rows dealt round-robin; only the files in ``names`` (all
    by default) are written now."""
    import pyarrow.parquet as pq

    table = pq.read_table(source)
    os.makedirs(folder, exist_ok=True)
    for i in names if names is not None else range(parts):
        rows = [j for j in range(table.num_rows) if j % parts == i]
        pq.write_table(table.take(rows), f"{folder}/part-{i}.parquet")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_customer_stream_resumes_after_a_stop(spark, sf001, scratch):
    files = f"{scratch}/files"
    root, checkpoint = f"{scratch}/tables", f"{scratch}/checkpoint"
    for i in range(3):
        # A new file arrives, then the stream runs until it has caught up and stops.
        _split_into_files(f"{sf001}/policy_docs.parquet", files, 3, names=[i])
        customer_stream.load_customer_stream(spark, files, root, checkpoint, pattern="part-*.parquet",
                                             max_files_per_trigger=1)
    batches = read_committed(spark, root, "policies", customer_stream.SCHEMAS["policies"]).select("_batch").distinct()
    assert batches.count() == 3
    assert _same(customer_stream.customer_table(spark, root, "policies"), insurance_jobs.unnest_policies(spark, sf001))
    assert _same(customer_stream.customer_table(spark, root, "customers"), insurance_jobs.extract_customers(spark, sf001))
    assert customer_stream.customer_table(spark, root, "rejects").count() == insurance_jobs.invalid_documents(spark, sf001).count()


def test_replaying_a_batch_writes_it_once(spark, sf001, scratch):
    batch = insurance_jobs.read_collection(spark, sf001)
    customer_stream.append_customer_batch(spark, scratch, batch, 0)
    customer_stream.append_customer_batch(spark, scratch, batch, 0)
    assert _same(customer_stream.customer_table(spark, scratch, "addresses"), insurance_jobs.flatten_addresses(spark, sf001))


def test_uncommitted_batches_are_invisible(spark, sf001, scratch):
    from docweave.streaming.common import create_tables, write_batch

    create_tables(spark, scratch, customer_stream.SCHEMAS)
    write_batch(insurance_jobs.unnest_policies(spark, sf001), f"{scratch}/policies", 5)
    assert customer_stream.customer_table(spark, scratch, "policies").count() == 0


def test_quarantine_stream_matches_batch_rejects(spark, sf001, scratch):
    quarantined = reject_lines.stream_reject_lines(spark, sf001, scratch)
    expected = bank_jobs.rejected_lines(spark, sf001).where(F.col("source") == TRANS.name).select("line", "reason")
    assert _same(quarantined, expected)
    typed = read_committed(spark, scratch, TRANS.name, TRANS.schema).select(*TRANS.names)
    assert _same(typed, bank_jobs.load_transactions(spark, sf001))


def test_account_totals_over_several_batches(spark, sf001, scratch):
    files = f"{scratch}/files"
    _split_into_files(f"{sf001}/fin_trans.parquet", files, 4)
    root = f"{scratch}/totals"
    account_totals.load_totals_stream(spark, files, root, f"{scratch}/checkpoint", pattern="part-*.parquet",
                                      max_files_per_trigger=1)
    accounts = bank_jobs.load_accounts(spark, sf001)
    got = account_totals.totals_for_accounts(accounts, account_totals.current_totals(spark, root))
    trans = bank_jobs.load_transactions(spark, sf001)
    expected = account_totals.totals_for_accounts(accounts, account_totals.running_totals(trans))
    assert _same(got, expected)
    assert got.count() == accounts.select("account_id").distinct().count()


def test_account_totals_are_read_from_the_last_snapshot(spark, sf001, scratch, monkeypatch):
    monkeypatch.setattr(account_totals, "SNAPSHOT_BATCHES", 2)
    files, root = f"{scratch}/files", f"{scratch}/totals"
    for names in ([0, 1], [2]):
        _split_into_files(f"{sf001}/fin_trans.parquet", files, 3, names=names)
        account_totals.load_totals_stream(spark, files, root, f"{scratch}/checkpoint", pattern="part-*.parquet",
                                          max_files_per_trigger=1)
    snapshot, after = account_totals._last_snapshot(spark, root)
    assert after == 1 and snapshot.count() > 0
    assert _same(account_totals.current_totals(spark, root), account_totals.running_totals(bank_jobs.load_transactions(spark, sf001)))


def test_only_documents_of_new_rows_are_built_again(spark, scratch):
    from docweave.plans import bank
    from docweave.plans.bank import BankTables
    from docweave.sources import store
    from docweave.sources.keyed import read_keyed
    from docweave.streaming import client_documents_stream as stream
    from tests.helpers import write_exports
    from tests.test_bank_documents import GOLDEN

    collection = store.collection(f"{scratch}/root", "test", "clients", "parquet")
    # Made-up later lines: a transaction of the account that clients 1 and 2 share, and a card of client 4.
    later = {"fin_trans": ["52\t100\t1996-04-13\t-1\t799\tD\tREM\tHH\tYZ\t87144583"], "fin_card": ["24\t14\tG\t1998-10-16"]}
    base = f"{scratch}/base"
    write_exports(spark, base, GOLDEN)
    stream.load_exports(spark, base, f"{scratch}/root")
    assert stream.refresh_documents(spark, f"{scratch}/root", collection) is None
    assert stream.refresh_documents(spark, f"{scratch}/root", collection) == 0
    for table, lines in later.items():
        spark.createDataFrame([(line,) for line in lines], "line STRING").write.mode("append").parquet(f"{base}/{table}.parquet")
    stream.load_exports(spark, base, f"{scratch}/root")
    assert stream.refresh_documents(spark, f"{scratch}/root", collection) == 3
    documents = read_keyed(spark, collection, stream.document_schema(spark))
    expected = bank.client_documents(BankTables.from_exports(spark, base))
    assert _same(bank.profile_documents(documents), bank.profile_documents(expected)) and documents.count() == 6
