"""Ranges, changes and restored tables of the client documents, and checks on
account movements."""

from __future__ import annotations

import datetime
import json
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from docweave.plans import bank, bank_jobs, bank_monitoring, collection_jobs, sql
from docweave.plans.bank import BankTables
from docweave.session import recorded_paths
from docweave.sources import store
from tests.helpers import canonical, write_exports
from tests.test_bank_documents import GOLDEN

JOBS = [bank_monitoring.balance_gaps, bank_monitoring.unusual_transactions, collection_jobs.collection_ranges]


def _documents(spark, tables):
    """Documents per ids, as sorted texts with sorted lists."""
    found = defaultdict(list)
    for r in bank.client_document_texts(tables).collect():
        doc = json.loads(r.json)
        found[doc["client_id"], doc["disp"].get("disp_id"), doc["card"].get("card_id")].append(json.dumps(canonical(doc), sort_keys=True))
    return {ids: sorted(docs) for ids, docs in found.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_changes_match_compared_documents(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    tables = BankTables.staged(spark, folder)
    before = _documents(spark, collection_jobs.tables_until(tables, datetime.date(1997, 12, 31)))
    after = _documents(spark, tables)
    expected = []
    for ids in before.keys() | after.keys():
        old, new = before.get(ids, []), after.get(ids, [])
        if old != new:
            expected.append((*ids, "added" if not old else "removed" if not new else "changed", len(old), len(new)))
    got = [tuple(r) for r in collection_jobs.client_document_changes(spark, folder).collect()]
    assert Counter(got) == Counter(expected) and {r[3] for r in got} >= {"changed"}
    assert collection_jobs.compare_documents(tables, tables).count() == 0


@pytest.mark.parametrize("documents", [bank.client_documents, lambda tables: bank.client_document_parts(tables, 1)], ids=["whole", "parts"])
def test_restored_tables_make_the_same_documents(spark, scratch, documents):
    repeated = {t: lines + (lines[:1] if t in ("fin_trans", "fin_loan") else []) for t, lines in GOLDEN.items()}
    write_exports(spark, scratch, repeated)
    tables = BankTables.from_exports(spark, scratch)
    for _ in range(2):
        targets = collection_jobs.restore_tables(documents(tables), f"{scratch}/warehouse")
    specs = [bank.CLIENT, bank.DISP, bank.CARD, bank.ACCOUNT, bank.LOAN, bank.ORDER, bank.TRANS]
    restored = BankTables(*[store.read(spark, target, spec.schema) for target, spec in zip(targets.values(), specs)])
    assert collection_jobs.compare_documents(tables, restored).count() == 0
    assert (restored.loans.count(), restored.trans.count(), restored.accounts.count()) == (2, 3, 2)


def test_restored_transactions_are_those_that_documents_hold(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = collection_jobs.restore_bank_tables(spark, folder)
    valid = bank_jobs.load_transactions(spark, folder)
    placed = bank_jobs.client_documents(spark, folder).where("account is not null").select("account.account_id").distinct()
    expected = valid.join(placed, "account_id", "left_semi").select(*valid.columns)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0 and got.count() > 0


def test_restoring_a_long_account_keeps_rows_short(spark, scratch):
    # Made-up transactions of one account that two clients hold.
    lines = [f"{t}\t1\t1995-01-01\t{t}.5\t0\tCREDIT\tCASH_IN\tNONE\tAB\t7" for t in range(25_000)]
    clients = [f"{c}\t1980-01-01\tF\t1" for c in (1, 2)]
    disps = [f"{c}\t{c}\t1\tOWNER" for c in (1, 2)]
    write_exports(spark, scratch, {"fin_client": clients, "fin_disp": disps, "fin_account": ["1\t1\t1993-01-01\tMONTHLY"], "fin_trans": lines})
    with recorded_paths() as made:
        restored = collection_jobs.restore_bank_tables(spark, scratch)
    documents = spark.read.parquet(next(path for path in made if "/documents-" in path))
    assert documents.agg(F.max(F.size("account.transaction"))).first()[0] < 12_500
    assert restored.count() == restored.select("transaction_id").distinct().count() == 25_000
