"""A clearing account holding a third of all transactions."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from docweave.functions.json import json_to_rows
from docweave.operators.text_documents import list_texts
from docweave.plans import bank, bank_jobs
from docweave.plans.bank import BankTables
from tests.helpers import write_exports

HOT = 1
N_TRANSACTIONS = 6000


def _skewed_bank(spark, folder):
    """Made-up bank: 200 clients each owning an account; three of them also
    hold the clearing account 1, which gets every third transaction."""
    clients = [f"{c}\t1980-01-01\tF\t1" for c in range(1, 201)]
    disps = [f"{c}\t{c}\t{c + 1000}\tOWNER" for c in range(1, 201)] + [f"{c + 5000}\t{c}\t{HOT}\tDISPONENT" for c in (1, 2, 3)]
    accounts = [f"{a}\t1\t1993-01-01\tMONTHLY" for a in [HOT] + list(range(1001, 1201))]
    trans = [
        f"{t}\t{HOT if t % 3 == 0 else 1001 + t % 200}\t1995-01-01\t{t}.25\t0\tCREDIT\t\t\t\t0"
        for t in range(N_TRANSACTIONS)
    ]
    write_exports(spark, folder, {"fin_client": clients, "fin_disp": disps, "fin_account": accounts, "fin_trans": trans})


def test_the_hot_account_gets_its_whole_list(spark, scratch):
    _skewed_bank(spark, scratch)
    embedded = bank_jobs.embed_transactions(spark, scratch)
    sizes = {r.account_id: r.n for r in embedded.select("account_id", F.size("transaction").alias("n")).collect()}
    assert sizes[HOT] == N_TRANSACTIONS // 3
    assert sum(sizes.values()) == N_TRANSACTIONS


def test_profile_and_unnest_agree_with_documents_under_skew(spark, scratch):
    _skewed_bank(spark, scratch)
    tables = BankTables.from_exports(spark, scratch)
    documents = bank.client_documents(tables)
    from_sizes = bank.profile_from_sizes(bank.document_sizes(tables))
    from_documents = bank.profile_documents(documents)
    assert from_sizes.exceptAll(from_documents).count() == 0 and from_documents.exceptAll(from_sizes).count() == 0
    hot = from_sizes.where(F.col("account_id") == HOT).collect()
    assert len(hot) == 3 and all(r.n_transactions == N_TRANSACTIONS // 3 for r in hot)
    flat = bank.document_transactions(tables)
    assert flat.count() == bank.unnest_transactions(documents).count() == N_TRANSACTIONS - N_TRANSACTIONS // 3 + 3 * (
        N_TRANSACTIONS // 3
    )


def test_parts_hold_every_row_once_and_respect_the_bound(spark, scratch):
    from docweave.operators.nest import collect_children_in_parts

    _skewed_bank(spark, scratch)
    trans = bank_jobs.load_transactions(spark, scratch)
    parts = collect_children_in_parts(trans, "account_id", "transaction", 150)
    sizes = parts.select("account_id", "part", F.size("transaction").alias("n")).collect()
    assert all(0 < r.n <= 150 for r in sizes)
    hot_parts = sorted(r.part for r in sizes if r.account_id == HOT)
    assert hot_parts == list(range(1, len(hot_parts) + 1)) and len(hot_parts) >= (N_TRANSACTIONS // 3) // 150
    flat = parts.select(F.inline("transaction"))
    assert flat.exceptAll(trans).count() == 0 and trans.exceptAll(flat).count() == 0


def test_documents_in_parts_hold_the_same_elements(spark, scratch):
    _skewed_bank(spark, scratch)
    tables = BankTables.from_exports(spark, scratch)
    parts = bank.client_document_parts(tables, 150).localCheckpoint()
    assert parts.agg(F.max(F.size("account.transaction"))).first()[0] < 300
    flat, whole = bank.unnest_transactions(parts), bank.unnest_transactions(bank.client_documents(tables))
    assert flat.exceptAll(whole).count() == 0 and whole.exceptAll(flat).count() == 0


def test_parts_on_real_exports(spark, sf001):
    trans = bank_jobs.load_transactions(spark, sf001)
    parts = bank_jobs.account_transaction_parts(spark, sf001, max_elements=100)
    assert parts.where(F.size("transaction") > 100).count() == 0
    flat = parts.select(F.inline("transaction"))
    assert flat.exceptAll(trans).count() == 0 and trans.exceptAll(flat).count() == 0
    counts = parts.groupBy("account_id").agg(F.max("part").alias("m"), F.count(F.lit(1)).alias("c"))
    assert counts.where("m != c").count() == 0


def test_text_documents_equal_nested_ones_under_skew(spark, scratch):
    _skewed_bank(spark, scratch)
    tables = BankTables.from_exports(spark, scratch)
    nested = bank.client_documents(tables)
    texts = bank.client_document_texts(tables)
    parsed = json_to_rows(texts, "json", nested.schema)
    for text, row in ((bank.profile_documents(parsed), bank.profile_documents(nested)), (bank.unnest_transactions(parsed), bank.unnest_transactions(nested))):
        assert text.exceptAll(row).count() == 0 and row.exceptAll(text).count() == 0


def test_a_frequent_key_is_joined_by_many_tasks(spark):
    children = spark.range(5000).select(F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id")).alias("k"), "id")
    lists = list_texts({"a": children, "b": children.where("id < 10")}, "k", pieces=8)
    hot = lists.where("k = 1").first()
    assert sorted(json.loads(f"[{hot.a}]"), key=lambda x: x["id"]) == [{"k": 1, "id": i} for i in range(5000) if i % 3 == 0 or i == 1]
    assert len(json.loads(f"[{hot.b}]")) == 5 and lists.where("k = 4999").first().b is None
