"""Plain text inputs: tab-separated exports and JSON Lines documents."""

from __future__ import annotations

import json
import os

from docweave.plans import bank
from docweave.plans import insurance as I
from docweave.plans import insurance_jobs
from docweave.plans.bank import BankTables
from tests.test_bank_documents import EXPECTED, _key
from tests.test_bank_documents import GOLDEN as GOLDEN_BANK
from tests.test_customer_documents import GOLDEN as GOLDEN_CUSTOMER


def test_client_documents_from_tab_separated_files(spark, scratch):
    for table, lines in GOLDEN_BANK.items():
        with open(os.path.join(scratch, f"{table}.tsv"), "w", encoding="utf-8") as out:
            out.write("\n".join(lines) + "\n")
    tables = BankTables.from_exports(spark, scratch, fmt="text")
    docs = [json.loads(text) for text in bank.client_documents(tables).toJSON().collect()]
    assert sorted(map(_key, docs)) == sorted(map(_key, EXPECTED))


def test_customer_tables_from_json_lines(spark, scratch):
    folder = os.path.join(scratch, "customers")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.json"), "w", encoding="utf-8") as out:
        out.write(json.dumps(GOLDEN_CUSTOMER) + "\n" + "not a document\n")
    decoded = I.decode_documents(insurance_jobs.read_collection(spark, folder, fmt="text"))
    assert sorted((tuple(r) for r in I.validation(decoded).collect()), key=repr) == sorted(
        [("5de8a1b2c3d4e5f601234567", True, None), (None, False, "document is not a JSON object")], key=repr
    )
    assert [r.policyNum for r in I.policies(I.valid(decoded)).collect()] == ["P1"]
