"""Reports over the bank exports and the customer collection against reference
SQL or plain Python."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest

from docweave.plans import bank_jobs, bank_reports, insurance_jobs, insurance_reports, sql
from tests.helpers import write_documents


def _to_cents(rows):
    """Sums of doubles depend on their order in the last digits."""
    return [tuple(round(x, 2) if isinstance(x, float) else x for x in row) for row in rows]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_line_of_the_client_load_is_accounted_for(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    audit = {r.source: r for r in bank_reports.audit_client_load(spark, folder).collect()}
    assert len(audit) == 7
    for r in audit.values():
        assert r.lines == r.rejected + r.left_out + r.placed and r.copies >= r.placed
    documents = bank_jobs.client_documents(spark, folder)
    copies = documents.selectExpr("count(*)", "count(disp.disp_id)", "count(card.card_id)", "count(account)", "sum(size(account.transaction))").first()
    assert list(copies) == [audit[t].copies for t in ("fin_client", "fin_disp", "fin_card", "fin_account", "fin_trans")]
    rejected = Counter(r.source for r in bank_jobs.rejected_lines(spark, folder).collect())
    assert all(r.rejected == rejected[source] for source, r in audit.items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rejected_documents_are_counted_once(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    report = insurance_reports.customer_rejects_report(spark, folder).collect()
    assert all(r.reason for r in report)
    assert sum(r.documents for r in report) == insurance_jobs.invalid_documents(spark, folder).count()


def test_rejects_name_the_first_member_at_fault(spark, scratch):
    # Made-up documents.
    policy = {"nextRenewalDt": {"$date": "2017-01-01"}, "year": 2000, "value": 900}
    good = {"_id": {"$oid": "a" * 24}, "yob": {"$date": "1970-01-01"}, "address": {"number": 1}, "policies": [policy]}
    faults = {
        "_id": {"_id": 1, "region": "7"},
        "region": {"region": "7", "yob": None},
        "address": {"address": None, "policies": None},
        "address.zip": {"address": {"number": 1, "zip": 5}},
        "policies": {"policies": [policy, 3]},
        "policies.policyNum": {"policies": [policy | {"year": None}, policy | {"policyNum": 1}]},
        "policies.year": {"policies": [policy, policy | {"year": None}]},
    }
    write_documents(spark, scratch, [json.dumps(good | f) for f in faults.values()] + [json.dumps(good), "[]", "{"])
    report = {r.reason: r.documents for r in insurance_reports.customer_rejects_report(spark, scratch).collect()}
    assert report == {path: 1 for path in faults} | {"doc": 2}


def test_field_types_are_counted_per_value_and_document(spark, scratch):
    # Made-up documents.
    docs = ['{"a": [1, 1.0, 1e2, "x", null, {"b": true}], "d": {"$date": {"$numberLong": "1"}}}', '{"a": 7, "e": {}}', "[1]", "no"]
    write_documents(spark, scratch, docs)
    rows = {(r.path, r.type): (r["values"], r.documents) for r in insurance_reports.document_field_types(spark, scratch).collect()}
    assert rows == {
        ("a", "array"): (1, 1), ("a", "integer"): (1, 1), ("a[]", "integer"): (1, 1), ("a[]", "number"): (2, 1), ("a[]", "string"): (1, 1),
        ("a[]", "null"): (1, 1), ("a[]", "object"): (1, 1), ("a[].b", "boolean"): (1, 1), ("d", "$date"): (1, 1), ("e", "object"): (1, 1),
    }
