"""Customer documents: the golden document, its variants, and generated ones."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from docweave.plans import insurance as I
from docweave.plans import insurance_jobs as J
from docweave.sources import generate
from tests.helpers import write_documents

# One customer document, made up for the test, using both date encodings and
# a birth date before 1970.
GOLDEN = {
    "_id": {"$oid": "5de8a1b2c3d4e5f601234567"}, "region": 7, "firstname": "Sam", "lastname": "Doe",
    "cell": {"$numberLong": "5555550100"}, "email": "sam@example.com",
    "yob": {"$date": {"$numberLong": "-1256759694000"}}, "gender": "X",
    "address": {"number": 12, "street": "Elm Street", "city": "Dover", "state": "NH", "zip": "03820"},
    "policies": [{"policyType": "auto", "policyNum": "P1", "nextRenewalDt": {"$date": "2017-03-01T00:00:00Z"},
                  "model": "M1", "year": 1999, "value": 1500}],
}
ID = "5de8a1b2c3d4e5f601234567"


def _variant(**changes):
    doc = json.loads(json.dumps(GOLDEN))
    for key, value in changes.items():
        if value is _DROP:
            doc.pop(key)
        else:
            doc[key] = value
    return doc


_DROP = object()


def _tables(spark, folder, docs):
    write_documents(spark, folder, [d if isinstance(d, str) else json.dumps(d) for d in docs])
    return {
        "customers": [tuple(r) for r in J.extract_customers(spark, folder).collect()],
        "addresses": [tuple(r) for r in J.flatten_addresses(spark, folder).collect()],
        "policies": [tuple(r) for r in J.unnest_policies(spark, folder).collect()],
        "validation": [tuple(r) for r in J.validate_documents(spark, folder).collect()],
    }


def test_golden_document(spark, scratch):
    got = _tables(spark, scratch, [GOLDEN])
    assert got["customers"] == [(ID, 7, "Sam", "Doe", 5555550100, "sam@example.com",
                                 "Thu Mar 06 04:05:06 UTC 1930", "X")]
    assert got["addresses"] == [(ID, 12, "Elm Street", "Dover", "NH", "03820")]
    assert got["policies"] == [(ID, "auto", "P1", "Wed Mar 01 00:00:00 UTC 2017", "M1", 1999, 1500)]
    assert got["validation"] == [(ID, True, None)]


def test_scan_decodes_both_date_encodings(spark, scratch):
    write_documents(spark, scratch, [json.dumps(GOLDEN)])
    row = J.scan_documents(spark, scratch).first()
    assert row.yob == dt.datetime(1930, 3, 6, 4, 5, 6)
    assert row.policies[0].nextRenewalDt == dt.datetime(2017, 3, 1)
    assert row.cell == 5555550100 and row.address.zip == "03820"


def test_variants_that_stay_valid(spark, scratch):
    docs = [
        _variant(policies=[]),
        _variant(email=_DROP),
        _variant(email=None),
        _variant(extra={"nested": [1, 2]}),
        _variant(_id={"$oid": ID.upper()}),
        _variant(cell=5555550100),
    ]
    got = _tables(spark, scratch, docs)
    assert [v[1] for v in got["validation"]] == [True] * 6
    assert len(got["customers"]) == 6 and len(got["addresses"]) == 6
    assert len(got["policies"]) == 5
    emails = sorted((c[5] for c in got["customers"]), key=str)
    assert emails.count(None) == 2
    assert {c[0] for c in got["customers"]} == {ID}


@pytest.mark.parametrize(
    "changes,reason",
    [
        ({"_id": _DROP}, "_id is missing or not an object id"),
        ({"_id": "5de8a1b2c3d4e5f601234567"}, "_id is missing or not an object id"),
        ({"yob": _DROP}, "yob is missing or not a date"),
        ({"yob": None}, "yob is missing or not a date"),
        ({"address": _DROP}, "address is missing or not an object"),
        ({"address": {"street": "Elm"}}, "address number is missing or not an integer"),
        ({"policies": _DROP}, "policies is missing or not an array"),
        ({"policies": [{"policyType": "auto", "nextRenewalDt": {"$date": "2017-03-01T00:00:00Z"}, "value": 1}]},
         "policies element year is missing or not an integer"),
        ({"policies": [{"year": 1999, "value": 1}]}, "policies element nextRenewalDt is missing or not a date"),
        ({"policies": [{"nextRenewalDt": {"$date": "2017-03-01T00:00:00Z"}, "year": None, "value": 1}]},
         "policies element year is missing or not an integer"),
        ({"region": "7"}, "region is not a 32-bit integer"),
        ({"region": 1.7}, "region is not a 32-bit integer"),
        ({"region": 4294967296}, "region is not a 32-bit integer"),
        ({"cell": "5555550100"}, "cell is not a 64-bit integer"),
        ({"gender": 1}, "gender is not a string"),
    ],
)
def test_invalid_variants(spark, scratch, changes, reason):
    got = _tables(spark, scratch, [_variant(**changes)])
    assert got["validation"] == [(None if "_id" in changes else ID, False, reason)]
    assert got["customers"] == [] and got["addresses"] == [] and got["policies"] == []


def test_text_that_is_not_an_object(spark, scratch):
    # Made-up broken texts.
    got = _tables(spark, scratch, ["not json", "[1, 2]", '"text"', "{"])
    assert [v[1:] for v in got["validation"]] == [(False, "document is not a JSON object")] * 4
    assert J.scan_documents(spark, scratch).count() == 0


def test_repeated_documents_are_kept(spark, scratch):
    got = _tables(spark, scratch, [GOLDEN, GOLDEN, _variant(gender="Y")])
    assert len(got["customers"]) == 3 and len(got["policies"]) == 3


def test_generated_documents_are_valid_and_in_range(spark):
    docs = generate.customers(spark, 500, seed=7, partitions=4)
    decoded = I.decode_documents(docs)
    assert decoded.where("reason IS NOT NULL").count() == 0
    stats = I.valid(decoded).selectExpr(
        "count(*) AS n", "count(DISTINCT _id) AS ids", "min(size(policies)) AS lo", "max(size(policies)) AS hi",
        "min(region) AS rmin", "max(region) AS rmax", "min(yob) AS ymin", "max(yob) AS ymax",
        "min(address.number) AS hmin", "max(address.number) AS hmax",
        "min(aggregate(policies, 500000, (m, p) -> least(m, p.value))) AS vmin",
    ).first()
    assert stats.n == 500 and stats.ids == 500
    assert 3 <= stats.lo and stats.hi <= 6
    assert 0 <= stats.rmin and stats.rmax <= 1999 and 1 <= stats.hmin and stats.hmax <= 9999
    assert dt.datetime(1930, 1, 1) <= stats.ymin and stats.ymax <= dt.datetime(2016, 12, 31)
    assert stats.vmin >= 500
    again = generate.customers(spark, 500, seed=7, partitions=2)
    assert docs.exceptAll(again).count() == 0


def test_generated_tables_hold_every_policy(spark):
    documents = I.valid(I.decode_documents(generate.customers(spark, 300, seed=3)))
    policies = I.policies(documents).count()
    expected = documents.selectExpr("sum(size(policies))").first()[0]
    assert policies == expected
    assert I.customers(documents).count() == I.addresses(documents).count() == 300
