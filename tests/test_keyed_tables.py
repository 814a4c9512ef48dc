"""Merging new customer documents into tables kept in buckets."""

from __future__ import annotations

import glob
import json
import os

import pytest

from docweave.plans import insurance as I
from docweave.plans import insurance_jobs as J
from docweave.sources import store
from docweave.sources.keyed import merge_keyed, read_keyed, replace_keyed


def _files(root, name):
    return {p: os.path.getmtime(p) for p in glob.glob(f"{root}/policydata/{name}/bucket=*/*.parquet")}


def _rows(spark, targets):
    return {n: sorted(map(tuple, read_keyed(spark, t, I.TABLE_SCHEMAS[n]).collect()), key=repr) for n, t in targets.items()}


def test_only_the_buckets_of_new_customers_are_written(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    targets = J.write_customer_tables(J.decoded(spark, folder), scratch, write=replace_keyed)
    before, files = _rows(spark, targets), {n: _files(scratch, n) for n in targets}
    chosen = J.valid_documents(spark, folder).where("size(policies) > 2").select("_id").first()[0]
    doc = next(json.loads(r.doc) for r in J.read_collection(spark, folder).collect() if chosen in r.doc.lower())
    # The customer comes back renamed and without policies, beside a text that is no document.
    doc |= {"firstname": "Renamed", "policies": []}
    export = spark.createDataFrame([(json.dumps(doc),), ("made up for the test",)], "doc string")
    for _ in range(2):
        J.upsert_tables(spark, scratch, export)
        after = _rows(spark, targets)
        assert after["policies"] == [r for r in before["policies"] if r[0] != chosen]
        assert [r for r in after["customers"] if r[0] != chosen] == [r for r in before["customers"] if r[0] != chosen]
        assert [r[2] for r in after["customers"] if r[0] == chosen] == ["Renamed"]
        assert store.read(spark, store.Target("parquet", f"{scratch}/rejects")).where("doc like 'made up%'").count() == 1
    for name, old in files.items():
        new = _files(scratch, name)
        changed = {os.path.dirname(p) for p in old.keys() ^ new.keys()} | {os.path.dirname(p) for p in old.keys() & new.keys() if old[p] != new[p]}
        assert len(changed) == 1 and len(old) > 20


def test_a_bucket_may_become_empty(spark, scratch):
    target = store.Target("parquet", f"{scratch}/t")
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3)], "k string, v int")
    replace_keyed(rows, target, "k")
    assert merge_keyed(rows.limit(0), rows.where("k = 'b'"), target, "k") == 1
    assert [tuple(r) for r in read_keyed(spark, target, rows.schema).collect()] == [("a", 1)]
    merge_keyed(spark.createDataFrame([("b", 4)], rows.schema), rows.where("k = 'b'"), target, "k")
    assert sorted(map(tuple, read_keyed(spark, target, rows.schema).collect())) == [("a", 1), ("b", 4)]


def test_other_tables_are_refused(spark, scratch):
    target = store.Target("parquet", f"{scratch}/plain")
    rows = spark.createDataFrame([("a", 1)], "k string, v int")
    store.replace(rows, target)
    with pytest.raises(ValueError, match="not kept in buckets"):
        merge_keyed(rows, rows, target, "k")
