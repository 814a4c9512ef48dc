"""Append and replace semantics of collections and warehouse tables."""

from __future__ import annotations

from docweave.plans import bank_jobs, insurance_jobs
from docweave.plans.bank import DISTRICT
from docweave.plans.insurance import POLICIES_SCHEMA
from docweave.sources import store


def test_appending_twice_doubles_every_document(spark, sf001, scratch):
    once = bank_jobs.sink_district_documents(spark, sf001, scratch).count()
    twice = bank_jobs.sink_district_documents(spark, sf001, scratch)
    assert twice.count() == 2 * once
    assert twice.exceptAll(bank_jobs.load_districts(spark, sf001).unionAll(bank_jobs.load_districts(spark, sf001))).count() == 0


def test_district_documents_keep_no_id_and_all_fields(spark, sf001, scratch):
    bank_jobs.sink_district_documents(spark, sf001, scratch)
    written = spark.read.json(f"{scratch}/test/districts")
    assert sorted(written.columns) == sorted(DISTRICT.names)


def test_replacing_twice_leaves_one_copy_and_empty_replaces_all(spark, sf001, scratch):
    target = store.warehouse_table(scratch, "policydata", "policies")
    first = insurance_jobs.sink_table_overwrite(spark, sf001, target).count()
    second = insurance_jobs.sink_table_overwrite(spark, sf001, target).count()
    assert first == second > 0
    store.replace(spark.createDataFrame([], POLICIES_SCHEMA), target)
    after = store.read(spark, target, POLICIES_SCHEMA)
    assert after.count() == 0 and after.schema == POLICIES_SCHEMA


def test_replace_can_read_the_table_it_replaces(spark, scratch):
    target = store.Target("parquet", f"{scratch}/numbers")
    store.replace(spark.range(10), target)
    current = store.read(spark, target)
    store.replace(current.where("id % 2 = 0"), target, isolate=True)
    assert sorted(r.id for r in store.read(spark, target).collect()) == [0, 2, 4, 6, 8]


def test_land_bank_tables_is_repeatable(spark, sf001, scratch):
    first = {r.source: (r.good, r.rejected) for r in bank_jobs.land_bank_tables(spark, sf001, scratch).collect()}
    second = {r.source: (r.good, r.rejected) for r in bank_jobs.land_bank_tables(spark, sf001, scratch).collect()}
    assert first == second
    lines = {r.source: r["count"] for r in bank_jobs.raw_lines(spark, sf001).groupBy("source").count().collect()}
    assert {s: g + r for s, (g, r) in first.items()} == lines


def test_strict_split_leaves_tables_untouched(spark, sf001, scratch):
    import pytest

    target = store.warehouse_table(scratch, "policydata", "policies")
    insurance_jobs.customer_tables(spark, sf001, scratch)
    before = store.read(spark, target, POLICIES_SCHEMA).count()
    with pytest.raises(ValueError, match="invalid customer document"):
        insurance_jobs.customer_tables_strict(spark, sf001, scratch)
    assert store.read(spark, target, POLICIES_SCHEMA).count() == before


def test_bank_documents_job_appends_on_rerun(spark, sf001, scratch):
    first = {r.collection: r.documents for r in bank_jobs.bank_documents_job(spark, sf001, scratch).collect()}
    second = {r.collection: r.documents for r in bank_jobs.bank_documents_job(spark, sf001, scratch).collect()}
    assert first == second
    assert spark.read.text(f"{scratch}/test/clients").count() == 2 * first["clients"]
    assert spark.read.text(f"{scratch}/test/districts").count() == 2 * first["districts"]
