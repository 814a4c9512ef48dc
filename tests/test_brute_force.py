"""Queries without reference SQL, checked against brute-force versions."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from docweave.plans import bank_jobs, insurance_jobs
from docweave.plans.bank import BANK_SPECS


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_approx_distinct_ids_within_five_percent(spark, folder):
    estimates = {r.source: r.distinct_ids for r in bank_jobs.approx_distinct_ids(spark, folder).collect()}
    for spec in BANK_SPECS:
        exact = bank_jobs.typed_rows(spec)(spark, folder).select(spec.names[0]).distinct().count()
        assert abs(estimates[spec.name] - exact) <= 0.05 * exact, spec.name


def test_size_quantiles_are_within_the_rank_error(spark, folder):
    lengths = sorted(
        len(r.account.transaction)
        for r in bank_jobs.client_documents(spark, folder).where("account IS NOT NULL").select("account").collect()
    )
    n = len(lengths)
    for row in bank_jobs.document_size_quantiles(spark, folder).collect():
        target = math.ceil(row.q * n)
        ranks = [i + 1 for i, value in enumerate(lengths) if value == row.n_transactions]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n, row


def test_collected_lists_hold_every_row_once(spark, folder):
    loans = bank_jobs.load_loans(spark, folder)
    lists = bank_jobs.collect_loans(spark, folder)
    assert lists.select("account_id").distinct().count() == lists.count()
    flattened = lists.select(F.inline("loan"))
    assert flattened.exceptAll(loans).count() == 0 and loans.exceptAll(flattened).count() == 0


def test_embedded_lists_match_a_join(spark, folder):
    accounts = bank_jobs.load_accounts(spark, folder)
    orders = bank_jobs.load_orders(spark, folder)
    embedded = bank_jobs.embed_orders(spark, folder)
    assert embedded.count() == accounts.count()
    assert embedded.where(F.col("order").isNull()).count() == 0
    flattened = embedded.select(F.inline("order"))
    joined = orders.join(accounts.select("account_id"), "account_id").select(*orders.columns)
    assert flattened.exceptAll(joined).count() == 0 and joined.exceptAll(flattened).count() == 0


def test_embedded_dispositions_match_a_join(spark, folder):
    clients = bank_jobs.load_clients(spark, folder)
    disps = bank_jobs.load_dispositions(spark, folder).select(
        F.col("client_id").alias("disp_client_id"), "disp_id", "account_id", "disp_type"
    )
    expected = clients.join(disps, clients["client_id"] == disps["disp_client_id"], "left").select(
        "client_id", "disp_id", "disp_client_id", "account_id", "disp_type"
    )
    got = bank_jobs.embed_disposition(spark, folder).select(
        "client_id",
        F.col("disp.disp_id").alias("disp_id"),
        F.col("disp.client_id").alias("disp_client_id"),
        F.col("disp.account_id").alias("account_id"),
        F.col("disp.disp_type").alias("disp_type"),
    )
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert bank_jobs.embed_disposition(spark, folder).where(F.col("disp").isNull()).count() == 0


def test_json_round_trip_is_exact(spark, folder):
    texts = bank_jobs.district_json(spark, folder).collect()
    assert all(list(json.loads(r.json))[0] == "district_id" and len(json.loads(r.json)) == 16 for r in texts)
    back = bank_jobs.districts_from_json(spark, folder)
    typed = bank_jobs.load_districts(spark, folder)
    assert back.schema == typed.schema
    assert back.exceptAll(typed).count() == 0 and typed.exceptAll(back).count() == 0


def test_nested_customers_unnest_to_the_policies(spark, folder, scratch):
    nested = insurance_jobs.nest_customer_tables(spark, folder, scratch)
    assert nested.count() == nested.select("customerid").distinct().count()
    policies = insurance_jobs.unnest_policies(spark, folder)
    once = policies.groupBy("customerid").count().where("count > 0")
    unique = insurance_jobs.extract_customers(spark, folder).groupBy("customerid").count().where("count = 1")
    expected = policies.join(unique.select("customerid"), "customerid", "left_semi")
    got = nested.join(unique.select("customerid"), "customerid", "left_semi").select("customerid", F.inline("policies"))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert once.count() > 0
