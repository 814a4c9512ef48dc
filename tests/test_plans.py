"""Plan shapes: no Python in the hot path, no Cartesian products, parsing
done once, columns pruned and a bounded number of shuffles."""

from __future__ import annotations

import pytest

from docweave.plans import bank, bank_jobs, insurance_jobs
from docweave.sources.delimited import load_delimited


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture()
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


JOBS = [
    bank_jobs.client_profile, bank_jobs.client_documents, bank_jobs.unnest_client_documents,
    bank_jobs.dropped_children, bank_jobs.duplicate_keys, insurance_jobs.unnest_policies,
    insurance_jobs.policy_value_by_state, insurance_jobs.validate_documents,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_cartesian_product(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                     "BroadcastNestedLoopJoin"):
        assert operator not in plan


def test_line_parsing_is_not_repeated_in_filters(spark, sf001):
    optimized = _optimized(load_delimited(spark, sf001, bank.TRANS).good)
    filters = [line for line in optimized.splitlines() if "Filter" in line]
    assert filters and all("split(" not in f and "regexp" not in f for f in filters)
    assert optimized.count("split(regexp_replace(line") == 1


def test_document_decoding_is_not_repeated_in_filters(spark, sf001):
    optimized = _optimized(insurance_jobs.unnest_policies(spark, sf001))
    filters = [line for line in optimized.splitlines() if "Filter" in line]
    assert filters and all("variant_get" not in f and "parse_json" not in f.lower() for f in filters)


def test_scans_read_only_the_text_column(spark, sf001):
    plan = _plan(bank_jobs.client_profile(spark, sf001))
    schemas = [part.split()[0].split(",")[0] for part in plan.split("ReadSchema: ")[1:]]
    assert schemas and all(s == "struct<line:string>" for s in schemas)


def test_client_documents_shuffle_bound(spark, sf001, no_broadcast):
    plan = _plan(bank_jobs.client_documents(spark, sf001))
    assert plan.count("Exchange hashpartitioning") <= 9
    assert "BroadcastHashJoin" not in plan


def test_profile_has_one_shuffle_for_all_children(spark, sf001, no_broadcast):
    plan = _plan(bank_jobs.client_profile(spark, sf001))
    assert plan.count("HashAggregate") == 2
    assert "ObjectHashAggregate" not in plan and "collect_list" not in plan


@pytest.mark.parametrize("job", [bank_jobs.duplicate_keys, bank_jobs.unnest_client_documents, bank_jobs.dropped_children])
def test_every_export_is_parsed_at_most_once(spark, sf001, job):
    scans = [part.split("ReadSchema")[0] for part in _plan(job(spark, sf001)).split("FileScan parquet")[1:]]
    names = [scan.split("/fin_")[1].split(".parquet")[0] for scan in scans if "/fin_" in scan]
    assert len(names) == len(set(names))
