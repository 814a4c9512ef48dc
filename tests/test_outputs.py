"""What jobs leave behind: rejects, named tables, reruns, and folder inputs."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from docweave.operators.nest import collect_children_in_parts
from docweave.plans import bank, bank_jobs, insurance_jobs
from docweave.plans.bank import BankTables
from docweave.sources import store
from docweave.streaming import account_totals, reject_lines
from tests.helpers import write_exports


def test_a_loader_writes_its_rejects(spark, sf001, scratch):
    good = bank_jobs.load_loans(spark, sf001, scratch)
    rejects = spark.read.parquet(f"{scratch}/rejects")
    assert rejects.columns == ["source", "line", "reason"]
    assert rejects.where("source = 'fin_loan' and line is not null and reason is not null").count() == rejects.count() > 0
    assert good.count() + rejects.count() == spark.read.parquet(f"{sf001}/fin_loan.parquet").count()


def test_validation_writes_the_invalid_documents(spark, sf001, scratch):
    checked = insurance_jobs.validate_documents(spark, sf001, scratch)
    invalid = spark.read.parquet(f"{scratch}/rejects")
    assert invalid.where("doc is not null and reason is not null").count() == checked.where("not valid").count() > 0


def test_customer_tables_keep_one_copy_of_their_rejects(spark, sf001, scratch):
    insurance_jobs.customer_tables(spark, sf001, scratch)
    once = spark.read.parquet(f"{scratch}/rejects").count()
    insurance_jobs.customer_tables(spark, sf001, scratch)
    assert spark.read.parquet(f"{scratch}/rejects").count() == once > 0


def test_the_strict_job_returns_the_policies_of_valid_documents(spark, sf001, scratch):
    valid = insurance_jobs.valid_documents(spark, sf001).select("doc").limit(20)
    valid.write.parquet(f"{scratch}/in/policy_docs.parquet")
    written = insurance_jobs.customer_tables_strict(spark, f"{scratch}/in", f"{scratch}/out")
    assert written.count() == insurance_jobs.unnest_policies(spark, f"{scratch}/in").count() > 0


def test_district_documents_returns_only_its_own_run(spark, sf001, scratch):
    first = bank_jobs.district_documents(spark, sf001, scratch).count()
    assert bank_jobs.district_documents(spark, sf001, scratch).count() == first


def test_a_named_table_is_created_with_its_dataset(spark):
    target = store.warehouse_table("", "new_dataset", "numbers", catalog=True)
    try:
        for _ in range(2):
            store.replace(spark.range(3), target)
        assert store.read(spark, target).count() == 3
    finally:
        spark.sql("DROP DATABASE IF EXISTS new_dataset CASCADE")


def test_embedding_reads_only_its_own_exports(spark, sf001, scratch):
    for table in ("fin_account", "fin_loan"):
        shutil.copy(f"{sf001}/{table}.parquet", scratch)
    assert bank_jobs.embed_loans(spark, scratch).count() > 0


@pytest.mark.parametrize("job", [reject_lines.stream_reject_lines, account_totals.stream_account_totals])
def test_streams_read_a_table_of_part_files(spark, sf001, scratch, job):
    spark.read.parquet(f"{sf001}/fin_trans.parquet").repartition(3).write.parquet(f"{scratch}/fin_trans.parquet")
    shutil.copy(f"{sf001}/fin_account.parquet", scratch)
    as_folder, as_file = job(spark, scratch), job(spark, sf001)
    assert as_folder.count() == as_file.count() > 0
    assert as_folder.exceptAll(as_file).count() == 0


def test_a_hot_account_is_spread_over_tasks(spark, scratch):
    # Made-up transactions: account 1 holds two thirds of them.
    lines = [f"{t}\t{1 if t % 3 else t}\t1995-01-01\t{t}.5\t0\tCREDIT\t\t\t\t0" for t in range(1, 6001)]
    write_exports(
        spark, scratch,
        {"fin_client": ["1\t1980-01-01\tF\t1"], "fin_disp": ["1\t1\t1\tOWNER"], "fin_account": ["1\t1\t1993-01-01\tMONTHLY"], "fin_trans": lines},
    )
    keep = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        parts = collect_children_in_parts(bank_jobs.load_transactions(spark, scratch), "account_id", "transaction", 100)
        flat = bank.document_transactions(BankTables.from_exports(spark, scratch), rows_per_part=200)
        for rows in (parts, flat):
            tasks = rows.where("account_id = 1").select(F.spark_partition_id().alias("task")).distinct().count()
            assert tasks >= 4
        assert flat.count() == 4000
    finally:
        for key, value in keep.items():
            spark.conf.set(key, value)
