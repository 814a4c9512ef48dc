"""Properties checked on generated rows against brute-force Python."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docweave.functions.fields import split_fields
from docweave.operators.nest import embed_many
from docweave.plans.bank import LOAN
from docweave.sources.delimited import parse_lines

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

lines = st.lists(st.text(alphabet="ab1-.\t é", max_size=12), min_size=1, max_size=40)


def _java_split(line: str) -> list[str]:
    """Cut at tabs, then drop empty pieces at the end; "" stays [""]."""
    if line == "":
        return [""]
    pieces = line.split("\t")
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


@SETTINGS
@given(lines)
def test_split_fields_matches_brute_force(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "line STRING")
    got = [r[0] for r in df.select(split_fields(F.col("line"))).collect()]
    assert got == [_java_split(v) for v in values]


loan_lines = st.lists(
    st.lists(st.sampled_from(["1", "-2", "x", "", " 3", "1.5", "1996-01-05", "1996-1-5", "A", "1e3"]), max_size=9)
    .map("\t".join),
    min_size=1,
    max_size=40,
)


@SETTINGS
@given(loan_lines)
def test_every_line_is_good_or_rejected_once(spark, values):
    loaded = parse_lines(spark.createDataFrame([(v,) for v in values], "line STRING"), LOAN)
    good = loaded.good.count()
    rejected = [r.line for r in loaded.rejects.collect()]
    assert good + len(rejected) == len(values)
    expected_short = sum(1 for v in values if len(_java_split(v)) < len(LOAN.columns))
    assert sum(1 for r in loaded.rejects.collect() if r.reason == "short") == expected_short


accounts_and_children = st.tuples(
    st.sets(st.integers(0, 20), max_size=10),
    st.lists(st.tuples(st.integers(0, 100), st.integers(0, 25)), max_size=30),
)


@SETTINGS
@given(accounts_and_children)
def test_unnesting_embedded_children_returns_the_placed_ones(spark, data):
    account_ids, children = data
    accounts = spark.createDataFrame([(a,) for a in sorted(account_ids)], "account_id INT")
    loans = spark.createDataFrame(children, "loan_id INT, account_id INT")
    nested = embed_many(accounts, loans, "account_id", "loan")
    assert nested.count() == len(account_ids)
    unnested = sorted(tuple(r) for r in nested.select(F.inline("loan")).collect())
    assert unnested == sorted(c for c in children if c[1] in account_ids)


@SETTINGS
@given(accounts_and_children, st.integers(1, 7))
def test_repartitioning_changes_nothing(spark, data, partitions):
    account_ids, children = data
    accounts = spark.createDataFrame([(a,) for a in sorted(account_ids)], "account_id INT")
    loans = spark.createDataFrame(children, "loan_id INT, account_id INT")
    once = embed_many(accounts, loans, "account_id", "loan", sort=True).collect()
    spread = embed_many(accounts.repartition(partitions), loans.repartition(partitions), "account_id", "loan",
                        sort=True).collect()
    assert sorted(map(repr, once)) == sorted(map(repr, spread))
