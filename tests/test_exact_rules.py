"""Text rules at their edges, and values that must not stop a load.

All texts are made up for the tests.
"""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from docweave.functions import extjson as X
from docweave.functions.casts import lenient_double, strict_integer
from docweave.functions.dates import document_date_text, table_instant_text
from docweave.functions.fields import split_fields
from docweave.plans import insurance_jobs
from docweave.plans.bank import amount_cents


def _one(spark, text, column):
    return spark.createDataFrame([(text,)], "t string").select(column(F.col("t")).alias("v")).first().v


@pytest.mark.parametrize("text,value", [("12", 12), ("12\r", None), ("12\n", None), ("+7", 7)])
def test_integers_are_digits_and_nothing_else(spark, text, value):
    assert _one(spark, text, strict_integer) == value


def test_a_line_break_inside_a_number_suffix_is_trimmed_only_outside(spark):
    assert _one(spark, "1.5\n", lenient_double) == 1.5
    assert _one(spark, "1.5\nd", lenient_double) is None


def test_empty_fields_before_a_line_break_stay(spark):
    assert _one(spark, "a\t\t\n", split_fields) == ["a", "", "\n"]


@pytest.mark.parametrize("text", ['{"a":1} xyz', '{"a":1} {"a":2}', '{"a":1},{"a":2}', "", "{"])
def test_text_after_a_document_is_not_json(spark, text):
    assert _one(spark, text, lambda t: X.parse_document(t).isNull())


def test_a_document_between_spaces_is_json(spark):
    assert _one(spark, ' {"a":1} ', lambda t: X.long_at(X.parse_document(t), X.path("a"))) == 1


def _instant(spark, date):
    text = f'{{"d":{{"$date":{date}}}}}'
    return _one(spark, text, lambda t: F.unix_seconds(X.instant_at(X.parse_document(t), X.path("d"))))


@pytest.mark.parametrize(
    "date,seconds",
    [
        ('{"$numberLong":"99999999999999999"}', None),
        ('{"$numberLong":"1000"}', 1),
        ('"12:30:00"', None),
        ('"1970-01-02"', 86400),
        ('"1970-01-01T00:00:05"', 5),
        ('"1970-01-01T01:00:00+01:00"', 0),
        ('"1970-13-01"', None),
    ],
)
def test_dates_are_instants_or_nothing(spark, date, seconds):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert _instant(spark, date) == seconds
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_object_ids_have_no_line_break(spark):
    read = lambda t: X.object_id_at(X.parse_document(t), X.path("_id"))
    assert _one(spark, '{"_id":{"$oid":"5ebfd6e200000000000000CA"}}', read) == "5ebfd6e200000000000000ca"
    assert _one(spark, '{"_id":{"$oid":"5ebfd6e200000000000000ca\\n"}}', read) is None


def test_region_is_a_plain_integer(spark, scratch):
    rows = [('{"region":{"$numberLong":"7"}}',), ('{"region":7}',)]
    spark.createDataFrame(rows, "doc string").write.parquet(f"{scratch}/policy_docs.parquet")
    found = insurance_jobs.typed_root_fields(spark, scratch).select("region", "wrong_type").collect()
    assert sorted(found, key=str) == sorted([(7, False), (None, True)], key=str)


def test_table_text_shows_utc_where_the_session_zone_skips_an_hour(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        text = spark.range(1).select(table_instant_text(F.timestamp_seconds(F.lit(1489285800)))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert text == "Sun Mar 12 02:30:00 UTC 2017"


def test_a_huge_amount_counts_as_nothing(spark):
    rows = spark.createDataFrame([(1e300,), (1.25,)], "a double")
    assert rows.agg(F.sum(amount_cents(F.col("a")))).first()[0] == 125


@pytest.mark.parametrize("zone", ["America/Sao_Paulo", "Pacific/Apia", "UTC"])
def test_document_dates_are_the_same_in_every_session_zone(spark, zone):
    # The first zone skips midnight of the first day, the second the whole second day.
    days = [datetime.date(1995, 10, 15), datetime.date(2011, 12, 30), datetime.date(995, 3, 4)]
    rows = spark.createDataFrame([(d,) for d in days], "d date")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        texts = [r[0] for r in rows.select(document_date_text(F.col("d"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert texts == ["Oct 15, 1995 12:00:00 AM", "Dec 30, 2011 12:00:00 AM", "Mar 4, 0995 12:00:00 AM"]


@pytest.mark.parametrize("rest", [',"end of document"', ',"end of document",1', ",null", " x", "]"])
def test_a_text_with_more_than_its_json_value_is_no_document(spark, rest):
    assert _one(spark, '{"a":1}' + rest, lambda t: X.parse_document(t).isNull())
    assert not _one(spark, ' {"a":1} ', lambda t: X.parse_document(t).isNull())
