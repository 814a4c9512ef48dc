"""Column functions on hand-written values, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from docweave.functions.casts import lenient_date, lenient_double, strict_integer
from docweave.functions.dates import document_date_text, table_instant_text, utc_month
from docweave.functions.fields import split_fields


def _one_column(spark, values, fn, type_name="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_name}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_split_fields_drops_trailing_empty_fields(spark):
    lines = ["a\tb\tc", "a\t\tb", "a\tb\t\t", "", "\t\t", "\ta", "x"]
    got = _one_column(spark, lines, split_fields)
    assert got == [["a", "b", "c"], ["a", "", "b"], ["a", "b"], [""], [], ["", "a"], ["x"]]


def test_split_fields_keeps_text_exactly(spark):
    line = " Nevo \tÅsa \t12 "
    assert _one_column(spark, [line], split_fields) == [[" Nevo ", "Åsa ", "12 "]]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("12", 12), ("+12", 12), ("-0012", -12), ("2147483647", 2147483647), ("-2147483648", -2147483648),
        (" 12 ", None), ("1.0", None), ("2147483648", None), ("twelve", None), ("", None), ("1e3", None),
        ("１２", None),
    ],
)
def test_strict_integer(spark, text, expected):
    assert _one_column(spark, [text], lambda c: strict_integer(c, "int")) == [expected]


def test_strict_bigint_range(spark):
    got = _one_column(spark, ["9223372036854775807", "9223372036854775808", "2147483648"],
                      lambda c: strict_integer(c, "bigint"))
    assert got == [9223372036854775807, None, 2147483648]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("1000", 1000.0), (" 1e3 ", 1000.0), ("1.5d", 1.5), ("2.5E5f", 250000.0), ("100.00d", 100.0),
        (" 1.2E3 ", 1200.0), ("-200", -200.0), (".5", 0.5), ("1.", 1.0), ("+3", 3.0), ("\t7\r", 7.0),
        ("NaN", None), ("Infinity", None), ("-Infinity", None), ("15,50", None), ("12,000.00", None),
        ("", None), ("n/a", None), ("1e999", None), (".", None), ("1.5dd", None), ("e5", None),
    ],
)
def test_lenient_double(spark, text, expected):
    assert _one_column(spark, [text], lenient_double) == [expected]


def test_lenient_double_is_the_nearest_double(spark):
    texts = ["0.1", "2452.5", "12144", "-34315.00", "0.30000000000000004", "123456789.123456789"]
    assert _one_column(spark, texts, lenient_double) == [float(t) for t in texts]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("1995-03-04", dt.date(1995, 3, 4)), ("1995-3-4", dt.date(1995, 3, 4)),
        ("1995-03-04 00:00:00", dt.date(1995, 3, 4)), ("1995-02-30", dt.date(1995, 3, 2)),
        ("1995-13-04", dt.date(1996, 1, 4)), ("1993-00-00", dt.date(1992, 11, 30)),
        ("1993-1-5", dt.date(1993, 1, 5)), ("1993-01-05 10:00:00", dt.date(1993, 1, 5)),
        ("1995/03/04", None), (" 1995-03-04", None), ("", None), ("03-04", None), ("abcd-01-01", None),
    ],
)
def test_lenient_date(spark, text, expected):
    assert _one_column(spark, [text], lenient_date) == [expected]


def test_document_date_text(spark):
    days = [dt.date(1996, 1, 5), dt.date(1993, 11, 23), dt.date(1970, 12, 13)]
    got = _one_column(spark, days, document_date_text, "date")
    assert got == ["Jan 5, 1996 12:00:00 AM", "Nov 23, 1993 12:00:00 AM", "Dec 13, 1970 12:00:00 AM"]


def test_table_instant_text_is_utc_and_drops_milliseconds(spark):
    df = spark.createDataFrame([(-1256759694000,), (1488326400999,), (-1500,)], "ms bigint")
    got = [r[0] for r in df.select(table_instant_text(F.timestamp_millis("ms"))).collect()]
    assert got == ["Thu Mar 06 04:05:06 UTC 1930", "Wed Mar 01 00:00:00 UTC 2017", "Wed Dec 31 23:59:58 UTC 1969"]


def test_texts_do_not_depend_on_the_session_zone(spark):
    df = spark.createDataFrame([(1514764799000,)], "ms bigint").select(F.timestamp_millis("ms").alias("t"))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = df.select(table_instant_text(F.col("t")), utc_month(F.col("t"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == ("Sun Dec 31 23:59:59 UTC 2017", "2017-12")
