"""Text forms of dates and instants carried by documents and tables.

All renderings are in UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
WEEKDAYS = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")


def _name(names: tuple[str, ...], number: Column) -> Column:
    return F.elt(number, *[F.lit(name) for name in names])


def _year(day: Column) -> Column:
    return F.substring_index(day.cast("string"), "-", 1)


def _utc_parts(instant: Column) -> tuple[Column, Column]:
    """The UTC day of ``instant`` and its time as ``HH:mm:ss``.

    Both are counted from 1970, because a UTC time may not exist in the
    session's zone, where clocks skip an hour.
    """
    seconds = F.unix_seconds(instant)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86400).cast("int"))
    second = F.pmod(seconds, F.lit(86400))
    parts = (F.floor(second / 3600), F.pmod(F.floor(second / 60), F.lit(60)), F.pmod(second, F.lit(60)))
    return day, F.format_string("%02d:%02d:%02d", *parts)


def document_date_text(day: Column) -> Column:
    """A date as document text, e.g. ``Jan 5, 1996 12:00:00 AM``.

    It is put together from the date's parts, because midnight may not exist
    in the session's zone.
    """
    return F.concat(_name(MONTHS, F.month(day)), F.lit(" "), F.dayofmonth(day), F.lit(", "), _year(day), F.lit(" 12:00:00 AM"))


def document_date(text: Column) -> Column:
    """The date that :func:`document_date_text` wrote as ``text``."""
    parts = F.split(text, ",? ")
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), parts[0]).cast("int")
    return F.make_date(parts[2].cast("int"), month, parts[1].cast("int"))


def table_instant_text(instant: Column) -> Column:
    """An instant as table text in UTC, to whole seconds (milliseconds are
    dropped), e.g. ``Thu Mar 06 04:05:06 UTC 1930``."""
    day, time = _utc_parts(instant)
    number = F.lpad(F.dayofmonth(day).cast("string"), 2, "0")
    parts = [_name(WEEKDAYS, F.dayofweek(day)), _name(MONTHS, F.month(day)), number, time, F.lit("UTC"), _year(day)]
    return F.when(instant.isNotNull(), F.concat_ws(" ", *parts))


def utc_month(instant: Column) -> Column:
    """The UTC calendar month of an instant as ``yyyy-MM``."""
    return F.substring(_utc_parts(instant)[0].cast("string"), 1, 7)


def dates_as_document_text(df: DataFrame) -> DataFrame:
    """Replace every top-level ``DATE`` column by its document text."""
    return df.select(
        *[
            document_date_text(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.DateType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )
