"""Strictly typed reading of Extended JSON documents.

A document is parsed once into a ``VARIANT``; fields are then read from it by
exact, case-sensitive path (``'$["address"]["number"]'``).  Every reader checks
the JSON type first, because variant casts are loose (``"7"`` would become 7
and ``1.7`` would become 1): a value of another type reads as NULL, and
:func:`wrong_type` tells such a value apart from an absent or ``null`` one.

Supported encodings:

* integers: a JSON integer or ``{"$numberLong": "<digits>"}``;
* instants: ``{"$date": {"$numberLong": "<ms since 1970 UTC>"}}`` or
  ``{"$date": "<ISO-8601>"}``;
* object ids: ``{"$oid": "<24 hex digits>"}``, read as lower-case hex.

Readers navigate from the parsed document to the field in one step and never
describe a whole sub-document, so their cost does not grow with the size of
the objects and arrays around the field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1

# Object id text: 24 hexadecimal digits in either case.
_OBJECT_ID = r"^[0-9a-fA-F]{24}\z"

# Integer text inside {"$numberLong": ...}.
_LONG_TEXT = r"^-?[0-9]+\z"

# Milliseconds since 1970 of the first and the last instant of years 1 to 9999.
_FIRST_MILLIS, _LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999

# An ISO-8601 day, optionally with a time, and that with a zone.
_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_TIME = r"[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?"
_ISO_ZONE = r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)"

# Follows a document when its text is parsed, to show that nothing else does.
_END = "end of document"


def path(*keys: str) -> str:
    """A variant path selecting nested object members by exact key."""
    return "$" + "".join(f'["{key}"]' for key in keys)


def parse_document(text: Column) -> Column:
    """JSON text as a ``VARIANT``; NULL when the text is not exactly one JSON
    value.

    The parser stops after the first value, so the text is parsed as the first
    of two elements of an array, and the second must follow at once and be the
    last.
    """
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    last = lambda v: (F.try_variant_get(v, "$[1]", "string") == _END) & F.try_variant_get(v, "$[2]", "variant").isNull()
    whole = F.filter(F.array(both), last)
    return F.try_variant_get(F.get(whole, F.lit(0)), "$[0]", "variant")


def at(doc: Column, where: str) -> Column:
    """The value at path ``where`` as a variant; NULL when absent."""
    return F.try_variant_get(doc, where, "variant")


def kind(value: Column) -> Column:
    """The JSON type of a scalar variant: ``STRING``, ``BIGINT``,
    ``DECIMAL(p,s)``, ``DOUBLE``, ``BOOLEAN`` or ``VOID`` for ``null``."""
    return F.schema_of_variant(value)


def is_object_at(doc: Column, where: str = "$") -> Column:
    """True when the value at ``where`` is a JSON object (a cast to an empty
    record succeeds only for objects and reads none of their members)."""
    return F.try_variant_get(doc, where, "struct<>").isNotNull()


def elements_at(doc: Column, where: str) -> Column:
    """The JSON array at ``where`` as an array of variants; NULL otherwise."""
    return F.try_variant_get(doc, where, "array<variant>")


def present_at(doc: Column, where: str) -> Column:
    """True when the member at ``where`` exists and is not JSON ``null``."""
    value = at(doc, where)
    return F.coalesce(value.isNotNull() & ~F.is_variant_null(value), F.lit(False))


def wrong_type(doc: Column, where: str, decoded: Column) -> Column:
    """True when the member at ``where`` is present and not null but did not
    decode to its type."""
    return present_at(doc, where) & decoded.isNull()


def string_at(doc: Column, where: str) -> Column:
    """A JSON string, exactly; NULL for any other type."""
    return F.when(kind(at(doc, where)) == "STRING", F.try_variant_get(doc, where, "string"))


def long_at(doc: Column, where: str) -> Column:
    """A JSON integer or ``{"$numberLong": "<digits>"}`` as ``BIGINT``."""
    plain = F.when(kind(at(doc, where)) == "BIGINT", F.try_variant_get(doc, where, "bigint"))
    text = string_at(doc, where + '["$numberLong"]')
    wrapped = F.when(text.rlike(_LONG_TEXT), text.try_cast("bigint"))
    return F.coalesce(plain, wrapped)


def plain_int_at(doc: Column, where: str) -> Column:
    """A JSON integer as ``INT``; NULL for a wrapped one or out of range."""
    return F.when(kind(at(doc, where)) == "BIGINT", F.try_variant_get(doc, where, "int"))


def int_at(doc: Column, where: str) -> Column:
    """As :func:`long_at`, as ``INT``; NULL outside the 32-bit range."""
    number = long_at(doc, where)
    return F.when(number.between(_INT_MIN, _INT_MAX), number.cast("int"))


def _instant(millis: Column) -> Column:
    return F.when(millis.between(_FIRST_MILLIS, _LAST_MILLIS), F.timestamp_millis(millis))


def instant_at(doc: Column, where: str) -> Column:
    """``{"$date": ...}`` as a ``TIMESTAMP`` (an instant).

    Milliseconds since 1970 UTC come as ``{"$numberLong": "<ms>"}``; an
    ISO-8601 text without a zone is read as UTC, and a day without a time as
    its midnight.  Anything else, and any year outside 1 to 9999, gives NULL.
    """
    date = where + '["$date"]'
    millis = string_at(doc, date + '["$numberLong"]')
    from_millis = F.when(millis.rlike(_LONG_TEXT), _instant(millis.try_cast("bigint")))
    text = string_at(doc, date)
    zoned = F.when(text.rlike(rf"{_ISO_DAY}{_ISO_TIME}{_ISO_ZONE}\z"), text)
    zoned = zoned.when(text.rlike(rf"{_ISO_DAY}{_ISO_TIME}\z"), F.concat(text, F.lit("Z")))
    zoned = zoned.when(text.rlike(rf"{_ISO_DAY}\z"), F.concat(text, F.lit("T00:00:00Z")))
    return F.coalesce(from_millis, zoned.try_cast("timestamp"))


def object_id_at(doc: Column, where: str) -> Column:
    """``{"$oid": "<24 hex digits>"}`` as 24 lower-case hex digits."""
    text = string_at(doc, where + '["$oid"]')
    return F.when(text.rlike(_OBJECT_ID), F.lower(text))
