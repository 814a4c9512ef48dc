"""Strict and lenient text-to-value casts used by the delimited loader.

Every cast returns NULL for text it does not accept, so a loader can tell
a bad field from a good one without raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits and nothing else.
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# After trimming: sign, digits with an optional point (one digit at least),
# an optional exponent and an optional one-letter type suffix.
_DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?\z"

# Characters with code 32 or less, ignored at both ends of a number.
_CONTROL_OR_SPACE = "".join(chr(code) for code in range(33))

# Year, month and day at the start of the text; anything after is ignored.
_LENIENT_DAY = r"^[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2}"


def strict_integer(text: Column, type_name: str = "int") -> Column:
    """``text`` as an ``int`` or ``bigint``; NULL unless it is exactly a
    signed run of ASCII digits within the type's range.

    Spaces, decimal points, exponents and words are refused, unlike a plain
    cast, which trims and accepts more.
    """
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast(type_name))


def lenient_double(text: Column) -> Column:
    """``text`` as a double under the loader's number rules.

    Surrounding characters of code 32 or less are ignored; the rest must be a
    decimal number with an optional exponent and an optional ``d``/``f``
    suffix.  ``NaN``, infinities, comma decimals and empty text give NULL, and
    so does a number too large for a double.  The shape is checked by one
    regular expression; the conversion itself is Spark's string cast, which
    follows the same rules and rounds to the nearest double.
    """
    trimmed = F.btrim(text, F.lit(_CONTROL_OR_SPACE))
    number = trimmed.try_cast("double")
    finite = ~F.isnan(number) & (F.abs(number) != F.lit(float("inf")))
    return F.when(trimmed.rlike(_DECIMAL_TEXT) & finite, number)


def lenient_date(text: Column) -> Column:
    """``text`` as a date read leniently from a leading ``Y-M-D``.

    Parts may be unpadded, text after the day is ignored, and out-of-range
    months and days roll over: the date is 1 January of ``Y`` plus ``M-1``
    months plus ``D-1`` days, so ``1995-02-30`` is 1995-03-02 and
    ``1993-00-00`` is 1992-11-30.  Text not starting with ``Y-M-D`` gives NULL.
    """
    parts = F.split(F.regexp_extract(text, _LENIENT_DAY, 0), "-", -1)
    year = F.get(parts, 0).try_cast("int")
    month = F.get(parts, 1).try_cast("int")
    day = F.get(parts, 2).try_cast("int")
    first_of_year = F.make_date(year, F.lit(1), F.lit(1))
    rolled = F.date_add(F.add_months(first_of_year, month - 1), day - 1)
    return F.when(day.isNotNull() & (year >= 1), rolled)


def typed(text: Column, type_name: str) -> Column:
    """Cast ``text`` to a loader type: ``int``, ``bigint``, ``double``,
    ``date`` or ``string`` (kept exactly)."""
    if type_name in ("int", "bigint"):
        return strict_integer(text, type_name)
    if type_name == "double":
        return lenient_double(text)
    if type_name == "date":
        return lenient_date(text)
    if type_name == "string":
        return text
    raise ValueError(f"unsupported column type: {type_name}")
