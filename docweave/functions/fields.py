"""Cutting delimited text lines into fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(line: Column | str, sep: str = "\t") -> Column:
    """Cut ``line`` at every ``sep`` and drop the empty pieces at the end.

    This is the splitting rule of the bank exports: inner empty fields stay
    ``""`` while trailing empty fields vanish, so a line whose last fields
    are empty counts as short.  An empty line gives one empty field and a
    line made only of separators gives an empty list.  ``sep`` is a literal
    single character.
    """
    line = F.col(line) if isinstance(line, str) else line
    quoted = "\\" + sep if sep in ".^$|?*+()[]{}\\" else sep
    stripped = F.regexp_replace(line, rf"({quoted})+\z", "")
    only_separators = (stripped == "") & (line != "")
    empty = F.array().cast("array<string>")
    return F.when(only_separators, empty).otherwise(F.split(stripped, quoted, -1))


def field(fields: Column, position: int) -> Column:
    """The field at 0-based ``position``, or NULL past the end of the list."""
    return F.get(fields, position)
