"""Strict parsing of numbers delivered as text.

A field becomes NULL unless it is a plain number of the target type: an optional sign
and digits (leading zeros allowed) for integers, plus an optional fraction and
exponent for doubles. Surrounding spaces, currency signs, prefixes and out-of-range
values all give NULL, in that field only.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from custpulse.functions.text import ColumnOrName, _col

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_int(c: ColumnOrName, type_name: str = "int") -> Column:
    """Text to INT (or another integral type); NULL unless a plain in-range integer."""
    v = _col(c)
    return F.when(v.rlike(INTEGER_PATTERN), v.try_cast(type_name))


def parse_double(c: ColumnOrName) -> Column:
    """Text to DOUBLE; NULL unless a plain decimal number that a double can hold."""
    v = _col(c)
    number = v.try_cast("double")
    return F.when(v.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)
