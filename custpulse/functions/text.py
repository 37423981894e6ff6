"""Text cleaning of usernames and keys."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_letters(c: ColumnOrName) -> Column:
    """First maximal run of ASCII lower-case letters; '' if none; NULL stays NULL.

    This is the profile join key: 'ab12cd' gives 'ab', 'Bob7' gives 'ob', '123' gives ''.
    """
    return F.regexp_extract(_col(c), "[a-z]+", 0)


def strip_digits(c: ColumnOrName) -> Column:
    """Remove every ASCII digit and keep everything else ('Bob7' gives 'Bob')."""
    return F.regexp_replace(_col(c), "[0-9]", "")


def trim_key(c: ColumnOrName) -> Column:
    """Remove space characters from both ends; tabs and other whitespace stay."""
    return F.trim(_col(c))


def nonblank_trimmed(c: ColumnOrName) -> Column:
    """The value trimmed of spaces, or NULL when it is NULL or empty after trimming."""
    t = trim_key(c)
    return F.when(t != F.lit(""), t)
