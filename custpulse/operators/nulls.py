"""Replacing missing values by column type.

Fills are built from the schema as one ``na.fill`` per value type with an explicit
column dictionary, so filled columns become non-nullable and numeric fills also
replace NaN. Dates, timestamps, booleans and nested columns are left as they are.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def fill_numeric(df: DataFrame, value: int | float = 0,
                 columns: Iterable[str] | None = None) -> DataFrame:
    """Replace NULL (and NaN) in every numeric column, or in ``columns`` only."""
    cols = list(columns) if columns is not None else numeric_columns(df)
    return df.na.fill({c: value for c in cols}) if cols else df


def fill_string(df: DataFrame, value: str = "NA",
                columns: Iterable[str] | None = None) -> DataFrame:
    """Replace NULL in every string column, or in ``columns`` only; '' stays ''."""
    cols = list(columns) if columns is not None else string_columns(df)
    return df.na.fill({c: value for c in cols}) if cols else df


def fill_defaults(df: DataFrame, text: str = "NA", number: int | float = 0) -> DataFrame:
    """Strings get ``text`` and numbers ``number``, in one projection."""
    fills: dict[str, object] = {c: text for c in string_columns(df)}
    fills.update({c: number for c in numeric_columns(df)})
    return df.na.fill(fills) if fills else df
