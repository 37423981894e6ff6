"""Column-level operators: projection, casts, explode, flattening, NULL filters,
previews and load stamps."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, functions as F

from custpulse.functions.dates import date_literal, timestamp_literal


def project_columns(df: DataFrame, keep: Iterable[str] | None = None,
                    assign: Mapping[str, Column] | None = None,
                    drop: Iterable[str] | None = None) -> DataFrame:
    """Select ``keep`` (all columns when None), add or replace ``assign`` columns and
    drop ``drop``. A replaced column keeps its position; new columns go last."""
    out = df.select(*keep) if keep is not None else df
    if assign:
        out = out.withColumns(dict(assign))
    if drop:
        out = out.drop(*drop)
    return out


def cast_and_offset(df: DataFrame, column: str, offset: int) -> DataFrame:
    """Cast ``column`` to BIGINT and add ``offset``, in place."""
    return df.withColumn(column, F.col(column).cast("bigint") + F.lit(int(offset)))


def explode_array(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """One row per element of the array ``column``, other columns repeated; an empty
    or NULL array gives no row."""
    others = [c for c in df.columns if c != column]
    return df.select(*others, F.explode(column).alias(alias or column))


def flatten_struct(df: DataFrame, path_to_name: Iterable[tuple[str, str]]) -> DataFrame:
    """Lift nested leaves into flat columns: (dotted path, output name) pairs, in order.
    A leaf under a NULL struct is NULL."""
    return df.select(*[F.col(path).alias(name) for path, name in path_to_name])


def filter_is_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def filter_is_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is not NULL; with :func:`filter_is_null` an exact split."""
    return df.where(F.col(column).isNotNull())


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` a repeatable top-n (per-partition top-n,
    then a merge), without it any n rows."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def stamp_date(df: DataFrame, as_of: dt.date | str | None = None, name: str = "curr_date") -> DataFrame:
    """Add the load date, the same on every row: ``as_of`` or the query's current date."""
    value = date_literal(as_of) if as_of is not None else F.current_date()
    return df.withColumn(name, value)


def stamp_timestamp(df: DataFrame, as_of: dt.datetime | str | None = None,
                    name: str = "curr_timestamp") -> DataFrame:
    """Add the load time, the same on every row: ``as_of`` (UTC) or the query's start."""
    value = timestamp_literal(as_of) if as_of is not None else F.current_timestamp()
    return df.withColumn(name, value)
