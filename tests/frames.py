"""Helpers for comparing result rows of Spark and DuckDB as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def canon(value):
    """A hashable, engine-neutral form of one value."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(canon(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        items = [canon(v) for v in value]
        return tuple(items)
    if hasattr(value, "asDict"):
        return tuple(canon(v) for v in value)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(canon(v) for v in row) for row in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(canon(v) for v in row) for row in con.execute(sql).fetchall())


def duck_connection(data_dir: str, tables: list[str]):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def diff_summary(left: Counter, right: Counter, limit: int = 5) -> str:
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return (f"spark rows {sum(left.values())}, duckdb rows {sum(right.values())}\n"
            f"only in spark: {only_left}\nonly in duckdb: {only_right}")
