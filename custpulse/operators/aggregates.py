"""Aggregations: customer summaries, counts, maxima and audits.

All measures of a summary are computed in one ``agg`` so the plan has a single
shuffle on the group key, with partial (map-side) aggregation before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from custpulse.functions.money import exact_money_total
from custpulse.functions.text import trim_key


def collect_values(c: str) -> Column:
    """The group's non-NULL values, repeats kept, sorted so the array is repeatable."""
    return F.sort_array(F.collect_list(c))


def id_ip_counts() -> Column:
    """Counts of non-NULL ip and id values (not distinct counts) packed in a struct."""
    return F.struct(F.count("ip").alias("ip_count"), F.count("id").alias("id_count"))


def customer_summary(rows: DataFrame, group_cols: list[str] | None = None,
                     ip_first: bool = False, with_arrays: bool = True) -> DataFrame:
    """Per username (and any extra leading group columns): id_array, ip_array,
    total_amount and id_ip_counts. ``ip_first`` puts ip_array before id_array.

    The arrays of one customer form one row, so a customer holding a large share of
    all rows (a shared guest account) makes one very large row; ``with_arrays=False``
    keeps only the totals and counts, which combine map-side whatever the group size.
    """
    keys = list(group_cols or []) + ["username"]
    arrays = [collect_values("id").alias("id_array"), collect_values("ip").alias("ip_array")]
    if ip_first:
        arrays.reverse()
    if not with_arrays:
        arrays = []
    return rows.groupBy(*keys).agg(*arrays,
                                   exact_money_total("amount").alias("total_amount"),
                                   id_ip_counts().alias("id_ip_counts"))


def row_count(df: DataFrame) -> DataFrame:
    """One row: row_count, all rows counted."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def column_max(df: DataFrame, column: str, alias: str | None = None,
               as_type: str = "bigint") -> DataFrame:
    """One row: the largest non-NULL value of ``column`` cast to ``as_type`` (NULL if none)."""
    return df.agg(F.max(F.col(column).cast(as_type)).alias(alias or f"max_{column}"))


def high_water_mark(df: DataFrame, column: str = "id", alias: str = "max_id") -> DataFrame:
    """One row: the largest key as BIGINT, compared as integers, or 0 when there is none."""
    return df.agg(F.coalesce(F.max(F.col(column).cast("bigint")), F.lit(0).cast("bigint"))
                  .alias(alias))


def duplicate_keys(df: DataFrame, key: str, count_alias: str = "cnt") -> DataFrame:
    """Keys held by more than one row, with their number of rows."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias(count_alias))
            .where(F.col(count_alias) > 1))


def distinct_trimmed_count(df: DataFrame, column: str) -> Column:
    """Aggregate: exact number of distinct non-NULL values trimmed of spaces."""
    return F.count_distinct(trim_key(column))
