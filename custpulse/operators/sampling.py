"""Repeatable per-stratum samples.

A row is kept when a hash of its key columns and a seed falls below the stratum's
fraction. The decision depends only on the row, not on partitioning or task retries,
so the sample is the same on every run and rows are never dropped by a task failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

_BUCKETS = 1_000_000


def stratified_sample(df: DataFrame, stratum: str, target_rows: int, key_cols: list[str],
                      seed: int = 7) -> DataFrame:
    """About ``target_rows`` rows per value of ``stratum`` (all rows of a smaller one).

    The fraction of each stratum comes from its row count, a small per-stratum table
    joined back (broadcast when small).
    """
    sizes = df.groupBy(stratum).agg(F.count(F.lit(1)).alias("_n"))
    fractions = sizes.select(stratum, F.least(F.lit(1.0), F.lit(float(target_rows)) / F.col("_n"))
                             .alias("_fraction"))
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols]), F.lit(_BUCKETS))
    return (df.join(fractions, stratum)
            .where(draw < F.col("_fraction") * F.lit(_BUCKETS))
            .drop("_fraction"))


def hash_fraction(key_cols: list[str], fraction: float, seed: int = 7) -> Column:
    """Predicate keeping about ``fraction`` of rows, decided by a hash of the keys."""
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols]), F.lit(_BUCKETS))
    return draw < F.lit(int(fraction * _BUCKETS))
