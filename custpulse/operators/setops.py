"""Key comparisons between two tables: absent keys, surplus keys, multiset differences.

Keys compare as exact values (strings are not trimmed, '04' is not '4'). Counting is
one partial aggregation over both sides together, so a key that holds a large share
of the rows is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from custpulse.operators.joins import anti_join, filter_in
from custpulse.session import staged


def key_counts(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """One row per key value (NULL included): m rows on the left, n on the right."""
    tagged = (left.select(F.col(key), F.lit(1).alias("_l"), F.lit(0).alias("_r"))
              .unionByName(right.select(F.col(key), F.lit(0).alias("_l"), F.lit(1).alias("_r"))))
    return tagged.groupBy(key).agg(F.sum("_l").cast("bigint").alias("m"),
                                   F.sum("_r").cast("bigint").alias("n"))


def key_multiset_diff(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left keys with multiplicity max(m - n, 0); NULL cancels NULL."""
    return left.select(key).exceptAll(right.select(key))


def surplus_counts(left: DataFrame, right: DataFrame, key: str,
                   left_side: str = "source", right_side: str = "target") -> DataFrame:
    """(side, key, surplus): how many more times a key occurs on one side."""
    counts = key_counts(left, right, key)
    return (counts.where(F.col("m") != F.col("n"))
            .select(F.when(F.col("m") > F.col("n"), F.lit(left_side))
                    .otherwise(F.lit(right_side)).alias("side"),
                    F.col(key),
                    F.abs(F.col("m") - F.col("n")).alias("surplus")))


def rows_with_surplus_keys(left: DataFrame, right: DataFrame, key: str,
                           left_side: str, right_side: str) -> DataFrame:
    """All rows of a side whose non-NULL key occurs more often there than on the other
    side, tagged with ``side``."""
    # Both sides look their keys up in one stored count.
    counts = staged(key_counts(left, right, key).where(F.col(key).isNotNull() & (F.col("m") != F.col("n"))), "key-counts")
    left_keys = counts.where(F.col("m") > F.col("n")).select(key)
    right_keys = counts.where(F.col("n") > F.col("m")).select(key)
    return (filter_in(left, key, left_keys).select(F.lit(left_side).alias("side"), *left.columns)
            .unionByName(filter_in(right, key, right_keys)
                         .select(F.lit(right_side).alias("side"), *right.columns)))


def rows_with_absent_keys(left: DataFrame, right: DataFrame, key: str,
                          left_side: str, right_side: str) -> DataFrame:
    """Rows of each side whose key equals no key of the other side (NULL keys always
    qualify), tagged with ``side``."""
    return (anti_join(left, right, key).select(F.lit(left_side).alias("side"), *left.columns)
            .unionByName(anti_join(right, left, key).select(F.lit(right_side).alias("side"), *right.columns)))


def unique_pair_differences(left: DataFrame, right: DataFrame, key: str,
                            compare: list[str]) -> DataFrame:
    """For keys present exactly once on each side: (key, changed) where ``changed``
    lists, in ``compare`` order, the columns whose values differ (NULL equals NULL).

    Both sides go through one aggregation by key (partial aggregation before the
    shuffle) that counts each side's rows and keeps each side's compared values as a
    struct; where a side has one row, that struct is its row. The compared columns
    must have the same types on both sides.
    """
    def tagged(df: DataFrame, is_left: bool) -> DataFrame:
        values = F.struct(*[F.col(c) for c in compare])
        none = F.when(F.lit(False), values)
        return df.where(F.col(key).isNotNull()).select(
            F.col(key), F.lit(1 if is_left else 0).alias("_l"), F.lit(0 if is_left else 1).alias("_r"),
            (values if is_left else none).alias("_lv"), (none if is_left else values).alias("_rv"))

    per_key = tagged(left, True).unionByName(tagged(right, False)).groupBy(key).agg(
        F.sum("_l").alias("_m"), F.sum("_r").alias("_n"),
        F.first("_lv", ignorenulls=True).alias("_lv"), F.first("_rv", ignorenulls=True).alias("_rv"))
    pairs = per_key.where((F.col("_m") == 1) & (F.col("_n") == 1))
    flags = F.array(*[F.when(~F.col("_lv")[c].eqNullSafe(F.col("_rv")[c]), F.lit(c)) for c in compare])
    changed = F.filter(flags, lambda x: x.isNotNull())
    return pairs.select(key, changed.alias("changed")).where(F.size("changed") > 0)


def differing_buckets(left: DataFrame, right: DataFrame, key: str, compare: list[str],
                      levels: tuple[int, ...] = (10, 20)) -> tuple[DataFrame, DataFrame]:
    """The rows of both sides that lie in buckets of keys with different contents.

    Works like a hash tree. Keys fall into 2**levels[0] buckets, and each side's checksums
    are added up per bucket inside the tasks; only buckets whose sums differ are cut into the
    finer ones of the next level. Equal buckets never leave their tasks, so two extracts that
    are nearly equal are compared for little more than reading them. Sums of 64 bits of row
    hashes and the row counts must all agree, so a changed bucket is overlooked with a chance
    of about 2**-64. NULL keys are left out."""
    # Hashes skip NULLs, so each column also says whether it is one.
    content = [part for c in compare for part in (F.col(c), F.col(c).isNull())]

    def hashed(df: DataFrame, sign: int) -> DataFrame:
        return df.where(F.col(key).isNotNull()).select(
            F.xxhash64(key).alias("_bucket"), F.xxhash64(key, *content).alias("_h"), F.lit(sign).cast("long").alias("_sign"))

    def within(df: DataFrame, bucket: Column, open_: DataFrame | None, bits: int) -> DataFrame:
        # At most 2**bits buckets of 8 bytes: 8 MB for 20 bits.
        return df if open_ is None else df.join(
            F.broadcast(open_), bucket.bitwiseAND(F.lit((1 << bits) - 1)) == F.col("_open"), "left_semi")

    rows, open_, before = hashed(left, 1).unionByName(hashed(right, -1)), None, 0
    for bits in levels:
        low, high = F.col("_h").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("_h", 32)
        sums = (within(rows, F.col("_bucket"), open_, before)
                .groupBy(F.col("_bucket").bitwiseAND(F.lit((1 << bits) - 1)).alias("_open"))
                .agg(F.sum("_sign").alias("_n"), F.sum(F.col("_sign") * low).alias("_low"),
                     F.sum(F.col("_sign") * high).alias("_high")))
        open_, before = staged(sums.where("_n != 0 OR _low != 0 OR _high != 0").select("_open"), "open-buckets"), bits
    return tuple(within(df.where(F.col(key).isNotNull()), F.xxhash64(key), open_, before) for df in (left, right))
