"""Joining each row with what was valid at its time.

Both sides are sorted together by key and time, and the latest version read so far is
carried forward to the rows after it: one shuffle, and no row is compared with a version
other than its own. Keys with very many rows are cut into slices of time, each of which
also gets the versions from before it. Few versions are broadcast instead, so the rows
don't move at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from custpulse.operators.joins import (DEFAULT_HOT_KEY_ROWS, DEFAULT_MAX_BROADCAST_ROWS, DEFAULT_MAX_HOT_KEYS,
                                       fits_broadcast, hot_keys)
from custpulse.session import staged

#: Slices of time into which a hot key is cut.
SLICES = 32


def _slice(cuts: Column, time: Column) -> Column:
    """How many of the key's cuts lie before ``time``; 0 for a key that isn't cut."""
    return F.when(cuts.isNull(), F.lit(0)).otherwise(F.size(F.filter(cuts, lambda c: c < time)))


def _carried_forward(rows: DataFrame, versions: DataFrame, order: list[str], hot_key_rows: int) -> DataFrame:
    """``rows`` (_key, _at, _row) and ``versions`` (_key, ``order``, _version) sorted together:
    (_row, _version)."""
    since = order[0]
    hot = staged(hot_keys(rows, "_key", hot_key_rows, DEFAULT_MAX_HOT_KEYS), "hot-keys")
    # One row for each hot key, whose number is bounded.
    cuts = F.broadcast(staged(
        rows.join(F.broadcast(hot), "_key").groupBy("_key")
        .agg(F.percentile_approx("_at", [i / SLICES for i in range(1, SLICES)]).alias("_cuts")), "time-slices"))
    spread = F.when(F.col("_key").isNull(), F.pmod(F.xxhash64("_row"), F.lit(SLICES)).cast("int"))
    left = rows.join(cuts, "_key", "left").select(
        "_key", F.coalesce(spread, _slice(F.col("_cuts"), F.col("_at"))).alias("_slice"),
        F.col("_at").alias(since), *[F.lit(None).cast(versions.schema[c].dataType).alias(c) for c in order[1:]],
        F.lit(True).alias("_is_row"), "_row", F.lit(None).cast(versions.schema["_version"].dataType).alias("_version"))
    last = F.when(F.col("_cuts").isNull(), F.lit(0)).otherwise(F.size("_cuts"))
    right = versions.join(cuts, "_key", "left").select(
        "_key", F.explode(F.sequence(_slice(F.col("_cuts"), F.col(since)), last)).alias("_slice"),
        *order, F.lit(False).alias("_is_row"), F.lit(None).cast(rows.schema["_row"].dataType).alias("_row"), "_version")
    before = (Window.partitionBy("_key", "_slice").orderBy(since, "_is_row", *order[1:])
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = F.last("_version", ignorenulls=True).over(before)
    return left.union(right).withColumn("_version", carried).where("_is_row").select("_row", "_version")


def asof_join(rows: DataFrame, versions: DataFrame, row_key: Column, at: str, version_key: str, order: list[str], *,
              max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
              hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """``rows`` with the columns of the latest of their key's ``versions``.

    The first column of ``order`` says since when a version is valid: it must be at or before
    the row's ``at``. Of several versions, the last in ``order`` counts. Every row comes out
    once; without a version, key or time its new columns are NULL. Neither the key nor the
    ``order`` columns of ``versions`` are added."""
    added = [c for c in versions.columns if c not in (version_key, *order)]
    known = (versions.where(F.col(version_key).isNotNull() & F.col(order[0]).isNotNull())
             .select(F.col(version_key).alias("_key"), *order, F.struct(*added).alias("_version")))
    keyed = rows.select(row_key.alias("_key"), F.col(at).alias("_at"), F.struct(*rows.columns).alias("_row"))
    if fits_broadcast(known, max_broadcast_rows):
        lists = known.groupBy("_key").agg(F.array_sort(F.collect_list(F.struct(*order, "_version"))).alias("_all"))
        valid = F.filter("_all", lambda v: v[order[0]] <= F.col("_at"))
        found = keyed.join(F.broadcast(lists), "_key", "left").select(
            "_row", F.try_element_at(valid, F.lit(-1))["_version"].alias("_version"))
    else:
        found = _carried_forward(keyed, known, order, hot_key_rows)
    return found.select("_row.*", *[F.col("_version")[c].alias(c) for c in added])
