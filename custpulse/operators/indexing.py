"""Gap-free row numbering without moving all rows into one task.

Rows get a position inside their partition, the partition sizes (one small row per
partition) are turned into starting offsets, and the offsets are broadcast back.
The numbered rows are checkpointed to shared storage first, so both passes see the
same partitions even if executors are lost and tasks rerun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from custpulse.session import reliable_checkpoint

_POS_BITS = 33  # monotonically_increasing_id keeps the in-partition position in its low 33 bits


def _order_key(c: str | Column, nulls_last: bool = True) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.asc_nulls_last() if nulls_last else col.asc_nulls_first()


def dense_index(df: DataFrame, order_by: list[str | Column] | None = None,
                index_col: str = "index", partitions: int | None = None,
                group_by: list[str] | None = None) -> DataFrame:
    """Append ``index`` BIGINT, never NULL, numbering the rows 0..n-1 with no gaps.

    With ``order_by`` the numbering follows that order (ascending, NULLs last; rows
    equal on every key take consecutive numbers); range partitioning keeps the sort
    spread over all tasks. With ``group_by`` the rows of each group take one
    contiguous block, blocks in ascending group order, rows inside a block in no
    particular order; this needs only a sort inside each partition, no shuffle.
    Without either, rows are numbered in partition order.
    """
    staged = df
    groups = list(group_by or [])
    if order_by:
        # The input position breaks ties, so even a huge group of equal rows spreads
        # over several range partitions; equal rows may take their numbers in any order.
        keys = [_order_key(c) for c in order_by] + [F.col("_tie")]
        n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        staged = (df.withColumn("_tie", F.monotonically_increasing_id())
                  .repartitionByRange(n, *keys).sortWithinPartitions(*keys).drop("_tie"))
    elif groups:
        staged = df.sortWithinPartitions(*groups)
    staged = staged.withColumn("_mid", F.monotonically_increasing_id())
    staged = reliable_checkpoint(staged)
    mask = (1 << _POS_BITS) - 1
    located = (staged.withColumn("_part", F.shiftright("_mid", _POS_BITS))
               .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit(mask))))
    # One row per (group, non-empty partition): a small table whose size is bounded by
    # the number of groups times the number of partitions.
    block_keys = groups + ["_part"]
    blocks = located.groupBy(*block_keys).agg(F.count(F.lit(1)).alias("_n"),
                                             F.min("_pos").alias("_first"))
    ordering = [F.col(g).asc_nulls_last() for g in groups] + [F.col("_part")]
    offsets = blocks.select(
        *[F.col(k).alias(f"_o{k}") for k in block_keys], "_first",
        F.coalesce(F.sum("_n").over(Window.orderBy(*ordering)
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_start"))
    # Null-safe equality: a NULL group is a group like any other.
    match = [located[k].eqNullSafe(offsets[f"_o{k}"]) for k in block_keys]
    numbered = located.join(F.broadcast(offsets), match, "left")
    index = (F.col("_start") + F.col("_pos") - F.col("_first")).cast("bigint")
    out_cols = [F.col(c) for c in df.columns] + [F.coalesce(index, F.lit(0).cast("bigint"))
                                                  .alias(index_col)]
    return numbered.select(*out_cols)


def continue_keys(df: DataFrame, column: str, mark: int, start: int = 1,
                  order_by: list[str | Column] | None = None,
                  group_by: list[str] | None = None) -> DataFrame:
    """Overwrite ``column`` with mark + start + a gap-free index: the next block of keys
    after a stored maximum ``mark``. ``start=1`` avoids repeating the stored maximum."""
    indexed = dense_index(df, order_by=order_by, index_col="_idx", group_by=group_by)
    new_key = (F.col("_idx") + F.lit(int(mark) + int(start))).cast("bigint")
    return indexed.select(*[new_key.alias(c) if c == column else F.col(c) for c in df.columns])
