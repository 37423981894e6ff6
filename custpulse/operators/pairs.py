"""How often two items occur together in a group, exactly.

A group of n items has n * (n - 1) / 2 pairs, so pairs never become rows. Tasks read groups
as lists of item numbers, add pairs up in memory and hand on sums. A large group is cut into
blocks of items, and each two blocks of it are counted by themselves. Large groups are cut
alike, and the same two blocks of all of them meet in one task: a pair is handed on once
there, however many groups have it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from custpulse.operators.joins import fits_broadcast
from custpulse.session import staged

#: Items of a group that are counted at once.
BLOCK_ITEMS = 512
#: Pairs that a task gathers before it adds them up, and sums that it holds.
_GATHERED = 4_000_000
_SCHEMA = pa.schema([("item", pa.int64()), ("other", pa.int64()), ("together", pa.int64())])


def _add_up(first: np.ndarray, second: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((second, first))
    first, second, n = first[order], second[order], n[order]
    new = np.ones(len(first), bool)
    new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
    at = np.flatnonzero(new)
    return first[at], second[at], np.add.reduceat(n, at) if len(at) else n


def _pair_sums(rows: list[list[np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lists = [x for row in rows for x in row]
    items, code = np.unique(np.concatenate(lists), return_inverse=True)
    codes = iter(np.split(code, np.cumsum([len(x) for x in lists])[:-1]))
    pairs = []
    for row in rows:
        if len(row) == 1:
            one = np.sort(next(codes))
            i, j = np.triu_indices(len(one), 1)
            a, b = one[i], one[j]
        else:
            a, b = (x.ravel() for x in np.meshgrid(next(codes), next(codes)))
            a, b = np.minimum(a, b), np.maximum(a, b)
        pairs.append(a * len(items) + b)
    pair, n = np.unique(np.concatenate(pairs), return_counts=True)
    return items[pair // len(items)], items[pair % len(items)], n


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows of one or two lists of different numbers: how many rows have each pair within
    the one list, or across the two; the smaller number comes first."""
    held = tuple(np.zeros(0, np.int64) for _ in range(3))
    rows: list[list[np.ndarray]] = []
    gathered = 0

    def summed() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return _add_up(*(np.concatenate(x) for x in zip(held, _pair_sums(rows)))) if rows else held

    for batch in batches:
        for lists in batch.column("blocks"):
            rows.append([x.values.to_numpy() for x in lists])
            sizes = [len(x) for x in rows[-1]]
            gathered += sizes[0] * (sizes[0] - 1) // 2 if len(sizes) == 1 else sizes[0] * sizes[1]
            if gathered >= _GATHERED:
                held, rows, gathered = summed(), [], 0
                if len(held[0]) >= _GATHERED // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], schema=_SCHEMA)
                    held = tuple(x[:0] for x in held)
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in summed()], schema=_SCHEMA)


def pair_counts(members: DataFrame, groups: list[str], item: str, block_items: int = BLOCK_ITEMS,
                max_broadcast_rows: int = 100_000) -> DataFrame:
    """(item, other, together) with item < other: the number of groups that have both.

    ``members`` has a row, once or more often, for each ``item`` (a long) of a group."""
    distinct = staged(members.select(*groups, F.col(item).alias("_item")).distinct(), "group-members")
    sizes = distinct.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"))
    n_items = distinct.select("_item").distinct().count()
    # So fine that two blocks have few pairs in all groups together, as long as a group's own
    # blocks don't get tiny. Powers of two, so that many groups are cut alike.
    finest = F.least(F.col("_n") * 8, F.lit(n_items))
    cuts = F.pow(F.lit(2), F.ceil(F.log2(F.greatest("_n", finest) / block_items))).cast("long")
    large = staged(sizes.where(F.col("_n") > block_items / 2).select(*groups, F.greatest(cuts, F.lit(2)).alias("_cut")),
                   "large-groups")
    if fits_broadcast(large, max_broadcast_rows):
        large = F.broadcast(large)
    cut = F.coalesce(F.col("_cut"), F.lit(1))
    lists = staged(distinct.join(large, groups, "left")
                   .groupBy(*groups, cut.alias("_cut"), F.pmod(F.xxhash64("_item"), cut).alias("_block"))
                   .agg(F.collect_list("_item").alias("_items")), "group-blocks")
    whole = lists.where((F.col("_cut") == 1) & (F.size("_items") > 1)).select(F.array("_items").alias("blocks"))
    # Each block of a large group meets every other one, and itself, once.
    parts = lists.where("_cut > 1")
    meeting = [*groups, "_cut", "_low", "_high"]
    across = (parts.withColumn("_with", F.explode(F.sequence(F.lit(0), F.col("_cut") - 1))).where("_with != _block")
              .groupBy(*groups, "_cut", F.least("_block", "_with").alias("_low"), F.greatest("_block", "_with").alias("_high"))
              .agg(F.collect_list("_items").alias("blocks")).where(F.size("blocks") == 2))
    within = parts.where(F.size("_items") > 1).select(
        *groups, "_cut", F.col("_block").alias("_low"), F.col("_block").alias("_high"), F.array("_items").alias("blocks"))
    n = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    same = ["_cut", "_low", "_high"]
    alike = (across.select(*meeting, "blocks").unionByName(within)
             .repartition(n, *same).sortWithinPartitions(*same).select("blocks"))
    counted = [rows.mapInArrow(_count_pairs, "item long, other long, together long") for rows in (whole, alike)]
    return counted[0].union(counted[1]).groupBy("item", "other").agg(F.sum("together").alias("together"))
