"""Item sequences that many groups of ordered events contain, whatever lies in between.

Sequences grow by one item a round. For each sequence and group that contains it, one row
says where its earliest occurrence ends, so events are never copied per sequence. A
sequence R+a can only grow by items b for which R+b is frequent too, so each round joins
the rows of a group with each other by R and counts the groups in which b still follows.
Such a join meets at most every frequent item once on each side: a group with very many
events is no larger there than one that has each item once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from custpulse.operators.asof import asof_join
from custpulse.session import staged


def _numbered(counts: DataFrame, min_groups: int) -> DataFrame:
    """Frequent sequences with a number of their own, stored so that it stays the same."""
    return staged(counts.where(F.col("groups") >= min_groups)
                  .withColumn("id", F.monotonically_increasing_id()), "sequences")


def frequent_sequences(events: DataFrame, min_groups: int) -> DataFrame:
    """``path`` (array of two or more items) and ``groups``, the number of groups that contain
    it, for every path of any length that at least ``min_groups`` groups contain.

    ``events`` has ``group``, ``item`` and ``position`` (long, unique within a group), none of
    them NULL. An item that a path has twice must occur twice."""
    spans = events.groupBy("group", "item").agg(F.min("position").alias("end"), F.max("position").alias("last"))
    spans = staged(spans, "item-spans")
    grown = _numbered(spans.groupBy("item").agg(F.count(F.lit(1)).alias("groups")), min_groups)
    paths = grown.select("id", F.array("item").alias("path"), "groups")
    rows = spans.join(grown.select("item", "id"), "item").withColumn("prefix", F.lit(0).cast("long"))
    places = events.join(grown.select("item"), "item", "left_semi").select(
        F.struct("group", "item").alias("_place"), (-F.col("position")).alias("_before"), F.col("position").alias("end"))
    found = paths.where(F.size("path") > 1)
    while True:
        rows = staged(rows.select("group", "prefix", "id", "item", "end", "last"), "sequence-ends")
        follows = (rows.select("group", "prefix", "id", "end")
                   .join(rows.select("group", "prefix", "item", "last"), ["group", "prefix"])
                   .where(F.col("last") > F.col("end")))
        grown = _numbered(follows.groupBy(F.col("id").alias("prefix"), "item")
                          .agg(F.count(F.lit(1)).alias("groups")), min_groups)
        if grown.isEmpty():
            return found.select("path", "groups")
        paths = staged(grown.join(paths.select(F.col("id").alias("prefix"), "path"), "prefix").select(
            "id", F.concat("path", F.array("item")).alias("path"), "groups"), "paths")
        found = found.union(paths)
        kept = (follows.select("group", F.col("id").alias("prefix"), "item", "last", (-F.col("end") - 1).alias("_after"))
                .join(grown.select("prefix", "item", "id"), ["prefix", "item"]))
        # The next occurrence is the latest one when positions are read backwards.
        rows = asof_join(kept, places, F.struct("group", "item"), "_after", "_place", ["_before"])
