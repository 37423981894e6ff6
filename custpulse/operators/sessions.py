"""Sessionisation of event streams: runs of events with no gap longer than a limit.

Events are first combined per (user, time slot) with slots as wide as the gap limit:
all events of one slot are within the limit of each other, so each slot belongs to
one session. This is a plain partial aggregation, so a user with a huge number of
events is combined map-side. Sessions are then stitched from the slot summaries per
user; a user has at most one summary per slot, so that step is bounded by the time
span, not by the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from custpulse.functions.money import money_final, money_merge, money_partial


def sessionize(events: DataFrame, user_col: str, ts_col: str, amount_col: str,
               gap_minutes: int = 30) -> DataFrame:
    """One row per session: user, session_start, session_end, events, spend."""
    gap_micros = gap_minutes * 60 * 1_000_000
    micros = F.unix_micros(F.col(ts_col))
    part_sum, part_bad = money_partial(amount_col)
    slots = (events.groupBy(F.col(user_col).alias("_user"),
                            F.floor(micros / F.lit(gap_micros)).alias("_slot"))
             .agg(F.min(ts_col).alias("_start"), F.max(ts_col).alias("_end"),
                  F.count(F.lit(1)).alias("_events"),
                  part_sum.alias("_sum"), part_bad.alias("_bad")))
    w = Window.partitionBy("_user").orderBy("_start", "_slot")
    prev_end = F.lag("_end").over(w)
    gap = F.unix_micros(F.col("_start")) - F.unix_micros(prev_end)
    starts = slots.withColumn("_new", F.when(prev_end.isNull() | (gap > gap_micros), 1).otherwise(0))
    numbered = starts.withColumn("_session", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    total, bad = money_merge("_sum", "_bad")
    return (numbered.groupBy("_user", "_session")
            .agg(F.min("_start").alias("session_start"), F.max("_end").alias("session_end"),
                 F.sum("_events").cast("bigint").alias("events"),
                 total.alias("_total"), bad.alias("_poisoned"))
            .select(F.col("_user").alias(user_col), "session_start", "session_end", "events",
                    money_final("_total", "_poisoned").alias("spend")))
