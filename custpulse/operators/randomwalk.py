"""Long-run shares of a random walk over weighted steps between nodes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, functions as F

from custpulse.session import staged

LOG = logging.getLogger(__name__)


def walk_shares(nodes: DataFrame, steps: DataFrame, damping: float = 0.85, tolerance: float = 1e-10,
                max_rounds: int = 1000) -> DataFrame:
    """(node, share): how much of its time an endless random walk spends on each node.

    ``nodes`` has each ``node`` once; ``steps`` has ``source``, ``target`` and a positive
    ``weight``, each pair once. With probability ``damping`` the walker takes a step from where
    it is, chosen by weight. Otherwise, and always where no step leaves, it goes to any node.

    Each round moves all shares on by one step: a join, an aggregation and a stored result of
    one row per node. What doesn't arrive by steps is spread evenly, so only that one number
    passes through the driver. It ends when a round moves less than ``tolerance`` of the whole."""
    leaving = steps.groupBy("source").agg(F.sum("weight").alias("_all"))
    chances = staged(steps.join(leaving, "source").select(
        "source", "target", (F.lit(damping) * F.col("weight") / F.col("_all")).alias("chance")), "walk-steps")
    arrived = staged(nodes.select("node", F.lit(0.0).alias("arrived")), "walk")
    count = arrived.count()
    if not count:
        return arrived.select("node", F.col("arrived").alias("share"))
    even = 1.0 / count
    for round_no in range(max_rounds):
        moved = (chances.join(arrived, F.col("source") == F.col("node"))
                 .select(F.col("target").alias("node"), (F.col("chance") * (F.col("arrived") + F.lit(even))).alias("now"),
                         F.lit(0.0).alias("before")))
        stayed = arrived.select("node", F.lit(0.0).alias("now"), F.col("arrived").alias("before"))
        sums = Observation()
        rows = (moved.union(stayed).groupBy("node").agg(F.sum("now").alias("arrived"), F.sum("before").alias("before"))
                .observe(sums, F.sum("arrived").alias("arrived"),
                         F.sum(F.abs(F.col("arrived") - F.col("before"))).alias("change")))
        arrived = staged(rows, "walk").select("node", "arrived")
        previous, even = even, (1.0 - sums.get["arrived"]) / count
        if sums.get["change"] + abs(even - previous) * count < tolerance:
            LOG.info("random walk settled after %d rounds", round_no + 1)
            return arrived.select("node", (F.col("arrived") + F.lit(even)).alias("share"))
    raise RuntimeError("random walk did not settle")
