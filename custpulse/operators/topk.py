"""Top-k rows per group.

``row_number() <= k`` over a window lets Spark insert a per-partition group limit
before the shuffle (WindowGroupLimit), so only k rows per group and map task cross
the network; the final window then ranks at most k rows per task and group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (a total order), with their rank."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))
