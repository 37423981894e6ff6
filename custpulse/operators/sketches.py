"""Approximate aggregates with bounded error, all mergeable partial aggregates:
HyperLogLog++ distinct counts, quantile summaries and frequent-items sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def approx_distinct(c: Column, relative_sd: float = 0.01) -> Column:
    """Approximate distinct count (HyperLogLog++, relative standard deviation ``relative_sd``)."""
    return F.approx_count_distinct(c, rsd=relative_sd)


def approx_quantiles(c: Column, quantiles: list[float], accuracy: int = 10_000) -> Column:
    """Values whose ranks are within n/accuracy of the exact ranks of ``quantiles``."""
    return F.percentile_approx(c, quantiles, accuracy)


def heavy_hitters(df: DataFrame, column: str, min_share: float, report_share: float,
                  max_items_tracked: int = 10_000) -> DataFrame:
    """Values of ``column`` whose estimated share of the non-NULL rows is at least
    ``report_share``, with estimated counts (est_rows).

    A frequent-items sketch tracking ``max_items_tracked`` items estimates every count
    within a small fraction of the rows, so with ``report_share`` between the
    guaranteed share ``min_share`` and the excluded share, every value of at least
    ``min_share`` is reported and no value far below it is.
    """
    if not 0 < report_share <= min_share:
        raise ValueError("report_share must be positive and at most min_share")
    k = int(1.0 / report_share) + 1
    present = df.where(F.col(column).isNotNull())
    sketch = present.agg(
        F.count(F.lit(1)).alias("_total"),
        F.expr(f"approx_top_k(`{column}`, {k}, {max_items_tracked})").alias("_top"))
    items = sketch.select("_total", F.explode("_top").alias("_item"))
    return (items.where(F.col("_item.count") >= F.col("_total") * F.lit(report_share))
            .select(F.col("_item.item").alias(column),
                    F.col("_item.count").cast("bigint").alias("est_rows")))

