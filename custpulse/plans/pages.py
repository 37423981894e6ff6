"""Reports on the pages of the shop and how customers move between them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from custpulse.functions.text import nonblank_trimmed
from custpulse.operators.joins import left_join_dimension
from custpulse.operators.pairs import BLOCK_ITEMS, pair_counts
from custpulse.operators.randomwalk import walk_shares
from custpulse.operators.sequences import frequent_sequences
from custpulse.operators.topk import top_k_per_group
from custpulse.session import staged
from custpulse.sources.tables import read_table


def numbered_pages(views: DataFrame) -> DataFrame:
    """(page_url, page): every page with a number of its own, in the order of their texts."""
    n = int(views.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pages = views.select("page_url").distinct().repartitionByRange(n, "page_url").sortWithinPartitions("page_url")
    # Range partitions and the rows in them are in order, and so are the numbers.
    return staged(pages.withColumn("page", F.monotonically_increasing_id()), "pages")


def pages_viewed_together(activity: DataFrame, k: int = 10, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """For each page, the ``k`` pages that most visits also have: page_url, rank, also_viewed
    and visits_together.

    A visit is all that a customer (username without blanks around it) views on one delivery
    day; repeated views don't matter. Ties go by page in code-point order, and a page that
    was never viewed with another one is left out."""
    views = (activity.select(nonblank_trimmed("username").alias("customer"), "activity_day", "page_url")
             .where(F.col("customer").isNotNull() & F.col("page_url").isNotNull()))
    pages = numbered_pages(views)
    visits = left_join_dimension(views, pages.withColumnRenamed("page_url", "_url"), F.col("page_url"), "_url")
    pairs = staged(pair_counts(visits, ["customer", "activity_day"], "page", block_items), "page-pairs")
    both_ways = pairs.union(pairs.select("other", "item", "together"))
    top = top_k_per_group(both_ways, ["item"], [F.desc("together"), F.asc("other")], k)
    return (top.join(pages.withColumnRenamed("page", "item"), "item")
            .join(pages.select(F.col("page").alias("other"), F.col("page_url").alias("also_viewed")), "other")
            .select("page_url", F.col("rank").cast("int").alias("rank"), "also_viewed",
                    F.col("together").alias("visits_together")))


def page_views(activity: DataFrame) -> DataFrame:
    """customer, event_ts, id, page_url: each event of a named customer that viewed a page,
    once however often it was delivered."""
    return (activity.select(nonblank_trimmed("username").alias("customer"), "event_ts", "id", "page_url")
            .where(F.col("customer").isNotNull() & F.col("page_url").isNotNull()).dropDuplicates(["id"]))


def frequent_paths(activity: DataFrame, min_share: float = 0.005, min_customers: int = 3) -> DataFrame:
    """path (array of page_urls) and customers: every sequence of two or more pages that at
    least ``min_share`` of all customers, and at least ``min_customers``, viewed in that order,
    whatever they viewed in between. Views at the same moment are in the order of their ids."""
    views = page_views(activity)
    pages = numbered_pages(views)
    n = int(activity.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range partitions and the rows in them are in order of time, and so are the positions.
    in_order = (views.repartitionByRange(n, "event_ts", "id").sortWithinPartitions("event_ts", "id")
                .withColumn("position", F.monotonically_increasing_id()))
    events = staged(left_join_dimension(in_order, pages.withColumnRenamed("page_url", "_url"), F.col("page_url"), "_url")
                    .select(F.col("customer").alias("group"), F.col("page").alias("item"), "position"), "page-views")
    customers = events.select("group").distinct().count()
    paths = frequent_sequences(events, max(min_customers, math.ceil(min_share * customers - 1e-9)))
    named = (paths.select("path", "groups", F.posexplode("path").alias("_nth", "page")).join(pages, "page")
             .groupBy("path", "groups").agg(F.sort_array(F.collect_list(F.struct("_nth", "page_url"))).alias("_pages")))
    return named.select(F.col("_pages.page_url").alias("path"), F.col("groups").alias("customers"))


def steps_between_pages(views: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """source, target and weight: how often customers went from one page to another one
    with their next view, at most ``gap_minutes`` later.

    Views are put in order within slots of that length. Each slot also gets the last view of
    the slot before it, the only earlier one that can be near enough, so even an account with
    very many views is spread over tasks."""
    gap = gap_minutes * 60_000_000
    slotted = views.select("customer", F.floor(F.unix_micros("event_ts") / gap).alias("slot"),
                           F.struct(F.unix_micros("event_ts").alias("at"), "id", "page_url").alias("view"))
    carried = slotted.groupBy("customer", "slot").agg(F.max("view").alias("view")).select(
        "customer", (F.col("slot") + 1).alias("slot"), "view", F.lit(True).alias("carried"))
    before = F.lag("view").over(Window.partitionBy("customer", "slot").orderBy("view"))
    moves = (slotted.withColumn("carried", F.lit(False)).unionByName(carried).withColumn("before", before)
             .where(~F.col("carried") & (F.col("view.at") - F.col("before.at") <= gap)
                    & (F.col("view.page_url") != F.col("before.page_url"))))
    return (moves.groupBy(F.col("before.page_url").alias("source"), F.col("view.page_url").alias("target"))
            .agg(F.count(F.lit(1)).alias("weight")))


def ranked_pages(activity: DataFrame, damping: float = 0.85) -> DataFrame:
    """page_url, steps_in and importance: the share of time that a walker who moves as the
    customers do spends on each page. Importances are positive and add up to 1."""
    views = staged(page_views(activity), "page-views")
    pages = numbered_pages(views)
    steps = staged(steps_between_pages(views)
                   .join(pages.select(F.col("page_url").alias("source"), F.col("page").alias("_source")), "source")
                   .join(pages.select(F.col("page_url").alias("target"), F.col("page").alias("_target")), "target")
                   .select(F.col("_source").alias("source"), F.col("_target").alias("target"), "weight"), "page-steps")
    shares = walk_shares(pages.select(F.col("page").alias("node")), steps, damping)
    steps_in = steps.groupBy(F.col("target").alias("page")).agg(F.sum("weight").alias("steps_in"))
    return (pages.join(shares.withColumnRenamed("node", "page"), "page").join(steps_in, "page", "left")
            .select("page_url", F.coalesce("steps_in", F.lit(0)).alias("steps_in"), F.col("share").alias("importance")))


# ---------------------------------------------------------------- registered jobs

def page_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """What to look at next: the pages most often viewed on the same day as each page."""
    return pages_viewed_together(read_table(spark, data_dir, "web_activity"), k)


def frequent_page_paths(spark: SparkSession, data_dir: str, min_share: float = 0.005,
                        min_customers: int = 3) -> DataFrame:
    """How customers move through the shop: the page sequences that many of them follow."""
    return frequent_paths(read_table(spark, data_dir, "web_activity"), min_share, min_customers)


def page_importance(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """Pages by how much customers' movements lead to them, directly and through other pages."""
    return ranked_pages(read_table(spark, data_dir, "web_activity"), damping)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their names.

PAGE_RECOMMENDATIONS_SQL = (
    "WITH v AS (SELECT DISTINCT trim(username) AS u, activity_day AS d, page_url AS p FROM web_activity "
    "WHERE page_url IS NOT NULL AND trim(username) <> ''), "
    "c AS (SELECT a.p AS page_url, b.p AS also_viewed, count(*) AS visits_together FROM v a JOIN v b "
    "ON a.u = b.u AND a.d = b.d AND a.p <> b.p GROUP BY ALL) "
    "SELECT page_url, CAST(rank AS INTEGER) AS rank, also_viewed, visits_together FROM (SELECT *, row_number() OVER "
    "(PARTITION BY page_url ORDER BY visits_together DESC, also_viewed) AS rank FROM c) WHERE rank <= 10")
