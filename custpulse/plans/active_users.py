"""Distinct users of any period, from one small stored summary for each day.

A day's users are kept as a HyperLogLog sketch. Sketches of several days merge into that of
all their users, each counted once, so no period needs the activity again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from custpulse.functions.text import nonblank_trimmed
from custpulse.session import run_folder
from custpulse.sources.tables import read_table

#: Binary logarithm of a sketch's registers. 2**14 give a standard error of 0.8 % and take
#: at most 16 KB a day.
SKETCH_BITS = 14


def store_daily_users(activity: DataFrame, table_path: str, sketch_bits: int = SKETCH_BITS) -> None:
    """Write the summary of each delivery day in ``activity`` (which holds these days whole)
    to the table at ``table_path``. A day that is delivered again replaces its own summary;
    those of other days stay as they are."""
    users = nonblank_trimmed("username")
    (activity.groupBy("activity_day")
     .agg(F.hll_sketch_agg(users, F.lit(sketch_bits)).alias("users"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("activity_day").parquet(table_path))


def every_period(days: DataFrame) -> DataFrame:
    """All pairs of the table's days as (first_day, last_day), single days included."""
    calendar = days.agg(F.array_sort(F.collect_set("activity_day")).alias("days"))
    return (calendar.select("days", F.explode("days").alias("first_day"))
            .select("first_day", F.explode(F.filter("days", lambda d: d >= F.col("first_day"))).alias("last_day")))


def users_of_periods(periods: DataFrame, daily: DataFrame) -> DataFrame:
    """``periods`` (first_day, last_day) with users_estimate: how many different users were
    active on at least one of their days. Days without a summary had no users."""
    wanted = periods.distinct().withColumn("activity_day", F.explode(F.sequence("first_day", "last_day")))
    merged = wanted.join(daily, "activity_day", "left").groupBy("first_day", "last_day").agg(F.hll_union_agg("users").alias("_u"))
    return merged.select("first_day", "last_day", F.coalesce(F.hll_sketch_estimate("_u"), F.lit(0)).alias("users_estimate"))


def active_users_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users of every period between two delivery days."""
    table = run_folder(spark, "daily-users")
    store_daily_users(read_table(spark, data_dir, "web_activity"), table)
    daily = spark.read.parquet(table)
    return users_of_periods(every_period(daily), daily)


#: The exact numbers, by reading the activity once more for each period.
EXACT_USERS_OF_PERIODS_SQL = (
    "WITH days AS (SELECT DISTINCT activity_day AS d FROM web_activity), "
    "users AS (SELECT DISTINCT activity_day, trim(username) AS u FROM web_activity WHERE trim(username) <> '') "
    "SELECT a.d AS first_day, b.d AS last_day, count(DISTINCT u) AS users FROM days a JOIN days b ON a.d <= b.d "
    "LEFT JOIN users ON activity_day BETWEEN a.d AND b.d GROUP BY ALL")
