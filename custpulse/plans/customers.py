"""Customer behaviour over weeks: retention of cohorts and expected visits."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from custpulse.functions.dates import to_date_value
from custpulse.functions.text import nonblank_trimmed
from custpulse.sources.tables import read_table

DEFAULT_CUTOFF = dt.date(2026, 11, 23)


def retention_cohorts(visits: DataFrame) -> DataFrame:
    """Of the customers first active in each week, how many are active in later weeks.

    ``visits`` has a username and an activity_day; repeated rows change nothing. Each
    customer becomes the set of their active weeks in one aggregation, so a customer with
    many rows is a small set before anything is shuffled. Rows without a name, or with
    the 'NA' that stands for a missing one, and rows without a day are left out.
    """
    name, day = nonblank_trimmed("username"), F.col("activity_day")
    weeks = (visits.select(name.alias("customer"), F.date_sub(day, F.weekday(day)).alias("week"))
             .where((F.col("customer") != "NA") & F.col("week").isNotNull())
             .groupBy("customer").agg(F.collect_set("week").alias("weeks")))
    active = (weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
              .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    # Everybody is active in their first week, so its count is the size of the cohort.
    cohort = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return active.select("cohort_week", "weeks_later", cohort.alias("cohort_users"), "active_users",
                         (F.col("active_users") / cohort).alias("retention"))


def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly retention over the stored history and the current activity."""
    history, activity = (read_table(spark, data_dir, t).select("username", "activity_day")
                         for t in ("cust_history", "web_activity"))
    return retention_cohorts(history.unionByName(activity))


def _events_in(first: dt.date, last: dt.date) -> Column:
    return F.count_if(F.col("day").between(F.lit(first), F.lit(last)))


def _week_features(events: DataFrame, first_day: dt.date, cutoff: dt.date) -> DataFrame:
    """Per customer seen up to ``cutoff``: events of the week ending there, the weekly rate
    since ``first_day``, and events of the week after."""
    day, weeks = dt.timedelta(days=1), max(1.0, ((cutoff - first_day).days + 1) / 7)
    return (events.groupBy("username")
            .agg(_events_in(cutoff - 6 * day, cutoff).alias("last_week"),
                 (_events_in(first_day, cutoff) / F.lit(weeks)).alias("rate"),
                 _events_in(cutoff + day, cutoff + 7 * day).alias("actual"),
                 F.min("day").alias("first"))
            .where(F.col("first") <= F.lit(cutoff)).drop("first"))


def visit_forecast(activity: DataFrame, cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """Each customer's expected number of events in the week after ``cutoff``.

    A linear model of a customer's last week and weekly rate is fitted on the last full
    week before the cutoff and applied one week later. Its mean is turned into the median
    of a Poisson count, which has the smallest expected absolute error. With less than two
    weeks of activity nothing can be learned and the last week is the forecast.
    """
    cutoff = to_date_value(cutoff)
    events = (activity.select("id", nonblank_trimmed("username").alias("username"), F.col("activity_day").alias("day"))
              .where(F.col("username").isNotNull())
              .groupBy("id").agg(F.min(F.struct("day", "username")).alias("e")).select("e.*"))
    # Of named events: rows without a username teach nothing.
    first_day = (activity.where(nonblank_trimmed("username").isNotNull()).agg(F.min("activity_day")).first()[0] or cutoff)
    now = _week_features(events, first_day, cutoff)
    learn_until = cutoff - dt.timedelta(days=7)
    if first_day > learn_until - dt.timedelta(days=6):
        return now.select("username", "last_week", F.col("last_week").cast("double").alias("forecast"), "actual")
    assemble = VectorAssembler(inputCols=["last_week", "rate"], outputCol="features")
    past = assemble.transform(_week_features(events, first_day, learn_until))
    # Weights keep a few very busy accounts from deciding the fit.
    past = past.withColumn("weight", 1 / (1 + F.col("rate") * F.col("rate")))
    model = LinearRegression(labelCol="actual", weightCol="weight", predictionCol="mean").fit(past)
    median = F.floor(F.greatest(F.col("mean") + 1 / 3, F.lit(0.0))).cast("double")
    return model.transform(assemble.transform(now)).select("username", "last_week", median.alias("forecast"), "actual")


def customer_visit_forecast(spark: SparkSession, data_dir: str, cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """Forecast of next week's events per customer, beside what happened."""
    return visit_forecast(read_table(spark, data_dir, "web_activity"), cutoff)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their names.

CUSTOMER_RETENTION_COHORTS_SQL = (
    "WITH a AS (SELECT DISTINCT trim(username, ' ') AS u, CAST(date_trunc('week', activity_day) AS DATE) AS w FROM "
    "(SELECT username, activity_day FROM cust_history UNION ALL SELECT username, activity_day FROM web_activity) "
    "WHERE trim(username, ' ') NOT IN ('', 'NA') AND activity_day IS NOT NULL), "
    "c AS (SELECT u, min(w) AS cohort_week FROM a GROUP BY u), "
    "s AS (SELECT cohort_week, count(*) AS cohort_users FROM c GROUP BY 1) "
    "SELECT cohort_week, CAST((w - cohort_week) / 7 AS INTEGER) AS weeks_later, cohort_users, "
    "count(*) AS active_users, count(*) / cohort_users AS retention "
    "FROM a JOIN c USING (u) JOIN s USING (cohort_week) GROUP BY cohort_week, w, cohort_users")
