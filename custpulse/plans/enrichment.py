"""Enrichment of web activity with profiles, and the audits around the join.

Enriched rows are activity rows left-joined to every profile whose key (first run of
lower-case letters of the profile username) equals the activity username trimmed of
spaces. The match is case-sensitive and tabs are not trimmed. An activity row that
joins k profiles appears k times; a row that joins none stays once with NULL profile
columns. A row is *matched* when its profile has a nationality.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from custpulse.functions.dates import date_literal, day_before
from custpulse.functions.money import money_final, money_partial
from custpulse.functions.text import extract_letters, trim_key
from custpulse.operators.joins import (DEFAULT_HOT_KEY_ROWS, DEFAULT_MAX_BROADCAST_ROWS,
                                       anti_join, left_join_dimension)
from custpulse.plans.profiles import PROFILE_ROWS_SQL, flatten_envelopes
from custpulse.schemas import ACTIVITY_COLUMNS, ENRICH_PROFILE_COLUMNS, ENRICHED_COLUMNS
from custpulse.sources.tables import read_table

DEFAULT_RUN_DATE = dt.date(2026, 11, 16)


class MissingDayError(RuntimeError):
    """The requested delivery day holds no activity."""


def activity_of_day(activity: DataFrame, day: dt.date | str, require: bool = True) -> DataFrame:
    """Rows delivered on ``day`` (the delivery folder, not the event time).

    The filter reaches the Parquet scan (and prunes folders of a table partitioned by
    activity_day). With ``require`` an empty day raises MissingDayError.
    """
    rows = activity.where(F.col("activity_day") == date_literal(day))
    if require and rows.isEmpty():
        raise MissingDayError(f"no web activity delivered on {day}")
    return rows


def profile_dimension(profiles: DataFrame) -> DataFrame:
    """Flat profiles keyed for the join: ``_pkey`` and the 24 carried columns."""
    return profiles.select(extract_letters("user_username").alias("_pkey"), *ENRICH_PROFILE_COLUMNS)


def enrich(activity: DataFrame, profiles: DataFrame,
           max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
           hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Left-join activity rows to flat profiles on the trimmed username.

    Returns the 8 activity columns then the 24 profile columns, unfilled. Profiles
    beyond ``max_broadcast_rows`` are joined by a shuffle in which usernames with at
    least ``hot_key_rows`` activity rows are salted.
    """
    joined = left_join_dimension(activity, profile_dimension(profiles), trim_key("username"),
                                 "_pkey", max_broadcast_rows=max_broadcast_rows,
                                 hot_key_rows=hot_key_rows)
    return joined.select(*ENRICHED_COLUMNS)


def load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The activity table and the flat profiles of the stored envelopes."""
    activity = read_table(spark, data_dir, "web_activity")
    profiles = flatten_envelopes(read_table(spark, data_dir, "profile_batches"))
    return activity, profiles


def enriched_day(spark: SparkSession, data_dir: str,
                 run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """Enriched rows of the day before ``run_date``."""
    activity, profiles = load_inputs(spark, data_dir)
    return enrich(activity_of_day(activity, day_before(run_date)), profiles)


def with_match_flag(enriched: DataFrame) -> DataFrame:
    """Add ``matched``: TRUE exactly when nationality is not NULL (never NULL)."""
    return enriched.withColumn("matched", F.col("nationality").isNotNull())


# ---------------------------------------------------------------- registered jobs

def previous_day_activity(spark: SparkSession, data_dir: str,
                          run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """Activity delivered the day before ``run_date``; an empty day is an error."""
    return activity_of_day(read_table(spark, data_dir, "web_activity"), day_before(run_date))


def enrich_activity_with_profiles(spark: SparkSession, data_dir: str,
                                  run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """The day's activity left-joined to service profiles on the trimmed username."""
    return enriched_day(spark, data_dir, run_date)


def split_matched_unmatched(spark: SparkSession, data_dir: str,
                            run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """Enriched rows of the day marked matched or unmatched."""
    return with_match_flag(enriched_day(spark, data_dir, run_date))


def join_fanout_duplicate_ids(spark: SparkSession, data_dir: str,
                              run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """Ids occurring more than once among the enriched rows, with their row counts.

    Computed without materialising the fan-out: each activity row contributes
    max(1, number of profiles with its key), so only one row per key is joined.
    """
    activity, profiles = load_inputs(spark, data_dir)
    day = activity_of_day(activity, day_before(run_date)).select("id", trim_key("username").alias("_k"))
    per_key = (profile_dimension(profiles).where(F.col("_pkey").isNotNull())
               .groupBy(F.col("_pkey").alias("_profile_key")).agg(F.count(F.lit(1)).alias("_fan")))
    weighted = left_join_dimension(day, per_key, F.col("_k"), "_profile_key").select(
        "id", F.coalesce(F.col("_fan"), F.lit(1)).alias("_w"))
    return (weighted.groupBy("id").agg(F.sum("_w").cast("bigint").alias("cnt"))
            .where(F.col("cnt") > 1))


def join_distinct_key_counts(spark: SparkSession, data_dir: str,
                             run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """Distinct trimmed usernames on both join inputs and in the join result."""
    activity, profiles = load_inputs(spark, data_dir)
    day = activity_of_day(activity, day_before(run_date))
    enriched = enrich(day, profiles)
    parts = [
        day.select(F.lit("activity_users").alias("m"), trim_key("username").alias("k")),
        profile_dimension(profiles).select(F.lit("profile_users").alias("m"),
                                           trim_key("_pkey").alias("k")),
        enriched.select(F.lit("joined_users").alias("m"), trim_key("username").alias("k")),
    ]
    keys = parts[0].unionByName(parts[1]).unionByName(parts[2])
    counts = keys.where(F.col("k").isNotNull()).groupBy("m").agg(F.count_distinct("k").alias("n"))
    return counts.agg(*[F.coalesce(F.max(F.when(F.col("m") == name, F.col("n"))),
                                   F.lit(0)).cast("bigint").alias(name)
                        for name in ("activity_users", "profile_users", "joined_users")])


def activity_without_profile(spark: SparkSession, data_dir: str,
                             run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """The day's activity rows whose trimmed username equals no profile key; NULL
    usernames and replayed copies are kept."""
    activity, profiles = load_inputs(spark, data_dir)
    day = activity_of_day(activity, day_before(run_date))
    keys = profile_dimension(profiles).select(trim_key("_pkey").alias("_k"))
    return anti_join(day.withColumn("_k", trim_key("username")), keys, "_k").select(*ACTIVITY_COLUMNS)


def unmatched_reason_breakdown(spark: SparkSession, data_dir: str,
                               run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """Why the day's unmatched rows are unmatched: null_username, no_profile or
    profile_without_nationality; rows and distinct ids per reason."""
    activity, profiles = load_inputs(spark, data_dir)
    day = activity_of_day(activity, day_before(run_date))
    dim = profile_dimension(profiles).withColumn("_joined", F.lit(True))
    joined = left_join_dimension(day, dim, trim_key("username"), "_pkey")
    unmatched = joined.where(F.col("nationality").isNull())
    reason = (F.when(F.col("username").isNull(), F.lit("null_username"))
              .when(F.col("_joined").isNull(), F.lit("no_profile"))
              .otherwise(F.lit("profile_without_nationality")))
    return (unmatched.groupBy(reason.alias("reason"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("ids")))


def unmatched_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery day: enriched rows, how many stay unmatched and why, and the share
    of rows and exact spend that is unmatched; a view of profile coverage over time."""
    activity, profiles = load_inputs(spark, data_dir)
    dim = profile_dimension(profiles).withColumn("_joined", F.lit(True))
    joined = left_join_dimension(activity, dim, trim_key("username"), "_pkey")
    unmatched = F.col("nationality").isNull()
    total, total_bad = money_partial("amount")
    lost, lost_bad = money_partial(F.when(unmatched, F.col("amount")))
    daily = joined.groupBy("activity_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(unmatched).alias("unmatched_rows"),
        F.count_if(unmatched & F.col("username").isNull()).alias("null_username_rows"),
        F.count_if(unmatched & F.col("username").isNotNull() & F.col("_joined").isNull())
        .alias("no_profile_rows"),
        F.count_if(unmatched & F.col("_joined").isNotNull()).alias("profile_without_nationality_rows"),
        total.alias("_t"), total_bad.alias("_tb"), lost.alias("_l"), lost_bad.alias("_lb"))
    return daily.select(
        "activity_day", "rows", "unmatched_rows", "null_username_rows", "no_profile_rows",
        "profile_without_nationality_rows",
        (F.col("unmatched_rows") / F.col("rows")).alias("unmatched_share"),
        money_final("_t", "_tb").alias("total_spend"),
        money_final("_l", "_lb").alias("unmatched_spend"))

# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their names; tests
# compare the jobs above with them. The run date is the default one.

ENRICHED_ALL_DAYS_SQL = (
    "joined AS (SELECT a.*, " + ", ".join(f"pr.{c}" for c in ENRICH_PROFILE_COLUMNS)
    + ", pr.pkey FROM web_activity a LEFT JOIN (SELECT *, regexp_extract(user_username, '[a-z]+', 0)"
      " AS pkey FROM profile_rows) pr ON trim(a.username) = pr.pkey), "
      "enriched AS (SELECT " + ", ".join(ENRICHED_COLUMNS) + " FROM joined)")

DAY_FILTER_SQL = "activity_day = DATE '2026-11-15'"

ENRICHED_DAY_SQL = ENRICHED_ALL_DAYS_SQL.replace(
    "FROM web_activity a", f"FROM (SELECT * FROM web_activity WHERE {DAY_FILTER_SQL}) a")

WITH_ENRICHED_DAY_SQL = f"WITH {PROFILE_ROWS_SQL}, {ENRICHED_DAY_SQL} "

PREVIOUS_DAY_ACTIVITY_SQL = f"SELECT * FROM web_activity WHERE {DAY_FILTER_SQL}"

ENRICH_ACTIVITY_WITH_PROFILES_SQL = WITH_ENRICHED_DAY_SQL + "SELECT * FROM enriched"

SPLIT_MATCHED_UNMATCHED_SQL = (WITH_ENRICHED_DAY_SQL
                               + "SELECT *, nationality IS NOT NULL AS matched FROM enriched")

JOIN_FANOUT_DUPLICATE_IDS_SQL = (WITH_ENRICHED_DAY_SQL + "SELECT id, count(*) AS cnt FROM enriched "
                                 "GROUP BY id HAVING count(*) > 1")

JOIN_DISTINCT_KEY_COUNTS_SQL = (
    WITH_ENRICHED_DAY_SQL
    + f"SELECT (SELECT count(DISTINCT trim(username)) FROM web_activity WHERE {DAY_FILTER_SQL})"
      " AS activity_users, (SELECT count(DISTINCT trim(regexp_extract(user_username, '[a-z]+', 0)))"
      " FROM profile_rows) AS profile_users, (SELECT count(DISTINCT trim(username)) FROM enriched)"
      " AS joined_users")

ACTIVITY_WITHOUT_PROFILE_SQL = (
    f"WITH {PROFILE_ROWS_SQL} SELECT a.* FROM web_activity a WHERE a.{DAY_FILTER_SQL} AND NOT EXISTS "
    "(SELECT 1 FROM profile_rows pr WHERE trim(regexp_extract(pr.user_username, '[a-z]+', 0))"
    " = trim(a.username))")

UNMATCHED_REASON_BREAKDOWN_SQL = (
    WITH_ENRICHED_DAY_SQL
    + "SELECT CASE WHEN username IS NULL THEN 'null_username' WHEN pkey IS NULL THEN 'no_profile'"
      " ELSE 'profile_without_nationality' END AS reason, count(*) AS rows, count(DISTINCT id) AS ids"
      " FROM joined WHERE nationality IS NULL GROUP BY 1")

UNMATCHED_SHARE_TREND_SQL = (
    f"WITH {PROFILE_ROWS_SQL}, {ENRICHED_ALL_DAYS_SQL} SELECT activity_day, count(*) AS rows, "
    "count(*) FILTER (WHERE nationality IS NULL) AS unmatched_rows, "
    "count(*) FILTER (WHERE nationality IS NULL AND username IS NULL) AS null_username_rows, "
    "count(*) FILTER (WHERE nationality IS NULL AND username IS NOT NULL AND pkey IS NULL) AS no_profile_rows, "
    "count(*) FILTER (WHERE nationality IS NULL AND pkey IS NOT NULL) AS profile_without_nationality_rows, "
    "count(*) FILTER (WHERE nationality IS NULL) / count(*) AS unmatched_share, "
    "CAST(sum(CAST(amount AS DECIMAL(38,12))) AS DECIMAL(18,2)) AS total_spend, "
    "CAST(sum(CAST(amount AS DECIMAL(38,12))) FILTER (WHERE nationality IS NULL) AS DECIMAL(18,2)) "
    "AS unmatched_spend FROM joined GROUP BY activity_day")
