"""Reports and audits over the web activity table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from custpulse.functions.dates import date_in_zone, day_before, format_date, previous_day, utc_date
from custpulse.functions.money import exact_money_total
from custpulse.functions.text import nonblank_trimmed, trim_key
from custpulse.operators.graph import connected_components
from custpulse.operators.projection import preview, stamp_date, stamp_timestamp
from custpulse.operators.sampling import stratified_sample
from custpulse.operators.sessions import sessionize
from custpulse.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from custpulse.operators.topk import top_k_per_group
from custpulse.plans.enrichment import DEFAULT_RUN_DATE, activity_of_day
from custpulse.schemas import ACTIVITY_COLUMNS
from custpulse.session import output_path
from custpulse.sources.catalog import register_table, table_row_count
from custpulse.sources.tables import read_table, table_path

DEFAULT_AS_OF = dt.datetime(2026, 11, 16, 2, 0, 0, tzinfo=dt.timezone.utc)


def _activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_activity")


def activity_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` rows with the smallest id (a top-n, not a full sort)."""
    return preview(_activity(spark, data_dir), n, ["id"])


def stamp_load_time(rows: DataFrame, run_date: dt.date | str,
                    as_of: dt.datetime | str) -> DataFrame:
    """Add curr_date and curr_timestamp, the same on every row."""
    return stamp_timestamp(stamp_date(rows, run_date), as_of)


def load_time_stamps(spark: SparkSession, data_dir: str,
                     run_date: dt.date | str = DEFAULT_RUN_DATE,
                     as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """The previous day's rows stamped with the run's load date and load time."""
    day = activity_of_day(_activity(spark, data_dir), day_before(run_date))
    return stamp_load_time(day, run_date, as_of)


def activity_day_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery day: the day before and its 'yyyy-MM-dd' and 'MM-dd-yyyy' forms."""
    days = _activity(spark, data_dir).select("activity_day").distinct()
    return days.select("activity_day",
                       previous_day("activity_day").alias("previous_day"),
                       format_date("activity_day", "yyyy-MM-dd").alias("iso_text"),
                       format_date("activity_day", "MM-dd-yyyy").alias("us_text"))


def event_local_dates(spark: SparkSession, data_dir: str, zone: str = "America/Chicago") -> DataFrame:
    """Rows per delivery day and calendar date of the event in ``zone``."""
    return (_activity(spark, data_dir)
            .groupBy("activity_day", date_in_zone("event_ts", zone).alias("local_date"))
            .agg(F.count(F.lit(1)).alias("rows")))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery day: rows, rows whose UTC event date is before or after the day,
    and the largest lateness in days."""
    rows = _activity(spark, data_dir).select("activity_day", utc_date("event_ts").alias("_d"))
    return rows.groupBy("activity_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_d") < F.col("activity_day")).alias("late_rows"),
        F.count_if(F.col("_d") > F.col("activity_day")).alias("early_rows"),
        F.greatest(F.datediff(F.col("activity_day"), F.min("_d")), F.lit(0)).alias("max_lateness_days"))


def activity_replay_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids delivered more than once: copies and distinct delivery days."""
    return (_activity(spark, data_dir).groupBy("id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("activity_day").alias("distinct_days"))
            .where(F.col("copies") > 1))


def dedup_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity with rows equal in every column kept once (NULL equals NULL)."""
    return _activity(spark, data_dir).dropDuplicates()


def username_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed usernames with more than one raw spelling: spellings and rows."""
    rows = _activity(spark, data_dir).where(F.col("username").isNotNull())
    return (rows.groupBy(trim_key("username").alias("trimmed"))
            .agg(F.count_distinct("username").alias("spellings"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("spellings") > 1))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: all rows and exact distinct non-blank trimmed usernames."""
    return (_activity(spark, data_dir).groupBy("activity_day")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(nonblank_trimmed("username")).alias("users")))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: HyperLogLog++ estimate of distinct non-blank trimmed usernames."""
    return (_activity(spark, data_dir).groupBy("activity_day")
            .agg(approx_distinct(nonblank_trimmed("username"), 0.01).alias("users_estimate")))


def approx_amount_quantiles_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: approximate median, 90th and 99th percentile of the amounts."""
    rows = _activity(spark, data_dir).where(F.col("amount").isNotNull() & ~F.isnan("amount"))
    q = approx_quantiles(F.col("amount"), [0.5, 0.9, 0.99], 10_000)
    return (rows.groupBy("activity_day").agg(q.alias("_q"))
            .select("activity_day", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_heavy_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client addresses holding at least about 1% of the rows, with estimated rows."""
    return heavy_hitters(_activity(spark, data_dir), "ip", min_share=0.01, report_share=0.0075)


def shared_ip_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses used by at least two distinct non-blank trimmed usernames."""
    rows = (_activity(spark, data_dir).select("ip", nonblank_trimmed("username").alias("_u"))
            .where(F.col("ip").isNotNull() & F.col("_u").isNotNull()))
    return (rows.groupBy("ip").agg(F.count_distinct("_u").alias("users"),
                                   F.count(F.lit(1)).alias("rows"))
            .where(F.col("users") >= 2))


def top_spenders_per_day(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per day, the k trimmed usernames with the highest exact spend (ties by name)."""
    rows = (_activity(spark, data_dir)
            .select("activity_day", nonblank_trimmed("username").alias("username"), "amount")
            .where(F.col("username").isNotNull()))
    spend = (rows.groupBy("activity_day", "username").agg(exact_money_total("amount").alias("spend"))
             .where(F.col("spend").isNotNull()))
    ranked = top_k_per_group(spend, ["activity_day"], [F.desc("spend"), F.asc("username")], k)
    return ranked.select("activity_day", F.col("rank").cast("int").alias("rank"), "username", "spend")


def user_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Browsing sessions per trimmed username: runs with gaps of at most 30 minutes."""
    rows = (_activity(spark, data_dir)
            .select(nonblank_trimmed("username").alias("username"), "event_ts", "amount")
            .where(F.col("username").isNotNull()))
    return sessionize(rows, "username", "event_ts", "amount", gap_minutes)


def ip_account_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usernames clustered by shared client addresses, directly or through chains.

    The user-address graph is contracted first: every user of an address is linked
    to that address's smallest user, which keeps the same components with users as
    the only vertices. Components then come from the distributed algorithm; the
    smallest vertex of a component is its smallest username.
    """
    rows = _activity(spark, data_dir).select(nonblank_trimmed("username").alias("_u"), "ip")
    users = rows.where(F.col("_u").isNotNull()).select("_u").distinct()
    links = (rows.where(F.col("_u").isNotNull() & F.col("ip").isNotNull()
                        & (F.col("ip") != F.lit("unknown"))).select("_u", "ip").distinct())
    first_user = links.groupBy("ip").agg(F.min("_u").alias("_first"))
    edges = (links.join(first_user, "ip").select(F.col("_u").alias("u"), F.col("_first").alias("v"))
             # Each username also links to itself so users without an address stay in.
             .unionByName(users.select(F.col("_u").alias("u"), F.col("_u").alias("v"))))
    labels = connected_components(edges).select(F.col("vertex").alias("username"), "component")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("users"))
    return labels.join(sizes, "component").select("username", "component", "users")


def stratified_activity_sample(spark: SparkSession, data_dir: str, per_day: int = 100,
                               seed: int = 7) -> DataFrame:
    """About ``per_day`` activity rows of every delivery day, repeatable by ``seed``."""
    return stratified_sample(_activity(spark, data_dir), "activity_day", per_day,
                             ["id", "event_ts"], seed).select(*ACTIVITY_COLUMNS)


def catalog_table_row_count(spark: SparkSession, data_dir: str,
                            qualified: str = "custpulse_web.web_activity") -> DataFrame:
    """Register the activity table under a qualified name and count it through it."""
    database = qualified.rpartition(".")[0]
    register_table(spark, qualified, table_path(data_dir, "web_activity"),
                   output_path(spark, "catalog", f"{database}.db"))
    return table_row_count(spark, qualified)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their names.

_NONBLANK_USER_SQL = "CASE WHEN trim(username) <> '' THEN trim(username) END"
_MONEY_SUM_SQL = "CAST(sum(CAST(amount AS DECIMAL(38,12))) AS DECIMAL(18,2))"

ACTIVITY_PREVIEW_SQL = "SELECT * FROM web_activity ORDER BY id LIMIT 20"

LOAD_TIME_STAMPS_SQL = ("SELECT *, DATE '2026-11-16' AS curr_date, "
                        "TIMESTAMPTZ '2026-11-16 02:00:00+00' AS curr_timestamp "
                        "FROM web_activity WHERE activity_day = DATE '2026-11-15'")

ACTIVITY_DAY_FORMATS_SQL = (
    "SELECT activity_day, activity_day - 1 AS previous_day, strftime(activity_day, '%Y-%m-%d') AS iso_text, "
    "strftime(activity_day, '%m-%d-%Y') AS us_text FROM (SELECT DISTINCT activity_day FROM web_activity)")

EVENT_LOCAL_DATES_SQL = (
    "SELECT activity_day, CAST(timezone('America/Chicago', event_ts) AS DATE) AS local_date, "
    "count(*) AS rows FROM web_activity GROUP BY 1, 2")

LATE_ARRIVAL_REPORT_SQL = (
    "WITH e AS (SELECT activity_day, CAST(timezone('UTC', event_ts) AS DATE) AS d FROM web_activity) "
    "SELECT activity_day, count(*) AS rows, count(*) FILTER (WHERE d < activity_day) AS late_rows, "
    "count(*) FILTER (WHERE d > activity_day) AS early_rows, "
    "CAST(greatest(activity_day - min(d), 0) AS INTEGER) AS max_lateness_days FROM e GROUP BY activity_day")

ACTIVITY_REPLAY_GROUPS_SQL = ("SELECT id, count(*) AS copies, count(DISTINCT activity_day) AS distinct_days "
                              "FROM web_activity GROUP BY id HAVING count(*) > 1")

DEDUP_ACTIVITY_SQL = "SELECT DISTINCT * FROM web_activity"

USERNAME_SPELLING_VARIANTS_SQL = (
    "SELECT trim(username) AS trimmed, count(DISTINCT username) AS spellings, count(*) AS rows "
    "FROM web_activity WHERE username IS NOT NULL GROUP BY 1 HAVING count(DISTINCT username) > 1")

DAILY_ACTIVE_USERS_SQL = (f"SELECT activity_day, count(*) AS rows, count(DISTINCT {_NONBLANK_USER_SQL}) "
                          "AS users FROM web_activity GROUP BY activity_day")

SHARED_IP_ACCOUNTS_SQL = (
    f"SELECT ip, count(DISTINCT {_NONBLANK_USER_SQL}) AS users, count(*) AS rows FROM web_activity "
    f"WHERE ip IS NOT NULL AND {_NONBLANK_USER_SQL} IS NOT NULL GROUP BY ip "
    f"HAVING count(DISTINCT {_NONBLANK_USER_SQL}) >= 2")

TOP_SPENDERS_PER_DAY_SQL = (
    f"WITH s AS (SELECT activity_day, {_NONBLANK_USER_SQL} AS username, {_MONEY_SUM_SQL} AS spend "
    f"FROM web_activity WHERE {_NONBLANK_USER_SQL} IS NOT NULL GROUP BY 1, 2) "
    "SELECT activity_day, CAST(rank AS INTEGER) AS rank, username, spend FROM (SELECT *, row_number() OVER "
    "(PARTITION BY activity_day ORDER BY spend DESC, username ASC) AS rank FROM s WHERE spend IS NOT NULL) "
    "WHERE rank <= 10")

USER_SESSIONS_SQL = (
    f"WITH e AS (SELECT {_NONBLANK_USER_SQL} AS username, event_ts, amount FROM web_activity "
    f"WHERE {_NONBLANK_USER_SQL} IS NOT NULL), "
    "g AS (SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL OR event_ts - lag(event_ts) OVER w > "
    "INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new FROM e WINDOW w AS (PARTITION BY username ORDER BY event_ts)), "
    "s AS (SELECT *, sum(new) OVER (PARTITION BY username ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS sid FROM g) "
    f"SELECT username, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events, "
    f"{_MONEY_SUM_SQL} AS spend FROM s GROUP BY username, sid")

CATALOG_TABLE_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM web_activity"
