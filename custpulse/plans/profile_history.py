"""Profiles over time: every version with the period in which it was valid, and activity
with the profile that was valid when it happened."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from custpulse.functions.text import extract_letters, trim_key
from custpulse.operators.asof import asof_join
from custpulse.operators.joins import DEFAULT_HOT_KEY_ROWS, DEFAULT_MAX_BROADCAST_ROWS
from custpulse.plans.profiles import PROFILE_ROWS_SQL, explode_users
from custpulse.schemas import ACTIVITY_COLUMNS, ENRICH_PROFILE_COLUMNS, PROFILE_FIELDS
from custpulse.session import run_folder
from custpulse.sources.tables import read_table
from custpulse.sources.versions import latest_version, replace_table

#: What makes two profiles of a user differ; seed and version describe the envelope.
VERSIONED_COLUMNS = [c for c in ENRICH_PROFILE_COLUMNS if c not in ("seed", "version")]
_FETCH_ORDER = ["fetched_at", "batch_id", "result_pos"]


def fetched_profiles(envelopes: DataFrame) -> DataFrame:
    """Flat profiles with the order in which they were fetched: fetched_at, batch_id and
    result_pos before the 25 profile columns."""
    users = explode_users(envelopes, ["batch_id", "fetched_at"])
    return users.select("fetched_at", "batch_id", F.col("_pos").alias("result_pos"),
                        *[F.col(f"_r.{path}" if path.startswith("user.") else path).alias(name)
                          for name, path, _ in PROFILE_FIELDS])


# ---------------------------------------------------------------- versions

def merge_fetched_profiles(spark: SparkSession, envelopes: DataFrame, table_path: str) -> DataFrame:
    """Add the users of ``envelopes`` to the table of all fetched profiles at ``table_path``
    (created when missing) and return it.

    It has one row for each username and instant: of several, that with the larger batch_id,
    then the later position. Equal neighbours in time aren't joined here, because an older
    envelope that comes in later may hold a different profile between them. So envelopes can
    be merged in any order, and merging one again changes nothing."""
    incoming = fetched_profiles(envelopes).where(F.col("user_username").isNotNull()).select(
        "user_username", *_FETCH_ORDER, *VERSIONED_COLUMNS)
    stored = latest_version(spark, table_path)
    both = incoming if stored is None else stored.unionByName(incoming)
    best = F.max(F.struct(*_FETCH_ORDER[1:], *VERSIONED_COLUMNS)).alias("_best")
    return replace_table(both.groupBy("user_username", "fetched_at").agg(best)
                         .select("user_username", "fetched_at", "_best.*"), table_path)


def profile_periods(fetched: DataFrame) -> DataFrame:
    """The versions of each username with valid_from and valid_to (NULL for the last one).

    Profiles fetched one after the other with equal contents are one version, so the periods
    of a username neither overlap nor leave gaps. Both windows share one sort."""
    by_time = Window.partitionBy("user_username").orderBy("fetched_at")
    content = F.struct(*VERSIONED_COLUMNS)
    # Compared as a struct, so that a NULL equals a NULL.
    changed = fetched.withColumn("_before", F.lag(content).over(by_time)).where(
        F.col("_before").isNull() | ~content.eqNullSafe(F.col("_before")))
    return changed.select("user_username", F.col("fetched_at").alias("valid_from"),
                          F.lead("fetched_at").over(by_time).alias("valid_to"), *VERSIONED_COLUMNS)


# ---------------------------------------------------------------- activity

def enrich_at_event_time(activity: DataFrame, envelopes: DataFrame, *,
                         max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                         hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Each activity row once, with profile_fetched_at and the 24 profile columns of the
    profile last fetched at or before event_ts for its trimmed username."""
    profiles = fetched_profiles(envelopes).select(
        extract_letters("user_username").alias("_pkey"), *_FETCH_ORDER,
        F.col("fetched_at").alias("profile_fetched_at"), *ENRICH_PROFILE_COLUMNS)
    return asof_join(activity.select(*ACTIVITY_COLUMNS), profiles, trim_key("username"), "event_ts", "_pkey",
                     _FETCH_ORDER, max_broadcast_rows=max_broadcast_rows, hot_key_rows=hot_key_rows)


# ---------------------------------------------------------------- registered jobs

def profile_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each user's profile and when it was valid, from a table that is
    merged with each new set of envelopes."""
    fetched = merge_fetched_profiles(spark, read_table(spark, data_dir, "profile_batches"),
                                     run_folder(spark, "fetched-profiles"))
    return profile_periods(fetched)


def activity_profile_at_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """All activity with the profile that was valid when each event happened."""
    return enrich_at_event_time(read_table(spark, data_dir, "web_activity"),
                                read_table(spark, data_dir, "profile_batches"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their names.

_CONTENT_SQL = ", ".join(VERSIONED_COLUMNS)
PROFILE_CHANGE_HISTORY_SQL = (
    f"WITH {PROFILE_ROWS_SQL}, one AS (SELECT *, row({_CONTENT_SQL}) AS content FROM profile_rows "
    "WHERE user_username IS NOT NULL QUALIFY row_number() OVER (PARTITION BY user_username, fetched_at "
    "ORDER BY batch_id DESC, pos DESC) = 1), "
    "marked AS (SELECT *, lag(content) OVER w AS before, row_number() OVER w AS nth FROM one "
    "WINDOW w AS (PARTITION BY user_username ORDER BY fetched_at)) "
    "SELECT user_username, fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY user_username "
    f"ORDER BY fetched_at) AS valid_to, {_CONTENT_SQL} FROM marked WHERE nth = 1 OR content IS DISTINCT FROM before")

ACTIVITY_PROFILE_AT_EVENT_TIME_SQL = (
    f"WITH {PROFILE_ROWS_SQL}, keyed AS (SELECT *, regexp_extract(user_username, '[a-z]+', 0) AS pkey "
    "FROM profile_rows WHERE user_username IS NOT NULL QUALIFY row_number() OVER (PARTITION BY pkey, fetched_at "
    "ORDER BY batch_id DESC, pos DESC) = 1) SELECT " + ", ".join(f"a.{c}" for c in ACTIVITY_COLUMNS)
    + ", k.fetched_at AS profile_fetched_at, " + ", ".join(f"k.{c}" for c in ENRICH_PROFILE_COLUMNS)
    + " FROM web_activity a ASOF LEFT JOIN keyed k ON trim(a.username) = k.pkey AND a.event_ts >= k.fetched_at")
