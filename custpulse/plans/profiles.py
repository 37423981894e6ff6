"""Profiles from the profile service: flattening, join keys, raw bodies, dimension.

An envelope holds an array of users; flattening gives one row of 25 columns per
returned user. The join key of a profile is the first run of lower-case letters of
its username.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from custpulse.functions.dates import date_literal, day_before, timestamp_literal, utc_date
from custpulse.functions.text import extract_letters, strip_digits, trim_key
from custpulse.operators.projection import flatten_struct
from custpulse.schemas import PROFILE_COLUMNS, PROFILE_FIELDS
from custpulse.session import run_folder
from custpulse.sources.tables import read_table
from custpulse.sources.versions import latest_version, replace_table


def _leaf(path: str, element: str = "_r") -> Column:
    return F.col(f"{element}.{path}") if path.startswith("user.") else F.col(path)


def explode_users(envelopes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of ``results`` with its position ``_pos`` and element ``_r``.
    Empty or NULL arrays give no rows."""
    keep = keep or []
    return envelopes.select(*keep, "nationality", "seed", "version",
                            F.posexplode("results").alias("_pos", "_r"))


def flatten_envelopes(envelopes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The 25 flat profile columns (after the ``keep`` columns), one row per user."""
    keep = keep or []
    users = explode_users(envelopes, keep)
    paths = [(c, c) for c in keep] + [(_leaf_path(path), name) for name, path, _ in PROFILE_FIELDS]
    return flatten_struct(users, paths)


def _leaf_path(path: str) -> str:
    return f"_r.{path}" if path.startswith("user.") else path


def profile_keys(profiles: DataFrame, cleaner=extract_letters) -> DataFrame:
    """Flat profiles plus ``user_key``: the cleaned username the activity joins on."""
    return profiles.withColumn("user_key", cleaner("user_username"))


# ---------------------------------------------------------------- raw bodies

def _typed_leaf(element: Column, path: str, type_name: str) -> Column:
    """A leaf of a parsed JSON value, NULL unless its JSON type is the declared one."""
    json_path = "$." + path
    found = F.schema_of_variant(F.variant_get(element, json_path, "variant"))
    expected = "STRING" if type_name == "string" else "BIGINT"
    return F.when(found == F.lit(expected), F.try_variant_get(element, json_path, type_name))


def parse_bodies(responses: DataFrame, id_col: str = "response_id", body_col: str = "body",
                 keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse response bodies against the envelope layout.

    Returns (profiles, quarantine). A body parses when it is a JSON object whose
    ``results`` member is an array; each element gives one row of ``id_col`` and the
    25 flat columns. A leaf that is missing or of another JSON type than declared
    (strings; integers for dob and registered) is NULL. Quarantine rows carry the id
    and a reason: null_body, invalid_json or no_results_array. With ``keep``, profile rows also
    have these columns of ``responses`` and their position in ``results``, ``result_pos``.
    """
    kept = keep or []
    parsed = responses.select(id_col, *kept, body_col, F.try_parse_json(body_col).alias("_v"))
    parsed = parsed.withColumn("_results", F.try_variant_get("_v", "$.results", "array<variant>"))
    reason = (F.when(F.col(body_col).isNull(), F.lit("null_body"))
              .when(F.col("_v").isNull(), F.lit("invalid_json"))
              .when(F.col("_results").isNull(), F.lit("no_results_array")))
    quarantine = (parsed.withColumn("reason", reason).where(F.col("reason").isNotNull())
                  .select(id_col, "reason"))
    good = parsed.where(F.col("_results").isNotNull())
    users = good.select(id_col, *kept, "_v", F.posexplode("_results").alias("result_pos", "_e"))
    cols = []
    for name, path, type_name in PROFILE_FIELDS:
        source = F.col("_e") if path.startswith("user.") else F.col("_v")
        cols.append(_typed_leaf(source, path, type_name).alias(name))
    return users.select(id_col, *([*kept, "result_pos"] if kept else []), *cols), quarantine


# ---------------------------------------------------------------- audits and reports

def key_collisions(profiles_with_batch: DataFrame) -> DataFrame:
    """Non-NULL trimmed join keys held by more than one profile: profiles, distinct raw
    usernames and distinct envelopes per key."""
    keyed = profiles_with_batch.withColumn("user_key", trim_key(extract_letters("user_username")))
    return (keyed.where(F.col("user_key").isNotNull()).groupBy("user_key")
            .agg(F.count(F.lit(1)).alias("profiles"),
                 F.count_distinct("user_username").alias("usernames"),
                 F.count_distinct("batch_id").alias("envelopes"))
            .where(F.col("profiles") > 1))


def field_completeness(profiles: DataFrame) -> DataFrame:
    """Per flat column: total profiles, NULL values and values empty after trimming.

    One pass computes all 75 counters; the one-row result is turned into one row per
    column with ``stack``.
    """
    aggs = [F.count(F.lit(1)).alias("_total")]
    for name, _, type_name in PROFILE_FIELDS:
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"m_{name}"))
        if type_name == "string":
            aggs.append(F.count_if(F.trim(F.col(name)) == F.lit("")).alias(f"e_{name}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"e_{name}"))
    wide = profiles.agg(*aggs)
    pairs = ", ".join(f"'{name}', `m_{name}`, `e_{name}`" for name in PROFILE_COLUMNS)
    return wide.selectExpr(
        f"stack({len(PROFILE_COLUMNS)}, {pairs}) AS (column_name, missing, empty)",
        "_total AS total").select("column_name", "total", "missing", "empty")


def latest_profiles(candidates: DataFrame) -> DataFrame:
    """Per non-NULL raw username, the profile from the latest fetched envelope; ties go
    to the larger batch_id, then the later position in results.

    ``candidates`` has batch_id, fetched_at, result_pos and the 25 flat columns. A
    max over a struct ordered by (fetched_at, batch_id, result_pos) is a partial
    aggregate, so a username repeated very often never needs one sorted group.
    """
    value_cols = [c for c in candidates.columns if c != "user_username"]
    best = F.max(F.struct(F.col("fetched_at"), F.col("batch_id"), F.col("result_pos"),
                          *[F.col(c).alias(f"v_{c}") for c in value_cols]))
    picked = (candidates.where(F.col("user_username").isNotNull())
              .groupBy("user_username").agg(best.alias("_b")))
    return picked.select("user_username", *[F.col(f"_b.v_{c}").alias(c) for c in value_cols])


def refresh_candidates(active_keys: DataFrame, envelopes: DataFrame, as_of,
                       max_age_days: int = 30) -> DataFrame:
    """Active profile keys whose most recent profile is older than ``max_age_days`` at
    ``as_of`` or has no nationality: the users worth fetching again.

    ``active_keys`` has one column ``user_key`` (trimmed usernames seen in activity).
    The latest profile per key is a partial max over (fetched_at, batch_id, position).
    """
    users = explode_users(envelopes, ["batch_id", "fetched_at"])
    keyed = users.select(extract_letters(F.col("_r.user.username")).alias("user_key"),
                         "nationality", "batch_id", "fetched_at", F.col("_pos"))
    latest = (keyed.where(F.col("user_key").isNotNull())
              .groupBy("user_key").agg(F.max(F.struct("fetched_at", "batch_id", "_pos",
                                                      "nationality")).alias("_l"),
                                       F.count(F.lit(1)).alias("profiles")))
    cutoff = timestamp_literal(as_of) - F.expr(f"INTERVAL {int(max_age_days)} DAYS")
    joined = active_keys.distinct().join(latest, "user_key")
    age_days = F.datediff(utc_date(timestamp_literal(as_of)), utc_date(F.col("_l.fetched_at")))
    return (joined.where((F.col("_l.fetched_at") < cutoff) | F.col("_l.nationality").isNull())
            .select("user_key", F.col("_l.fetched_at").alias("latest_fetched_at"),
                    F.col("_l.nationality").alias("latest_nationality"), "profiles",
                    age_days.alias("age_days"),
                    F.when(F.col("_l.nationality").isNull(), F.lit("no_nationality"))
                    .otherwise(F.lit("stale")).alias("reason")))


# ---------------------------------------------------------------- registered jobs

def flatten_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """All users of all stored envelopes as flat 25-column rows."""
    return flatten_envelopes(read_table(spark, data_dir, "profile_batches"))


def _username_keys(spark: SparkSession, data_dir: str, cleaner) -> DataFrame:
    envelopes = read_table(spark, data_dir, "profile_batches")
    users = explode_users(envelopes, ["batch_id"])
    raw = F.col("_r.user.username")
    return users.select("batch_id", raw.alias("raw_username"), cleaner(raw).alias("user_key"))


def profile_username_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile usernames cleaned to their first run of lower-case letters (the join key)."""
    return _username_keys(spark, data_dir, extract_letters)


def profile_username_digits_stripped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile usernames with every digit removed, for comparison with the letter run."""
    return _username_keys(spark, data_dir, strip_digits)


def profile_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join keys shared by several profiles; each multiplies the activity rows it joins."""
    profiles = flatten_envelopes(read_table(spark, data_dir, "profile_batches"), ["batch_id"])
    return key_collisions(profiles)


def profile_field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each flat profile field is missing or empty."""
    return field_completeness(flatten_profiles(spark, data_dir))


def parse_profile_responses_to(spark: SparkSession, responses: DataFrame,
                               quarantine_path: str) -> DataFrame:
    """Parse raw bodies, write the failing ones (id and reason) to ``quarantine_path``
    and return the parsed profile rows."""
    parsed, quarantine = parse_bodies(responses)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    return parsed


def parse_profile_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile rows from raw service response bodies; failures are quarantined."""
    responses = read_table(spark, data_dir, "api_responses")
    return parse_profile_responses_to(
        spark, responses, run_folder(spark, "profile-response-quarantine"))


def merge_profile_dimension(spark: SparkSession, envelopes: DataFrame, table_path: str) -> DataFrame:
    """Upsert the users of ``envelopes`` into the profile dimension stored at
    ``table_path`` (created when missing) and return the stored dimension.

    The dimension keeps, per raw username, the most recently fetched profile.
    Merging the same envelopes again leaves it unchanged.
    """
    users = explode_users(envelopes, ["batch_id", "fetched_at"])
    incoming = users.select("batch_id", "fetched_at", F.col("_pos").alias("result_pos"),
                            *[_leaf(path).alias(name) for name, path, _ in PROFILE_FIELDS])
    stored = latest_version(spark, table_path)
    candidates = incoming if stored is None else stored.unionByName(incoming)
    merged = latest_profiles(candidates)
    ordered = merged.select("batch_id", "fetched_at", "result_pos", *PROFILE_COLUMNS)
    return replace_table(ordered, table_path)


def profile_latest_by_username(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current profile per raw username, kept as a table merged with each envelope set."""
    envelopes = read_table(spark, data_dir, "profile_batches")
    stored = merge_profile_dimension(spark, envelopes, run_folder(spark, "profile-dimension"))
    return stored.select("batch_id", "fetched_at", *PROFILE_COLUMNS)


# ---------------------------------------------------------------- reference SQL

# DuckDB statements over the tables registered as views under their names.

def _sql_leaf(path: str) -> str:
    parts = path.split(".")
    if parts[0] == "user":
        return "r." + ".".join(f'"{p}"' for p in parts)
    return f"p.{parts[0]}"


PROFILE_ROWS_SQL = (
    "profile_rows AS (SELECT p.batch_id, p.fetched_at, p.pos, "
    + ", ".join(f"{_sql_leaf(path)} AS {name}" for name, path, _ in
                PROFILE_FIELDS)
    + " FROM (SELECT *, unnest(results) AS r, generate_subscripts(results, 1) AS pos"
      " FROM profile_batches) p)")


FLATTEN_PROFILES_SQL = (f"WITH {PROFILE_ROWS_SQL} SELECT "
                        + ", ".join(PROFILE_COLUMNS) + " FROM profile_rows")

PROFILE_USERNAME_LETTERS_SQL = (
    f"WITH {PROFILE_ROWS_SQL} SELECT batch_id, user_username AS raw_username, "
    "regexp_extract(user_username, '[a-z]+', 0) AS user_key FROM profile_rows")

PROFILE_USERNAME_DIGITS_STRIPPED_SQL = (
    f"WITH {PROFILE_ROWS_SQL} SELECT batch_id, user_username AS raw_username, "
    "regexp_replace(user_username, '[0-9]', '', 'g') AS user_key FROM profile_rows")

PROFILE_KEY_COLLISIONS_SQL = (
    f"WITH {PROFILE_ROWS_SQL} SELECT trim(regexp_extract(user_username, '[a-z]+', 0)) AS user_key, "
    "count(*) AS profiles, count(DISTINCT user_username) AS usernames, count(DISTINCT batch_id) AS envelopes "
    "FROM profile_rows WHERE user_username IS NOT NULL GROUP BY 1 HAVING count(*) > 1")

PROFILE_FIELD_COMPLETENESS_SQL = f"WITH {PROFILE_ROWS_SQL} " + " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*) AS total, count(*) FILTER (WHERE {name} IS NULL) AS missing, "
    + (f"count(*) FILTER (WHERE trim({name}) = '') AS empty" if kind == "string" else "0::BIGINT AS empty")
    + " FROM profile_rows"
    for name, _, kind in PROFILE_FIELDS)

PROFILE_LATEST_BY_USERNAME_SQL = (
    f"WITH {PROFILE_ROWS_SQL} SELECT batch_id, fetched_at, " + ", ".join(PROFILE_COLUMNS)
    + " FROM profile_rows WHERE user_username IS NOT NULL QUALIFY row_number() OVER "
      "(PARTITION BY user_username ORDER BY fetched_at DESC, batch_id DESC, pos DESC) = 1")


def profile_refresh_candidates(spark: SparkSession, data_dir: str, run_date="2026-11-16",
                               max_age_days: int = 30) -> DataFrame:
    """Profiles to fetch again for the users active the day before ``run_date``."""
    activity = read_table(spark, data_dir, "web_activity")
    active = (activity.where(F.col("activity_day") == date_literal(day_before(run_date)))
              .select(trim_key("username").alias("user_key")).where(F.col("user_key").isNotNull()))
    return refresh_candidates(active, read_table(spark, data_dir, "profile_batches"),
                              f"{run_date} 00:00:00", max_age_days)


PROFILE_REFRESH_CANDIDATES_SQL = (
    f"WITH {PROFILE_ROWS_SQL}, keyed AS (SELECT regexp_extract(user_username, '[a-z]+', 0) AS user_key, "
    "nationality, batch_id, fetched_at, pos FROM profile_rows WHERE user_username IS NOT NULL), "
    "latest AS (SELECT user_key, count(*) OVER (PARTITION BY user_key) AS profiles, fetched_at, nationality "
    "FROM keyed QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY fetched_at DESC, batch_id DESC, "
    "pos DESC) = 1), active AS (SELECT DISTINCT trim(username) AS user_key FROM web_activity "
    "WHERE activity_day = DATE '2026-11-15' AND username IS NOT NULL) "
    "SELECT l.user_key, l.fetched_at AS latest_fetched_at, l.nationality AS latest_nationality, l.profiles, "
    "CAST(DATE '2026-11-16' - CAST(timezone('UTC', l.fetched_at) AS DATE) AS INTEGER) AS age_days, "
    "CASE WHEN l.nationality IS NULL THEN 'no_nationality' ELSE 'stale' END AS reason "
    "FROM active a JOIN latest l USING (user_key) "
    "WHERE l.fetched_at < TIMESTAMPTZ '2026-10-17 00:00:00+00' OR l.nationality IS NULL")


def _json_leaf_sql(source: str, path: str, kind: str) -> str:
    json_path = "$." + path
    if kind == "string":
        return (f"CASE WHEN json_type({source}, '{json_path}') = 'VARCHAR' "
                f"THEN json_extract_string({source}, '{json_path}') END")
    return (f"CASE WHEN json_type({source}, '{json_path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN CAST(json_extract({source}, '{json_path}') AS BIGINT) END")


RAW_PROFILE_ROWS_SQL = (
    "raw_bodies AS (SELECT response_id, fetched_at, body FROM api_responses WHERE body IS NOT NULL "
    "AND json_valid(body) AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' "
    "AND (CASE WHEN json_valid(body) THEN json_type(body, '$.results') END) = 'ARRAY'), "
    "raw_elements AS (SELECT *, unnest(us) AS u, generate_subscripts(us, 1) AS pos FROM (SELECT *, "
    "from_json(json_extract(body, '$.results'), '[\"json\"]') AS us FROM raw_bodies)), "
    "raw_profile_rows AS (SELECT response_id, fetched_at, pos, "
    + ", ".join(f"{_json_leaf_sql('u' if path.startswith('user.') else 'body', path, kind)} AS {name}"
                for name, path, kind in PROFILE_FIELDS)
    + " FROM raw_elements)")

PARSE_PROFILE_RESPONSES_SQL = f"WITH {RAW_PROFILE_ROWS_SQL} SELECT * EXCLUDE (fetched_at, pos) FROM raw_profile_rows"
