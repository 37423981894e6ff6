"""Repair of a history table: repeated loads, colliding keys, and rows that were stored
before their customer's profile was known."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from custpulse.functions.text import extract_letters, trim_key
from custpulse.operators.aggregates import high_water_mark
from custpulse.operators.indexing import continue_keys
from custpulse.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, left_join_dimension
from custpulse.plans.profile_history import fetched_profiles
from custpulse.plans.profiles import PROFILE_ROWS_SQL, RAW_PROFILE_ROWS_SQL, parse_bodies
from custpulse.schemas import ACTIVITY_COLUMNS, ENRICH_PROFILE_COLUMNS, PROFILE_FIELDS
from custpulse.session import run_folder
from custpulse.sources.versions import latest_version, replace_table


def repaired_rows(history: DataFrame) -> DataFrame:
    """Each row once and every row with a key of its own.

    Rows equal in all columns but the id are one row, which keeps the smallest id. Where
    different rows share an id, one keeps it and the others get new ids after the largest
    of ``history``; rows without an id get new ones too. The row that keeps an id is found
    by an aggregation and joined back by a unique row number, so an id on very many rows
    doesn't end up in one task.
    """
    spark, columns = history.sparkSession, history.columns
    largest = int(high_water_mark(history).first()[0])
    once = (history.groupBy(*[c for c in columns if c != "id"]).agg(F.min("id").alias("id"))
            .withColumn("_row", F.monotonically_increasing_id()))
    # Stored, so that the row numbers are the same in each of the steps below.
    staging = run_folder(spark, "history-repair")
    once.write.parquet(staging)
    rows = spark.read.schema(once.schema).parquet(staging)
    keepers = rows.where(F.col("id").isNotNull()).groupBy("id").agg(F.min("_row").alias("_row")).select("_row")
    others = rows.join(keepers, "_row", "left_anti").select(*columns)
    return (rows.join(keepers, "_row", "left_semi").select(*columns)
            .unionByName(continue_keys(others, "id", largest)))


def repair_history(spark: SparkSession, table: str) -> DataFrame:
    """Replace the history stored as a versioned table by its repaired rows and return
    them. A stop midway leaves the stored table as it was; a second repair changes nothing."""
    return replace_table(repaired_rows(latest_version(spark, table)), table)


# ---------------------------------------------------------------- profiles known later

def newest_profiles(envelopes: DataFrame, responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(profiles, quarantine): for each join key the most recently fetched profile with a
    nationality, from stored envelopes and raw response bodies, with its 24 columns filled
    as the history stores them; and the bodies that failed to parse.

    Of profiles fetched at the same moment, those of envelopes come first, then the larger
    batch_id or response_id, then the later position."""
    parsed, quarantine = parse_bodies(responses, keep=["fetched_at"])
    order = ["fetched_at", "_envelope", "batch_id", "result_pos"]
    both = (fetched_profiles(envelopes).withColumn("_envelope", F.lit(True))
            .unionByName(parsed.withColumnRenamed("response_id", "batch_id").withColumn("_envelope", F.lit(False))))
    filled = [F.coalesce(name, F.lit("NA" if kind == "string" else 0).cast(kind)).alias(name)
              for name, _, kind in PROFILE_FIELDS if name in ENRICH_PROFILE_COLUMNS]
    newest = (both.where(F.col("nationality").isNotNull() & F.col("user_username").isNotNull())
              .groupBy(extract_letters("user_username").alias("_pkey"))
              .agg(F.max(F.struct(*order, F.struct(*filled).alias("profile")))["profile"].alias("_profile")))
    return newest, quarantine


def completed_rows(history: DataFrame, profiles: DataFrame,
                   max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``history`` with the profiles of :func:`newest_profiles` in the rows stored without
    one (nationality NA). Every other row and all activity columns stay as they are."""
    lacking = F.when(F.col("nationality") == "NA", trim_key("username"))
    joined = left_join_dimension(history, profiles, lacking, "_pkey", max_broadcast_rows=max_broadcast_rows)
    known = F.col("_profile").isNotNull()
    return joined.select(*[F.when(known, F.col("_profile")[c]).otherwise(F.col(c)).alias(c)
                           if c in ENRICH_PROFILE_COLUMNS else F.col(c) for c in history.columns])


def complete_history(spark: SparkSession, table: str, envelopes: DataFrame, responses: DataFrame,
                     quarantine_path: str) -> DataFrame:
    """Replace the history stored as a versioned table by its completed rows and return
    them. Bodies that fail to parse go to ``quarantine_path``, which must be new. A stop midway
    leaves the stored table as it was; the same profiles again change nothing."""
    profiles, quarantine = newest_profiles(envelopes, responses)
    quarantine.write.parquet(quarantine_path)
    return replace_table(completed_rows(latest_version(spark, table), profiles), table)


# ---------------------------------------------------------------- reference SQL
# DuckDB statement over the tables registered as views under their names.

_STORED = {name: "'NA'" if kind == "string" else "0" for name, _, kind in PROFILE_FIELDS if name != "user_username"}
_NEWEST_COLUMNS_SQL = ", ".join(["user_username", *_STORED])
COMPLETED_HISTORY_SQL = (
    f"WITH {PROFILE_ROWS_SQL}, {RAW_PROFILE_ROWS_SQL}, fetched AS ("
    f"SELECT 1 AS envelope, batch_id AS source_id, fetched_at, pos, {_NEWEST_COLUMNS_SQL} FROM profile_rows UNION ALL "
    f"SELECT 0, response_id, fetched_at, pos, {_NEWEST_COLUMNS_SQL} FROM raw_profile_rows), "
    "newest AS (SELECT *, regexp_extract(user_username, '[a-z]+', 0) AS pkey FROM fetched "
    "WHERE nationality IS NOT NULL AND user_username IS NOT NULL QUALIFY row_number() OVER "
    "(PARTITION BY pkey ORDER BY fetched_at DESC, envelope DESC, source_id DESC, pos DESC) = 1) SELECT "
    + ", ".join(f"h.{c}" for c in ACTIVITY_COLUMNS) + ", "
    + ", ".join(f"CASE WHEN n.pkey IS NULL THEN h.{c} ELSE coalesce(n.{c}, {missing}) END AS {c}"
                for c, missing in _STORED.items())
    + " FROM cust_history h LEFT JOIN newest n ON h.nationality = 'NA' AND trim(h.username) = n.pkey")
