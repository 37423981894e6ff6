"""Customer summaries of enriched activity.

*Matched* rows (profile with a nationality) are summarised as they are; *unmatched*
rows are filled first (NULL strings become 'NA', NULL or NaN numbers 0), so NULL
usernames form the group 'NA' and NULL ips count as 'NA'. Groups use the username
exactly as delivered, so padded spellings form their own groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from custpulse.functions.dates import day_before
from custpulse.functions.money import exact_money_total, money_final, money_merge, money_partial
from custpulse.functions.text import trim_key
from custpulse.operators.aggregates import customer_summary
from custpulse.operators.nulls import fill_defaults
from custpulse.operators.projection import filter_is_not_null, filter_is_null
from custpulse.plans.enrichment import (DEFAULT_RUN_DATE, ENRICHED_ALL_DAYS_SQL, ENRICHED_DAY_SQL,
                                        PROFILE_ROWS_SQL, WITH_ENRICHED_DAY_SQL, activity_of_day,
                                        enrich, load_inputs)
from custpulse.plans.profiles import RAW_PROFILE_ROWS_SQL, flatten_envelopes, parse_bodies
from custpulse.schemas import (DAILY_SUMMARY_SCHEMA, MATCHED_SUMMARY_SCHEMA, PROFILE_COLUMNS,
                               UNMATCHED_SUMMARY_SCHEMA)
from custpulse.session import run_folder
from custpulse.sources.sinks import read_json_lines, write_json_lines, write_partitioned_by_day
from custpulse.sources.tables import read_table


def matched_summary(enriched: DataFrame, by_day: bool = False,
                    with_arrays: bool = True) -> DataFrame:
    """Per username (and day): id_array, ip_array, total_amount, id_ip_counts."""
    rows = filter_is_not_null(enriched, "nationality")
    return customer_summary(rows, ["activity_day"] if by_day else None, with_arrays=with_arrays)


def unmatched_summary(enriched: DataFrame, with_arrays: bool = True) -> DataFrame:
    """Per username after filling: ip_array, id_array, total_amount, id_ip_counts."""
    rows = filter_is_null(enriched, "nationality")
    filled = fill_defaults(rows.select("username", "ip", "id", "amount"))
    return customer_summary(filled, ip_first=True, with_arrays=with_arrays)


def export_summary(spark: SparkSession, summary: DataFrame, path: str, schema,
                   files: int | None = None) -> DataFrame:
    """Write a summary as JSON Lines (folder replaced) and return it read back."""
    write_json_lines(summary, path, files)
    return read_json_lines(spark, path, schema)


# ---------------------------------------------------------------- registered jobs

def _day_enriched(spark: SparkSession, data_dir: str, run_date) -> DataFrame:
    activity, profiles = load_inputs(spark, data_dir)
    return enrich(activity_of_day(activity, day_before(run_date)), profiles)


def matched_customer_summary(spark: SparkSession, data_dir: str,
                             run_date: dt.date | str = DEFAULT_RUN_DATE,
                             out_path: str | None = None) -> DataFrame:
    """Matched customers of the day before ``run_date``, written as JSON Lines."""
    summary = matched_summary(_day_enriched(spark, data_dir, run_date))
    path = out_path or run_folder(spark, "matched_customer_summary")
    return export_summary(spark, summary, path, MATCHED_SUMMARY_SCHEMA)


def unmatched_customer_summary(spark: SparkSession, data_dir: str,
                               run_date: dt.date | str = DEFAULT_RUN_DATE,
                               out_path: str | None = None) -> DataFrame:
    """Unmatched customers of the day before ``run_date``, written as JSON Lines."""
    summary = unmatched_summary(_day_enriched(spark, data_dir, run_date))
    path = out_path or run_folder(spark, "unmatched_customer_summary")
    return export_summary(spark, summary, path, UNMATCHED_SUMMARY_SCHEMA)


def summary_json_export(spark: SparkSession, data_dir: str,
                        run_date: dt.date | str = DEFAULT_RUN_DATE,
                        files: int | None = 2, out_path: str | None = None) -> DataFrame:
    """The matched summary written to a JSON Lines folder with ``files`` part files
    and read back with the summary schema."""
    summary = matched_summary(_day_enriched(spark, data_dir, run_date))
    path = out_path or run_folder(spark, "summary_json_export")
    return export_summary(spark, summary, path, MATCHED_SUMMARY_SCHEMA, files)


def daily_customer_summary_all_days(spark: SparkSession, data_dir: str,
                                    out_path: str | None = None) -> DataFrame:
    """Matched summaries of every activity day, written partitioned by day; days that
    an earlier run left in ``out_path`` are replaced too."""
    activity, profiles = load_inputs(spark, data_dir)
    summary = matched_summary(enrich(activity, profiles), by_day=True)
    path = out_path or run_folder(spark, "daily_customer_summary")
    write_partitioned_by_day(summary, path, other_days="replace")
    stored = spark.read.parquet(path)
    return stored.select(*[f.name for f in DAILY_SUMMARY_SCHEMA.fields])


def spend_by_nationality_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily spend of matched customers per profile nationality, over all days."""
    activity, profiles = load_inputs(spark, data_dir)
    matched = enrich(activity, profiles).where(F.col("nationality").isNotNull())
    return (matched.groupBy("activity_day", "nationality")
            .agg(F.count(F.lit(1)).alias("rows"),
                 exact_money_total("amount").alias("total_amount"),
                 F.count_distinct(trim_key("username")).alias("users")))


#: What each level of the spend report groups by.
REPORT_LEVELS = {"state": ["activity_day", "nationality", "user_state"], "nationality": ["activity_day", "nationality"],
                 "day": ["activity_day"], "total": []}


def spend_with_subtotals(matched: DataFrame) -> DataFrame:
    """Rows, exact spend and distinct users of enriched rows at each of REPORT_LEVELS.

    Rows are first combined per group and user, so only these sums are repeated for the
    levels. ``level`` tells a group without a state from a subtotal."""
    columns = REPORT_LEVELS["state"]
    total, poisoned = money_partial("amount")
    users = matched.groupBy(*columns, trim_key("username").alias("_user")).agg(
        F.count(F.lit(1)).alias("_rows"), total.alias("_total"), poisoned.alias("_poisoned"))
    total, poisoned = money_merge("_total", "_poisoned")
    summed = users.groupingSets([[F.col(c) for c in level] for level in REPORT_LEVELS.values()], *columns).agg(
        F.grouping_id().alias("_left_out"), F.sum("_rows").alias("rows"), total.alias("_sum"), poisoned.alias("_bad"),
        F.count_distinct("_user").alias("users"))
    # One bit for each column that a level doesn't group by, the last column's the lowest.
    names = F.create_map(*[F.lit(x) for name, level in REPORT_LEVELS.items()
                           for x in (2 ** (len(columns) - len(level)) - 1, name)])
    return summed.select(names[F.col("_left_out").cast("int")].alias("level"), *columns, "rows",
                         money_final("_sum", "_bad").alias("total_amount"), "users")


def spend_report_with_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched customers' spend and number by day, nationality and state, with subtotals."""
    return spend_with_subtotals(enrich(*load_inputs(spark, data_dir)).where(F.col("nationality").isNotNull()))


def matched_summary_from_raw_responses(spark: SparkSession, data_dir: str,
                                       run_date: dt.date | str = DEFAULT_RUN_DATE,
                                       out_path: str | None = None) -> DataFrame:
    """Matched summary with profiles from stored envelopes and raw response bodies;
    bodies that fail to parse are quarantined."""
    activity = read_table(spark, data_dir, "web_activity")
    stored = flatten_envelopes(read_table(spark, data_dir, "profile_batches"))
    parsed, quarantine = parse_bodies(read_table(spark, data_dir, "api_responses"))
    quarantine.write.mode("overwrite").parquet(run_folder(spark, "raw_response_quarantine"))
    profiles = stored.unionByName(parsed.drop("response_id"))
    summary = matched_summary(enrich(activity_of_day(activity, day_before(run_date)), profiles))
    path = out_path or run_folder(spark, "matched_summary_from_raw_responses")
    return export_summary(spark, summary, path, MATCHED_SUMMARY_SCHEMA)




# ---------------------------------------------------------------- reference SQL

_SUMMARY_MEASURES_SQL = (
    "coalesce(list_sort(list(id) FILTER (WHERE id IS NOT NULL)), []::BIGINT[]) AS id_array, "
    "coalesce(list_sort(list(ip) FILTER (WHERE ip IS NOT NULL)), []::VARCHAR[]) AS ip_array, "
    "CAST(sum(CAST(amount AS DECIMAL(38,12))) AS DECIMAL(18,2)) AS total_amount, "
    "{'ip_count': count(ip), 'id_count': count(id)} AS id_ip_counts")

MATCHED_CUSTOMER_SUMMARY_SQL = (
    WITH_ENRICHED_DAY_SQL + f"SELECT username, {_SUMMARY_MEASURES_SQL} FROM enriched "
    "WHERE nationality IS NOT NULL GROUP BY username")

UNMATCHED_CUSTOMER_SUMMARY_SQL = (
    WITH_ENRICHED_DAY_SQL
    + ", filled AS (SELECT coalesce(username, 'NA') AS username, coalesce(ip, 'NA') AS ip, id, "
      "CASE WHEN amount IS NULL OR isnan(amount) THEN 0 ELSE amount END AS amount FROM enriched "
      "WHERE nationality IS NULL) "
      "SELECT username, list_sort(list(ip)) AS ip_array, list_sort(list(id)) AS id_array, "
      "CAST(sum(CAST(amount AS DECIMAL(38,12))) AS DECIMAL(18,2)) AS total_amount, "
      "{'ip_count': count(ip), 'id_count': count(id)} AS id_ip_counts FROM filled GROUP BY username")

DAILY_CUSTOMER_SUMMARY_ALL_DAYS_SQL = (
    f"WITH {PROFILE_ROWS_SQL}, {ENRICHED_ALL_DAYS_SQL} SELECT activity_day, username, "
    f"{_SUMMARY_MEASURES_SQL} FROM enriched WHERE nationality IS NOT NULL GROUP BY activity_day, username")

SPEND_BY_NATIONALITY_DAY_SQL = (
    f"WITH {PROFILE_ROWS_SQL}, {ENRICHED_ALL_DAYS_SQL} SELECT activity_day, nationality, "
    "count(*) AS rows, CAST(sum(CAST(amount AS DECIMAL(38,12))) AS DECIMAL(18,2)) AS total_amount, "
    "count(DISTINCT trim(username)) AS users FROM enriched WHERE nationality IS NOT NULL "
    "GROUP BY activity_day, nationality")

SPEND_REPORT_WITH_SUBTOTALS_SQL = (
    f"WITH {PROFILE_ROWS_SQL}, {ENRICHED_ALL_DAYS_SQL} " + " UNION ALL ".join(
        f"SELECT '{name}' AS level, " + ", ".join(c if c in level else f"NULL AS {c}" for c in REPORT_LEVELS["state"])
        + ", count(*) AS rows, CAST(sum(CAST(amount AS DECIMAL(38,12))) AS DECIMAL(18,2)) AS total_amount, "
          "count(DISTINCT trim(username)) AS users FROM enriched WHERE nationality IS NOT NULL"
        + (" GROUP BY " + ", ".join(level) if level else "") for name, level in REPORT_LEVELS.items()))

MATCHED_SUMMARY_FROM_RAW_RESPONSES_SQL = (
    "WITH " + PROFILE_ROWS_SQL.replace("profile_rows AS (", "stored_profile_rows AS (", 1)
    + f", {RAW_PROFILE_ROWS_SQL}, profile_rows AS (SELECT " + ", ".join(PROFILE_COLUMNS)
    + " FROM stored_profile_rows UNION ALL SELECT " + ", ".join(PROFILE_COLUMNS)
    + f" FROM raw_profile_rows), {ENRICHED_DAY_SQL} SELECT username, {_SUMMARY_MEASURES_SQL} "
      "FROM enriched WHERE nationality IS NOT NULL GROUP BY username")
