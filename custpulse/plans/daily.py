"""The daily web customer analytics job.

For a run date it reads the activity delivered the day before, flattens the profile
envelopes, enriches the activity with them, writes the matched and unmatched
customer summaries as JSON Lines folders (each replaced), and loads the enriched rows
into the history table under new keys. The enriched day is persisted once and feeds
all three outputs; it is a deterministic function of the input files, so a lost
executor only recomputes its share. The key assignment checkpoints its own input.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from custpulse.functions.dates import day_before
from custpulse.plans.enrichment import DEFAULT_RUN_DATE, activity_of_day, enrich
from custpulse.plans.history import load_day
from custpulse.plans.profiles import flatten_envelopes
from custpulse.plans.summaries import export_summary, matched_summary, unmatched_summary
from custpulse.schemas import MATCHED_SUMMARY_SCHEMA, UNMATCHED_SUMMARY_SCHEMA
from custpulse.sources.files import previous_day_scan
from custpulse.sources.sinks import write_json_lines


def run_daily_job(spark: SparkSession, activity: DataFrame, envelopes: DataFrame,
                  history_path: str, matched_path: str, unmatched_path: str,
                  run_date: dt.date | str = DEFAULT_RUN_DATE,
                  summary_files: int | None = None) -> DataFrame:
    """Run the whole daily job and return the rows it appended to the history table."""
    day = day_before(run_date)
    profiles = flatten_envelopes(envelopes)
    enriched = enrich(activity_of_day(activity, day), profiles).persist(StorageLevel.MEMORY_AND_DISK)
    write_json_lines(matched_summary(enriched), matched_path, summary_files)
    write_json_lines(unmatched_summary(enriched), unmatched_path, summary_files)
    loaded = load_day(spark, history_path, enriched, day)
    enriched.unpersist()
    return loaded


def summaries_from_folders(spark: SparkSession, root: str, envelopes: DataFrame, matched_path: str,
                           unmatched_path: str, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """Both customer summaries from Avro deliveries, one folder per day below ``root``.

    Only the folder of the day before ``run_date`` is read; a missing one is an error. The
    summaries replace the JSON Lines folders and are returned together, told apart by
    ``matched``."""
    enriched = enrich(previous_day_scan(spark, root, run_date), flatten_envelopes(envelopes))
    both = []
    for matched, summary, path, schema in (
            (True, matched_summary(enriched), matched_path, MATCHED_SUMMARY_SCHEMA),
            (False, unmatched_summary(enriched), unmatched_path, UNMATCHED_SUMMARY_SCHEMA)):
        stored = export_summary(spark, summary, path, schema)
        both.append(stored.select(F.lit(matched).alias("matched"), *MATCHED_SUMMARY_SCHEMA.names))
    return both[0].unionByName(both[1])
