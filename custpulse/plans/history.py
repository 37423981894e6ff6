"""The keyed history table and its daily, restartable loads.

The history table is a Parquet folder partitioned by activity_day. Each load gives
one day's enriched rows (matched or not), filled with 'NA' and 0, new keys
m+1..m+n where m is the largest stored key, fixed once before writing. A small load
ledger in the ``_loads`` sub-folder records each attempt, so a load that stopped part
way through is recognised and its day is replaced rather than appended again. The
day's partition is replaced with dynamic partition overwrite; other days are never
touched.
"""

from __future__ import annotations

import datetime as dt
import io
import uuid
from functools import reduce
from itertools import accumulate
from operator import or_

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from custpulse.functions.dates import date_literal, day_before
from custpulse.functions.money import exact_money_total
from custpulse.operators.aggregates import high_water_mark
from custpulse.operators.indexing import continue_keys
from custpulse.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, fits_broadcast
from custpulse.operators.nulls import fill_defaults
from custpulse.plans.enrichment import DEFAULT_RUN_DATE, activity_of_day, enrich
from custpulse.schemas import ENRICHED_COLUMNS
from custpulse.session import move_folder, path_exists, run_folder, write_small_file
from custpulse.sources.catalog import table_append, table_scan_sql
from custpulse.sources.tables import read_table
from custpulse.sources.versions import latest_version, replace_table

HISTORY_COLUMNS = list(ENRICHED_COLUMNS)
LEDGER_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("activity_day", T.DateType()),
    T.StructField("base_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()),
])


def ledger_path(history_path: str) -> str:
    return history_path.rstrip("/") + "/_loads"


def create_history(rows: DataFrame, history_path: str) -> None:
    """Store ``rows`` (history columns) as a new history table, one folder per day.
    Rows are clustered by day first (large days split over several tasks), so each
    day gets few, large files."""
    (rows.select(*HISTORY_COLUMNS).hint("rebalance", "activity_day").write.mode("overwrite")
     .partitionBy("activity_day").parquet(history_path))


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """The history table in its column order."""
    return spark.read.parquet(history_path).select(*HISTORY_COLUMNS)


def stored_max_id(spark: SparkSession, history_path: str) -> int:
    """Largest stored key, compared as integers; 0 for an empty or missing table."""
    if not path_exists(spark, history_path):
        return 0
    # An explicit schema also reads a table that so far holds only its ledger.
    keys = spark.read.schema("id bigint").parquet(history_path)
    return int(high_water_mark(keys).first()[0])


def read_ledger(spark: SparkSession, history_path: str) -> list:
    """All ledger entries (one small row per load attempt), oldest first."""
    path = ledger_path(history_path)
    if not path_exists(spark, path):
        return []
    return spark.read.schema(LEDGER_SCHEMA).parquet(path).orderBy("seq").collect()


def _append_ledger(spark: SparkSession, history_path: str, entries: list[tuple]) -> None:
    """Add entries (tuples of the ledger's columns) as one small Parquet file."""
    columns = [pa.array(c, to_arrow_type(f.dataType)) for c, f in zip(zip(*entries), LEDGER_SCHEMA)]
    file = io.BytesIO()
    pq.write_table(pa.table(columns, names=LEDGER_SCHEMA.names), file)
    write_small_file(spark, f"{ledger_path(history_path)}/load-{entries[0][0]:09d}-{uuid.uuid4().hex[:8]}.parquet",
                     file.getvalue())


def day_status(spark: SparkSession, history_path: str) -> dict[dt.date, str]:
    """Latest ledger status per day: 'started' or 'done'."""
    status: dict[dt.date, str] = {}
    for e in read_ledger(spark, history_path):
        status[e["activity_day"]] = e["status"]
    return status


def begin_load(spark: SparkSession, history_path: str, day: dt.date) -> int:
    """Record the start of a load of ``day`` and return its key base.

    A day whose earlier attempt is the most recent load reuses that attempt's base,
    so a restarted load gets the same keys; otherwise the base is the stored maximum.
    """
    entries = read_ledger(spark, history_path)
    base = _key_base(spark, history_path, entries, day)
    _append_ledger(spark, history_path, [(_next_seq(entries), day, base, "started", None)])
    return base


def _key_base(spark: SparkSession, history_path: str, entries: list, day: dt.date) -> int:
    if entries and entries[-1]["activity_day"] == day:
        return int(entries[-1]["base_id"])
    return stored_max_id(spark, history_path)


def first_base(entries: list, day: dt.date, base: int) -> int:
    """The key base of the first recorded load of ``day``, or ``base``: the day's rows with
    larger keys come from loads that a new one replaces, whatever was loaded between."""
    return next((int(e["base_id"]) for e in entries if e["activity_day"] == day), base)


def keyed_rows(enriched: DataFrame, base: int, start: int = 1) -> DataFrame:
    """Fill NULLs ('NA', 0; NaN to 0) and give the rows keys base+start, base+start+1, ..."""
    filled = fill_defaults(enriched.select(*HISTORY_COLUMNS))
    return continue_keys(filled, "id", base, start=start)


def kept_rows(history_path: str, new: DataFrame, first_bases: dict[dt.date, int]) -> dict[dt.date, DataFrame]:
    """Per day, the stored rows that no recorded load made, which a new load must keep: those
    with keys up to the base of the day's first load. Days without such rows are left out.
    ``new`` are the rows to load, which have the table's columns.

    They are copied to ``_kept`` before their day is first replaced, and later loads take
    them from there, so a stop while a day is replaced loses none.
    """
    spark = new.sparkSession
    if not path_exists(spark, history_path):
        return {}
    folder = history_path.rstrip("/") + "/_kept"
    stored = spark.read.schema(new.schema).parquet(history_path)
    old = reduce(or_, [(F.col("activity_day") == date_literal(d)) & (F.col("id") <= b) for d, b in first_bases.items()])
    # At most one row per day to load.
    with_old = {r[0] for r in stored.where(old).select("activity_day").distinct().collect()}
    kept = {}
    for day, base in first_bases.items():
        copy = latest_version(spark, f"{folder}/{day}") if path_exists(spark, folder) else None
        if copy is None and day in with_old:
            rows = stored.where((F.col("activity_day") == date_literal(day)) & (F.col("id") <= base))
            copy = replace_table(rows.select(*HISTORY_COLUMNS), f"{folder}/{day}")
        if copy is not None:
            kept[day] = copy
    return kept


def write_day(history_path: str, rows: DataFrame, kept: DataFrame | None) -> None:
    """Replace the partition of the day of ``rows`` with them and the ``kept`` ones; other
    days stay untouched."""
    out = rows.select(*HISTORY_COLUMNS)
    if kept is not None:
        out = kept.unionByName(out)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("activity_day").parquet(history_path))


def load_day(spark: SparkSession, history_path: str, enriched: DataFrame,
             day: dt.date, start: int = 1) -> DataFrame:
    """Load one day's enriched rows into the history table; returns the stored rows
    of this load. Safe to rerun after a stop at any point."""
    base = begin_load(spark, history_path, day)
    rows = keyed_rows(enriched, base, start)
    entries = read_ledger(spark, history_path)
    write_day(history_path, rows, kept_rows(history_path, rows, {day: first_base(entries, day, base)}).get(day))
    loaded = read_history(spark, history_path).where(
        (F.col("activity_day") == date_literal(day)) & (F.col("id") > base))
    _append_ledger(spark, history_path, [(_next_seq(entries), day, base, "done", loaded.count())])
    return loaded


def _next_seq(entries: list) -> int:
    return (entries[-1]["seq"] + 1) if entries else 1


def incremental_load(spark: SparkSession, history_path: str, activity: DataFrame,
                     profiles: DataFrame, run_date: dt.date | str = DEFAULT_RUN_DATE) -> DataFrame:
    """Enrich the day before ``run_date`` and load it into the history table."""
    day = day_before(run_date)
    return load_day(spark, history_path, enrich(activity_of_day(activity, day), profiles), day)


def enriched_by_day(activity: DataFrame, profiles: DataFrame,
                    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Enriched rows of many days, to be stored by day, without a shuffle of the wide rows.

    Before profiles are broadcast, the activity is clustered by day (adaptive execution splits
    large days over several tasks), so each day gets few, large files. More profiles are joined
    by name; the rows then stay where they are, and each day gets a file from every task."""
    if fits_broadcast(profiles, max_broadcast_rows):
        activity = activity.hint("rebalance", "activity_day")
    return enrich(activity, profiles, max_broadcast_rows)


def backfill(spark: SparkSession, history_path: str, activity: DataFrame,
             profiles: DataFrame, days: list[dt.date] | None = None) -> DataFrame:
    """Load the activity days in ascending order as consecutive daily loads.

    Enriching and numbering all pending days is one pass, kept as a staging table with one
    folder per day; each day then takes the block of keys directly after the previous
    day's and is recorded by itself. Its folder moves into the table as it is, or is written
    again if the table already has rows of that day. After a stop the backfill resumes at the
    first day not fully loaded, and days already loaded are not written again. Returns
    the rows of the days loaded by this call.
    """
    if days is None:
        # One row per delivery day: a small, bounded list.
        days = [r[0] for r in activity.select("activity_day").distinct().collect()]
    entries = read_ledger(spark, history_path)
    status = {e["activity_day"]: e["status"] for e in entries}
    pending = sorted(d for d in days if status.get(d) != "done")
    if not pending:
        return read_history(spark, history_path).limit(0)
    start = base = _key_base(spark, history_path, entries, pending[0])
    selected = activity.where(F.col("activity_day").isin(pending))
    filled = fill_defaults(enriched_by_day(selected, profiles).select(*HISTORY_COLUMNS))
    keyed = continue_keys(filled, "id", base, start=1, group_by=["activity_day"])
    staging = run_folder(spark, "backfill")
    keyed.write.partitionBy("activity_day").parquet(staging)
    staged = spark.read.schema(keyed.schema).parquet(staging)
    counts = {r[0]: int(r[1]) for r in staged.groupBy("activity_day").count().collect()}
    bases = dict(zip(pending, accumulate((counts.get(d, 0) for d in pending), initial=base)))
    kept = kept_rows(history_path, staged, {d: first_base(entries, d, bases[d]) for d in pending})
    seq, finished = _next_seq(entries), []
    for day in pending:
        # The end of one day and the start of the next are recorded together.
        _append_ledger(spark, history_path, [*finished, (seq, day, bases[day], "started", None)])
        folder = f"activity_day={day}"
        if counts.get(day) and not path_exists(spark, f"{history_path.rstrip('/')}/{folder}"):
            move_folder(spark, f"{staging}/{folder}", f"{history_path.rstrip('/')}/{folder}")
        else:
            write_day(history_path, staged.where(F.col("activity_day") == date_literal(day)), kept.get(day))
        finished = [(seq + 1, day, bases[day], "done", counts.get(day, 0))]
        seq += 2
    _append_ledger(spark, history_path, finished)
    return read_history(spark, history_path).where(F.col("activity_day").isin(pending) & (F.col("id") > start))


def load_into_catalog(spark: SparkSession, table: str, enriched: DataFrame) -> DataFrame:
    """Append enriched rows to the history kept as catalog table ``table`` (a qualified
    name) under keys after its largest, and return the whole table by that name. The
    largest key is fixed once, before writing; columns match by name."""
    base = int(high_water_mark(table_scan_sql(spark, table)).first()[0])
    table_append(keyed_rows(enriched, base), table)
    return table_scan_sql(spark, table).select(*HISTORY_COLUMNS)


def load_ledger(spark: SparkSession, history_path: str) -> DataFrame:
    """Per attempt to load a day into the history table, in order: day, key base, the
    first and last key it stored, its rows and whether it finished. An attempt
    finished when the next ledger entry of its day is its 'done' entry; a restart
    shows as an unfinished attempt followed by another with the same base."""
    entries = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path(history_path))
    by_day = Window.partitionBy("activity_day").orderBy("seq")
    following = (entries.withColumn("_next_status", F.lead("status").over(by_day))
                 .withColumn("_next_rows", F.lead("rows").over(by_day)))
    attempts = following.where(F.col("status") == "started")
    finished = F.coalesce(F.col("_next_status") == F.lit("done"), F.lit(False))
    rows = F.when(finished, F.col("_next_rows")).otherwise(F.lit(0).cast("bigint"))
    return attempts.select(
        F.col("seq").alias("attempt"), "activity_day", "base_id",
        F.when(finished & (rows > 0), F.col("base_id") + 1).alias("first_id"),
        F.when(finished & (rows > 0), F.col("base_id") + rows).alias("last_id"),
        rows.alias("rows"), finished.alias("finished"))


# ---------------------------------------------------------------- registered jobs

def history_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the largest stored history key (0 for an empty table)."""
    return high_water_mark(read_table(spark, data_dir, "cust_history"))


def history_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """History keys stored on more than one row, with their rows and distinct days."""
    history = read_table(spark, data_dir, "cust_history")
    return (history.groupBy("id").agg(F.count(F.lit(1)).alias("rows"),
                                      F.count_distinct("activity_day").alias("days"))
            .where(F.col("rows") > 1))


def history_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime rows, spend and first and last day per stored username."""
    history = read_table(spark, data_dir, "cust_history")
    return history.groupBy("username").agg(
        F.count(F.lit(1)).alias("rows"),
        exact_money_total("amount").alias("total_amount"),
        F.min("activity_day").alias("first_day"),
        F.max("activity_day").alias("last_day"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their names.

HISTORY_HIGH_WATER_MARK_SQL = "SELECT CAST(coalesce(max(id), 0) AS BIGINT) AS max_id FROM cust_history"

HISTORY_KEY_COLLISIONS_SQL = ("SELECT id, count(*) AS rows, count(DISTINCT activity_day) AS days "
                              "FROM cust_history GROUP BY id HAVING count(*) > 1")

HISTORY_CUSTOMER_TOTALS_SQL = (
    "SELECT username, count(*) AS rows, CAST(sum(CAST(amount AS DECIMAL(38,12))) AS DECIMAL(18,2)) "
    "AS total_amount, min(activity_day) AS first_day, max(activity_day) AS last_day "
    "FROM cust_history GROUP BY username")
