"""Users of periods from daily summaries, against exact counts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from frames import duck_connection
from custpulse.plans import active_users
from custpulse.sources.tables import read_table


def test_every_period_is_within_five_percent(spark, data_root):
    for folder in ("sf0.01", "odd"):
        con = duck_connection(f"{data_root}/{folder}", ["web_activity"])
        exact = {r[:2]: r[2] for r in con.execute(active_users.EXACT_USERS_OF_PERIODS_SQL).fetchall()}
        got = {(r.first_day, r.last_day): r.users_estimate
               for r in active_users.active_users_any_period(spark, f"{data_root}/{folder}").collect()}
        assert got.keys() == exact.keys()
        assert all(abs(n - exact[p]) <= 0.05 * exact[p] for p, n in got.items())


def test_a_day_delivered_again_replaces_its_summary_only(spark, scratch, tiny):
    activity, table = read_table(spark, tiny, "web_activity"), os.path.join(scratch, "users")
    active_users.store_daily_users(activity, table)
    before = {r.activity_day: bytes(r.users) for r in spark.read.parquet(table).collect()}
    day = min(before)
    # A made-up redelivery with three users, one of them twice.
    again = spark.createDataFrame([("ann", day), (" ann", day), ("bob", day), ("cy", day), (None, day), ("  ", day)],
                                  "username string, activity_day date")
    active_users.store_daily_users(again, table)
    daily = spark.read.parquet(table)
    after = {r.activity_day: bytes(r.users) for r in daily.collect()}
    assert {d for d in before if before[d] != after[d]} == {day}
    periods = spark.createDataFrame([(day, day), (day - dt.timedelta(9), day - dt.timedelta(2))], "first_day date, last_day date")
    got = {r.first_day: r.users_estimate for r in active_users.users_of_periods(periods, daily).collect()}
    assert got == {day: 3, day - dt.timedelta(9): 0}
    assert active_users.every_period(daily.where(F.lit(False))).count() == 0
