"""The completed and the shareable history."""

import os

import pytest
from pyspark.sql import functions as F

from frames import diff_summary, duck_connection, duck_rows, spark_rows
from custpulse.plans import repair, sharing
from custpulse.sources.tables import read_table
from custpulse.sources.versions import replace_table


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_history_gets_profiles_known_later(spark, data_root, scratch, tables):
    data_dir = os.path.join(data_root, tables)
    history, envelopes, responses = (read_table(spark, data_dir, t) for t in ("cust_history", "profile_batches", "api_responses"))
    replace_table(history, f"{scratch}/history")
    got = spark_rows(repair.complete_history(spark, f"{scratch}/history", envelopes, responses, f"{scratch}/unparsed"))
    want = duck_rows(duck_connection(data_dir, ["cust_history", "profile_batches", "api_responses"]), repair.COMPLETED_HISTORY_SQL)
    assert got == want, diff_summary(got, want)
    assert got != spark_rows(history)
    assert spark.read.parquet(f"{scratch}/unparsed").count() > 0
    again = repair.complete_history(spark, f"{scratch}/history", envelopes, responses, f"{scratch}/unparsed-again")
    assert spark_rows(again) == got
    profiles, _ = repair.newest_profiles(envelopes, responses)
    assert spark_rows(repair.completed_rows(history, profiles, max_broadcast_rows=0)) == got


def test_codes_stand_for_usernames(spark, tiny, scratch):
    history = read_table(spark, tiny, "cust_history")
    # made-up usernames
    odd = [None, "", "  ", "NA", " NA ", "ann", " ann ", "Ann", "ann\t", "ánn"]
    names = spark.createDataFrame([(n,) for n in odd], "username string")
    history = history.unionByName(history.limit(1).drop("username").crossJoin(names))
    copy = sharing.share_history(history, f"{scratch}/shared", "made-up secret")
    assert copy.columns == ["id", "customer_code", *sharing.SHARED_COLUMNS]
    assert spark_rows(copy.drop("customer_code")) == spark_rows(history.select("id", *sharing.SHARED_COLUMNS))

    def codes(secret):
        rows = history.select(F.trim("username").alias("name"), sharing.customer_code("username", secret).alias("code"))
        return {r.name: r.code for r in rows.distinct().collect()}

    first = codes("made-up secret")
    assert {r.customer_code for r in copy.collect()} == set(first.values())
    assert {first.pop(n) for n in (None, "", "NA")} == {"NA"}
    assert len(set(first.values())) == len(first) and "NA" not in first.values()
    other = codes("another")
    assert all(other[n] != code for n, code in first.items())


def test_secret_shows_in_no_plan(spark, tiny):
    plan = sharing.shareable_rows(read_table(spark, tiny, "cust_history"), "made-up secret")._jdf.queryExecution().toString()
    assert "customer_codes" in plan and "made-up secret" not in plan
