"""Jobs, sources and sinks: round trips, restarts and error bounds."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from custpulse.functions.text import nonblank_trimmed
from custpulse.operators import joins
from custpulse.plans import activity, customers, enrichment, history, profiles, repair, summaries
from custpulse.plans.daily import run_daily_job
from custpulse.schemas import ACTIVITY_COLUMNS, MATCHED_SUMMARY_SCHEMA
from custpulse.sources import catalog, sinks, tables, versions
from custpulse.sources.http import fetch_once
from custpulse.sources.tables import read_table


def test_json_sink_round_trip_leaves_out_nulls(spark, scratch, tiny):
    summary = summaries.matched_summary(enrichment.enriched_day(spark, tiny))
    nulls = spark.createDataFrame([("zz", [1], [], None, (0, 1))], MATCHED_SUMMARY_SCHEMA)
    data = summary.unionByName(nulls)
    out = os.path.join(scratch, "summary")
    sinks.write_json_lines(data, out, files=2)
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 2
    lines = [json.loads(line) for p in parts for line in open(os.path.join(out, p))]
    assert {"username": "zz", "id_array": [1], "ip_array": [],
            "id_ip_counts": {"ip_count": 0, "id_count": 1}} in lines
    back = sinks.read_json_lines(spark, out, MATCHED_SUMMARY_SCHEMA)
    assert sorted(map(str, back.collect())) == sorted(map(str, data.collect()))


def test_catalog_table_append_matches_columns_by_name(spark, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS cp_test LOCATION '{scratch}/cp_test.db'")
    a = spark.createDataFrame([(1, "x")], "id long, v string")
    catalog.table_append(a, "cp_test.t")
    catalog.table_append(spark.createDataFrame([("y", 2)], "v string, id long"), "cp_test.t")
    got = sorted(tuple(r) for r in catalog.table_scan_sql(spark, "cp_test.t").collect())
    assert got == [(1, "x"), (2, "y")]
    assert catalog.table_row_count(spark, "cp_test.t").first().row_count == 2


def test_url_fetch_reads_file_urls_once(spark, scratch):
    good = os.path.join(scratch, "body.json")
    with open(good, "w") as fh:
        fh.write('{"results": []}')
    urls = spark.createDataFrame([(f"file://{good}",), (f"file://{scratch}/missing.json",)], "url string")
    got = {r.url: r for r in fetch_once(spark, urls, os.path.join(scratch, "fetched"), retries=0).collect()}
    assert got[f"file://{good}"].body == '{"results": []}'
    assert got[f"file://{scratch}/missing.json"].body is None
    assert got[f"file://{scratch}/missing.json"].error


def test_parse_bodies_enforces_json_types_and_quarantines(spark):
    bodies = [
        # made-up service responses: a good one, wrong leaf types, cut off, error object
        (1, json.dumps({"nationality": "US", "seed": "s", "version": "0.8", "results": [
            {"user": {"cell": "c1", "dob": 5, "username": "ab12", "location": None}},
            {"user": {"cell": 7, "dob": "5", "registered": 1.5, "name": {"first": "Jo"}}}]})),
        (2, '{"results": [{"user": {"cell": "x"'),
        (3, '{"error": "busy"}'),
        (4, None),
        (5, '{"results": []}'),
        (6, '[{"results": []}]'),
    ]
    parsed, quarantine = profiles.parse_bodies(spark.createDataFrame(bodies, "response_id long, body string"))
    rows = sorted(parsed.collect(), key=lambda r: r.user_cell is None)
    assert len(rows) == 2
    assert (rows[0].user_cell, rows[0].user_dob, rows[0].user_username, rows[0].user_city) == ("c1", 5, "ab12", None)
    assert (rows[1].user_cell, rows[1].user_dob, rows[1].user_registered, rows[1].user_first_name) == (None, None, None, "Jo")
    assert rows[0].nationality == "US" and rows[0].seed == "s"
    reasons = {r.response_id: r.reason for r in quarantine.collect()}
    assert reasons == {2: "invalid_json", 3: "no_results_array", 4: "null_body", 6: "no_results_array"}


def _enriched_filled(spark, data_dir, day):
    act, prof = enrichment.load_inputs(spark, data_dir)
    rows = enrichment.enrich(act.where(F.col("activity_day") == F.lit(day)), prof)
    return history.keyed_rows(rows, 0).drop("id")


def test_incremental_load_keys_continue_and_rerun_replaces(spark, scratch, tiny):
    path = os.path.join(scratch, "history")
    history.create_history(tables.read_table(spark, tiny, "cust_history"), path)
    m = history.stored_max_id(spark, path)
    act, prof = enrichment.load_inputs(spark, tiny)
    first = history.incremental_load(spark, path, act, prof, "2026-11-16")
    ids = sorted(r.id for r in first.collect())
    assert ids == list(range(m + 1, m + 1 + len(ids)))
    expected = _enriched_filled(spark, tiny, dt.date(2026, 11, 15))
    assert sorted(map(str, first.drop("id").collect())) == sorted(map(str, expected.collect()))
    history.incremental_load(spark, path, act, prof, "2026-11-16")
    again = history.read_history(spark, path).where(F.col("id") > m)
    assert sorted(r.id for r in again.collect()) == ids
    older = history.read_history(spark, path).where(F.col("id") <= m)
    assert older.count() == tables.read_table(spark, tiny, "cust_history").count()


def test_history_loads_in_any_order_store_each_row_once(spark, scratch, tiny):
    path = os.path.join(scratch, "history")
    history.create_history(tables.read_table(spark, tiny, "cust_history"), path)
    m = history.stored_max_id(spark, path)
    act, prof = enrichment.load_inputs(spark, tiny)
    days = [dt.date(2026, 11, d) for d in (3, 4, 5, 6)]
    # A backfill that stops in its second day, a daily load, and the backfill again.
    history.backfill(spark, path, act, prof, days=days[:1])
    base = history.begin_load(spark, path, days[1])
    part = history.keyed_rows(enrichment.enrich(act.where(F.col("activity_day") == F.lit(days[1])), prof), base)
    part.where("id % 2 = 0").write.mode("append").partitionBy("activity_day").parquet(path)
    history.incremental_load(spark, path, act, prof, "2026-11-07")
    history.backfill(spark, path, act, prof, days=days)
    # The first day again, after others.
    history.incremental_load(spark, path, act, prof, "2026-11-04")
    stored = history.read_history(spark, path).where(F.col("id") > m)
    want = enrichment.enrich(act.where(F.col("activity_day").isin(days)), prof).groupBy("activity_day").count()
    assert sorted(stored.groupBy("activity_day").count().collect()) == sorted(want.collect())
    assert stored.select("id").distinct().count() == stored.count()
    done = [e["activity_day"] for e in history.read_ledger(spark, path) if e["status"] == "done"]
    assert sorted(done) == sorted([days[0], *days])


def test_numbers_out_of_range_or_with_a_line_feed_are_missing(spark):
    from custpulse.functions.parse import parse_double, parse_int
    df = spark.createDataFrame([("1e999",), ("12\n",), ("-1e999",), ("1.5",), ("12",)], "v string")
    assert [tuple(r) for r in df.select(parse_double("v"), parse_int("v")).collect()] == [
        (None, None), (None, None), (None, None), (1.5, None), (12.0, 12)]


def test_all_days_summary_has_only_the_days_of_its_input(spark, scratch, tiny):
    few = os.path.join(scratch, "few")
    tables.read_table(spark, tiny, "profile_batches").write.parquet(few + "/profile_batches.parquet")
    tables.read_table(spark, tiny, "web_activity").where("activity_day < '2026-11-06'").write.parquet(
        few + "/web_activity.parquet")
    out = os.path.join(scratch, "out")
    first = summaries.daily_customer_summary_all_days(spark, tiny)
    summaries.daily_customer_summary_all_days(spark, tiny, out)
    assert summaries.daily_customer_summary_all_days(spark, few, out).select("activity_day").distinct().count() == 5
    assert first.select("activity_day").distinct().count() == 30


def test_backfill_shuffles_no_enriched_rows_by_day(spark, tiny):
    act, prof = enrichment.load_inputs(spark, tiny)
    want = sorted(map(str, enrichment.enrich(act, prof).collect()))
    for limit in (10**6, 0):
        got = history.enriched_by_day(act, prof, limit)
        # The plan begins with its last step, the join.
        enriched, _, before = got._jdf.queryExecution().optimizedPlan().toString().partition("Join LeftOuter")
        assert "RebalancePartitions" not in enriched and ("RebalancePartitions" in before) == (limit > 0)
        assert sorted(map(str, got.collect())) == want


def test_backfill_gives_contiguous_day_blocks_and_resumes(spark, scratch, tiny):
    path = os.path.join(scratch, "history")
    history.create_history(tables.read_table(spark, tiny, "cust_history"), path)
    m = history.stored_max_id(spark, path)
    act, prof = enrichment.load_inputs(spark, tiny)
    days = [dt.date(2026, 11, d) for d in (1, 2, 3)]
    history.backfill(spark, path, act, prof, days=days[:2])  # a backfill stopped after two days
    history.backfill(spark, path, act, prof, days=days)
    loaded = history.read_history(spark, path).where(F.col("id") > m)
    blocks = sorted((r[0], r[1], r[2], r[3]) for r in loaded.groupBy("activity_day").agg(
        F.min("id"), F.max("id"), F.count("*")).collect())
    assert blocks[0][1] == m + 1
    for (_, lo, hi, n), nxt in zip(blocks, blocks[1:] + [None]):
        assert hi - lo + 1 == n
        if nxt:
            assert nxt[1] == hi + 1
    assert loaded.select("id").distinct().count() == loaded.count()


def test_daily_job_writes_three_outputs(spark, scratch, tiny):
    path = os.path.join(scratch, "history")
    history.create_history(tables.read_table(spark, tiny, "cust_history"), path)
    appended = run_daily_job(spark, tables.read_table(spark, tiny, "web_activity"),
                             tables.read_table(spark, tiny, "profile_batches"), path,
                             os.path.join(scratch, "m"), os.path.join(scratch, "u"))
    enriched = enrichment.enriched_day(spark, tiny)
    assert appended.count() == enriched.count()
    matched = sinks.read_json_lines(spark, os.path.join(scratch, "m"), MATCHED_SUMMARY_SCHEMA)
    assert matched.count() == summaries.matched_summary(enriched).count()


def test_previous_day_activity_fails_on_empty_day(spark, tiny):
    with pytest.raises(enrichment.MissingDayError):
        enrichment.previous_day_activity(spark, tiny, "2030-01-01")


def test_approximations_meet_their_bounds(spark, sf001):
    act = tables.read_table(spark, sf001, "web_activity")
    exact = {r.activity_day: r.users for r in activity.daily_active_users(spark, sf001).collect()}
    for r in activity.approx_daily_active_users(spark, sf001).collect():
        assert abs(r.users_estimate - exact[r.activity_day]) <= 0.05 * exact[r.activity_day]
    amounts = {}
    for r in act.where(F.col("amount").isNotNull()).select("activity_day", "amount").collect():
        amounts.setdefault(r.activity_day, []).append(r.amount)
    for r in activity.approx_amount_quantiles_per_day(spark, sf001).collect():
        values = sorted(amounts[r.activity_day])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i for i, x in enumerate(values, start=1) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
    counts = {r.ip: r["count"] for r in act.where(F.col("ip").isNotNull()).groupBy("ip").count().collect()}
    total = sum(counts.values())
    heavy = {r.ip: r.est_rows for r in activity.approx_heavy_ips(spark, sf001).collect()}
    for ip, f in counts.items():
        if f >= 0.01 * total:
            assert ip in heavy
        if f < 0.005 * total:
            assert ip not in heavy
    for ip, est in heavy.items():
        assert abs(est - counts[ip]) <= 0.001 * total


def test_sample_is_repeatable_and_stratified(spark, sf001):
    a = activity.stratified_activity_sample(spark, sf001, per_day=50)
    b = activity.stratified_activity_sample(spark, sf001, per_day=50)
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    per_day = [r["count"] for r in a.groupBy("activity_day").count().collect()]
    assert len(per_day) == 30 and all(20 <= n <= 90 for n in per_day)


def test_components_cover_every_user(spark, sf001):
    comps = activity.ip_account_components(spark, sf001)
    users = (tables.read_table(spark, sf001, "web_activity")
             .select(nonblank_trimmed("username").alias("u")).where("u IS NOT NULL").distinct())
    assert comps.count() == users.count()
    bad = comps.groupBy("component").agg(F.min("username").alias("m"), F.count("*").alias("n"),
                                         F.max("users").alias("users"))
    assert bad.where("m <> component OR n <> users").count() == 0


def test_profile_dimension_merge_is_idempotent(spark, scratch, tiny):
    envelopes = tables.read_table(spark, tiny, "profile_batches")
    path = os.path.join(scratch, "dim")
    first = sorted(map(str, profiles.merge_profile_dimension(spark, envelopes, path).collect()))
    second = sorted(map(str, profiles.merge_profile_dimension(spark, envelopes, path).collect()))
    assert first == second


def test_enrichment_plan_broadcasts_and_prunes(spark, sf001):
    plan = enrichment.enriched_day(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastNestedLoop" not in plan
    summary = summaries.matched_summary(enrichment.enriched_day(spark, sf001))
    text = summary._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in text
    assert "PushedFilters: [IsNotNull(activity_day), EqualTo(activity_day" in text
    assert text.count("Exchange hashpartitioning") == 1
    assert "page_url" not in text.split("ReadSchema")[1].split("\n")[0]


def test_activity_columns_unchanged_by_preview(spark, tiny):
    assert activity.activity_preview(spark, tiny, 5).columns == ACTIVITY_COLUMNS


def test_salted_shuffle_enrichment_equals_broadcast_on_real_rows(spark, sf001):
    act, prof = enrichment.load_inputs(spark, sf001)
    day = enrichment.activity_of_day(act, dt.date(2026, 11, 15))
    broadcast = enrichment.enrich(day, prof)
    salted = enrichment.enrich(day, prof, max_broadcast_rows=0, hot_key_rows=50)
    plan = salted._jdf.queryExecution().executedPlan().toString()
    assert "_fsalt" in plan and "_dsalt" in plan
    assert sorted(map(str, salted.collect())) == sorted(map(str, broadcast.collect()))


def test_ip_components_equal_union_find_on_real_rows(spark, tiny):
    rows = tables.read_table(spark, tiny, "web_activity").select("username", "ip").collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for r in rows:
        user = r.username.strip(" ") if r.username is not None else ""
        if not user:
            continue
        find(("u", user))
        if r.ip is not None and r.ip != "unknown":
            a, b = find(("u", user)), find(("i", r.ip))
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for node in list(parent):
        if node[0] == "u":
            members.setdefault(find(node), []).append(node[1])
    want = {u: (min(group), len(group)) for group in members.values() for u in group}
    got = {r.username: (r.component, r.users)
           for r in activity.ip_account_components(spark, tiny).collect()}
    assert got == want


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_and_sessions_plans_stay_bounded(spark, sf001):
    top = _plan(activity.top_spenders_per_day(spark, sf001))
    first_exchange = top.index("Exchange hashpartitioning(activity_day")
    assert "WindowGroupLimit" in top[first_exchange:]  # a per-task limit below the shuffle
    sessions = _plan(activity.user_sessions(spark, sf001))
    window_at = sessions.index("Window [")
    # the per-user window reads slot summaries: an aggregate sits below it
    assert "HashAggregate" in sessions[window_at:]


def test_a_replaced_table_survives_a_stop(spark, scratch):
    table = os.path.join(scratch, "t")
    assert versions.latest_version(spark, table) is None
    first = versions.replace_table(spark.range(5).toDF("id"), table)
    # A run that stops while it writes leaves a version without its end mark.
    os.makedirs(os.path.join(table, "v2", "_temporary"))
    assert versions.latest_version(spark, table).count() == 5
    versions.replace_table(versions.latest_version(spark, table).where("id > 2"), table)
    assert versions.latest_version(spark, table).count() == 2 and first.count() == 5


def test_a_day_is_whole_after_a_stop_while_it_is_replaced(spark, scratch, tiny):
    import shutil
    day, path = dt.date(2026, 11, 15), os.path.join(scratch, "h")
    rows = enrichment.enriched_day(spark, tiny)
    history.create_history(history.keyed_rows(rows.limit(10), 0), path)
    history.load_day(spark, path, rows, day)
    want = sorted(r.id for r in history.read_history(spark, path).collect())
    history.begin_load(spark, path, day)
    shutil.rmtree(os.path.join(path, f"activity_day={day}"))  # the old files are gone, the new ones not yet there
    history.load_day(spark, path, rows, day)
    assert sorted(r.id for r in history.read_history(spark, path).collect()) == want
    assert len(want) == rows.count() + 10


def test_repaired_history_has_each_row_and_id_once(spark, scratch):
    rows = [(1, "a", 1.0), (9, "a", 1.0), (1, "b", 2.0), (1, "c", None), (4, "c", None), (5, "d", float("nan")),
            (6, "d", float("nan")), (None, "e", 3.0), (7, "f", 0.5)]
    table = os.path.join(scratch, "t")
    versions.replace_table(spark.createDataFrame(rows, "id bigint, username string, amount double"), table)
    got = repair.repair_history(spark, table).collect()
    assert sorted(r.username for r in got) == list("abcdef")
    assert sorted(r.id for r in got) == [1, 5, 7, 10, 11, 12]
    assert sorted(map(str, repair.repair_history(spark, table).collect())) == sorted(map(str, got))


def test_visit_forecast_beats_the_last_week(spark, sf001):
    activity = read_table(spark, sf001, "web_activity")
    rows = customers.visit_forecast(activity).collect()
    naive = sum(abs(r.last_week - r.actual) for r in rows)
    assert sum(abs(r.forecast - r.actual) for r in rows) <= 0.9 * naive
    # Later rows change nothing but what happened.
    past = customers.visit_forecast(activity.where("activity_day <= '2026-11-23'")).collect()
    assert {(r.username, r.last_week, r.forecast) for r in rows} == {(r.username, r.last_week, r.forecast) for r in past}
    short = customers.visit_forecast(activity, "2026-11-05").collect()
    assert short and all(r.forecast == r.last_week for r in short)


def test_visit_forecast_when_only_unnamed_rows_are_old(spark):
    rows = [(1, None, dt.date(2026, 11, 1)), (2, " ", dt.date(2026, 11, 2)), (3, "ann", dt.date(2026, 11, 20)),
            (4, "ann", dt.date(2026, 11, 25))]
    got = customers.visit_forecast(spark.createDataFrame(rows, "id long, username string, activity_day date")).collect()
    assert [tuple(r) for r in got] == [("ann", 1, 1.0, 1)]


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_hot_and_missing_keys_are_split(spark, how):
    rows = spark.range(40_000).selectExpr("id AS n", "CASE WHEN id % 4 < 2 THEN 'hot' WHEN id % 4 = 2 THEN string(id) END AS k")
    keys = spark.createDataFrame([("hot",), (None,), ("2",)], "k string")
    got = joins.match_keys(rows, keys, "k", how, max_broadcast_rows=0, hot_key_rows=1_000)
    assert got.columns == ["n", "k"] and got.count() == (20_001 if how == "left_semi" else 19_999)
    left, _, _ = joins._salted(rows, keys.withColumnRenamed("k", "_known"), "k", "_known", 32, 1_000, 10)
    assert left.groupBy("k", "_fsalt").count().agg(F.max("count")).first()[0] < 2_000
