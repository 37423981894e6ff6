"""Pairs of items, as-of joins and profile versions against direct computations."""

import datetime as dt
import itertools
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from frames import spark_rows
from custpulse.operators import pairs
from custpulse.operators.asof import asof_join
from custpulse.plans import pages, profile_history
from custpulse.sources.tables import read_table


# ---------------------------------------------------------------- pairs

@pytest.mark.parametrize("block_items, gathered, max_broadcast_rows", [(512, 4_000_000, 100_000), (4, 50, 0)])
def test_pair_counts_as_by_listing_all_pairs(spark, monkeypatch, block_items, gathered, max_broadcast_rows):
    rng = random.Random(1)
    groups = {(f"g{i}", i % 3): rng.sample(range(40), rng.randrange(12)) for i in range(60)}
    groups["hot", 0] = list(range(40))
    rows = [(g, d, x) for (g, d), items in groups.items() for x in items for _ in range(rng.randrange(1, 3))]
    monkeypatch.setattr(pairs, "_GATHERED", gathered)
    got = pairs.pair_counts(spark.createDataFrame(rows, "g string, d int, x long"), ["g", "d"], "x", block_items,
                            max_broadcast_rows)
    want = Counter(p for items in groups.values() for p in itertools.combinations(sorted(items), 2))
    assert {(r.item, r.other): r.together for r in got.collect()} == want


def test_pairs_of_large_groups_are_handed_on_once(spark, monkeypatch):
    """However many large groups have a pair, and however few sums a task can hold."""
    monkeypatch.setattr(pairs, "_GATHERED", 200)
    handed_on = spark.sparkContext.accumulator(0)
    count = pairs._count_pairs

    def counted(batches):
        for batch in count(batches):
            handed_on.add(batch.num_rows)
            yield batch
    monkeypatch.setattr(pairs, "_count_pairs", counted)
    members = spark.range(60).crossJoin(spark.range(40).toDF("x"))
    got = pairs.pair_counts(members, ["id"], "x", 8).collect()
    assert {r.together for r in got} == {60} and len(got) == 780
    assert handed_on.value < 2 * 780


def test_pages_of_one_visit_only_count_once(spark):
    day = dt.date(2026, 11, 1)
    # made-up page views
    rows = [(" ann ", day, "/b"), ("ann", day, "/a"), ("ann", day, "/a"), ("Ann", day, "/a"), ("ann", day, "/é"),
            ("bob", day, "/a"), ("bob", day, "/é"), (" ", day, "/a"), (None, day, "/b"), ("cy", day, None), ("cy", day, "/c")]
    views = spark.createDataFrame(rows, "username string, activity_day date, page_url string")
    got = sorted(tuple(r) for r in pages.pages_viewed_together(views, k=1).collect())
    assert got == [("/a", 1, "/é", 2), ("/b", 1, "/a", 1), ("/é", 1, "/a", 2)]
    assert pages.pages_viewed_together(views.limit(0)).count() == 0


# ---------------------------------------------------------------- as-of joins

def moment(minutes):
    return dt.datetime(2026, 11, 1) + dt.timedelta(minutes=minutes)


@pytest.mark.parametrize("max_broadcast_rows, hot_key_rows", [(1_000, 1_000), (0, 1_000_000), (0, 20)])
def test_each_row_gets_the_latest_version_before_it(spark, max_broadcast_rows, hot_key_rows):
    rng = random.Random(2)
    keys = ["hot"] * 8 + ["a", "b", "none", None]
    rows = [(i, rng.choice(keys), moment(rng.randrange(60)) if i % 50 else None) for i in range(800)]
    rows += rows[:5]
    versions = [(rng.choice(["hot", "hot", "a", "b", None]), moment(rng.randrange(-5, 60)) if i % 9 else None, rng.randrange(3), i)
                for i in range(90)]
    got = asof_join(spark.createDataFrame(rows, "id long, who string, at timestamp"),
                    spark.createDataFrame(versions, "key string, since timestamp, nth int, value long"),
                    F.col("who"), "at", "key", ["since", "nth"], max_broadcast_rows=max_broadcast_rows,
                    hot_key_rows=hot_key_rows)
    assert got.columns == ["id", "who", "at", "value"]
    found = Counter()
    for r in got.collect():
        able = [v[1:] for v in versions if v[0] == r.who and r.who and r.at and v[1] and v[1] <= r.at]
        best = max((v[:2] for v in able), default=None)
        # Several versions may be equal in all that orders them.
        assert r.value in {v[2] for v in able if v[:2] == best} or best is None and r.value is None
        found[r.id, r.who, r.at] += 1
    assert found == Counter(rows)


def test_activity_at_event_time_is_the_same_in_both_ways(spark, tiny):
    activity, envelopes = (read_table(spark, tiny, t) for t in ("web_activity", "profile_batches"))
    sorted_together = profile_history.enrich_at_event_time(activity, envelopes, max_broadcast_rows=0, hot_key_rows=50)
    assert spark_rows(sorted_together) == spark_rows(profile_history.enrich_at_event_time(activity, envelopes))


# ---------------------------------------------------------------- profile versions

def test_envelopes_merge_in_any_order(spark, scratch, data_root):
    envelopes = read_table(spark, f"{data_root}/odd", "profile_batches").drop("batch_id").distinct()
    # Users come back with other contents, so that versions change and return.
    again = envelopes.select((F.col("fetched_at") + F.expr("INTERVAL 3 DAYS")).alias("fetched_at"),
                             F.lit("XX").alias("nationality"), "seed", "version", "results")
    later = envelopes.withColumn("fetched_at", F.col("fetched_at") + F.expr("INTERVAL 9 DAYS"))
    every = envelopes.unionByName(again).unionByName(later).withColumn("batch_id", F.xxhash64("fetched_at", "seed", "nationality"))
    every = spark.createDataFrame(every.collect(), every.schema)
    whole = profile_history.merge_fetched_profiles(spark, every, os.path.join(scratch, "whole"))
    part = F.pmod("batch_id", F.lit(3))
    for i in (2, 0, 1, 0):
        merged = profile_history.merge_fetched_profiles(spark, every.where(part == i), os.path.join(scratch, "parts"))
    periods = spark_rows(profile_history.profile_periods(merged))
    assert periods == spark_rows(profile_history.profile_periods(whole))
    by_user = {}
    for r in profile_history.profile_periods(merged).collect():
        by_user.setdefault(r.user_username, []).append(r)
    assert max(map(len, by_user.values())) >= 3
    for versions in by_user.values():
        versions.sort(key=lambda r: r.valid_from)
        assert [r.valid_to for r in versions] == [r.valid_from for r in versions[1:]] + [None]
        assert all(a[3:] != b[3:] for a, b in zip(versions, versions[1:]))
