"""Operators on small rows built here, including odd ones."""

import datetime as dt
import decimal
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from custpulse.functions.dates import date_in_zone, format_date, previous_day, utc_date
from custpulse.functions.money import exact_money_total
from custpulse.functions.parse import parse_double, parse_int
from custpulse.functions.text import extract_letters, strip_digits, trim_key
from custpulse.operators import nulls, setops
from custpulse.operators.graph import connected_components
from custpulse.operators.indexing import continue_keys, dense_index
from custpulse.operators.joins import anti_join, filter_in, left_join_dimension, salted_left_join
from custpulse.operators.sessions import sessionize
from custpulse.operators.setops import (key_multiset_diff, rows_with_absent_keys,
                                        rows_with_surplus_keys)

NULLDATA = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
                         T.StructField("amount", T.IntegerType()), T.StructField("place", T.StringType())])
NULL_ROWS = [(1, "ann", 40, "X"), (2, None, 70, "Y"), (None, "bo", None, None)]


def _nulldata(spark):
    return spark.createDataFrame(NULL_ROWS, NULLDATA)


def _rows(df, order="id"):
    return [tuple(r) for r in df.orderBy(F.col(order).asc_nulls_last()).collect()]


def _nullable(df):
    return {f.name: f.nullable for f in df.schema.fields}


def test_fill_numeric_all(spark):
    out = nulls.fill_numeric(_nulldata(spark), 0)
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [(1, "ann", 40, "X"), (2, None, 70, "Y"), (0, "bo", 0, None)], key=str)
    assert _nullable(out) == {"id": False, "name": True, "amount": False, "place": True}


def test_fill_numeric_subset(spark):
    out = nulls.fill_numeric(_nulldata(spark), 0, ["id"])
    assert (0, "bo", None, None) in map(tuple, out.collect())
    assert _nullable(out)["id"] is False and _nullable(out)["amount"] is True


def test_fill_string_all_and_subset(spark):
    out = nulls.fill_string(_nulldata(spark), "NA")
    assert set(map(tuple, out.collect())) == {(1, "ann", 40, "X"), (2, "NA", 70, "Y"),
                                              (None, "bo", None, "NA")}
    assert _nullable(out) == {"id": True, "name": False, "amount": True, "place": False}
    only_place = nulls.fill_string(_nulldata(spark), "NA", ["place"])
    assert set(map(tuple, only_place.collect())) == {(1, "ann", 40, "X"), (2, None, 70, "Y"),
                                                     (None, "bo", None, "NA")}


def test_fill_defaults_is_idempotent_and_keeps_empty_strings(spark):
    df = spark.createDataFrame([(None, "", float("nan"), None)],
                               "a int, b string, c double, d date")
    once = nulls.fill_defaults(df)
    assert tuple(once.first()) == (0, "", 0.0, None)
    assert once.collect() == nulls.fill_defaults(once).collect()
    assert all(not f.nullable for f in once.schema.fields[:3])


def test_username_cleaning(spark):
    df = spark.createDataFrame([("redcat12",), ("ab12cd",), ("Bob7",), ("123",), (None,),
                                ("ümlaut9",)], "u string")
    got = [(r[0], r[1], r[2]) for r in df.select("u", extract_letters("u"), strip_digits("u")).collect()]
    assert got == [("redcat12", "redcat", "redcat"), ("ab12cd", "ab", "abcd"), ("Bob7", "ob", "Bob"),
                   ("123", "", ""), (None, None, None), ("ümlaut9", "mlaut", "ümlaut")]


def test_trim_key_keeps_tabs(spark):
    df = spark.createDataFrame([("  a b  ",), ("\tab ",)], "u string")
    assert [r[0] for r in df.select(trim_key("u")).collect()] == ["a b", "\tab"]


def test_strict_number_parsing(spark):
    df = spark.createDataFrame([("0012",), ("TX12",), (" 12",), ("",), ("99999999999",), (None,),
                                ("-7",), ("$3.50",), ("n/a",), ("1e3",)], "v string")
    got = [(r[0], r[1]) for r in df.select(parse_int("v"), parse_double("v")).collect()]
    assert got == [(12, 12.0), (None, None), (None, None), (None, None), (None, 99999999999.0),
                   (None, None), (-7, -7.0), (None, None), (None, None), (None, 1000.0)]


def test_exact_money_total(spark):
    rows = [("a", 0.1), ("a", 0.2), ("b", None), ("c", float("nan")), ("c", 1.0), ("d", 1e300),
            ("e", 2.675), ("f", -0.005)]
    df = spark.createDataFrame(rows, "k string, amount double")
    got = {r[0]: r[1] for r in df.groupBy("k").agg(exact_money_total("amount")).collect()}
    assert got == {"a": decimal.Decimal("0.30"), "b": None, "c": None, "d": None,
                   "e": decimal.Decimal("2.68"), "f": decimal.Decimal("-0.01")}


def test_dates_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 11, 1, 4, 30),), (dt.datetime(2024, 3, 1, 0, 0),)],
                               "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = df.select(utc_date("ts"), date_in_zone("ts", "America/Chicago")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [tuple(r) for r in got] == [(dt.date(2026, 11, 1), dt.date(2026, 10, 31)),
                                       (dt.date(2024, 3, 1), dt.date(2024, 2, 29))]


def test_previous_day_and_formats(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 1),), (dt.date(2027, 1, 1),)], "d date")
    got = [tuple(r) for r in df.select(previous_day("d"), format_date("d", "MM-dd-yyyy")).collect()]
    assert got == [(dt.date(2024, 2, 29), "03-01-2024"), (dt.date(2026, 12, 31), "01-01-2027")]


def test_dense_index_has_no_gaps_under_any_partitioning(spark):
    base = spark.range(0, 997).select((F.col("id") % 13).alias("k"), F.col("id").alias("v"))
    for parts in (1, 7, 40):
        shaped = base.repartition(parts, "k")  # skewed and partly empty partitions
        out = dense_index(shaped, index_col="index")
        assert sorted(r[0] for r in out.select("index").collect()) == list(range(997))


def test_dense_index_ordered_with_nulls_last_and_ties(spark):
    rows = [(None, "b"), (2, "a"), (1, "z"), (1, "z"), (None, None), (2, None)]
    out = dense_index(spark.createDataFrame(rows, "a int, b string"), order_by=["a", "b"])
    got = [tuple(r) for r in out.orderBy("index").collect()]
    assert got == [(1, "z", 0), (1, "z", 1), (2, "a", 2), (2, None, 3), (None, "b", 4), (None, None, 5)]


def test_dense_index_grouped_blocks_follow_group_order(spark):
    df = spark.range(0, 500).select((F.col("id") % 5).alias("g"), "id").repartition(9)
    out = dense_index(df, group_by=["g"])
    blocks = {r[0]: (r[1], r[2], r[3]) for r in
              out.groupBy("g").agg(F.min("index"), F.max("index"), F.count("*")).collect()}
    for g in range(5):
        lo, hi, n = blocks[g]
        assert (lo, hi, n) == (g * 100, g * 100 + 99, 100)


def test_continue_keys_start_after_mark(spark):
    df = spark.createDataFrame([(5, "x"), (5, "y"), (9, "z")], "id long, v string")
    got = sorted(r[0] for r in continue_keys(df, "id", 41).collect())
    assert got == [42, 43, 44]
    assert sorted(r[0] for r in continue_keys(df, "id", 41, start=0).collect()) == [41, 42, 43]


def _profiles_dim(spark):
    return spark.createDataFrame([("ann", "US"), ("ann", "FR"), ("bob", None), ("", "XX")],
                                 "pkey string, nationality string")


def test_left_join_dimension_fans_out_and_keeps_unmatched(spark):
    fact = spark.createDataFrame([(1, " ann "), (2, "bob"), (3, None), (4, "zed"), (5, "   ")],
                                 "id long, username string")
    out = left_join_dimension(fact, _profiles_dim(spark), trim_key("username"), "pkey")
    got = sorted((r["id"], r["nationality"]) for r in out.collect())
    assert got == [(1, "FR"), (1, "US"), (2, None), (3, None), (4, None), (5, "XX")]
    assert "pkey" not in out.columns


def test_salted_join_equals_broadcast_join(spark):
    random.seed(3)
    names = ["ann"] * 300 + ["bob"] * 5 + [None] * 4 + ["zed"] * 3
    fact = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "id long, username string")
    plain = left_join_dimension(fact, _profiles_dim(spark), F.col("username"), "pkey")
    salted = left_join_dimension(fact, _profiles_dim(spark), F.col("username"), "pkey",
                                 max_broadcast_rows=0, salt_buckets=8, hot_key_rows=50)
    def key(r):
        return (r["id"], r["nationality"] or "")
    assert sorted(map(key, plain.collect())) == sorted(map(key, salted.collect()))
    raw = salted_left_join(fact.withColumnRenamed("username", "k"), _profiles_dim(spark), "k", "pkey",
                           salt_buckets=8, hot_key_rows=50)
    assert raw.count() == plain.count()


def test_anti_join_and_filter_in_null_rules(spark):
    left = spark.createDataFrame([("1", "a"), ("2", "b"), ("2", "c"), ("3", "d"), (None, "e"), ("04", "f")],
                                 "id string, v string")
    right = spark.createDataFrame([("2", "p"), ("3", "q"), ("3", "r"), ("4", "s"), (None, "t")],
                                  "id string, v string")
    assert sorted(r.v for r in anti_join(left, right, "id").collect()) == ["a", "e", "f"]
    assert sorted(r.v for r in anti_join(right, left, "id").collect()) == ["s", "t"]
    assert sorted(r.v for r in filter_in(left, "id", ["1", "04", None]).collect()) == ["a", "f"]
    assert filter_in(left, "id", []).count() == 0


def test_key_multiset_diff_and_surplus_rows(spark):
    left = spark.createDataFrame([("1", "a"), ("2", "b"), ("2", "c"), ("3", "d"), (None, "e"), ("04", "f")],
                                 "id string, v string")
    right = spark.createDataFrame([("2", "p"), ("3", "q"), ("3", "r"), ("4", "s"), (None, "t")],
                                  "id string, v string")
    assert sorted(r.id for r in key_multiset_diff(left, right, "id").collect()) == ["04", "1", "2"]
    assert sorted(r.id for r in key_multiset_diff(right, left, "id").collect()) == ["3", "4"]
    surplus = rows_with_surplus_keys(left, right, "id", "L", "R")
    assert sorted((r.side, r.v) for r in surplus.collect()) == [
        ("L", "a"), ("L", "b"), ("L", "c"), ("L", "f"), ("R", "q"), ("R", "r"), ("R", "s")]
    absent = rows_with_absent_keys(left, right, "id", "L", "R")
    assert sorted((r.side, r.v) for r in absent.collect()) == [
        ("L", "a"), ("L", "e"), ("L", "f"), ("R", "s"), ("R", "t")]


def _brute_sessions(events, gap):
    out = {}
    for user, ts, amount in events:
        out.setdefault(user, []).append((ts, amount))
    result = set()
    for user, items in out.items():
        items.sort(key=lambda x: x[0])
        start = prev = items[0][0]
        n, total = 0, decimal.Decimal(0)
        for ts, amount in items:
            if ts - prev > gap:
                result.add((user, start, prev, n, total.quantize(decimal.Decimal("0.01"))))
                start, n, total = ts, 0, decimal.Decimal(0)
            n += 1
            total += decimal.Decimal(str(amount))
            prev = ts
        result.add((user, start, prev, n, total.quantize(decimal.Decimal("0.01"))))
    return result


def test_sessionize_matches_brute_force(spark):
    random.seed(11)
    base = dt.datetime(2026, 11, 1)
    events = []
    for user in ["hot"] * 400 + ["a"] * 30 + ["b"] * 3:
        events.append((user, base + dt.timedelta(minutes=random.choice([0, 5, 29, 30, 31, 45, 300])
                                                 * random.random() * 20), 1.25))
    events.append(("a", events[-1][1], 1.25))  # a repeated event
    df = spark.createDataFrame(events, "u string, ts timestamp, amount double")
    got = {(r[0], r[1], r[2], r[3], r[4]) for r in sessionize(df, "u", "ts", "amount", 30).collect()}
    assert got == _brute_sessions(events, dt.timedelta(minutes=30))


def _brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: min(members) for members in groups.values() for x in members}


def test_connected_components_match_union_find(spark):
    random.seed(5)
    edges = [(f"n{random.randint(0, 300):03d}", f"n{random.randint(0, 300):03d}") for _ in range(260)]
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]  # a long chain
    edges += [("solo", "solo")]
    df = spark.createDataFrame(edges, "u string, v string")
    got = {r.vertex: r.component for r in connected_components(df).collect()}
    assert got == _brute_components(edges)


def test_projection_operators(spark):
    from custpulse.operators import projection as P
    df = spark.createDataFrame([(1, "a", [1, 2]), (2, None, []), (3, "c", None)],
                               "id int, v string, xs array<int>")
    out = P.project_columns(df, assign={"v": F.upper("v"), "w": F.lit(1)}, drop=["xs"])
    assert out.columns == ["id", "v", "w"]
    assert P.cast_and_offset(df, "id", 10).schema["id"].dataType.simpleString() == "bigint"
    assert P.explode_array(df, "xs").count() == 2
    nulls, rest = P.filter_is_null(df, "v"), P.filter_is_not_null(df, "v")
    assert nulls.count() + rest.count() == df.count() and nulls.count() == 1
    assert [r.id for r in P.preview(df, 2, ["id"]).collect()] == [1, 2]
    stamped = P.stamp_timestamp(P.stamp_date(df, "2026-11-16"), "2026-11-16 02:00:00").first()
    assert stamped.curr_date == dt.date(2026, 11, 16)
    assert stamped.curr_timestamp == dt.datetime(2026, 11, 16, 2, 0)
    nested = spark.createDataFrame([((("x", None),),), ((None,),)], "s struct<t: struct<a: string, b: string>>")
    flat = P.flatten_struct(nested, [("s.t.a", "a"), ("s.t.b", "b")])
    assert [tuple(r) for r in flat.collect()] == [("x", None), (None, None)]


def test_dense_index_splits_a_huge_group_of_equal_rows(spark):
    rows = [(None, "same")] * 3000 + [(i, "x") for i in range(50)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(6)
    out = dense_index(df, order_by=["a", "b"], partitions=6)
    per_task = out.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert max(r["count"] for r in per_task) < 3000
    got = out.orderBy("index").collect()
    assert [r["index"] for r in got] == list(range(3050))
    assert [r.a for r in got[:50]] == list(range(50)) and all(r.a is None for r in got[50:])


def test_unique_pair_differences_on_odd_rows(spark):
    from custpulse.operators.setops import unique_pair_differences
    cols = "id string, a string, b string, c string"
    # made-up rows: NULL equal to NULL, a key repeated on one side, a NULL key, a key
    # on one side only, and several changed columns
    left = spark.createDataFrame([("1", None, "x", "y"), ("2", "p", "q", "r"), ("3", "s", "t", "u"),
                                  ("3", "s", "t", "u"), (None, "a", "b", "c"), ("4", "same", None, None),
                                  ("5", "only", "left", None)], cols)
    right = spark.createDataFrame([("1", None, "x", "z"), ("2", "P", "q", None), ("3", "s", "t", "v"),
                                   (None, "z", "z", "z"), ("4", "same", None, None)], cols)
    got = sorted((r.id, r.changed) for r in unique_pair_differences(left, right, "id", ["a", "b", "c"]).collect())
    assert got == [("1", ["c"]), ("2", ["a", "c"])]


def test_equal_buckets_are_not_opened(spark):
    """Of 3,000 accounts, 4 differ: in a value, in which column has it, in their number, in
    being there at all."""
    rows = [(f"k{i}", f"v{i}", None if i % 7 else "x") for i in range(3_000)] + [(None, "v", "x")]
    rows[11] = ("k11", None, "x")
    left = spark.createDataFrame(rows + [("k5", "v5", "x")] * 2, "id string, a string, b string")
    rows[11] = ("k11", "x", None)
    right = spark.createDataFrame([(k, "new" if k == "k9" else a, b) for k, a, b in rows if k != "k77"], left.schema)
    opened = setops.differing_buckets(left, right, "id", ["a", "b"], levels=(4, 12))
    keys = [{r.id for r in side.collect()} for side in opened]
    assert {"k5", "k9", "k11", "k77"} <= keys[0] and {"k5", "k9", "k11"} <= keys[1] and len(keys[0]) < 20
    got = setops.unique_pair_differences(*opened, "id", ["a", "b"]).collect()
    assert sorted(tuple(r) for r in got) == [("k11", ["a", "b"]), ("k9", ["a"])]
    assert all(side.count() == 0 for side in setops.differing_buckets(left, left, "id", ["a", "b"]))
