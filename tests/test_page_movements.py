"""Page sequences, random walks and steps between pages against direct computations."""

import datetime as dt
import itertools
import random
from collections import Counter

import pytest

from custpulse.operators import asof
from custpulse.operators.randomwalk import walk_shares
from custpulse.operators.sequences import frequent_sequences
from custpulse.plans import pages


def is_followed(path, items):
    rest = iter(items)
    return all(step in rest for step in path)


@pytest.mark.parametrize("broadcasts", [True, False])
def test_sequences_as_by_trying_all(spark, monkeypatch, broadcasts):
    if not broadcasts:
        monkeypatch.setattr(asof, "fits_broadcast", lambda *_: False)
    rng = random.Random(3)
    groups = {f"g{i}": rng.choices("abcde", [5, 3, 2, 1, 1], k=rng.randrange(12)) for i in range(24)}
    groups["hot"] = rng.choices("abcde", k=60)
    events = [(g, x, 7 * i - 20) for g, items in groups.items() for i, x in enumerate(items)]
    rng.shuffle(events)
    got = frequent_sequences(spark.createDataFrame(events, "group string, item string, position long"), 6)
    want, level = {}, [()]
    while level:
        counts = {p + (x,): sum(is_followed(p + (x,), items) for items in groups.values()) for p in level for x in "abcde"}
        level = [p for p, n in counts.items() if n >= 6]
        want |= {p: counts[p] for p in level if len(p) > 1}
    assert max(map(len, want)) >= 3
    assert Counter((tuple(r.path), r.groups) for r in got.collect()) == Counter(want.items())


def test_walk_as_by_matrix(spark):
    rng = random.Random(4)
    weights = {(a, b): rng.randrange(1, 9) for a, b in itertools.permutations(range(12), 2) if a > 2 and rng.random() < .3}
    share = [1 / 12] * 12
    for _ in range(300):
        after = [0.0] * 12
        for a in range(12):
            leaving = {b: w for (x, b), w in weights.items() if x == a}
            for b in range(12):
                by_step = leaving.get(b, 0) / sum(leaving.values()) if leaving else 1 / 12
                after[b] += share[a] * (0.8 * by_step + 0.2 / 12)
        share = after
    got = walk_shares(spark.range(12).withColumnRenamed("id", "node"), spark.createDataFrame(
        [(*k, w) for k, w in weights.items()], "source long, target long, weight long"), damping=0.8)
    assert {r.node: r.share for r in got.collect()} == pytest.approx(dict(enumerate(share)), abs=1e-9)


def made_up_views(spark, rows):
    start = dt.datetime(2026, 11, 1, 0, 29)
    return spark.createDataFrame([(i, u, p, None if m is None else start + dt.timedelta(minutes=m)) for i, u, p, m in rows],
                                 "id long, username string, page_url string, event_ts timestamp")


def test_steps_join_neighbouring_views_only(spark):
    views = made_up_views(spark, [
        (1, "ann", "/a", 0), (2, " ann", "/b", 30), (2, " ann", "/b", 30), (3, "ann", "/b", 31), (4, "ann", "/a", 62),
        (6, "ann", "/a", 63), (5, "ann", "/c", 63), (7, "Ann", "/b", 64), (8, " ", "/b", 1), (9, None, "/b", 1), (10, "ann", None, 1)])
    steps = pages.steps_between_pages(pages.page_views(views)).collect()
    # 31 minutes lie between views 3 and 4; views 5 and 6 are at the same moment.
    assert {(r.source, r.target): r.weight for r in steps} == {("/a", "/b"): 1, ("/a", "/c"): 1, ("/c", "/a"): 1}
    ranked = {r.page_url: r for r in pages.ranked_pages(views).collect()}
    assert {p: r.steps_in for p, r in ranked.items()} == {"/a": 1, "/b": 1, "/c": 1}
    assert sum(r.importance for r in ranked.values()) == pytest.approx(1)


def test_no_views_give_no_rows(spark):
    nothing = made_up_views(spark, [(1, None, "/a", 1), (2, "ann", None, 1)])
    assert pages.ranked_pages(nothing).count() == 0
    assert pages.frequent_paths(nothing).count() == 0


def test_paths_need_enough_customers(spark):
    views = made_up_views(spark, [(10 * c + i, f"customer{c}", p, i) for c in range(4) for i, p in
                                  enumerate(["/a", "/x" if c else "/b", "/b", "/a"])])
    got = {tuple(r.path): r.customers for r in pages.frequent_paths(views, min_share=1).collect()}
    assert got == {("/a", "/b"): 4, ("/b", "/a"): 4, ("/a", "/a"): 4, ("/a", "/b", "/a"): 4}
