"""Customer summaries on small envelopes and activity rows built here."""

import datetime as dt
import decimal

from custpulse.plans import enrichment, summaries
from custpulse.plans.profiles import flatten_envelopes
from custpulse.schemas import ACTIVITY_SCHEMA, ENVELOPE_SCHEMA

DAY = dt.date(2026, 11, 15)
TS = dt.datetime(2026, 11, 15, 12)


def _user(username):
    # made-up profile: only the fields the summaries use are filled
    return {"user": {"username": username, "cell": None, "dob": None, "email": None, "gender": None,
                     "location": None, "md5": None, "name": None, "password": None, "phone": None,
                     "picture": None, "registered": None, "salt": None, "sha1": None, "sha256": None}}


def _inputs(spark):
    envelopes = spark.createDataFrame([
        ("US", "s1", "0.8", [_user("amy12"), _user("amy77"), _user("Bob7")]),
        (None, "s2", "0.8", [_user("cat3")]),
        ("FR", "s3", "0.8", []),
        ("DE", "s4", "0.8", None),
    ], ENVELOPE_SCHEMA)
    rows = [
        (1, "amy", "10.0.0.1", 1.10, DAY, TS, None, None),
        (2, " amy ", None, 2.20, DAY, TS, None, None),      # padded: joins, own group
        (3, "ob", "10.0.0.2", None, DAY, TS, None, None),   # 'Bob7' cleans to 'ob'
        (4, "cat", "10.0.0.3", 5.00, DAY, TS, None, None),  # profile without nationality
        (5, None, None, 7.50, DAY, TS, None, None),
        (6, "zed", None, float("nan"), DAY, TS, None, None),
        (7, "amy", "10.0.0.9", 1.00, DAY - dt.timedelta(days=1), TS, None, None),  # other day
    ]
    activity = spark.createDataFrame(rows, ACTIVITY_SCHEMA)
    enriched = enrichment.enrich(enrichment.activity_of_day(activity, DAY), flatten_envelopes(envelopes))
    return enriched


def test_matched_summary(spark):
    got = {r.username: r for r in summaries.matched_summary(_inputs(spark)).collect()}
    assert set(got) == {"amy", " amy ", "ob"}
    assert got["amy"].id_array == [1, 1] and got["amy"].ip_array == ["10.0.0.1", "10.0.0.1"]
    assert got["amy"].total_amount == decimal.Decimal("2.20")
    assert tuple(got["amy"].id_ip_counts) == (2, 2)
    assert got[" amy "].ip_array == [] and tuple(got[" amy "].id_ip_counts) == (0, 2)
    assert got["ob"].total_amount is None


def test_unmatched_summary_fills_first(spark):
    out = summaries.unmatched_summary(_inputs(spark))
    assert out.columns == ["username", "ip_array", "id_array", "total_amount", "id_ip_counts"]
    got = {r.username: r for r in out.collect()}
    assert set(got) == {"cat", "NA", "zed"}
    assert got["NA"].ip_array == ["NA"] and got["NA"].total_amount == decimal.Decimal("7.50")
    assert got["zed"].total_amount == decimal.Decimal("0.00")
    assert tuple(got["zed"].id_ip_counts) == (1, 1)


def test_split_is_exact(spark):
    flagged = enrichment.with_match_flag(_inputs(spark)).collect()
    assert len(flagged) == 8 and sum(r.matched for r in flagged) == 5


def test_summaries_without_arrays_keep_totals(spark):
    enriched = _inputs(spark)
    full = {r.username: (r.total_amount, tuple(r.id_ip_counts))
            for r in summaries.matched_summary(enriched).collect()}
    lean = summaries.matched_summary(enriched, with_arrays=False)
    assert lean.columns == ["username", "total_amount", "id_ip_counts"]
    assert {r.username: (r.total_amount, tuple(r.id_ip_counts)) for r in lean.collect()} == full
