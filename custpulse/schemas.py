"""Column lists and declared schemas shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Web activity as delivered in daily folders, in its stored column order.
ACTIVITY_COLUMNS = ["id", "username", "ip", "amount", "activity_day", "event_ts",
                    "page_url", "user_agent"]

ACTIVITY_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("activity_day", T.DateType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("page_url", T.StringType()),
    T.StructField("user_agent", T.StringType()),
])

# The flat profile: output column name and its path in a profile envelope, where
# "user." paths sit inside each element of `results`. These 25 names and paths are
# the profile service's field layout and must stay exactly as written, in this order.
PROFILE_FIELDS = [
    ("nationality", "nationality", "string"),
    ("user_cell", "user.cell", "string"),
    ("user_dob", "user.dob", "bigint"),
    ("user_email", "user.email", "string"),
    ("user_gender", "user.gender", "string"),
    ("user_city", "user.location.city", "string"),
    ("user_state", "user.location.state", "string"),
    ("user_street", "user.location.street", "string"),
    ("user_zip", "user.location.zip", "string"),
    ("user_md5", "user.md5", "string"),
    ("user_first_name", "user.name.first", "string"),
    ("user_last_name", "user.name.last", "string"),
    ("user_title_name", "user.name.title", "string"),
    ("user_password", "user.password", "string"),
    ("user_phone", "user.phone", "string"),
    ("user_large_pic", "user.picture.large", "string"),
    ("user_medium_pic", "user.picture.medium", "string"),
    ("user_thumbnail_pic", "user.picture.thumbnail", "string"),
    ("user_registered", "user.registered", "bigint"),
    ("user_salt", "user.salt", "string"),
    ("user_sha1", "user.sha1", "string"),
    ("user_sha256", "user.sha256", "string"),
    ("user_username", "user.username", "string"),
    ("seed", "seed", "string"),
    ("version", "version", "string"),
]

PROFILE_COLUMNS = [name for name, _, _ in PROFILE_FIELDS]
# The profile columns carried into enriched rows: all but the join key.
ENRICH_PROFILE_COLUMNS = [c for c in PROFILE_COLUMNS if c != "user_username"]
ENRICHED_COLUMNS = ACTIVITY_COLUMNS + ENRICH_PROFILE_COLUMNS

_USER = T.StructType([
    T.StructField("cell", T.StringType()),
    T.StructField("dob", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("location", T.StructType([
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("zip", T.StringType()),
    ])),
    T.StructField("md5", T.StringType()),
    T.StructField("name", T.StructType([
        T.StructField("first", T.StringType()),
        T.StructField("last", T.StringType()),
        T.StructField("title", T.StringType()),
    ])),
    T.StructField("password", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("picture", T.StructType([
        T.StructField("large", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("thumbnail", T.StringType()),
    ])),
    T.StructField("registered", T.LongType()),
    T.StructField("salt", T.StringType()),
    T.StructField("sha1", T.StringType()),
    T.StructField("sha256", T.StringType()),
    T.StructField("username", T.StringType()),
])

# One response of the profile service: an envelope holding an array of users.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("nationality", T.StringType()),
    T.StructField("seed", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("results", T.ArrayType(T.StructType([T.StructField("user", _USER)]))),
])

# The transaction extract: declared column types of the headerless text files.
TXNS_SCHEMA = T.StructType([
    T.StructField("txnno", T.IntegerType()),
    T.StructField("txndate", T.StringType()),
    T.StructField("custno", T.IntegerType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("category", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("spendby", T.StringType()),
])
TXNS_COLUMNS = [f.name for f in TXNS_SCHEMA.fields]

RECON_COLUMNS = ["id", "name", "email", "city", "balance", "updated_on"]

_COUNTS = T.StructType([
    T.StructField("ip_count", T.LongType()),
    T.StructField("id_count", T.LongType()),
])

MATCHED_SUMMARY_SCHEMA = T.StructType([
    T.StructField("username", T.StringType()),
    T.StructField("id_array", T.ArrayType(T.LongType())),
    T.StructField("ip_array", T.ArrayType(T.StringType())),
    T.StructField("total_amount", T.DecimalType(18, 2)),
    T.StructField("id_ip_counts", _COUNTS),
])

UNMATCHED_SUMMARY_SCHEMA = T.StructType([
    T.StructField("username", T.StringType()),
    T.StructField("ip_array", T.ArrayType(T.StringType())),
    T.StructField("id_array", T.ArrayType(T.LongType())),
    T.StructField("total_amount", T.DecimalType(18, 2)),
    T.StructField("id_ip_counts", _COUNTS),
])

DAILY_SUMMARY_SCHEMA = T.StructType(
    [T.StructField("activity_day", T.DateType())] + list(MATCHED_SUMMARY_SCHEMA.fields))
