"""The transaction extract: typed load, fills, maximum, numbering and monthly totals.

The extract arrives as headerless text, every field a string. Typing keeps every row
(duplicates included) and turns a field that is not a plain number of its declared
type into NULL in that field only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from custpulse.functions.parse import parse_double, parse_int
from custpulse.operators.aggregates import column_max
from custpulse.operators.indexing import dense_index
from custpulse.operators.nulls import fill_defaults, fill_numeric, fill_string
from custpulse.schemas import TXNS_COLUMNS
from custpulse.sources.files import csv_scan_infer, csv_scan_schema
from custpulse.sources.tables import read_table

US_DATE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"


#: How the fields that aren't text are read.
PARSERS = {"txnno": parse_int, "custno": parse_int, "amount": parse_double}


def typed_txns(raw: DataFrame, *more: str | Column) -> DataFrame:
    """Declared types: txnno and custno INT, amount DOUBLE; text passes unchanged. Columns in
    ``more`` are computed from the delivered text and appended."""
    return raw.select(*[PARSERS[c](c).alias(c) if c in PARSERS else F.col(c) for c in TXNS_COLUMNS], *more)


def load_delivered_txns(spark: SparkSession, path: str, unread_path: str) -> DataFrame:
    """The extract from its headerless text files, fields known by position, in declared
    types; ``bad_fields`` names those that had a value which isn't one of their type.

    These values are set aside at ``unread_path``, one row each: field, delivered, and the
    date and product of their row."""
    text = T.StructType([T.StructField(c, T.StringType()) for c in TXNS_COLUMNS])
    raw = csv_scan_schema(spark, path, text, exact=True)
    unread = F.filter(F.array(*[
        F.when(F.col(c).isNotNull() & parse(c).isNull(), F.struct(F.lit(c).alias("field"), F.col(c).alias("delivered")))
        for c, parse in PARSERS.items()]), F.isnotnull)
    (raw.select(F.explode(unread).alias("unread"), "txndate", "product").select("unread.*", "txndate", "product")
     .write.mode("overwrite").parquet(unread_path))
    return typed_txns(raw, F.transform(unread, lambda u: u.field).alias("bad_fields"))


def monthly_category_totals(typed: DataFrame) -> DataFrame:
    """Per (month, category): rows, DOUBLE total of amounts and distinct customers.

    month is 'yyyy-MM' of txndate when txndate is a valid 'MM-dd-yyyy' date, else NULL.
    """
    parsed = F.when(F.col("txndate").rlike(US_DATE), F.try_to_date("txndate", "MM-dd-yyyy"))
    month = F.date_format(parsed, "yyyy-MM")
    return (typed.groupBy(month.alias("month"), "category")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("amount").alias("total_amount"),
                 F.count_distinct("custno").alias("customers")))


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_txns(read_table(spark, data_dir, "txns"))


# ---------------------------------------------------------------- registered jobs

def txns_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract in its declared types."""
    return _typed(spark, data_dir)


def txns_max_txnno(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the largest valid transaction number as BIGINT."""
    return column_max(_typed(spark, data_dir), "txnno", "max_txnno")


def txns_dense_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed row numbered 0..n-1 in the order of all columns (NULLs last)."""
    return dense_index(_typed(spark, data_dir), order_by=list(TXNS_COLUMNS))


def txns_fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text NULLs become 'NA', numeric NULLs and NaN become 0."""
    return fill_defaults(_typed(spark, data_dir))


def txns_fill_numeric_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL or NaN in every numeric column becomes 0."""
    return fill_numeric(_typed(spark, data_dir), 0)


def txns_fill_custno_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL customer numbers alone become 0."""
    return fill_numeric(_typed(spark, data_dir), 0, ["custno"])


def txns_fill_string_na(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL in every text column becomes 'NA'."""
    return fill_string(_typed(spark, data_dir), "NA")


def txns_fill_state_na(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL state alone becomes 'NA'."""
    return fill_string(_typed(spark, data_dir), "NA", ["state"])


def txns_monthly_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals per category of the typed extract."""
    return monthly_category_totals(_typed(spark, data_dir))


def txns_inferred_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless transaction text files letting Spark infer the column types,
    then name the columns as declared."""
    inferred = csv_scan_infer(spark, path, header=False)
    return inferred.toDF(*TXNS_COLUMNS)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their names.

TYPED_TXNS_SQL = (
    "typed AS (SELECT CASE WHEN regexp_full_match(txnno, '[+-]?[0-9]+') THEN try_cast(txnno AS INTEGER) END"
    " AS txnno, txndate, CASE WHEN regexp_full_match(custno, '[+-]?[0-9]+') THEN try_cast(custno AS INTEGER)"
    " END AS custno, CASE WHEN regexp_full_match(amount, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
    " THEN try_cast(amount AS DOUBLE) END AS amount, category, product, city, state, spendby FROM txns)")

TXNS_TYPED_LOAD_SQL = f"WITH {TYPED_TXNS_SQL} SELECT * FROM typed"

TXNS_MAX_TXNNO_SQL = f"WITH {TYPED_TXNS_SQL} SELECT CAST(max(txnno) AS BIGINT) AS max_txnno FROM typed"

TXNS_DENSE_INDEX_SQL = (
    f"WITH {TYPED_TXNS_SQL} SELECT *, row_number() OVER (ORDER BY "
    + ", ".join(f"{c} ASC NULLS LAST" for c in TXNS_COLUMNS) + ") - 1 AS index FROM typed")

_FILLED_NUMBERS = ("coalesce(txnno, 0) AS txnno", "coalesce(custno, 0) AS custno",
                   "CASE WHEN amount IS NULL OR isnan(amount) THEN 0 ELSE amount END AS amount")

TXNS_FILL_DEFAULTS_SQL = (
    f"WITH {TYPED_TXNS_SQL} SELECT {_FILLED_NUMBERS[0]}, coalesce(txndate, 'NA') AS txndate, "
    f"{_FILLED_NUMBERS[1]}, {_FILLED_NUMBERS[2]}, "
    + ", ".join(f"coalesce({c}, 'NA') AS {c}" for c in TXNS_COLUMNS[4:]) + " FROM typed")

TXNS_FILL_NUMERIC_ZERO_SQL = (
    f"WITH {TYPED_TXNS_SQL} SELECT {_FILLED_NUMBERS[0]}, txndate, {_FILLED_NUMBERS[1]}, "
    f"{_FILLED_NUMBERS[2]}, " + ", ".join(TXNS_COLUMNS[4:]) + " FROM typed")

TXNS_FILL_CUSTNO_ZERO_SQL = (f"WITH {TYPED_TXNS_SQL} SELECT * REPLACE (coalesce(custno, 0) AS custno) "
                             "FROM typed")

TXNS_FILL_STRING_NA_SQL = (
    f"WITH {TYPED_TXNS_SQL} SELECT txnno, coalesce(txndate, 'NA') AS txndate, custno, amount, "
    + ", ".join(f"coalesce({c}, 'NA') AS {c}" for c in TXNS_COLUMNS[4:]) + " FROM typed")

TXNS_FILL_STATE_NA_SQL = (f"WITH {TYPED_TXNS_SQL} SELECT * REPLACE (coalesce(state, 'NA') AS state) "
                          "FROM typed")

TXNS_MONTHLY_CATEGORY_TOTALS_SQL = (
    f"WITH {TYPED_TXNS_SQL} SELECT CASE WHEN regexp_full_match(txndate, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')"
    " THEN strftime(try_strptime(txndate, '%m-%d-%Y'), '%Y-%m') END AS month, category, count(*) AS rows,"
    " sum(amount) AS total_amount, count(DISTINCT custno) AS customers FROM typed GROUP BY 1, 2")
