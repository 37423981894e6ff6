"""Catalog tables addressed by qualified ``database.table`` names."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from custpulse.session import checkpoint_root


def _split(qualified: str) -> tuple[str, str]:
    database, _, table = qualified.rpartition(".")
    if not database:
        raise ValueError(f"expected database.table, got {qualified!r}")
    return database, table


def register_table(spark: SparkSession, qualified: str, location: str,
                   database_location: str, fmt: str = "parquet") -> None:
    """Register the files at ``location`` as external table ``qualified``.

    The database is created at ``database_location`` when missing. Re-registering
    points the table at ``location`` again.
    """
    database, _ = _split(qualified)
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:db) LOCATION :loc",
              args={"db": database, "loc": database_location})
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:t)", args={"t": qualified})
    spark.sql(f"CREATE TABLE IDENTIFIER(:t) USING {fmt} LOCATION :loc",
              args={"t": qualified, "loc": location})


def table_scan_sql(spark: SparkSession, qualified: str) -> DataFrame:
    """All rows of a catalog table, resolved through its qualified name."""
    return spark.sql("SELECT * FROM IDENTIFIER(:t)", args={"t": qualified})


def table_row_count(spark: SparkSession, qualified: str) -> DataFrame:
    """One row: row_count of a catalog table."""
    return spark.sql("SELECT count(*) AS row_count FROM IDENTIFIER(:t)", args={"t": qualified})


def table_append(df: DataFrame, qualified: str, fmt: str = "parquet") -> None:
    """Append rows to a catalog table (created on first use), columns matched by name."""
    df.write.format(fmt).mode("append").saveAsTable(qualified)


def bucketed(df: DataFrame, keys: list[str], purpose: str) -> DataFrame:
    """``df`` stored once in buckets of ``keys`` below the shared checkpoint folder: joins on
    these read it as it lies, without a shuffle. The catalog entry by which Spark learns of
    the buckets is only needed to open the table, and goes again; the files stay."""
    spark, name = df.sparkSession, f"{purpose}_{uuid.uuid4().hex[:12]}"
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(n, *keys).write.bucketBy(n, *keys).sortBy(*keys)
     .option("path", f"{checkpoint_root(spark)}/staged/{name}").saveAsTable(name))
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table
