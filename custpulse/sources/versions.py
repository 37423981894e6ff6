"""Tables that are replaced as a whole without ever being incomplete.

Such a table is a folder with one sub-folder per version. A new version is written beside
the old ones and counts from the moment its write has finished, so a run that stops midway
leaves the table as it was, and a reader keeps the version it began with. Old versions
stay until the storage's clean-up policy removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custpulse.session import path_exists


def _versions(spark: SparkSession, table: str) -> list[int]:
    if not path_exists(spark, table):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [str(s.getPath().getName()) for s in fs.listStatus(path)]
    return sorted(int(n[1:]) for n in names if n[:1] == "v" and n[1:].isdigit())


def latest_version(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest completely written version, or None when there is none yet."""
    for n in reversed(_versions(spark, table)):
        if path_exists(spark, f"{table}/v{n}/_SUCCESS"):
            return spark.read.parquet(f"{table}/v{n}")
    return None


def replace_table(rows: DataFrame, table: str) -> DataFrame:
    """Make ``rows``, which may read the table itself, its new content and return it."""
    spark = rows.sparkSession
    path = f"{table}/v{max(_versions(spark, table), default=0) + 1}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
