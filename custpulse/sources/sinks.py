"""Writers: JSON Lines folders and day-partitioned folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_json_lines(df: DataFrame, path: str, files: int | None = None) -> None:
    """Replace the folder ``path`` with JSON Lines part files, one object per row.

    Arrays and structs are kept, NULL fields are left out of their line. By default
    every task writes its own part file; ``files`` repartitions to that many files
    first (a shuffle spread over ``files`` tasks, unlike a coalesce that would also
    squeeze the upstream aggregation into them).
    """
    out = df.repartition(files) if files else df
    out.write.mode("overwrite").option("ignoreNullFields", "true").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a JSON Lines folder with a declared schema (no inference pass)."""
    return spark.read.schema(schema).json(path)


def write_partitioned_by_day(df: DataFrame, path: str, day_col: str = "activity_day",
                             fmt: str = "parquet", other_days: str = "keep") -> None:
    """Write ``df`` under ``path`` partitioned by ``day_col``.

    Only the day partitions present in ``df`` are replaced (dynamic partition
    overwrite); other days stay untouched, so one day can be rewritten alone. With
    ``other_days="replace"`` the whole folder is replaced instead. Rows are
    clustered by day before the write, large days split over several tasks by
    adaptive execution, so each day gets few, large files.
    """
    mode = "static" if other_days == "replace" else "dynamic"
    (df.hint("rebalance", day_col).write.mode("overwrite").option("partitionOverwriteMode", mode)
     .partitionBy(day_col).format(fmt).save(path))
