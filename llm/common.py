"""Shared pieces: staging in shared storage, Arrow helpers and running totals."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.window import Window

from custpulse.session import checkpoint_root

#: Stands for a missing document id: such rows count as one document before all others.
NO_ID = -(1 << 63)
ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as compressed Parquet below the shared checkpoint folder and
    read back: later steps see the same rows, read only the columns they use, and
    survive the loss of executors. The folder's clean-up policy removes old runs."""
    path = f"{checkpoint_root(df.sparkSession)}/llm/{purpose}-{uuid.uuid4().hex[:12]}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; all other characters as they are."""
    return F.translate(text, ASCII_UPPER, ASCII_LOWER)


def id_key(column: str) -> Column:
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID))


def real_id(column: str) -> Column:
    """What :func:`id_key` was made from."""
    return F.when(F.col(column) != NO_ID, F.col(column))


def map_rows(df: DataFrame, schema: str, convert: Callable[[dict], dict], keep: bool = False,
             part_bytes: int = 16 << 20) -> DataFrame:
    """Run ``convert`` on the columns of each Arrow batch (a dict of Python lists) and
    return the columns it makes (lists or arrays, named as in ``schema``).

    With ``keep`` the new columns are appended to those of ``df``, and ``convert``
    gets only the columns whose names begin with an underscore. ``convert`` sees about
    ``part_bytes`` at once, so a task's memory doesn't depend on the length of texts."""
    made_type = T._parse_datatype_string(schema)
    target = pa.schema([(f.name, to_arrow_type(f.dataType)) for f in made_type])
    used = [c for c in df.columns if c.startswith("_")] if keep else df.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, min(2000, int(batch.num_rows * part_bytes / max(batch.nbytes, 1)) + 1))
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                made = convert(part.select(used).to_pydict())
                arrays = [pa.array(made[f.name], f.type) for f in target]
                if keep:
                    yield pa.RecordBatch.from_arrays([*part.columns, *arrays],
                                                     names=[*part.schema.names, *target.names])
                else:
                    yield pa.RecordBatch.from_arrays(arrays, schema=target)

    return df.mapInArrow(run, T.StructType([*df.schema, *made_type]) if keep else made_type)


def add_columns(df: DataFrame, column: str, schema: str, convert: Callable[[list], dict], keep: bool = True,
                part_bytes: int = 16 << 20) -> DataFrame:
    """``df`` with the columns of ``schema`` that ``convert`` makes from the values of
    ``column``; they replace columns of the same names. Without ``keep``, ``column`` itself
    isn't returned. Columns are told apart by their places, so no name can clash, and
    ``convert`` sees about ``part_bytes`` at once."""
    made_type = T._parse_datatype_string(schema)
    target = pa.schema([(f.name, to_arrow_type(f.dataType)) for f in made_type])
    source = df.columns.index(column)
    rest = [i for i, c in enumerate(df.columns) if c not in made_type.names and (keep or i != source)]
    out = T.StructType([*(df.schema[i] for i in rest), *made_type])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, min(2000, int(batch.num_rows * part_bytes / max(batch.nbytes, 1)) + 1))
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                made = convert(part.column(source).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(i) for i in rest), *(pa.array(made[f.name], f.type) for f in target)],
                    names=out.names)

    return df.mapInArrow(run, out)


def running_total(df: DataFrame, order: list[str], value: str, out: str) -> DataFrame:
    """Append ``out``: the sum of ``value`` over all rows that come before in ``order``.

    Rows are range-partitioned, so no task sees more than its share; ``order`` should
    end with a unique column, which also splits large groups of ties. Each partition is
    summed as a stream, and one total per partition becomes its start."""
    schema = T.StructType([*df.schema, T.StructField(out, T.LongType()), T.StructField("_part", T.IntegerType())])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = 0, TaskContext.get().partitionId()
        for batch in batches:
            n = batch.column(value).to_numpy(zero_copy_only=False).astype("int64")
            before = total + n.cumsum() - n
            total += int(n.sum())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(before, pa.int64()), pa.array([part] * len(n), pa.int32())],
                names=[*batch.schema.names, out, "_part"])

    placed = df.repartitionByRange(shuffle_partitions(df), *order).sortWithinPartitions(*order)
    summed = staged(placed.mapInArrow(add_up, schema), "running-total")
    # One row for each partition: small, whatever the size of the table.
    starts = (summed.groupBy("_part").agg(F.sum(value).alias("_sum"))
              .select(F.col("_part").alias("_p"),
                      F.coalesce(F.sum("_sum").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                                 F.lit(0)).alias("_start")))
    return (summed.join(F.broadcast(starts), F.col("_part") == F.col("_p"))
            .withColumn(out, F.col(out) + F.col("_start")).select(*df.columns, out))
