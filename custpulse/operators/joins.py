"""Joins of a large fact table with a dimension.

The dimension is broadcast only after its size has been checked against a row bound;
beyond the bound the join shuffles both sides, and keys that are hot on the fact side
are salted so that no single task receives all of their rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# A full profile row is a few hundred bytes (often less once unused columns are
# pruned), so this bound keeps a broadcast under about 60 MB per executor.
DEFAULT_MAX_BROADCAST_ROWS = 100_000
DEFAULT_SALT_BUCKETS = 32
DEFAULT_HOT_KEY_ROWS = 100_000
DEFAULT_MAX_HOT_KEYS = 1_000


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads no more than max_rows + 1."""
    return df.limit(max_rows + 1).count() <= max_rows


def hot_keys(df: DataFrame, key: str, min_rows: int, max_keys: int) -> DataFrame:
    """The at most ``max_keys`` most frequent non-NULL keys with ``min_rows`` rows or
    more. The count is a partial aggregate, so only distinct keys are shuffled."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return (counts.where(F.col("_n") >= min_rows)
            .orderBy(F.desc("_n")).limit(max_keys).select(key))


def _salted(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, salt_buckets: int,
            hot_key_rows: int, max_hot_keys: int) -> tuple[DataFrame, DataFrame, Column]:
    """Both sides with a salt, and their join condition.

    Rows of a hot key get a salt from a hash of the whole row, and the dimension rows of
    that key are repeated once per salt. Rows without a key match nothing and are spread
    in the same way. Other keys keep salt 0. The hot-key list is bounded by
    ``max_hot_keys`` rows, so broadcasting it is safe.
    """
    hot = F.broadcast(hot_keys(fact, fact_key, hot_key_rows, max_hot_keys)
                      .withColumn("_hot", F.lit(True)))
    spread = F.coalesce(F.col("_hot"), F.col(fact_key).isNull())
    salted_fact = (fact.join(hot, fact_key, "left")
                   .withColumn("_fsalt", F.when(spread, F.pmod(F.xxhash64(*fact.columns), F.lit(salt_buckets)))
                               .otherwise(F.lit(0)))
                   .drop("_hot"))
    salted_dim = (dim.join(hot.withColumnRenamed(fact_key, dim_key), dim_key, "left")
                  .withColumn("_dsalt", F.explode(
                      F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
                      .otherwise(F.array(F.lit(0)))))
                  .drop("_hot"))
    cond = ((salted_fact[fact_key] == salted_dim[dim_key])
            & (salted_fact["_fsalt"] == salted_dim["_dsalt"]))
    return salted_fact, salted_dim, cond


def salted_left_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, *,
                     salt_buckets: int = DEFAULT_SALT_BUCKETS,
                     hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
                     max_hot_keys: int = DEFAULT_MAX_HOT_KEYS) -> DataFrame:
    """Shuffled left outer equi-join that spreads hot fact keys over ``salt_buckets``."""
    left, right, cond = _salted(fact, dim, fact_key, dim_key, salt_buckets, hot_key_rows, max_hot_keys)
    return left.join(right, cond, "left").drop("_fsalt", "_dsalt")


def left_join_dimension(fact: DataFrame, dim: DataFrame, fact_key: Column, dim_key: str, *,
                        max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                        salt_buckets: int = DEFAULT_SALT_BUCKETS,
                        hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Left outer join of ``fact`` to ``dim`` on ``fact_key == dim[dim_key]``.

    Every fact row is kept; a fact row matching k dimension rows appears k times.
    The dimension key column is dropped from the result. Broadcast when the dimension
    holds at most ``max_broadcast_rows`` rows, else a salted shuffle join.
    """
    fk = "_fact_key"
    keyed = fact.withColumn(fk, fact_key)
    if fits_broadcast(dim, max_broadcast_rows):
        joined = keyed.join(F.broadcast(dim), keyed[fk] == dim[dim_key], "left")
    else:
        joined = salted_left_join(keyed, dim, fk, dim_key, salt_buckets=salt_buckets,
                                  hot_key_rows=hot_key_rows)
    return joined.drop(fk).drop(dim_key)


def match_keys(rows: DataFrame, keys: DataFrame, key: str, how: str, *,
               max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
               salt_buckets: int = DEFAULT_SALT_BUCKETS,
               hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """``rows`` whose key is ('left_semi') or isn't ('left_anti') in the first column of
    ``keys``. NULL equals no key. A short key list is broadcast; otherwise both sides are
    shuffled, with hot and missing keys of ``rows`` spread over several tasks."""
    known = keys.select(F.col(keys.columns[0]).alias("_known")).where(F.col("_known").isNotNull())
    if fits_broadcast(known, max_broadcast_rows):
        return rows.join(F.broadcast(known.distinct()), F.col(key) == F.col("_known"), how)
    left, right, cond = _salted(rows, known.distinct(), key, "_known", salt_buckets, hot_key_rows,
                                DEFAULT_MAX_HOT_KEYS)
    return left.join(right, cond, how).select(*rows.columns)


def anti_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left rows whose key equals no right key; NULL keys never match, so they stay."""
    return match_keys(left, right.select(key), key, "left_anti")


def filter_in(df: DataFrame, column: str, keys: DataFrame | list) -> DataFrame:
    """Rows whose key is among ``keys`` (a list of literals or a one-column table).

    A NULL key never passes and an empty list keeps nothing.
    """
    if isinstance(keys, list):
        return df.where(F.col(column).isin(keys)) if keys else df.limit(0)
    return match_keys(df, keys, column, "left_semi")
