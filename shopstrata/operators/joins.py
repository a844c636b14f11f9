"""Many-to-one joins that split skewed keys across tasks."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Session config key for the maximum measured size that ``broadcast_if_small`` will broadcast.
MAX_BROADCAST_SETTING = "spark.shopstrata.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 32 << 20


def lookup_join(
    df: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to a lookup ``table`` with few rows per key.

    Spark broadcasts the table if it is under the broadcast threshold. Otherwise it shuffles both
    sides and AQE splits the skewed partitions of ``df``, but only when each side reads directly
    from a shuffle introduced by the join. A table just deduplicated on the same key needs no such
    shuffle, so the hot key would stay in one task. Adding a join column derived from the key forces
    both shuffles without changing which rows match.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_is_null = F.isnull(keys[0])
    left, right = (side.withColumn("_key_is_null", key_is_null) for side in (df, table))
    return left.join(right, [*keys, "_key_is_null"], how).drop("_key_is_null")


def broadcast_if_small(table: DataFrame, row_bytes: Column) -> DataFrame:
    """Add a hint to a materialized ``table`` for joining to much wider rows, such as full texts.

    Uses a broadcast join if the sum of ``row_bytes`` is within the session limit. Otherwise uses a
    shuffle hash join, which shuffles the wide rows but avoids sorting them.
    """
    max_bytes = table.sparkSession.conf.get(
        MAX_BROADCAST_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES)
    )
    size_bytes = table.agg(F.sum(row_bytes)).first()[0] or 0
    return table.hint("broadcast" if size_bytes <= int(max_bytes) else "shuffle_hash")


def flag_key_exists(
    df: DataFrame, table: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's ``key`` exists in ``table``."""
    existing_keys = table.select(key).distinct().withColumn(flag_col, F.lit(True))
    return lookup_join(df, existing_keys, key).withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
