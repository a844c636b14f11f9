"""Detect hot keys and process them separately to handle data skew.

A window per key costs one shuffle and one sort, but puts all of a key's rows into one task. A plan
that splits keys across tasks costs several shuffles. Nearly all keys are small, so hot keys are
detected first with a count over only the key columns, and only their rows use the costlier plan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.runtime import shuffle_partitions

Transform = Callable[[DataFrame], DataFrame]

# Spark config key for the row count at or below which a key is never worth splitting.
MIN_HOT_ROWS_SETTING = "spark.shopstrata.minHotRows"
DEFAULT_MIN_HOT_ROWS = 20_000

_BUCKETS_PER_TASK = 64


def hot_key_test(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Build a predicate matching hot keys, or return None if there are none.

    A key is hot if its row count exceeds both the average per shuffle partition and the configured
    minimum. Keys are counted in hash buckets, so the predicate also matches the few other keys
    that share a hot bucket. There are always fewer hot buckets than partitions.
    """
    spark = df.sparkSession
    num_partitions = shuffle_partitions(spark)
    min_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))
    bucket = F.pmod(F.xxhash64(*keys), num_partitions * _BUCKETS_PER_TASK)
    bucket_counts = df.groupBy(bucket.alias("bucket")).count()
    avg_rows = bucket_counts.select(F.sum("count") / num_partitions).scalar()
    hot_buckets = bucket_counts.filter(
        F.col("count") > F.greatest(avg_rows, F.lit(min_rows))
    ).collect()
    return bucket.isin([row.bucket for row in hot_buckets]) if hot_buckets else None


def apply_with_skew_handling(
    df: DataFrame,
    keys: Sequence[str],
    *,
    whole: Transform,
    split: Transform,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Apply ``whole`` to rows with non-skewed keys and ``split`` to rows with hot keys.

    Both transforms must give the same result for a key and process each key independently.
    If ``df`` is expensive to compute and has no null keys, pass its raw input as ``counted``.
    Hot keys are then detected from that input, reading only the key columns.
    """
    is_hot = hot_key_test(
        df if counted is None else counted.select(*keys).dropna(), keys
    )
    if is_hot is None:
        return whole(df)
    return whole(df.filter(~is_hot)).unionByName(split(df.filter(is_hot)))
