"""Top-k, mode, row number and running total operators that avoid moving a group into one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.runtime import checkpointed, create_small_dataframe


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key, numbered by ``rank_no``. ``order_by`` must break all ties.

    Spark limits each input partition to ``k`` rows per key before the shuffle (for k up to 1000).
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(f"rank_no <= {k}")


def most_frequent(value: str, count: str) -> Column:
    """Aggregate pre-counted values to their non-null mode, resolving ties to the smallest value."""
    return F.expr(
        f"min_by({value}, (-{count}, {value})) FILTER (WHERE {value} IS NOT NULL)"
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global row number starting at 1, using a range-partitioned sort.

    Checkpointing fixes each row's partition and ID, so per-partition counts are enough to convert
    the IDs to consecutive row numbers.
    """
    id_cols = {
        "_run": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_df = checkpointed(df.orderBy(*order_by).withColumns(id_cols))
    partition_stats = sorted(
        sorted_df.groupBy("_run").agg(F.count("*"), F.min("_place")).collect()
    )
    start_numbers = accumulate(
        (row_count for _, row_count, _ in partition_stats), initial=1
    )
    offsets = create_small_dataframe(
        df.sparkSession,
        [
            (pid, start - min_id)
            for (pid, _, min_id), start in zip(partition_stats, start_numbers)
        ],
        "_run int, _shift bigint",
    )
    return (
        sorted_df.join(F.broadcast(offsets), "_run")
        .withColumn(output_col, F.expr("_place + _shift"))
        .drop("_run", "_place", "_shift")
    )


def with_offset_value(
    df: DataFrame, key: str, row_number_col: str, offset: int, value: Column
) -> DataFrame:
    """Add ``value`` from the row with the same ``key`` whose row number is greater by ``offset``.

    On the output of ``number_rows``, this implements ``lead`` and ``lag`` as a skew-free self-join.
    """
    shifted = df.select(
        (F.col(row_number_col) - offset).alias(row_number_col), key, value
    )
    return df.join(shifted, [row_number_col, key], "left")


def with_range_id(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition about evenly by ``order_by`` and add the partition ID as ``_range``."""
    partitioned = df.repartitionByRange(*order_by)
    return checkpointed(partitioned.withColumn("_range", F.spark_partition_id()))


def running_total(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of the non-null ``value_col``. ``order_by`` must break all ties.

    Each range partition is summed independently. Only the partition totals go to a single task.
    """
    partitioned = with_range_id(df, order_by)
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = partitioned.groupBy("_range").agg(
        F.sum(F.sum(value_col)).over(preceding_window).alias("_start")
    )
    local_cumsum = F.sum(value_col).over(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    return (
        partitioned.join(F.broadcast(offsets), "_range")
        .withColumn(output_col, F.zeroifnull("_start") + local_cumsum)
        .drop("_range", "_start")
    )
