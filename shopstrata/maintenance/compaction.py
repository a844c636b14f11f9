"""Compact the small files produced by frequent appends, without changing the data."""

from __future__ import annotations

import logging
import math
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shopstrata.operators.joins import union_all
from shopstrata.runtime import session_settings, create_small_dataframe
from shopstrata.sources.lakehouse import NULL_PARTITION, Lakehouse
from shopstrata.sources.listing import list_files

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20

# Compaction reduces the total size, so the first pass may still leave too many files.
_MAX_PASSES = 3

# Each partition adds a scan to the query plan, so partitions are rewritten in batches.
_PARTITIONS_PER_REWRITE = 100


def file_sizes(lake: Lakehouse, layer: str, table: str) -> DataFrame:
    """Return ``files``, ``bytes`` and ``largest`` per ``partition`` ('' if unpartitioned)."""
    escaped_value = F.regexp_extract(F.expr("steps[0]"), "=(.*)", 1)
    partition = F.url_decode(F.replace(escaped_value, F.lit("+"), F.lit("%2B"))).alias(
        "partition"
    )
    return (
        list_files(lake.spark, lake.data_path(layer, table))
        .groupBy(partition)
        .agg(
            *map(
                F.expr,
                ("count(*) AS files", "sum(bytes) AS bytes", "max(bytes) AS largest"),
            )
        )
    )


def _find_partitions_to_compact(stats_df: DataFrame, target_bytes: int) -> list[Row]:
    """Return file statistics for partitions with too many files or an oversized file."""
    to_compact_df = stats_df.filter(
        f"files > 1 + 2 * bytes / {target_bytes} OR largest > 2L * {target_bytes}"
    )
    return sorted(to_compact_df.collect())


def _partition_name(column: str | None) -> Column:
    return (
        F.coalesce(F.col(column).cast("string"), F.lit(NULL_PARTITION))
        if column
        else F.lit("")
    )


def _repartition_by_file_count(
    rows: DataFrame, column: str | None, wanted: dict[str, int]
) -> DataFrame:
    """Distribute each partition's rows round-robin across dedicated tasks to balance file sizes."""
    task_offsets = accumulate(wanted.values(), initial=0)
    task_ranges_df = create_small_dataframe(
        rows.sparkSession,
        zip(wanted, wanted.values(), task_offsets),
        "_partition string, _tasks int, _first_task int",
    )
    task_id = F.expr("_first_task + int(_turn % _tasks)")
    round_robin_index = F.monotonically_increasing_id() + F.spark_partition_id()
    return (
        rows.withColumns(
            {"_partition": _partition_name(column), "_turn": round_robin_index}
        )
        .join(task_ranges_df, "_partition", "left")
        .repartitionById(sum(wanted.values()), task_id)
        .drop("_turn", *task_ranges_df.columns)
    )


def _scan_partitions_separately(
    rows: DataFrame, column: str | None, partitions: list[str]
) -> DataFrame:
    """Scan ``partitions`` separately so that each task reads files from only one partition."""
    return union_all(
        rows.filter(_partition_name(column) == name) for name in partitions
    )


def _file_merge_settings(target_bytes: int) -> dict[str, int]:
    """Return Spark settings to read up to ``target_bytes`` per task and write without sorting."""
    return {
        "spark.sql.files.maxPartitionBytes": target_bytes,
        "spark.sql.files.openCostInBytes": 0,
        "spark.sql.files.minPartitionNum": 1,
        # Without an extra writer, a task sorts by partition even when writing a single partition.
        "spark.sql.maxConcurrentOutputFileWriters": 2,
    }


def _compact_partitions(
    lake: Lakehouse,
    layer: str,
    table: str,
    partition_stats: list[Row],
    target_bytes: int,
) -> None:
    """Compact partitions, shuffling only those with an oversized file that must be split."""
    table_df = lake.read(layer, table)
    column = lake.state(layer, table).partition_by
    partitions = [row.partition for row in partition_stats]
    oversized = [row for row in partition_stats if row.largest > 2 * target_bytes]
    target_file_counts = {
        row.partition: math.ceil(row.bytes / target_bytes) for row in oversized
    }
    dfs = []
    if partitions_to_merge := [
        name for name in partitions if name not in target_file_counts
    ]:
        dfs.append(_scan_partitions_separately(table_df, column, partitions_to_merge))
    if target_file_counts:
        to_split_df = table_df.filter(_partition_name(column).isin(*target_file_counts))
        dfs.append(_repartition_by_file_count(to_split_df, column, target_file_counts))
    compacted_df = union_all(dfs)
    layout = partial(_scan_partitions_separately, column=column, partitions=partitions)
    with session_settings(lake.spark, _file_merge_settings(target_bytes)):
        lake.rewrite(
            layer,
            table,
            compacted_df,
            partitions if column else None,
            same_rows=True,
            layout=layout,
        )


def compact_table(
    lake: Lakehouse, layer: str, table: str, target_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Rewrite partitions whose file sizes are far from ``target_bytes`` and return their names.

    A partition is skipped if its files average at least half the target size (allowing for one
    extra file) and none exceeds twice the target. Readers always see the same rows, even after an
    interruption, and downstream tables do not become stale. The session's scan split settings are
    temporarily overridden, so compact only one table at a time per session.
    """
    if lake.files.exists(f"{lake.data_path(layer, table)}/_spark_metadata"):
        raise ValueError(
            f"The files of {table} are listed in a stream's log and must stay."
        )
    lake.finish_rewrite(layer, table)
    rewritten: set[str] = set()
    for _ in range(_MAX_PASSES):
        to_compact = _find_partitions_to_compact(
            file_sizes(lake, layer, table), target_bytes
        )
        if not to_compact:
            break
        log.info("Compacting %d partitions of %s", len(to_compact), table)
        for offset in range(0, len(to_compact), _PARTITIONS_PER_REWRITE):
            batch = to_compact[offset : offset + _PARTITIONS_PER_REWRITE]
            _compact_partitions(lake, layer, table, batch, target_bytes)
        rewritten.update(row.partition for row in to_compact)
    return sorted(rewritten)
