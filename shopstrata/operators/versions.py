"""Deduplicate repeated and versioned rows to one row per key.

The batch operators use aggregates rather than windows: any number of duplicates is combined before
the shuffle, and unused columns are pruned at the scan.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_records(
    rows: DataFrame, *keys: str, version: str = "exported_at"
) -> DataFrame:
    """Return the full row with the highest ``version`` for each key, preserving its nulls.

    Adds ``first_<version>``, the key's lowest version, and ``source_rows``, the number of input
    rows for the key.
    """
    value_cols = [name for name in rows.columns if name not in (*keys, version)]
    return rows.groupBy(*keys).agg(
        *(F.expr(f"max_by(`{name}`, {version}) AS `{name}`") for name in value_cols),
        F.expr(f"max({version}) AS {version}"),
        F.expr(f"min({version}) AS first_{version}"),
        F.expr("count(*) AS source_rows"),
    )


def thin_copies(rows: DataFrame) -> DataFrame:
    """Drop exact duplicates within each Arrow batch, without a shuffle or any state.

    On a stream, ``dropDuplicates`` shuffles every duplicate to the task that holds its key. Running
    this first limits that to one copy per batch of a few thousand rows.
    """

    def distinct_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return rows.mapInArrow(distinct_rows, rows.schema.toNullable())


def deduplicate_with_count(rows: DataFrame, *keys: str) -> DataFrame:
    """Return one row per key, with the input row count in ``source_rows``.

    Assumes that rows with the same key are exact duplicates.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(
        *(F.expr(f"any_value(`{name}`) AS `{name}`") for name in value_cols),
        F.expr("count(*) AS source_rows"),
    )
