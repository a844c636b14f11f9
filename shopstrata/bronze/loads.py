"""Shared bronze load steps: ingestion timestamps, table writes, quarantine and reporting."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shopstrata.functions.text import quoted_column
from shopstrata.operators.joins import union_all
from shopstrata.runtime import create_small_dataframe
from shopstrata.sources.csv_files import CORRUPT_RECORD_COLUMN
from shopstrata.sources.lakehouse import BRONZE, Lakehouse

log = logging.getLogger(__name__)

INGESTED_AT = "_ingested_at"


@dataclass(frozen=True)
class LoadResult:
    """The result of one load: 'written', 'ignored' because of the save mode, or 'failed'."""

    table: str
    outcome: str
    rows: int = 0
    quarantined: int = 0
    skipped: int = 0
    error: str | None = None


def with_ingestion_timestamp(rows: DataFrame) -> DataFrame:
    return rows.withColumn(INGESTED_AT, F.current_timestamp())


def get_quarantine_table_name(table: str) -> str:
    return f"{table}_quarantine"


def load_rows(
    lake: Lakehouse, table: str, rows: DataFrame, mode: str = "overwrite"
) -> LoadResult:
    """Add the ingestion timestamp and write to a bronze table with the given Spark save mode."""
    write_result = lake.write(BRONZE, table, with_ingestion_timestamp(rows), mode=mode)
    return LoadResult(
        table, "ignored" if write_result.ignored else "written", write_result.rows
    )


def write_quarantine(
    lake: Lakehouse, table: str, rejected_df: DataFrame, rejected_count: int, mode: str
) -> None:
    """Write a load's rejected rows to the quarantine table.

    If no rows were rejected, the source is not rescanned and any stale quarantine table is
    truncated, except in append mode.
    """
    quarantine_table = get_quarantine_table_name(table)
    if rejected_count:
        load_rows(
            lake,
            quarantine_table,
            rejected_df,
            "append" if mode == "append" else "overwrite",
        )
    elif mode != "append" and lake.exists(BRONZE, quarantine_table):
        load_rows(lake, quarantine_table, rejected_df.limit(0))


def load_records(
    lake: Lakehouse, table: str, records: DataFrame, mode: str = "overwrite"
) -> LoadResult:
    """Write parsed records to bronze, quarantining those with ``CORRUPT_RECORD_COLUMN`` set."""
    if CORRUPT_RECORD_COLUMN not in records.columns:
        return load_rows(lake, table, records, mode)
    observation = Observation()
    observed_df = records.observe(
        observation, F.count(CORRUPT_RECORD_COLUMN).alias("unreadable")
    )
    result = load_rows(
        lake,
        table,
        observed_df.filter(F.isnull(CORRUPT_RECORD_COLUMN)).drop(CORRUPT_RECORD_COLUMN),
        mode,
    )
    if result.outcome == "ignored":
        return result
    # Spark validates only the fields that survive column pruning; readable_fields uses them all.
    fields = [
        quoted_column(name) for name in records.columns if name != CORRUPT_RECORD_COLUMN
    ]
    rejected_df = records.filter(F.isnotnull(CORRUPT_RECORD_COLUMN)).select(
        F.col(CORRUPT_RECORD_COLUMN).alias("raw_line"),
        F.lit("malformed").alias("reason"),
        F.to_json(F.struct(*fields)).alias("readable_fields"),
        F.col("_metadata.file_path").alias("source_file"),
    )
    rejected_count = observation.get["unreadable"]
    write_quarantine(lake, table, rejected_df, rejected_count, mode)
    return LoadResult(table, result.outcome, result.rows, rejected_count)


def try_load(table: str, load_fn: Callable[[], LoadResult]) -> LoadResult:
    """Run a load, returning a failed result instead of raising so that other loads can continue."""
    try:
        return load_fn()
    except Exception as error:
        message = f"{type(error).__name__}: {error}".split("\n\tat ")[0]
        log.warning("Loading %s failed: %s", table, message)
        return LoadResult(table, "failed", error=message)


def load_batches(
    lake: Lakehouse, table: str, batches: Iterable[tuple[DataFrame, str]]
) -> DataFrame:
    """Load batches into a table sequentially, each with its own save mode, continuing on failure.

    Return a report of each load's outcome, rows written and the resulting table row count.
    """
    report = []
    for load_no, (rows, mode) in enumerate(batches, start=1):
        result = try_load(table, partial(load_rows, lake, table, rows, mode))
        table_row_count = (
            lake.read(BRONZE, table).count() if lake.exists(BRONZE, table) else 0
        )
        report.append((load_no, mode, result.outcome, result.rows, table_row_count))
    schema = "load_no int, save_mode string, outcome string, rows_written bigint, table_rows bigint"
    return create_small_dataframe(lake.spark, report, schema)


def read_with_quarantined(lake: Lakehouse, table: str) -> DataFrame:
    """Return all source records with a ``status``: 'loaded' (parsed) or 'quarantined' (raw text)."""
    loaded_df = lake.read(BRONZE, table).drop(INGESTED_AT)
    dfs = [loaded_df.selectExpr("'loaded' AS status", "*", "string(NULL) AS raw_line")]
    if lake.exists(BRONZE, get_quarantine_table_name(table)):
        quarantined_df = lake.read(BRONZE, get_quarantine_table_name(table))
        dfs.append(quarantined_df.selectExpr("'quarantined' AS status", "raw_line"))
    return union_all(dfs)
