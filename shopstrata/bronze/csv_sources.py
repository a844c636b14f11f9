"""Ingest the marketplace and retail CSV exports. A failed source does not block the others."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shopstrata.bronze.loads import LoadResult, try_load, load_records
from shopstrata.config import CsvGroup, CsvSource
from shopstrata.runtime import map_concurrently, create_small_dataframe
from shopstrata.sources.csv_files import read_csv
from shopstrata.sources.lakehouse import Lakehouse
from shopstrata.sources.listing import folder_manifest

_SKIP_REASONS = {"unmapped": "no_mapping", "no_csv": "no_csv"}


class SourceOutcome(NamedTuple):
    """One row of the ingestion report; ``status`` is 'ok', 'skipped' or 'failed'."""

    source_group: str
    source_name: str
    status: str
    reason: str | None = None
    row_count: int | None = None
    error_text: str | None = None
    bronze_table: str | None = None
    quarantined_rows: int | None = None

    @classmethod
    def of(cls, group: str, name: str, result: LoadResult) -> SourceOutcome:
        if result.outcome == "failed":
            return cls(group, name, "failed", "load_error", error_text=result.error)
        if result.outcome == "ignored":
            return cls(
                group, name, "skipped", "table_exists", bronze_table=result.table
            )
        return cls(
            group, name, "ok", None, result.rows, None, result.table, result.quarantined
        )


def build_ingestion_report(
    spark: SparkSession, outcomes: Iterable[SourceOutcome]
) -> DataFrame:
    return create_small_dataframe(
        spark,
        outcomes,
        "source_group string, source_name string, status string, reason string, "
        "row_count bigint, error_text string, bronze_table string, quarantined_rows bigint",
    )


def ingest_csv(
    lake: Lakehouse, path: str, source: CsvSource, mode: str = "overwrite"
) -> LoadResult:
    """Load one CSV export into the source's bronze table with sanitized column names."""
    records = read_csv(
        lake.spark,
        path,
        source.schema,
        multiline=source.multiline,
        keep_empty_text=lake.config.keep_empty_text,
    )
    return load_records(lake, source.table, records, mode)


def _ingest_exports(
    lake: Lakehouse,
    group_name: str,
    group: CsvGroup,
    export_paths: Mapping[str, str],
    mode: str,
) -> list[SourceOutcome]:
    def ingest_source(name: str) -> SourceOutcome:
        source = group.sources[name]
        path = lake.config.landing_path(group.subpath, export_paths[name])
        result = try_load(source.table, lambda: ingest_csv(lake, path, source, mode))
        return SourceOutcome.of(group_name, name, result)

    return map_concurrently(lake.spark, ingest_source, export_paths)


def ingest_marketplace(lake: Lakehouse, mode: str = "overwrite") -> list[SourceOutcome]:
    """Discover the marketplace folders and load the first CSV file from each mapped folder."""
    group = lake.config.marketplace
    base_path = lake.config.landing_path(group.subpath)
    lake.files.make_folder(base_path)
    export_paths, skipped = {}, []
    for entry in sorted(
        folder_manifest(lake.spark, base_path, group.sources).collect()
    ):
        if entry.status == "ready":
            export_paths[entry.folder] = f"{entry.folder}/{entry.first_csv}"
        else:
            reason = _SKIP_REASONS[entry.status]
            skipped.append(
                SourceOutcome("marketplace", entry.folder, "skipped", reason)
            )
    return _ingest_exports(lake, "marketplace", group, export_paths, mode) + skipped


def ingest_retail(lake: Lakehouse, mode: str = "overwrite") -> list[SourceOutcome]:
    """Load each yearly retail export from its configured path, which defaults to the source name."""
    group = lake.config.retail
    export_paths = {name: source.path or name for name, source in group.sources.items()}
    return _ingest_exports(lake, "retail", group, export_paths, mode)


def ingest_csv_sources(lake: Lakehouse, mode: str = "overwrite") -> list[SourceOutcome]:
    """Load the marketplace exports, then the retail exports, and return each source's outcome."""
    return ingest_marketplace(lake, mode) + ingest_retail(lake, mode)
