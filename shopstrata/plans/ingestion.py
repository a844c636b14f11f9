"""Entry point for ingesting all landing zone sources into bronze."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.bronze.clickstream import ingest_clickstream
from shopstrata.bronze.csv_sources import SourceOutcome, ingest_csv_sources
from shopstrata.bronze.loads import INGESTED_AT, try_load
from shopstrata.bronze.review_feed import ingest_review_feed
from shopstrata.operators.joins import union_all
from shopstrata.sources.lakehouse import BRONZE, Lakehouse
from shopstrata.sources.listing import folder_sizes

log = logging.getLogger(__name__)


def ingest_all(
    lake: Lakehouse, *, public_sources: bool = True, mode: str = "overwrite"
) -> list[SourceOutcome]:
    """Load the CSV sources, review feed and clickstream in order, and return their outcomes.

    If ``public_sources`` is False, only the shop's own clickstream is loaded. A source that fails
    is reported as failed and doesn't stop the others.
    """
    config = lake.config
    outcomes = []
    if public_sources:
        outcomes += ingest_csv_sources(lake, mode)
        reviews_result = try_load(
            config.reviews.table, lambda: ingest_review_feed(lake, mode=mode)
        )
        outcomes.append(SourceOutcome.of("reviews", "review_feed", reviews_result))
    events_result = try_load(
        config.clickstream.table, lambda: ingest_clickstream(lake, mode=mode)
    )
    return [*outcomes, SourceOutcome.of("clickstream", "clickstream", events_result)]


def verify_ingestion(lake: Lakehouse, outcomes: Iterable[SourceOutcome]) -> DataFrame:
    """Log landing zone file counts and sizes, and return row counts for each loaded table."""
    for folder, file_count, size_bytes in folder_sizes(
        lake.spark, lake.config.landing_path()
    ).collect():
        log.info(
            "Landing folder %s holds %d files of %d bytes",
            folder,
            file_count,
            size_bytes,
        )
    count_dfs = [
        lake.read(BRONZE, outcome.bronze_table).select(
            F.lit(outcome.bronze_table).alias("bronze_table"),
            F.lit(outcome.source_group).alias("source_group"),
            F.expr("count(*) AS row_count"),
            F.expr(f"count_if({INGESTED_AT} IS NULL) AS unstamped_rows"),
        )
        for outcome in outcomes
        if outcome.bronze_table
    ]
    if not count_dfs:
        raise RuntimeError("No source could be loaded.")
    return union_all(count_dfs)


def run_ingestion(lake: Lakehouse, *, public_sources: bool = True) -> DataFrame:
    """Overwrite the bronze tables from the landing zone and return their verified row counts."""
    return verify_ingestion(lake, ingest_all(lake, public_sources=public_sources))
