"""Ingest clickstream events from the landing zone into bronze and preview the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstrata.bronze.loads import LoadResult, load_records, load_rows
from shopstrata.shop import Shop, open_shop
from shopstrata.sources.json_lines import decode_records
from shopstrata.sources.lakehouse import BRONZE, Lakehouse
from shopstrata.sources.schemas import LANDED_CLICKSTREAM_SCHEMA


def ingest_clickstream(
    lake: Lakehouse, path: str | None = None, mode: str = "overwrite"
) -> LoadResult:
    """Load a folder of JSON Lines events as string columns. Defaults to the configured path.

    The schema is explicit because inference would scan the data twice and drop any column whose
    key is missing from every line. Undeclared keys are stored in the ``_other_keys`` map.
    """
    source = lake.config.clickstream
    lines = lake.spark.read.text(path or lake.config.landing_path(source.subpath))
    return load_records(
        lake, source.table, decode_records(lines, LANDED_CLICKSTREAM_SCHEMA), mode
    )


def preview(table: DataFrame, order_by: str, num_rows: int = 10) -> DataFrame:
    """Return the first rows sorted by ``order_by``, with ``row_no`` and the total row count."""
    return (
        table.orderBy(order_by)
        .limit(num_rows)
        .select(
            F.row_number().over(Window.orderBy(order_by)).alias("row_no"),
            "*",
            table.select(F.count("*")).scalar().alias("table_rows"),
        )
    )


def bronze_preview(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Preview the bronze clickstream table, creating it from the shop's raw events if missing."""
    shop = open_shop(spark, source)
    lake = shop.lake
    table = shop.lake.config.clickstream.table
    if not lake.exists(BRONZE, table):
        load_rows(
            lake,
            table,
            shop.raw("clickstream").withColumnRenamed("event_time", "timestamp"),
        )
    events = lake.read(BRONZE, table).selectExpr(
        "event_id", "user_id", "event_type", "product_id", "timestamp AS event_time"
    )
    return preview(events, "event_id")
