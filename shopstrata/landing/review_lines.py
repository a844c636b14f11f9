"""Write the review feed to the landing zone as JSON Lines, up to a configured record limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstrata.operators.ranking import number_rows
from shopstrata.shop import Shop, open_shop
from shopstrata.sources.lakehouse import Lakehouse

_BLOCK_LINES = 1 << 20


def _find_line_cutoff(lines_df: DataFrame, max_records: int) -> int | None:
    """Return an upper bound on ``line_no`` for the first ``max_records`` lines, or None if fewer.

    Lines are counted in blocks of line numbers. Every block is non-empty, so only the first
    ``max_records`` blocks are needed, which bounds the input to the running sum.
    """
    blocks_df = (
        lines_df.groupBy(F.expr(f"line_no DIV {_BLOCK_LINES} AS block"))
        .agg(F.count("*").alias("lines"), F.max("line_no").alias("last_line"))
        .orderBy("block")
        .limit(max_records)
    )
    limit_reached = F.sum("lines").over(Window.orderBy("block")) >= max_records
    return (
        blocks_df.withColumn("reached", limit_reached)
        .filter("reached")
        .agg(F.min("last_line"))
        .first()[0]
    )


def get_first_records(feed_df: DataFrame, max_records: int | None) -> DataFrame:
    """Return the first ``max_records`` non-empty lines by ``line_no``, numbered in ``record_no``.

    None or 0 disables the limit. Lines far past the limit are filtered out before sorting, so the
    sort cost scales with the limit rather than the feed size.
    """
    lines_df = feed_df.filter("raw_line <> ''")
    if max_records and (cutoff := _find_line_cutoff(lines_df, max_records)) is not None:
        lines_df = lines_df.filter(F.col("line_no") <= cutoff)
    numbered_df = number_rows(lines_df, ["line_no"], "record_no")
    records_df = numbered_df.select("line_no", "record_no", "raw_line")
    return (
        records_df.filter(F.col("record_no") <= max_records)
        if max_records
        else records_df
    )


def land_review_feed(lake: Lakehouse, feed_df: DataFrame) -> DataFrame:
    """Land and return the feed's first records unparsed, skipping the write if there are none."""
    settings = lake.config.reviews
    records_df = get_first_records(feed_df, settings.max_records)
    if not records_df.isEmpty():
        path = lake.config.landing_path(settings.subpath)
        if settings.numbered:
            records_df.select("line_no", "raw_line").write.json(path, mode="overwrite")
        else:
            records_df.select("raw_line").write.mode("overwrite").text(path)
    return records_df


def review_feed_cap(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Land the review feed up to the configured maximum and return the landed lines."""
    shop = open_shop(spark, source)
    return land_review_feed(shop.export_lake(), shop.raw("review_feed"))
