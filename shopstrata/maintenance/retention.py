"""Enforce retention by erasing dormant customers' data from the bronze layer.

Accounts, web events and product reviews are deleted. Orders are retained for accounting with their
customer ID set to null, and the review text for those orders is also set to null.

The rewrite order preserves the keys that later steps need: orders keep their customer IDs until
their reviews are masked, and accounts are deleted last. Rerunning the job therefore completes an
interrupted erasure.
"""

from __future__ import annotations

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.bronze.loads import get_quarantine_table_name
from shopstrata.functions.text import fingerprint
from shopstrata.functions.times import timestamp_ntz_literal
from shopstrata.operators.joins import lookup_join, flag_key_exists, union_all
from shopstrata.runtime import checkpointed, create_small_dataframe
from shopstrata.shop import Shop
from shopstrata.sources.lakehouse import BRONZE, Lakehouse

log = logging.getLogger(__name__)

# Sources of customer activity, as (source, customer ID column, timestamp column).
_ACTIVITY_SOURCES = (
    ("market_customers", "customer_id", "exported_at"),
    ("market_orders", "customer_id", "exported_at"),
    ("clickstream", "user_id", "received_at"),
)
ERASED_SOURCES = (
    "market_reviews review_feed clickstream market_orders market_customers".split()
)


class _ErasureSpec(NamedTuple):
    """Rows with ``key`` in ``links`` are deleted, or only masked if ``cleared`` lists columns."""

    key: Column
    links: DataFrame  # Maps _key to the dormant customer_id
    cleared: tuple[str, ...] = ()


def find_dormant_customers(shop: Shop, cutoff: datetime) -> DataFrame:
    """Return ``customer_id`` for accounts with no export or web event at or after ``cutoff``."""
    activity_df = union_all(
        shop.raw(source).select(
            F.col(id_col).alias("customer_id"),
            F.lit(source == "market_customers").alias("is_account"),
            (F.col(timestamp_col) >= timestamp_ntz_literal(cutoff)).alias("is_recent"),
        )
        for source, id_col, timestamp_col in _ACTIVITY_SOURCES
    )
    return (
        activity_df.filter("customer_id IS NOT NULL AND (is_account OR is_recent)")
        .groupBy("customer_id")
        .agg(F.count_if("is_recent").alias("recent"))
        .filter("recent = 0")
        .select("customer_id")
    )


def _build_raw_line_erasure(df: DataFrame, dormant_df: DataFrame) -> _ErasureSpec:
    """Build a spec deleting raw lines, even malformed ones, with a double-quoted dormant ID."""
    text = F.concat_ws(
        "\n", *sorted({"raw_line", "readable_fields"}.intersection(df.columns))
    )
    segments = F.split(text, '"')
    quoted = F.array_distinct(
        F.slice(segments, 2, F.greatest(F.size(segments) - 2, F.lit(0)))
    )
    key = fingerprint(text)
    candidate_ids_df = df.select(key.alias("_key"), quoted.alias("quoted")).select(
        "_key", F.explode("quoted").alias("customer_id")
    )
    return _ErasureSpec(
        key, lookup_join(candidate_ids_df, dormant_df, "customer_id", "semi")
    )


def _build_source_erasure(
    source: str, shop: Shop, dormant_df: DataFrame
) -> _ErasureSpec:
    if source == "review_feed":
        return _build_raw_line_erasure(shop.raw(source), dormant_df)
    if source == "market_reviews":
        orders_df = shop.raw("market_orders").selectExpr(
            "order_id AS _key", "customer_id"
        )
        keys_df = lookup_join(orders_df, dormant_df, "customer_id", "semi")
        return _ErasureSpec(
            F.col("order_id"), keys_df, ("review_title", "review_message")
        )
    key = F.col("user_id" if source == "clickstream" else "customer_id")
    keys_df = dormant_df.withColumn("_key", F.col("customer_id"))
    return _ErasureSpec(
        key, keys_df, ("customer_id",) if source == "market_orders" else ()
    )


def _apply_erasure(
    lake: Lakehouse, table: str, spec: _ErasureSpec
) -> tuple[int, int, int, int]:
    """Apply ``spec``; return counts of rows before, rows after, masked rows, affected customers."""
    keys_df = checkpointed(spec.links.distinct())
    lake.finish_rewrite(BRONZE, table)
    table_df = lake.read(BRONZE, table)
    flagged_df = flag_key_exists(
        table_df.withColumn("_key", spec.key), keys_df, "_key", "_is_linked"
    )
    is_matched = F.col("_is_linked")
    if spec.cleared:
        affected_df = flagged_df.filter(
            is_matched & F.coalesce(*spec.cleared).isNotNull()
        )
        retained_df = flagged_df.withColumns(
            {c: F.when(~is_matched, F.col(c)) for c in spec.cleared}
        )
    else:
        affected_df = flagged_df.filter(is_matched)
        retained_df = flagged_df.filter(~is_matched)

    key_counts_df = checkpointed(affected_df.groupBy("_key").count())
    rows_before = table_df.count()
    changed_rows = key_counts_df.agg(F.sum("count")).first()[0] or 0
    affected_customers = (
        keys_df.join(key_counts_df, "_key", "semi")
        .select("customer_id")
        .distinct()
        .count()
    )
    if changed_rows:
        lake.rewrite(BRONZE, table, retained_df)
    masked_rows = changed_rows if spec.cleared else 0
    return (
        rows_before,
        lake.read(BRONZE, table).count(),
        masked_rows,
        affected_customers,
    )


def erase_dormant_customers(lake: Lakehouse, cutoff: datetime) -> DataFrame:
    """Erase dormant customers from five bronze tables and their quarantine tables.

    Returns one report row per source. Current data files are replaced, but versions superseded by
    earlier runs are not deleted; ``list_superseded_folders`` lists them. Silver and gold tables
    are stale until refreshed.
    """
    shop = Shop(lake)
    dormant_df = checkpointed(find_dormant_customers(shop, cutoff))
    report = []
    for source in ERASED_SOURCES:
        (table,) = shop.bronze_tables(source)
        if lake.exists(BRONZE, quarantine := get_quarantine_table_name(table)):
            _apply_erasure(
                lake,
                quarantine,
                _build_raw_line_erasure(lake.read(BRONZE, quarantine), dormant_df),
            )
        report.append(
            (
                source,
                *_apply_erasure(
                    lake, table, _build_source_erasure(source, shop, dormant_df)
                ),
            )
        )
    for path in list_superseded_folders(lake):
        log.warning(
            "%s is superseded but may still hold erased values; delete it", path
        )
    return create_small_dataframe(
        lake.spark,
        report,
        "source_table string, rows_before bigint, rows_after bigint, masked_rows bigint, "
        "affected_customers bigint",
    )


def list_superseded_folders(lake: Lakehouse) -> list[str]:
    """List superseded version folders left by earlier runs for the tables subject to erasure."""
    return [
        path
        for source in ERASED_SOURCES
        for table in Shop(lake).bronze_tables(source)
        for name in (table, get_quarantine_table_name(table))
        for path in lake.superseded_folders(BRONZE, name)
    ]
