"""Definitions of the nine silver tables and the jobs that build them."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.bronze.loads import get_quarantine_table_name
from shopstrata.runtime import map_concurrently, create_small_dataframe
from shopstrata.shop import Shop, open_shop
from shopstrata.silver import clickstream, orders, parties, products, retail, reviews
from shopstrata.sources.lakehouse import SILVER
from shopstrata.sources.schemas import SOURCE_SCHEMAS, SchemaError, schema_differences

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SilverTable:
    """Definition of a silver table built from the cleaned rows of ``source``.

    ``flag`` receives those rows and the raw tables named in ``related``. ``published`` lists the
    columns returned by the table's job; the stored table also has columns needed downstream.
    ``rejected`` selects the source rows to write to the quarantine table instead.
    """

    name: str
    source: str
    flag: Callable[..., DataFrame]
    published: str
    related: tuple[str, ...] = ()
    rejected: Callable[[DataFrame], DataFrame] | None = None


CUSTOMERS = SilverTable(
    "silver_customers",
    "market_customers",
    parties.flag_customers,
    "customer_id email phone_hash zip_prefix city state_code exported_at dq_flags",
)
SELLERS = SilverTable(
    "silver_sellers",
    "market_sellers",
    parties.flag_sellers,
    "seller_id seller_name zip_prefix city state_code exported_at dq_flags",
    related=("market_geolocation",),
)
PRODUCTS = SilverTable(
    "silver_products",
    "market_products",
    products.flag_products,
    "product_id product_name brand category list_price weight_g length_cm height_cm width_cm "
    "dq_flags",
)
ORDERS = SilverTable(
    "silver_orders",
    "market_orders",
    orders.flag_orders,
    "order_id customer_id order_status shipping_method purchased_at delivered_at delivery_days "
    "is_late paid_total dq_flags",
    related=("market_customers", "market_payments"),
)
ORDER_ITEMS = SilverTable(
    "silver_order_items",
    "market_order_items",
    orders.flag_order_lines,
    "order_id item_no product_id seller_id price freight discount net_amount promotion_code "
    "returned_at return_reason dq_flags",
    related=("market_orders",),
)
ORDER_REVIEWS = SilverTable(
    "silver_order_reviews",
    "market_reviews",
    reviews.flag_order_reviews,
    "review_id order_id score reviewed_at review_message message_length same_text_count "
    "is_latest dq_flags",
    related=("market_orders",),
)
PRODUCT_REVIEWS = SilverTable(
    "silver_product_reviews",
    "review_feed",
    reviews.flag_product_reviews,
    "line_no user_id product_id rating review_text reviewed_at helpful_vote verified_purchase "
    "image_count dq_flags",
    rejected=reviews.rejected_feed_lines,
)
RETAIL_LINES = SilverTable(
    "silver_retail_lines",
    "retail_lines",
    retail.flag_retail_lines,
    "invoice stock_code description quantity invoice_date price customer_no country amount "
    "line_type copies dq_flags",
)
CLICKSTREAM = SilverTable(
    "silver_clickstream",
    "clickstream",
    clickstream.flag_events,
    "event_id user_id source_session_id event_type product_id event_at device referrer "
    "session_seq event_index secs_since_prev dq_flags",
    related=("clickstream",),
    rejected=clickstream.rejected_events,
)

# Ordered largest first so the slowest write starts immediately.
SILVER_TABLES = (
    CLICKSTREAM,
    RETAIL_LINES,
    ORDER_REVIEWS,
    ORDERS,
    ORDER_ITEMS,
    PRODUCT_REVIEWS,
    CUSTOMERS,
    PRODUCTS,
    SELLERS,
)


class RowReconciliation(NamedTuple):
    """Source row counts by outcome. Merged rows are duplicates and superseded versions."""

    rejected_rows: int
    merged_rows: int
    output_rows: int
    flagged_rows: int


def write_table(shop: Shop, table: SilverTable) -> RowReconciliation:
    """Overwrite a silver table and its quarantine table, observing row counts during the writes."""
    lake = shop.lake

    def build_accepted_rows():
        return table.flag(shop.cleanse(table.source), *map(shop.raw, table.related))

    def write_accepted():
        metrics = (
            F.expr("coalesce(sum(source_rows - 1), 0) AS merged"),
            F.expr("count_if(dq_flags <> '') AS flagged"),
        )
        return shop.build(SILVER, table.name, build_accepted_rows, measures=metrics)

    def write_rejected():
        return lake.write(
            SILVER,
            get_quarantine_table_name(table.name),
            table.rejected(shop.raw(table.source)),
        )

    writers = [write_accepted, write_rejected] if table.rejected else [write_accepted]
    accepted_result, *rejected_results = map_concurrently(
        lake.spark, lambda write: write(), writers
    )
    return RowReconciliation(
        rejected_rows=sum(result.rows for result in rejected_results),
        merged_rows=accepted_result.measures["merged"],
        output_rows=accepted_result.rows,
        flagged_rows=accepted_result.measures["flagged"],
    )


def validate_source_schema(shop: Shop, source: str) -> None:
    """Raise ``SchemaError`` for a missing column; warn about extra columns and type mismatches."""
    for difference in schema_differences(
        shop.as_stored(source).schema, SOURCE_SCHEMAS[source]
    ):
        if difference.problem == "missing":
            raise SchemaError(f"{source} lacks the column {difference.column}")
        log.warning("%s differs from its declared schema: %s", source, difference)


def build_silver_layer(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Validate source schemas, write all silver tables and reconcile their row counts.

    Input rows are counted independently of the writes, and the build fails on a count mismatch.
    """
    shop = open_shop(spark, source)
    map_concurrently(
        spark, lambda name: validate_source_schema(shop, name), SOURCE_SCHEMAS
    )

    def write_and_reconcile(table: SilverTable) -> tuple:
        counts = write_table(shop, table)
        input_count = shop.raw(table.source).count()
        if (
            input_count
            != counts.rejected_rows + counts.merged_rows + counts.output_rows
        ):
            raise RuntimeError(
                f"{table.name} doesn't account for {input_count} rows: {counts}"
            )
        return table.name, input_count, *counts

    return create_small_dataframe(
        spark,
        map_concurrently(spark, write_and_reconcile, SILVER_TABLES),
        "silver_table string, input_rows bigint, rejected_rows bigint, merged_rows bigint, "
        "output_rows bigint, flagged_rows bigint",
    )


def _publish(spark: SparkSession, source: str | Shop, table: SilverTable) -> DataFrame:
    shop = open_shop(spark, source)
    write_table(shop, table)
    return shop.lake.read(SILVER, table.name).select(*table.published.split())


def silver_customers(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Write the latest record for each customer, with normalized contact details and address."""
    return _publish(spark, source, CUSTOMERS)


def silver_sellers(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Write the latest record for each seller, flagging ZIP prefixes with no geolocation match."""
    return _publish(spark, source, SELLERS)


def silver_products(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Write the latest record for each product, with its category translated to English."""
    return _publish(spark, source, PRODUCTS)


def silver_orders(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Write the latest record for each order, with its delivery time and payment total."""
    return _publish(spark, source, ORDERS)


def silver_order_items(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Write the latest record for each order line, with its exact net amount."""
    return _publish(spark, source, ORDER_ITEMS)


def silver_order_reviews(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Write deduplicated reviews, marking the latest per order and counting identical messages."""
    return _publish(spark, source, ORDER_REVIEWS)


def silver_product_reviews(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Write parsed, deduplicated product reviews and quarantine unparseable feed lines."""
    return _publish(spark, source, PRODUCT_REVIEWS)


def silver_retail_lines(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Write the retail sheets as one deduplicated table of sales, credits and adjustments."""
    return _publish(spark, source, RETAIL_LINES)


def silver_clickstream(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Write deduplicated, sessionized events and quarantine any without a user ID or valid time."""
    return _publish(spark, source, CLICKSTREAM)
