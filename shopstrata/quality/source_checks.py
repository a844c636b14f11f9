"""Data quality rules for the raw sources, and the jobs that apply them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.quality.rules import (
    AcceptedValues,
    CrossColumn,
    InRange,
    NotNull,
    Pattern,
    Referential,
    Rule,
    Unique,
    flag_rows,
    measure_rules,
)
from shopstrata.runtime import checkpointed
from shopstrata.shop import Shop, open_shop
from shopstrata.sources.lakehouse import SILVER
from shopstrata.sources.schemas import DEVICES, RETURN_REASONS, ZIP_PREFIX_PATTERN

_LINES = "market_order_items"
_ORDERS = "market_orders"

ORDER_LINE_RULES = (
    NotNull("product_present", _LINES, "product_id"),
    Unique("row_unique", _LINES, ("order_id", "item_no", "exported_at")),
    InRange("price_range", _LINES, "price", 0.01, 10_000),
    AcceptedValues("reason_accepted", _LINES, "return_reason", RETURN_REASONS),
    Pattern("code_format", _LINES, "promotion_code", "[A-Z]+[0-9]+"),
    Referential("order_known", _LINES, "order_id", _ORDERS),
    CrossColumn(
        "discount_within_price", _LINES, ("discount", "price"), "discount <= price"
    ),
)

SOURCE_RULES = (
    NotNull("user_present", "clickstream", "user_id"),
    Unique("event_unique", "clickstream", "event_id"),
    AcceptedValues("device_accepted", "clickstream", "device", DEVICES),
    Pattern("zip_format", "market_customers", "zip_prefix", ZIP_PREFIX_PATTERN),
    Referential("customer_known", _ORDERS, "customer_id", "market_customers"),
    CrossColumn(
        "delivery_after_purchase",
        _ORDERS,
        ("delivered_at", "purchased_at"),
        "delivered_at >= purchased_at",
    ),
    Referential("product_known", _LINES, "product_id", "market_products"),
    Referential("seller_known", _LINES, "seller_id", "market_sellers"),
    InRange("freight_range", _LINES, "freight", minimum=0),
    InRange("score_range", "market_reviews", "score", 1, 5),
    Referential("order_known", "market_reviews", "order_id", _ORDERS),
)


def dq_row_flags(
    spark: SparkSession, source: str | Shop, rules: Sequence[Rule] = ORDER_LINE_RULES
) -> DataFrame:
    """Flag the rules that each raw order line violates, including duplicates and old versions."""
    flagged_df = flag_rows(_LINES, rules, open_shop(spark, source).raw)
    return flagged_df.select(
        "order_id", "item_no", "exported_at", "dq_flags", "failed_count"
    )


def dq_rule_metrics(
    spark: SparkSession, source: str | Shop, rules: Sequence[Rule] = SOURCE_RULES
) -> DataFrame:
    """Compute rule failure metrics for the raw sources and append them to the history table."""
    shop = open_shop(spark, source)
    metrics = checkpointed(measure_rules(rules, shop.raw))
    timestamped_metrics = metrics.withColumn("measured_at", F.current_timestamp())
    shop.lake.write(SILVER, "dq_rule_metrics", timestamped_metrics, mode="append")
    return metrics
