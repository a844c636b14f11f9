"""Slowly changing dimensions (SCD Type 2) for customer addresses and product prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstrata.functions.measures import to_money
from shopstrata.operators.asof import asof_join
from shopstrata.operators.history import build_validity_periods
from shopstrata.shop import Shop, open_shop
from shopstrata.silver.parties import clean_address
from shopstrata.sources.lakehouse import GOLD


def with_state_at_purchase(orders: DataFrame, customer_exports: DataFrame) -> DataFrame:
    """Add ``state_code`` from the customer's latest export at or before ``purchased_at``."""
    states = clean_address(customer_exports).selectExpr(
        "customer_id", "exported_at AS known_since", "state_code"
    )
    joined = asof_join(orders, states, ["customer_id"], "purchased_at", "known_since")
    return joined.drop("known_since")


def dim_customer_history(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Write customer address history with validity periods, ignoring case-only changes."""
    shop = open_shop(spark, source)
    exports = clean_address(shop.raw("market_customers"))
    history = build_validity_periods(
        exports, "customer_id", ["zip_prefix", "city", "state_code"]
    )
    return shop.lake.store(GOLD, "dim_customer_history", history)


def dim_product_price_history(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Write list price history with validity periods, for point-in-time valuation of sales."""
    shop = open_shop(spark, source)
    exports = shop.raw("market_products").withColumn(
        "list_price", to_money("list_price")
    )
    history = build_validity_periods(exports, "product_id", ["list_price"])
    return shop.lake.store(GOLD, "dim_product_price_history", history)
