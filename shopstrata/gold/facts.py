"""The three fact tables of the star schema, each partitioned by month."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.functions.keys import UNKNOWN_KEY, date_key, surrogate_key
from shopstrata.functions.measures import sum_counts, sum_money
from shopstrata.functions.text import coalesce_unknown
from shopstrata.functions.times import days_between, month_label
from shopstrata.gold.dimensions import (
    CUSTOMER,
    PRODUCT,
    PROMOTION,
    SELLER,
    SHIPPING,
    Dimension,
    get_dimension_keys,
)
from shopstrata.operators.joins import lookup_join, union_all
from shopstrata.operators.skew import Transform
from shopstrata.runtime import map_concurrently
from shopstrata.shop import Shop, open_shop
from shopstrata.silver.orders import with_order_value
from shopstrata.sources.lakehouse import GOLD

FACT_MONTH = "fact_month"

_EVENT_COUNTS = {
    "event_count": "count(*)",
    "page_views": "count_if(event_type = 'page_view')",
    "cart_adds": "count_if(event_type = 'add_to_cart')",
    "checkouts": "count_if(event_type = 'checkout')",
    "web_purchases": "count_if(event_type = 'purchase')",
    "sessions_started": "int(to_date(session_start) = to_date(min(event_at)))",
}


def _with_dimension_key(df: DataFrame, shop: Shop, dimension: Dimension) -> DataFrame:
    """Look up the dimension's surrogate key, defaulting to ``UNKNOWN_KEY`` for unmatched rows."""
    joined = lookup_join(df, get_dimension_keys(shop, dimension), dimension.natural_key)
    return joined.fillna(UNKNOWN_KEY, dimension.key)


def _make_key_transform(*dimensions: Dimension) -> Transform:
    """Return a transform that recomputes surrogate keys, so they don't have to be shuffled.

    Natural keys must be null where they have no match in the dimension.
    """
    return lambda df: df.withColumns(
        {dim.key: dim.make_key(dim.natural_key) for dim in dimensions}
    )


def _with_customer_key(days: DataFrame) -> DataFrame:
    key = F.when(F.col("known_customer"), CUSTOMER.make_key(CUSTOMER.natural_key))
    return days.withColumn(CUSTOMER.key, key.otherwise(UNKNOWN_KEY))


def with_dimension_keys(df: DataFrame, shop: Shop, *dimensions: Dimension) -> DataFrame:
    """Add each dimension's surrogate key and set unmatched natural keys to null."""
    for dimension in dimensions:
        matched_id = F.expr(
            f"IF({dimension.key} = '{UNKNOWN_KEY}', NULL, {dimension.natural_key})"
        )
        df = _with_dimension_key(df, shop, dimension).withColumn(
            dimension.natural_key, matched_id
        )
    return df.transform(_make_key_transform(*dimensions))


def order_line_rows(shop: Shop) -> DataFrame:
    """Return one row per order line, even if its order or a dimension member is missing."""
    orders = shop.orders().select(
        "order_id", "customer_id", "order_status", "shipping_method", "purchased_at"
    )
    lines = lookup_join(shop.order_lines(), orders, "order_id")
    # The promotion and shipping dimensions are derived from these rows, so they need no lookup.
    return with_dimension_keys(lines, shop, CUSTOMER, PRODUCT, SELLER).select(
        "order_id",
        "item_no",
        date_key("purchased_at").alias("date_key"),
        "customer_key",
        "product_key",
        "seller_key",
        surrogate_key("promotion_code").alias("promotion_key"),
        surrogate_key("shipping_method").alias("shipping_key"),
        "customer_id",
        "product_id",
        "seller_id",
        "promotion_code",
        "shipping_method",
        "order_status",
        F.expr("price AS gross_amount"),
        F.expr("discount AS discount_amount"),
        "net_amount",
        F.expr("freight AS freight_amount"),
        coalesce_unknown(month_label("purchased_at")).alias(FACT_MONTH),
    )


def return_rows(shop: Shop) -> DataFrame:
    """Build one row per order line marked returned in its latest version.

    The refund amount excludes freight.
    """
    orders = shop.orders().select(
        "order_id", "customer_id", "purchased_at", "delivered_at"
    )
    returns = lookup_join(
        shop.order_lines().filter("returned_at IS NOT NULL"), orders, "order_id"
    )
    return with_dimension_keys(returns, shop, CUSTOMER, PRODUCT).select(
        "order_id",
        "item_no",
        date_key("returned_at").alias("return_date_key"),
        date_key("purchased_at").alias("purchase_date_key"),
        "customer_key",
        "product_key",
        "customer_id",
        "product_id",
        coalesce_unknown("return_reason").alias("return_reason"),
        F.expr("net_amount AS refund_amount"),
        days_between("delivered_at", "returned_at").alias("days_since_delivery"),
        month_label("returned_at").alias(FACT_MONTH),
    )


def _aggregate_daily_sessions(events: DataFrame) -> DataFrame:
    """Count events per session and day. A session counts as started only on its first day."""
    group_keys = F.expr("user_id AS customer_id"), F.expr(
        "to_date(event_at) AS activity_date"
    )
    count_exprs = (
        F.expr(f"{aggregate} AS {name}") for name, aggregate in _EVENT_COUNTS.items()
    )
    return events.groupBy(*group_keys, "session_start").agg(*count_exprs)


def activity_rows(shop: Shop) -> DataFrame:
    """Return one row per customer and day with a web event or an order.

    Web activity and orders are unioned and aggregated once to avoid a full outer join.
    """
    web_activity = shop.over_sessions(_aggregate_daily_sessions, "event_type")
    orders = shop.orders().filter(
        "customer_id IS NOT NULL AND purchased_at IS NOT NULL"
    )
    order_activity = with_order_value(orders, shop.order_lines()).selectExpr(
        "customer_id",
        "to_date(purchased_at) AS activity_date",
        "1 AS order_count",
        "order_value",
    )
    count_columns = (*_EVENT_COUNTS, "order_count")
    daily_activity = (
        union_all([web_activity, order_activity])
        .groupBy("customer_id", "activity_date")
        .agg(
            *(sum_counts(name).alias(name) for name in count_columns),
            sum_money("order_value").alias("net_spend"),
        )
    )
    return _with_dimension_key(daily_activity, shop, CUSTOMER).select(
        "customer_key",
        date_key("activity_date").alias("date_key"),
        "customer_id",
        "activity_date",
        F.expr(f"customer_key <> '{UNKNOWN_KEY}' AS known_customer"),
        *count_columns,
        "net_spend",
        month_label("activity_date").alias(FACT_MONTH),
    )


class Fact(NamedTuple):
    """A fact table definition, with its control-total amount column and its join-only keys.

    ``rekeyed`` recomputes the surrogate keys from the other columns after the final shuffle.
    """

    table: str
    rows: Callable[[Shop], DataFrame]
    amount: str
    join_keys: tuple[str, ...]
    rekeyed: Transform = lambda df: df

    def by_month(self, df: DataFrame) -> DataFrame:
        """Rebalance by month to avoid small files while splitting oversized partitions."""
        return self.rekeyed(df.hint("rebalance", FACT_MONTH))


ORDER_LINE = Fact(
    "fact_order_line",
    order_line_rows,
    "net_amount",
    ("customer_key", "product_key", "seller_key", "promotion_key", "shipping_key"),
    _make_key_transform(CUSTOMER, PRODUCT, SELLER, PROMOTION, SHIPPING),
)
RETURN = Fact(
    "fact_return",
    return_rows,
    "refund_amount",
    ("customer_key", "product_key"),
    _make_key_transform(CUSTOMER, PRODUCT),
)
ACTIVITY = Fact(
    "fact_customer_activity",
    activity_rows,
    "net_spend",
    ("customer_key", "date_key"),
    _with_customer_key,
)

FACTS = (ORDER_LINE, RETURN, ACTIVITY)


def write_fact(shop: Shop, fact: Fact) -> DataFrame:
    shop.build(
        GOLD,
        fact.table,
        lambda: fact.rows(shop),
        partition_by=FACT_MONTH,
        layout=fact.by_month,
    )
    return shop.lake.read(GOLD, fact.table)


def write_facts(shop: Shop) -> list[DataFrame]:
    return map_concurrently(shop.lake.spark, lambda fact: write_fact(shop, fact), FACTS)


def build_gold_facts(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Write all facts and return monthly control totals computed from the stored tables."""
    fact_tables = write_facts(open_shop(spark, source))
    amounts = union_all(
        table.selectExpr(
            f"'{fact.table}' AS fact_table", FACT_MONTH, f"{fact.amount} AS amount"
        )
        for fact, table in zip(FACTS, fact_tables)
    )
    return amounts.groupBy("fact_table", FACT_MONTH).agg(
        F.count("*").alias("row_count"), sum_money("amount").alias("amount")
    )


def publish_fact(spark: SparkSession, source: str | Shop, fact: Fact) -> DataFrame:
    """Write a fact table and return it without its partition column and join-only keys."""
    return write_fact(open_shop(spark, source), fact).drop(FACT_MONTH, *fact.join_keys)


def fact_order_line(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Write the order-line fact and return it with natural keys, which are null if unmatched."""
    return publish_fact(spark, source, ORDER_LINE)


def fact_return(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Write the return fact, with refund, reason and days since delivery."""
    return publish_fact(spark, source, RETURN)


def fact_customer_activity(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Write each customer's daily web events, sessions, orders and spend."""
    return publish_fact(spark, source, ACTIVITY)
