"""The customer 360 mart, with one row per customer.

It is built from silver rather than from the facts, so validating it against the facts reconciles
two independent derivations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.functions.flags import first_flag
from shopstrata.functions.measures import total_or_zero
from shopstrata.functions.times import days_between
from shopstrata.operators.joins import lookup_join
from shopstrata.operators.quantiles import with_rfm_scores
from shopstrata.operators.ranking import most_frequent
from shopstrata.operators.sessions import session_slices
from shopstrata.runtime import checkpointed
from shopstrata.shop import Shop, open_shop
from shopstrata.sources.lakehouse import GOLD

MART_TABLE = "mart_customer_360"


def _aggregate_spend(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    customer_lines = lookup_join(
        lines, orders.select("order_id", "customer_id"), "order_id", "inner"
    )
    return (
        lookup_join(
            customer_lines, products.select("product_id", "brand"), "product_id"
        )
        .groupBy("customer_id", "brand")
        .agg(
            F.count("*").alias("lines"),
            F.count("returned_at").alias("returns"),
            F.sum("net_amount").alias("spend"),
        )
        .groupBy("customer_id")
        .agg(
            F.sum("returns").alias("return_count"),
            F.sum("spend").alias("net_spend"),
            most_frequent("brand", "lines").alias("favourite_brand"),
        )
    )


def _aggregate_web_activity(events: DataFrame) -> DataFrame:
    return (
        session_slices(events)
        .groupBy(F.col("user_id").alias("customer_id"))
        .agg(
            F.count_if("opens_session").alias("session_count"),
            F.max("last_at").alias("last_event_at"),
        )
    )


def compute_customer_measures(shop: Shop) -> DataFrame:
    """Aggregate orders, spend and web activity per customer.

    Each input is pre-aggregated to one row per customer, so the joins share one partitioning and
    avoid skew, even if one customer accounts for a third of all orders or events.
    """
    orders = checkpointed(
        shop.orders().select("order_id", "customer_id", "purchased_at")
    )
    order_stats = orders.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        F.max("purchased_at").alias("last_purchase_at"),
    )
    latest_purchase = order_stats.select(F.max("last_purchase_at")).scalar()
    return (
        shop.customers()
        .join(order_stats, "customer_id", "left")
        .join(
            _aggregate_spend(shop.order_lines(), orders, shop.products()),
            "customer_id",
            "left",
        )
        .join(_aggregate_web_activity(shop.deliveries()), "customer_id", "left")
        .select(
            "customer_id",
            "state_code",
            "order_count",
            "return_count",
            total_or_zero("net_spend").alias("net_spend"),
            "favourite_brand",
            days_between("last_purchase_at", latest_purchase).alias("recency_days"),
            "session_count",
            "last_event_at",
        )
        .fillna(0, ["order_count", "return_count", "session_count"])
    )


def _build_mart_rows(shop: Shop) -> DataFrame:
    measures = checkpointed(compute_customer_measures(shop))
    scored = with_rfm_scores(measures, "recency_days", "order_count", "net_spend")
    segment = first_flag(
        prospect="r_score IS NULL",
        lapsed="r_score <= 2",
        loyal="f_score >= 4",
        active="true",
    )
    return scored.withColumn("segment", segment)


def write_mart(shop: Shop) -> DataFrame:
    shop.build(GOLD, MART_TABLE, lambda: _build_mart_rows(shop))
    return shop.lake.read(GOLD, MART_TABLE)


def mart_customer_360(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Write each customer's measures, recency-frequency-monetary (RFM) scores and segment."""
    return write_mart(open_shop(spark, source))
