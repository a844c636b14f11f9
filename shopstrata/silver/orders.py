"""Clean the latest version of each order and order line, and compute payment totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.flags import all_flags, is_not_one_of
from shopstrata.functions.measures import to_money, total_or_zero
from shopstrata.functions.text import trim_lower, trim_upper
from shopstrata.functions.times import days_between
from shopstrata.operators.joins import flag_key_exists
from shopstrata.operators.versions import deduplicate_with_count, get_latest_records
from shopstrata.sources.schemas import ORDER_STATUSES


def clean_orders(exports: DataFrame) -> DataFrame:
    return get_latest_records(exports, "order_id").withColumns(
        {
            "order_status": trim_lower("order_status"),
            "shipping_method": trim_lower("shipping_method"),
            "delivery_days": days_between("purchased_at", "delivered_at"),
            "is_late": F.expr("to_date(delivered_at) > promised_date"),
        }
    )


def deduplicate_payments(payments: DataFrame) -> DataFrame:
    return deduplicate_with_count(payments, "order_id", "payment_no")


def flag_orders(
    orders: DataFrame, customers: DataFrame, payments: DataFrame
) -> DataFrame:
    """Add data quality flags and ``paid_total``, the sum of each order's deduplicated payments."""
    paid_totals = (
        deduplicate_payments(payments)
        .groupBy("order_id")
        .agg(F.sum("amount").alias("paid_total"))
    )
    flags = all_flags(
        unknown_customer="NOT has_customer",
        bad_status=is_not_one_of("order_status", ORDER_STATUSES),
        missing_purchase_time="purchased_at IS NULL",
        delivered_before_purchase="delivered_at < purchased_at",
        bad_total="paid_total <= 0",
    )
    # Both sides have one row per order and are already partitioned by the join key.
    orders_with_payments = orders.join(paid_totals, "order_id", "left")
    return (
        flag_key_exists(orders_with_payments, customers, "customer_id", "has_customer")
        .withColumn("paid_total", total_or_zero("paid_total"))
        .select(*orders.columns, "paid_total", flags.alias("dq_flags"))
    )


def clean_order_lines(exports: DataFrame) -> DataFrame:
    """Clean the latest version of each order line.

    ``net_amount`` is price minus discount, and is null only when the price is null.
    """
    return get_latest_records(exports, "order_id", "item_no").withColumns(
        {
            "price": to_money("price"),
            "freight": to_money("freight"),
            "discount": to_money("coalesce(discount, 0)"),
            "net_amount": to_money("price - coalesce(discount, 0)"),
            "promotion_code": trim_upper("promotion_code"),
            "return_reason": trim_lower("return_reason"),
        }
    )


def flag_order_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    flags = all_flags(
        unknown_order="NOT has_order",
        bad_price="price IS NULL OR price <= 0",
        bad_freight="freight IS NULL OR freight < 0",
        bad_discount="discount < 0 OR (discount > 0 AND discount > price)",
    )
    joined_lines = flag_key_exists(lines, orders, "order_id", "has_order")
    return joined_lines.select(*lines.columns, flags.alias("dq_flags"))


def with_order_value(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``order_value``, the sum of an order's line net amounts (null if no line has a price)."""
    order_values = lines.groupBy("order_id").agg(
        F.sum("net_amount").alias("order_value")
    )
    return orders.join(order_values, "order_id", "left")
