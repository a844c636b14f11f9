"""Payment validation and reconciliation against order totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.bronze.loads import get_quarantine_table_name
from shopstrata.functions.flags import first_flag, is_not_one_of
from shopstrata.functions.measures import to_money, sum_money, total_or_zero
from shopstrata.operators.joins import flag_key_exists, union_all
from shopstrata.operators.ranges import explode_range
from shopstrata.runtime import checkpointed, map_concurrently
from shopstrata.shop import Shop, open_shop
from shopstrata.silver.orders import deduplicate_payments
from shopstrata.sources.lakehouse import SILVER
from shopstrata.sources.schemas import PAYMENT_TYPES

PAYMENTS_TABLE = "silver_payments"


def split_payments(
    payments: DataFrame, orders: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split payments into deduplicated valid rows and rejected rows.

    Each rejected row has its first failed check in ``reason``. Duplicates are counted and then
    re-expanded rather than numbered in a window, which would put all duplicates of a payment in
    one task.
    """
    rejection_reason = first_flag(
        unknown_order="NOT has_order",
        bad_amount="amount IS NULL OR amount <= 0",
        bad_type=is_not_one_of("payment_type", PAYMENT_TYPES),
        bad_installments="installments IS NULL OR installments NOT BETWEEN 1 AND 24",
    )
    checked_df = checkpointed(
        flag_key_exists(deduplicate_payments(payments), orders, "order_id", "has_order")
        .withColumns(
            {
                "payment_type": F.lower(F.trim("payment_type")),
                "amount": to_money("amount"),
            }
        )
        .select(*payments.columns, rejection_reason.alias("reason"), "source_rows")
    )
    duplicates_df = explode_range(checked_df, "copy_no", "2", "source_rows")
    invalid_df = checked_df.filter("reason IS NOT NULL").drop("source_rows")
    rejected_df = invalid_df.unionByName(
        duplicates_df.selectExpr(*payments.columns, "'repeat' AS reason")
    )
    return checked_df.filter("reason IS NULL").select(*payments.columns), rejected_df


def dq_quarantine_payments(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Write valid payments to silver, quarantine the rest, and return all rows from both."""
    shop = open_shop(spark, source)
    payments = shop.raw("market_payments")
    valid_df, rejected_df = split_payments(payments, shop.raw("market_orders"))
    outputs = {
        "silver": (PAYMENTS_TABLE, valid_df),
        "quarantine": (get_quarantine_table_name(PAYMENTS_TABLE), rejected_df),
    }

    def write_output(destination: str) -> DataFrame:
        written_df = shop.lake.store(SILVER, *outputs[destination])
        return written_df.withColumn("destination", F.lit(destination))

    combined_df = union_all(map_concurrently(spark, write_output, outputs))
    return combined_df.select(*payments.columns, "destination", "reason")


def payment_reconciliation(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Reconcile each order's line total with the amount paid, with a one-cent tolerance.

    Orders, lines and payments are unioned into one ledger and aggregated to avoid two outer joins.
    """
    shop = open_shop(spark, source)
    ledger = union_all(
        [
            shop.raw("market_orders").selectExpr("order_id", "1 AS is_order"),
            shop.order_lines().selectExpr(
                "order_id",
                "coalesce(price, 0) - discount + coalesce(freight, 0) AS due",
            ),
            deduplicate_payments(shop.raw("market_payments")).selectExpr(
                "order_id", "coalesce(amount, 0) AS paid"
            ),
        ]
    )
    status = first_flag(
        unknown_order="order_rows = 0",
        no_lines="lines = 0",
        no_payment="payments = 0",
        matched="abs(difference) <= 0.01",
        overpaid="difference > 0",
        underpaid="true",
    )
    return (
        ledger.groupBy("order_id")
        .agg(
            sum_money("due").alias("amount_due"),
            sum_money("paid").alias("amount_paid"),
            F.count("is_order").alias("order_rows"),
            F.count("due").alias("lines"),
            F.count("paid").alias("payments"),
        )
        .withColumn("difference", total_or_zero(F.expr("amount_paid - amount_due")))
        .select(
            "order_id",
            "amount_due",
            "amount_paid",
            "difference",
            status.alias("status"),
        )
    )
