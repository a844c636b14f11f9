"""Approximate quantiles of order values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.analytics.revenue import get_purchased_orders
from shopstrata.functions.measures import MONEY_TOTAL_TYPE
from shopstrata.functions.times import month_label
from shopstrata.shop import Shop, open_shop
from shopstrata.silver.orders import with_order_value

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of each estimate is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000


def approx_order_value_quantiles(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Estimate the median and upper quantiles of order value, per month and overall ('all')."""
    shop = open_shop(spark, source)
    order_value = F.col("order_value").cast(MONEY_TOTAL_TYPE)
    estimates = F.percentile_approx(
        order_value, list(QUANTILES.values()), RANK_ACCURACY
    )
    return (
        with_order_value(get_purchased_orders(shop), shop.order_lines())
        .filter("order_value IS NOT NULL")
        .withColumn("purchase_month", month_label("purchased_at"))
        .rollup("purchase_month")
        .agg(
            F.count("*").alias("order_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
        .fillna("all", "purchase_month")
    )
