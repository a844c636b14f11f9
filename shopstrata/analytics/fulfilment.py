"""Order fulfilment reports: returns by brand, seller scorecards and delivery by distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstrata.functions.flags import first_flag
from shopstrata.functions.geo import haversine_km
from shopstrata.functions.measures import sum_money, safe_divide, total_or_zero
from shopstrata.functions.text import coalesce_unknown
from shopstrata.gold.dimensions import compute_zip_centroids
from shopstrata.operators.joins import lookup_join
from shopstrata.operators.ranking import most_frequent
from shopstrata.shop import Shop, open_shop


def return_rate_by_brand(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Compute each brand's order line return rate, refund total and most frequent return reason."""
    shop = open_shop(spark, source)
    lines = lookup_join(
        shop.order_lines(), shop.products().select("product_id", "brand"), "product_id"
    )
    reason = F.expr("IF(returned_at IS NULL, NULL, return_reason) AS reason")
    return (
        lines.groupBy(coalesce_unknown("brand").alias("brand"), reason)
        .agg(
            F.count("*").alias("lines"),
            F.count("returned_at").alias("returns"),
            F.expr("sum(net_amount) FILTER (WHERE returned_at IS NOT NULL) AS refunds"),
        )
        .groupBy("brand")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("returns").alias("return_count"),
            safe_divide(F.sum("returns"), F.sum("lines")).alias("return_rate"),
            sum_money("refunds").alias("refund_total"),
            most_frequent("reason", "returns").alias("top_reason"),
        )
    )


def seller_scorecard(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Summarize revenue, returns, late deliveries and review scores for every seller.

    An order counts once per seller, regardless of how many lines that seller has in it.
    """
    shop = open_shop(spark, source)
    review_scores = (
        shop.order_reviews()
        .filter("score BETWEEN 1 AND 5")
        .groupBy("order_id")
        .agg(F.sum("score").alias("score_sum"), F.count("*").alias("scores"))
    )
    orders = shop.orders().selectExpr("order_id", "is_late", "true AS is_known")
    per_order = (
        shop.order_lines()
        .groupBy("seller_id", "order_id")
        .agg(
            F.count("*").alias("lines"),
            F.count("returned_at").alias("returns"),
            F.sum("net_amount").alias("revenue"),
        )
    )
    per_seller = (
        lookup_join(
            per_order, orders.join(review_scores, "order_id", "left"), "order_id"
        )
        .groupBy("seller_id")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("returns").alias("return_count"),
            F.sum("revenue").alias("net_revenue"),
            F.count("is_known").alias("order_count"),
            safe_divide(F.count_if("is_late"), F.count("is_late")).alias("late_rate"),
            safe_divide(F.sum("score_sum"), F.sum("scores")).alias("mean_score"),
        )
    )
    return (
        shop.sellers()
        .select("seller_id")
        .join(per_seller, "seller_id", "left")
        .withColumn("net_revenue", total_or_zero("net_revenue"))
        .fillna(0, ["line_count", "return_count", "order_count"])
    )


def delivery_by_distance(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Report delivery time, lateness and freight by shipping method and seller-customer distance.

    The exact median is computed from a histogram of whole days, bounded in size by the date range.
    """
    shop = open_shop(spark, source)
    centroids = compute_zip_centroids(shop.raw("market_geolocation"))

    def geocode(df: DataFrame, role: str) -> DataFrame:
        geocoded = lookup_join(df, centroids, "zip_prefix")
        return geocoded.selectExpr(
            f"{role}_id", f"lat AS {role}_lat", f"lng AS {role}_lng"
        )

    delivered = (
        shop.orders()
        .filter("delivered_at >= purchased_at")
        .select(
            "order_id", "customer_id", "shipping_method", "delivery_days", "is_late"
        )
    )
    orders = lookup_join(
        delivered, geocode(shop.customers(), "customer"), "customer_id"
    )
    lines = lookup_join(shop.order_lines(), orders, "order_id", "inner")
    distance_km = haversine_km(
        "seller_lat", "seller_lng", "customer_lat", "customer_lng"
    )
    band = first_flag(
        unknown="km IS NULL", local="km < 100", regional="km < 1000", far="true"
    )
    histogram = (
        lookup_join(lines, geocode(shop.sellers(), "seller"), "seller_id")
        .withColumn("km", distance_km)
        .withColumns(
            {
                "shipping_method": coalesce_unknown("shipping_method"),
                "distance_band": band,
            }
        )
        .groupBy("shipping_method", "distance_band", "delivery_days")
        .agg(
            F.count("*").alias("lines"),
            F.count_if("is_late").alias("late"),
            F.sum("freight").alias("freight"),
            F.count("freight").alias("freighted"),
        )
    )
    window = Window.partitionBy("shipping_method", "distance_band")
    cumulative_lines = F.sum("lines").over(window.orderBy("delivery_days"))
    return (
        histogram.withColumn(
            "covers_half", 2 * cumulative_lines >= F.sum("lines").over(window)
        )
        .groupBy("shipping_method", "distance_band")
        .agg(
            F.sum("lines").alias("line_count"),
            F.expr("min(delivery_days) FILTER (WHERE covers_half) AS median_days"),
            F.sum("late").alias("late_lines"),
            safe_divide(F.sum("freight"), F.sum("freighted")).alias("mean_freight"),
        )
    )
