"""The seven dimensions of the star schema.

Each has a surrogate key derived only from its natural key, so facts stay valid across rebuilds,
and an unknown member with key -1 for unmatched fact rows.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.functions.flags import first_flag
from shopstrata.functions.keys import date_key, surrogate_key
from shopstrata.functions.measures import safe_divide
from shopstrata.functions.text import trim_lower, trim_upper
from shopstrata.functions.times import parse_event_time
from shopstrata.operators.joins import lookup_join, flag_key_exists, union_all
from shopstrata.operators.ranges import build_date_spine
from shopstrata.operators.ranking import most_frequent
from shopstrata.runtime import checkpointed, map_concurrently, create_small_dataframe
from shopstrata.shop import Shop, open_shop
from shopstrata.sources.lakehouse import GOLD

_VALID_COORDINATES_CONDITION = (
    "lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND NOT (lat = 0 AND lng = 0)"
)
_RANKED_METHOD_PATTERN = r"(?s)\A([0-9]{1,3})-(.+)"


def date_members(shop: Shop) -> DataFrame:
    """Build a date spine spanning all versions of orders, returns and events."""
    order_timestamps = F.explode(F.array("purchased_at", "shipped_at", "delivered_at"))
    timestamps = union_all(
        [
            shop.raw("market_orders").select(order_timestamps.alias("at")),
            shop.raw("market_order_items").selectExpr("returned_at AS at"),
            shop.raw("clickstream").select(parse_event_time("event_time").alias("at")),
        ]
    )
    return build_date_spine(
        timestamps.selectExpr("to_date(at) AS day"), "day"
    ).selectExpr(
        "day AS calendar_date",
        "year(day) AS year_no",
        "quarter(day) AS quarter_no",
        "month(day) AS month_no",
        "day(day) AS day_no",
        "weekday(day) + 1 AS weekday_no",
        "weekofyear(day) AS iso_week",
        "weekday(day) >= 5 AS is_weekend",
    )


def compute_zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Return the mean ``lat`` and ``lng`` of each zip prefix's distinct valid points."""
    return (
        geolocation.distinct()
        .groupBy("zip_prefix")
        .agg(
            F.expr(f"avg(lat) FILTER (WHERE {_VALID_COORDINATES_CONDITION}) AS lat"),
            F.expr(f"avg(lng) FILTER (WHERE {_VALID_COORDINATES_CONDITION}) AS lng"),
            F.expr(f"count_if({_VALID_COORDINATES_CONDITION}) AS point_count"),
        )
    )


def geography_members(shop: Shop) -> DataFrame:
    """Return one row per zip prefix with its centroid and most frequent city and state."""
    geolocation = shop.raw("market_geolocation")

    def compute_mode_by_zip(name: str, normalized: Column) -> DataFrame:
        value_counts = (
            geolocation.distinct().groupBy("zip_prefix", normalized.alias(name)).count()
        )
        return value_counts.groupBy("zip_prefix").agg(
            most_frequent(name, "count").alias(name)
        )

    return (
        compute_mode_by_zip("city", trim_lower("city"))
        .join(compute_mode_by_zip("state_code", trim_upper("state_code")), "zip_prefix")
        .join(compute_zip_centroids(geolocation), "zip_prefix")
    )


def _with_geography(df: DataFrame, shop: Shop) -> DataFrame:
    return (
        flag_key_exists(df, shop.raw("market_geolocation"), "zip_prefix", "is_mapped")
        .withColumn("geography_zip", F.expr("IF(is_mapped, zip_prefix, NULL)"))
        .withColumn("geography_key", surrogate_key("geography_zip"))
    )


def customer_members(shop: Shop) -> DataFrame:
    return _with_geography(shop.customers(), shop).selectExpr(
        "customer_id",
        "email",
        "city",
        "state_code",
        "geography_key",
        "geography_zip",
        "first_exported_at AS first_seen_at",
    )


def seller_members(shop: Shop) -> DataFrame:
    return _with_geography(shop.sellers(), shop).select(
        "seller_id",
        "seller_name",
        "city",
        "state_code",
        "geography_key",
        "geography_zip",
    )


def product_members(shop: Shop) -> DataFrame:
    price_band = first_flag(
        premium="list_price >= 100",
        standard="list_price >= 25",
        budget="list_price > 0",
        unknown="true",
    )
    weight_band = first_flag(
        heavy="weight_g >= 5000",
        medium="weight_g >= 500",
        light="weight_g > 0",
        unknown="true",
    )
    return shop.products().select(
        "product_id",
        "product_name",
        "brand",
        "category",
        "list_price",
        price_band.alias("price_band"),
        weight_band.alias("weight_band"),
    )


def promotion_members(shop: Shop) -> DataFrame:
    """Return the promotion codes on order lines with their usage dates and discount rate."""
    promo_lines = shop.order_lines().filter("promotion_code IS NOT NULL")
    purchases = shop.orders().selectExpr(
        "order_id", "to_date(purchased_at) AS purchase_date"
    )
    band = first_flag(high="discounts * 10 > prices", low="discounts > 0", none="true")
    return (
        lookup_join(promo_lines, purchases, "order_id")
        .groupBy("promotion_code")
        .agg(
            F.min("purchase_date").alias("first_used"),
            F.max("purchase_date").alias("last_used"),
            F.expr("sum(discount) FILTER (WHERE price > 0) AS discounts"),
            F.expr("sum(price) FILTER (WHERE price > 0) AS prices"),
        )
        .withColumns(
            {"discount_rate": safe_divide("discounts", "prices"), "discount_band": band}
        )
        .drop("discounts", "prices")
    )


def shipping_members(shop: Shop) -> DataFrame:
    """Return shipping methods on orders, parsing names like ``1-express`` into rank and label."""

    def extract(group: int) -> Column:
        return F.nullif(
            F.regexp_extract("shipping_method", _RANKED_METHOD_PATTERN, group),
            F.lit(""),
        )

    methods = shop.orders().select("shipping_method").dropna().distinct()
    return methods.withColumns(
        {
            "speed_rank": extract(1).cast("int"),
            "method_label": F.coalesce(extract(2), "shipping_method"),
        }
    )


class Dimension(NamedTuple):
    """A dimension table definition. ``make_key`` derives ``key`` from ``natural_key``."""

    table: str
    key: str
    natural_key: str
    members: Callable[[Shop], DataFrame]
    make_key: Callable[[str], Column] = surrogate_key


DATE = Dimension("dim_date", "date_key", "calendar_date", date_members, date_key)
GEOGRAPHY = Dimension("dim_geography", "geography_key", "zip_prefix", geography_members)
CUSTOMER = Dimension("dim_customer", "customer_key", "customer_id", customer_members)
PRODUCT = Dimension("dim_product", "product_key", "product_id", product_members)
SELLER = Dimension("dim_seller", "seller_key", "seller_id", seller_members)
PROMOTION = Dimension(
    "dim_promotion", "promotion_key", "promotion_code", promotion_members
)
SHIPPING = Dimension(
    "dim_shipping_method", "shipping_key", "shipping_method", shipping_members
)

DIMENSIONS = (DATE, GEOGRAPHY, CUSTOMER, PRODUCT, SELLER, PROMOTION, SHIPPING)


def write_dimension(shop: Shop, dimension: Dimension) -> DataFrame:
    """Overwrite a dimension, adding surrogate keys and the unknown member; return the table."""
    unknown_member = shop.lake.spark.sql(f"SELECT NULL AS {dimension.natural_key}")
    key = dimension.make_key(dimension.natural_key).alias(dimension.key)
    shop.build(
        GOLD,
        dimension.table,
        lambda: union_all([dimension.members(shop), unknown_member]).select(key, "*"),
    )
    return shop.lake.read(GOLD, dimension.table)


def write_dimensions(
    shop: Shop, dimensions: tuple[Dimension, ...] = DIMENSIONS
) -> None:
    map_concurrently(
        shop.lake.spark, lambda dim: write_dimension(shop, dim), dimensions
    )


def get_dimension_keys(shop: Shop, dimension: Dimension) -> DataFrame:
    """Return the natural-to-surrogate key mapping, using the stored dimension if it is fresh."""
    natural_key = dimension.natural_key
    if shop.is_fresh(GOLD, dimension.table):
        return shop.lake.read(GOLD, dimension.table).select(natural_key, dimension.key)
    key = dimension.make_key(natural_key).alias(dimension.key)
    return dimension.members(shop).select(natural_key, key)


def _rebuild_and_audit(shop: Shop, dimension: Dimension) -> tuple:
    if not shop.lake.exists(GOLD, dimension.table):
        write_dimension(shop, dimension)
    key = dimension.key
    existing = shop.lake.read(GOLD, dimension.table)
    previous_keys = checkpointed(
        existing.select(dimension.natural_key, F.col(key).alias("earlier_key"))
    )
    audit = (
        write_dimension(shop, dimension)
        .join(previous_keys, dimension.natural_key, "left")
        .selectExpr(
            "count(*)",
            f"count(DISTINCT {key})",
            f"count_if({key} = '-1')",
            f"count_if({key} <> earlier_key)",
        )
    )
    return dimension.table, *audit.first()


def build_gold_dimensions(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Rebuild all dimensions and audit them for unique, stable keys and a single unknown member.

    Keys are compared with the previous build. A dimension with no previous build is built twice
    to verify that its keys are stable before any fact references them.
    """
    shop = open_shop(spark, source)
    return create_small_dataframe(
        spark,
        map_concurrently(spark, lambda dim: _rebuild_and_audit(shop, dim), DIMENSIONS),
        "dimension_table string, row_count bigint, distinct_keys bigint, unknown_rows bigint, "
        "changed_keys bigint",
    )


def dim_date(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Write a contiguous date dimension that covers every order, return and event date."""
    return write_dimension(open_shop(spark, source), DATE)


def dim_geography(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Write the geography dimension, aggregating noisy address points by zip prefix."""
    return write_dimension(open_shop(spark, source), GEOGRAPHY)


def dim_customer(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Write the customer dimension and return it without ``geography_key``."""
    return write_dimension(open_shop(spark, source), CUSTOMER).drop("geography_key")


def dim_product(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Write the product dimension, with price and weight bands."""
    return write_dimension(open_shop(spark, source), PRODUCT)


def dim_seller(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Write the seller dimension and return it without ``geography_key``."""
    return write_dimension(open_shop(spark, source), SELLER).drop("geography_key")


def dim_promotion(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Write the promotion dimension, derived from the codes on order lines."""
    return write_dimension(open_shop(spark, source), PROMOTION)


def dim_shipping_method(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Write the shipping-method dimension, derived from the methods on orders."""
    return write_dimension(open_shop(spark, source), SHIPPING)
