"""Distinct counts from HyperLogLog sketches: active users, audience overlap, column profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.functions.text import quoted_column
from shopstrata.functions.times import month_label
from shopstrata.operators.joins import lookup_join, union_all
from shopstrata.operators.ranking import number_rows
from shopstrata.shop import Shop, open_shop
from shopstrata.sources.lakehouse import GOLD

# 2**15 registers use 16 KB per sketch and give a standard error of 0.6%.
LOG2_REGISTERS = 15

PROFILED_SOURCES = (
    "clickstream",
    "market_orders",
    "market_order_items",
    "retail_lines",
)


def distinct_sketch(column: Column | str) -> Column:
    """Build an HLL sketch of non-null values, hashed to support any type and empty strings."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), LOG2_REGISTERS
    )


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Aggregate deduplicated events into an exact event count and a user sketch per day."""
    return events.groupBy(F.to_date("event_at").alias("activity_date")).agg(
        F.count("*").alias("event_count"), distinct_sketch("user_id").alias("users")
    )


def users_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct users per day, per month and overall."""
    period_labels = F.create_map(
        *(F.lit("day"), F.col("activity_date").cast("string")),
        *(F.lit("month"), month_label("activity_date")),
        *(F.lit("all"), F.lit("all")),
    )
    return (
        daily_sketches.select(
            "*", F.explode(period_labels).alias("grain", "period_label")
        )
        .groupBy("grain", "period_label")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def approx_active_users(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Write one user sketch per day and use the sketches to estimate active users per period."""
    shop = open_shop(spark, source)
    sketches = shop.lake.store(
        GOLD, "daily_user_sketches", daily_user_sketches(shop.events())
    )
    return users_by_period(sketches)


def approx_audience_overlap(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Estimate the visitor union and intersection sizes for each pair of translated categories.

    Each category is reduced to one sketch, so users are never self-joined or shuffled. The
    translation table bounds the number of categories.
    """
    shop = open_shop(spark, source)
    categories = (
        shop.products().filter("is_translated").select("product_id", "category")
    )
    visits = shop.raw("clickstream").select("user_id", "product_id").dropna()
    sketches = (
        lookup_join(visits, categories, "product_id", "inner")
        .groupBy("category")
        .agg(distinct_sketch("user_id").alias("users"))
    )
    numbered_sketches = number_rows(sketches, ["category"], "place")
    right_sketches = numbered_sketches.filter("place > 1").selectExpr(
        "category AS category_b",
        "users AS b",
        "explode(sequence(1, place - 1)) AS place",
    )
    union_expr = "hll_sketch_estimate(hll_union(a, b))"
    overlap_expr = "hll_sketch_estimate(a) + hll_sketch_estimate(b) - approx_either"
    return (
        numbered_sketches.selectExpr("category AS category_a", "users AS a", "place")
        .join(right_sketches, "place")
        .withColumn("approx_either", F.expr(union_expr))
        .withColumn(
            "approx_both", F.expr(f"least(greatest({overlap_expr}, 0), approx_either)")
        )
        .select("category_a", "category_b", "approx_either", "approx_both")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row, null, blank and approximate distinct counts in a single scan."""

    def profile_column(name: str, data_type: str) -> Column:
        column = quoted_column(name)
        is_blank = F.trim(column) == "" if data_type == "string" else F.lit(False)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(column.isNull()).alias("null_count"),
            F.count_if(is_blank).alias("blank_count"),
            F.hll_sketch_estimate(distinct_sketch(column)).alias("approx_distinct"),
        )

    return df.select(
        F.inline(F.array(*(profile_column(*field) for field in df.dtypes)))
    )


def approx_column_profile(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Profile every column of the large raw sources."""
    shop = open_shop(spark, source)
    return union_all(
        profile_columns(shop.raw(table)).select(F.lit(table).alias("table_name"), "*")
        for table in PROFILED_SOURCES
    )
