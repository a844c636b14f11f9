"""Forecast daily demand per product category for the coming weeks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.analytics.revenue import purchased_lines, with_category
from shopstrata.functions.measures import safe_divide
from shopstrata.runtime import checkpointed
from shopstrata.shop import Shop, open_shop

# Exponential decay half-lives for the per-category level and the shop-wide trend.
LEVEL_HALF_LIFE_DAYS = 42
TREND_HALF_LIFE_DAYS = 90

# Priors that flatten seasonality and trend for short histories. Each weekday gets a pseudocount of
# units, and the trend is damped unless the history spans far more than TREND_PRIOR_DAYS.
WEEKDAY_PRIOR_UNITS = 10
TREND_PRIOR_DAYS = 28


def _decay_weight(half_life_days: int) -> Column:
    return F.pow(0.5, F.col("age") / half_life_days)


def _fit_shop_pattern(history_df: DataFrame) -> DataFrame:
    """Return the shop-wide forecast parameters as one struct. Missing days count as 0 units."""
    daily_df = (
        history_df.selectExpr("explode(sequence(1, max(age))) AS age")
        .join(
            history_df.groupBy("age").agg(F.sum("units").alias("units")), "age", "left"
        )
        .fillna(0)
    )

    def weighted_mean(expr: str, half_life_days: int = TREND_HALF_LIFE_DAYS) -> Column:
        return F.sum(_decay_weight(half_life_days) * F.expr(expr)) / F.sum(
            _decay_weight(half_life_days)
        )

    covariance = weighted_mean("age * units") - weighted_mean("age") * weighted_mean(
        "units"
    )
    regularized_variance = (
        weighted_mean("pow(age, 2)") - weighted_mean("age") ** 2 + TREND_PRIOR_DAYS**2
    )
    weekday_factors = (
        (F.expr(f"sum(IF(pmod(-age, 7) = {weekday}, units, 0))") + WEEKDAY_PRIOR_UNITS)
        / (F.sum("units") / 7 + WEEKDAY_PRIOR_UNITS)
        for weekday in range(7)
    )
    return daily_df.select(
        F.struct(
            F.sum(_decay_weight(LEVEL_HALF_LIFE_DAYS)).alias("level_weight"),
            weighted_mean("age", LEVEL_HALF_LIFE_DAYS).alias("level_age"),
            safe_divide(
                -covariance / regularized_variance,
                weighted_mean("units", LEVEL_HALF_LIFE_DAYS),
            ).alias("daily_growth"),
            F.array(*weekday_factors).alias("weekday_factors"),
        )
    )


def forecast_units(history_df: DataFrame, start: date, days: int) -> DataFrame:
    """Forecast each ``category`` from its ``units`` per ``day`` before ``start``.

    The category's exponentially weighted daily level is extrapolated from its weighted mean age to
    the forecast date, then multiplied by a weekday factor. Trend and seasonality are estimated
    shop-wide because most categories have too few sales for their own estimates.
    """
    history_df = history_df.withColumn("age", F.datediff(F.lit(start), "day"))
    level = "weighted_units / shop.level_weight"
    growth = "greatest(0, 1 + shop.daily_growth * (shop.level_age + ahead))"
    return (
        history_df.groupBy("category")
        .agg(
            F.sum(_decay_weight(LEVEL_HALF_LIFE_DAYS) * F.col("units")).alias(
                "weighted_units"
            )
        )
        .withColumn("shop", _fit_shop_pattern(history_df).scalar())
        .withColumn("ahead", F.explode(F.lit(list(range(days)))))
        .select(
            "category",
            F.date_add(F.lit(start), "ahead").alias("day"),
            F.expr(
                f"{level} * {growth} * shop.weekday_factors[ahead % 7] AS forecast_units"
            ),
        )
    )


def category_demand_forecast(
    spark: SparkSession,
    source: str | Shop,
    cutoff: date = date(2024, 9, 2),
    days: int = 28,
) -> DataFrame:
    """Return forecast and actual units per category and day, starting at ``cutoff``."""
    shop = open_shop(spark, source)
    daily_df = checkpointed(
        with_category(purchased_lines(shop), shop)
        .groupBy("category", F.to_date("purchased_at").alias("day"))
        .agg(F.count("*").alias("units"))
    )
    forecast_df = forecast_units(daily_df.filter(F.col("day") < cutoff), cutoff, days)
    return forecast_df.join(daily_df, ["category", "day"], "left").selectExpr(
        "category",
        "day AS forecast_date",
        "zeroifnull(units) AS actual_units",
        "forecast_units",
    )
