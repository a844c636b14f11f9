"""Estimate the incremental units and revenue attributable to each promotion.

Counting order lines with a promotion code overstates uplift, as many would have been bought anyway.
To estimate the incremental share, each category's sales during the promotion are modelled as

    units = seasonal factor * baseline units + incremental share * promoted units

where the baseline is the weeks before and after. Two estimates of the incremental share are
combined by inverse-variance weighting:

* Across categories, by difference in differences. Categories with higher exposure (the fraction of
  lines using the code) should grow faster, regardless of seasonality. Unlike a count of promoted
  lines, exposure doesn't rise just because a category happened to sell well.
* Across time. Shop-wide sales should exceed the baseline. This is the only signal for a code used
  evenly across categories, and it is weak because the seasonal factor is unknown.

A promotion's active period comes from the calendar. Without a calendar entry it is inferred from
the days of high code usage, so an isolated late redemption doesn't extend it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstrata.analytics.revenue import purchased_lines, with_category
from shopstrata.functions.flags import first_flag
from shopstrata.functions.measures import sum_money, safe_divide
from shopstrata.functions.text import trim_upper
from shopstrata.operators.joins import lookup_join, union_all
from shopstrata.runtime import checkpointed
from shopstrata.shop import Shop, open_shop

BASELINE_DAYS = 28
MIN_BASELINE_DAYS = 14

# Minimum fraction of a code's typical daily orders for it to count as active.
ACTIVE_USAGE_RATIO = 0.25

# Standard deviation of the zero-mean prior on the incremental share.
PRIOR_SHARE_ERROR = 0.5

# Typical relative deviation of shop-wide sales from the baseline without any promotion.
SEASON_ERROR = 0.1


def _daily_sales(lines: DataFrame) -> DataFrame:
    """Aggregate sales by day, code and ``scope`` (``[category]``, or ``[]`` for the whole shop).

    Orders rather than units are the random arrivals, so ``variance`` sums squared order sizes.
    """
    group_cols = ["category", "day", "promotion_code"]
    amount_aggs = [sum_money(name).alias(name) for name in ("net_amount", "discount")]
    return (
        lines.withColumn("day", F.to_date("purchased_at"))
        .groupBy(*group_cols, "order_id")
        .agg(F.count("*").alias("size"), *amount_aggs)
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS orders"),
            F.expr("sum(size) AS units"),
            F.expr("sum(pow(size, 2)) AS variance"),
            *amount_aggs,
        )
        .withColumn("scope", F.expr("explode(array(array(category), array()))"))
    )


def _running_totals(sales: DataFrame) -> DataFrame:
    """Compute cumulative units and variance per scope, up to and including each day."""
    measures = ("units", "variance")
    daily = sales.groupBy("scope", "day").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    date_spine = sales.select(F.sequence(F.min("day") - 1, F.max("day"))).scalar()
    scope_dates = sales.select("scope").distinct().withColumn("days", date_spine)
    running_window = Window.partitionBy("scope").orderBy("day")
    return (
        scope_dates.selectExpr("scope", "explode(days) AS day")
        .join(daily, ["scope", "day"], "left")
        .withColumns(
            {name: F.sum(F.zeroifnull(name)).over(running_window) for name in measures}
        )
    )


def _infer_active_periods(sales: DataFrame) -> DataFrame:
    """Infer each code's ``first_day`` and ``last_day`` from its period of high usage.

    The typical daily rate is measured over the middle 50% of the code's orders. Each day is
    penalized by a fraction of that rate, and the period maximizing orders minus penalty is chosen.
    """
    code_window = Window.partitionBy("promotion_code")
    running_window = code_window.orderBy("day")
    total = F.sum("orders").over(code_window)
    q1_day, q3_day = (
        F.min(F.when(F.col("reached") >= quantile * F.col("total"), F.col("day"))).over(
            code_window
        )
        for quantile in (0.25, 0.75)
    )
    daily_penalty = (
        ACTIVE_USAGE_RATIO * (F.col("total") / 2) / (F.datediff(q3_day, q1_day) + 1)
    )
    prefix_score = F.expr("reached - orders - daily_cost * unix_date(day)").alias(
        "level"
    )
    gain = "reached - daily_cost * (unix_date(day) + 1) - start.level"
    return (
        sales.filter("promotion_code IS NOT NULL AND size(scope) = 0")
        .groupBy("promotion_code", "day")
        .agg(F.sum("orders").alias("orders"))
        .withColumns({"reached": F.sum("orders").over(running_window), "total": total})
        .withColumn("daily_cost", daily_penalty)
        .withColumn("start", F.min(F.struct(prefix_score, "day")).over(running_window))
        .groupBy("promotion_code")
        .agg(
            F.expr(
                f"max(({gain} AS gain, start.day AS first_day, day AS last_day)) AS best"
            )
        )
        .select("promotion_code", "best.first_day", "best.last_day")
    )


def _resolve_schedule(sales: DataFrame, calendar: DataFrame | None) -> DataFrame:
    """Return each code's ``first_day`` and ``last_day`` from ``calendar``, inferred if missing."""
    inferred = _infer_active_periods(sales)
    if calendar is None:
        return inferred
    min_day, max_day = (
        sales.select(agg_fn("day")).scalar() for agg_fn in (F.min, F.max)
    )
    scheduled = (
        calendar.filter("first_day <= last_day")
        .groupBy(trim_upper("promotion_code").alias("promotion_code"))
        .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
        .withColumn("first_day", F.greatest("first_day", min_day))
        .withColumn("last_day", F.least("last_day", max_day))
    )
    return inferred.join(scheduled, "promotion_code", "anti").unionByName(scheduled)


def _summarize_promotions(sales: DataFrame, promoted: DataFrame) -> DataFrame:
    """Summarize each promotion's dates, promoted sales and baseline period.

    The baseline is clipped to the date range of ``sales``. ``stretch`` is the ratio of promotion
    days to baseline days, or null if the baseline is too short.
    """
    promotion_days = F.datediff("last_day", "first_day") + 1
    baseline_days = F.datediff("baseline_to", "baseline_from") + 1 - promotion_days
    has_baseline = baseline_days >= F.greatest(
        F.lit(MIN_BASELINE_DAYS), promotion_days / 4
    )
    min_day, max_day = (
        sales.select(agg_fn("day")).scalar() for agg_fn in (F.min, F.max)
    )
    return (
        promoted.filter("size(scope) = 0")
        .groupBy("promotion_code", "first_day", "last_day")
        .agg(
            F.sum("units").alias("promoted_units"),
            sum_money("net_amount").alias("promoted_revenue"),
            sum_money("discount").alias("discount_total"),
        )
        .withColumn(
            "baseline_from", F.greatest(F.col("first_day") - BASELINE_DAYS, min_day)
        )
        .withColumn("baseline_to", F.least(F.col("last_day") + BASELINE_DAYS, max_day))
        .withColumn("stretch", F.when(has_baseline, promotion_days / baseline_days))
    )


def _aggregate_period_sales(
    sales: DataFrame, promoted: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Aggregate active-period and baseline sales per promotion and scope where its code was used.

    Period totals are differences of running totals, so only four boundary dates are needed
    regardless of the promotion's length.
    """
    boundaries = """stack(4,
        baseline_from - 1, 0, -1,
        first_day - 1, -1, 1,
        last_day, 1, -1,
        baseline_to, 0, 1) AS (day, during, baseline)"""
    boundary_rows = (
        promoted.groupBy("promotion_code", "scope")
        .agg(F.sum("units").alias("coded_units"))
        .join(promotions, "promotion_code")
        .selectExpr("promotion_code", "scope", "coded_units", "stretch", boundaries)
    )
    period_aggs = (
        F.expr(f"sum({period} * {name}) AS {period}_{name}")
        for period in ("during", "baseline")
        for name in ("units", "variance")
    )
    totals = lookup_join(boundary_rows, _running_totals(sales), ["scope", "day"])
    return totals.groupBy("promotion_code", "scope", "coded_units", "stretch").agg(
        *period_aggs
    )


def _compare_across_categories(periods: DataFrame) -> DataFrame:
    """Weight categories by mean-centered exposure to cancel out seasonality.

    The shop-wide row applies the mean term for all categories, including unexposed ones.
    """
    is_shop_total = F.size("scope") == 0
    code_window = Window.partitionBy("promotion_code")
    shop_during, shop_baseline = (
        F.max(F.when(is_shop_total, F.col(name))).over(code_window)
        for name in ("during_units", "baseline_units")
    )
    exposure = F.when(~is_shop_total, safe_divide("coded_units", "during_units"))
    mean = safe_divide(
        F.sum(exposure * F.col("baseline_units")).over(code_window), shop_baseline
    )
    seasonal_factor = safe_divide(shop_during, shop_baseline)
    # Correct for the exposure variance expected even if codes were assigned at random.
    sampling_bias = safe_divide(
        F.col("coded_units") * (1 - exposure), F.col("during_units") - 1
    )
    terms = {
        "weight": F.coalesce(exposure, -mean),
        "squared_weight": F.coalesce(exposure * (exposure - 2 * mean), mean**2),
        "variance": F.col("during_variance")
        + seasonal_factor**2 * F.col("baseline_variance"),
        "by_chance": F.when(is_shop_total, 0).otherwise(
            F.coalesce(sampling_bias, F.lit(1))
        ),
    }
    return (
        periods.withColumns(terms)
        .groupBy("promotion_code")
        .agg(
            F.expr("sum(weight * during_units) AS excess"),
            F.expr("greatest(0, sum(weight * coded_units - by_chance)) AS coded"),
            F.expr("sum(squared_weight * variance) AS noise"),
        )
    )


def _compare_to_baseline(periods: DataFrame) -> DataFrame:
    """Compare shop-wide sales to the baseline, treating change the code can't explain as noise."""
    return periods.filter("size(scope) = 0").selectExpr(
        "promotion_code",
        "stretch * baseline_units AS expected",
        "during_units - expected AS excess",
        "coded_units AS coded",
        f"""during_variance + pow(stretch, 2) * baseline_variance
            + pow({SEASON_ERROR} * expected, 2)
            + pow(greatest(0, -excess, excess - coded), 2) AS noise""",
    )


def _estimate_incremental_shares(periods: DataFrame) -> DataFrame:
    """Pool both comparisons by precision, modelling ``excess = extra_share * coded + error``."""
    precision = f"(sum(coded * coded / (noise + 1)) + {PRIOR_SHARE_ERROR**-2})"
    return (
        union_all([_compare_across_categories(periods), _compare_to_baseline(periods)])
        .groupBy("promotion_code")
        .agg(
            F.expr(f"sum(excess * coded / (noise + 1)) / {precision} AS extra_share"),
            F.expr(f"1 / sqrt({precision}) AS share_error"),
        )
    )


def estimate_uplift(lines: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Estimate promotion uplift from order lines with a purchase time and category.

    Returns one row per promotion whose code was redeemed during its active period. ``calendar``
    optionally sets ``first_day`` and ``last_day`` for any ``promotion_code``. Redemptions outside
    the active period count as regular sales.

    ``extra_revenue`` is the revenue from incremental units, minus the discounts on units that would
    have sold anyway. ``verdict`` indicates whether ``extra_units`` is more than two standard errors
    from 0. A code that is almost always active gets 'no_baseline' and null estimates.
    """
    sales = checkpointed(_daily_sales(lines))
    scheduled = lookup_join(
        sales, _resolve_schedule(sales, calendar), "promotion_code", "inner"
    )
    promoted = checkpointed(scheduled.filter("day BETWEEN first_day AND last_day"))
    promotions = checkpointed(_summarize_promotions(sales, promoted))
    periods = checkpointed(
        _aggregate_period_sales(sales, promoted, promotions.dropna(subset="stretch"))
    )
    estimates = {
        "extra_units": F.expr("extra_share * promoted_units"),
        "extra_units_error": F.expr("share_error * promoted_units"),
        "extra_revenue": F.expr(
            "extra_share * promoted_revenue - (1 - extra_share) * discount_total"
        ),
        "verdict": first_flag(
            no_baseline="extra_share IS NULL",
            raised="extra_share > 2 * share_error",
            lowered="extra_share < -2 * share_error",
            unclear="true",
        ),
    }
    return (
        promotions.join(_estimate_incremental_shares(periods), "promotion_code", "left")
        .withColumns(estimates)
        .drop("baseline_from", "baseline_to", "stretch", "extra_share", "share_error")
    )


def promotion_uplift(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Estimate each promotion's incremental units and net revenue, with their uncertainty."""
    shop = open_shop(spark, source)
    lines = with_category(purchased_lines(shop), shop)
    return estimate_uplift(lines, shop.optional("promotion_calendar"))
