"""Exact counts of active users and buyers over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstrata.analytics.revenue import get_purchased_orders
from shopstrata.functions.times import month_label
from shopstrata.operators.ranges import build_date_spine
from shopstrata.runtime import checkpointed
from shopstrata.shop import Shop, open_shop

PERIOD_DAYS = (1, 7, 28)


def rolling_active_users(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Count daily, 7-day and 28-day active users and new users per day, from first to last event.

    Each active date counts until the period ends or the user's next active date, so no user is
    counted twice on a day. Users are aggregated by date and number of days covered before being
    exploded across those days, so the cost of the explode is independent of the user count.
    """
    max_period_days = max(PERIOD_DAYS)
    user_window = Window.partitionBy("user_id").orderBy("activity_date")
    days_to_next = F.datediff(
        F.lead("activity_date").over(user_window), "activity_date"
    )
    activity_counts = checkpointed(
        open_shop(spark, source)
        .deliveries()
        .selectExpr("user_id", "to_date(event_at) AS activity_date")
        .distinct()
        .select(
            "activity_date",
            F.least(days_to_next, F.lit(max_period_days)).alias("reach"),
            (F.row_number().over(user_window) == 1).alias("is_first"),
        )
        .groupBy("activity_date", "reach", "is_first")
        .agg(F.count("*").alias("users"))
    )
    active_users = (
        activity_counts.selectExpr("*", "explode(sequence(0, reach - 1)) AS age")
        .groupBy(F.date_add("activity_date", "age").alias("activity_date"))
        .agg(
            *(
                F.expr(f"sum(IF(age < {days}, users, 0)) AS active_{days}d")
                for days in PERIOD_DAYS
            ),
            F.expr("sum(IF(age = 0 AND is_first, users, 0)) AS new_users"),
        )
    )
    return (
        build_date_spine(activity_counts, "activity_date")
        .join(active_users, "activity_date", "left")
        .fillna(0)
    )


def buyer_lifecycle(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Count new, retained, returning and lapsed buyers per month.

    Retained buyers also bought in the previous month; returning buyers last bought before that.
    Lapsed buyers bought in the previous month but not this one. Windows hold one row per month.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    monthly = checkpointed(
        get_purchased_orders(open_shop(spark, source))
        .dropna(subset="customer_id")
        .select(
            "customer_id", F.trunc(F.to_date("purchased_at"), "month").alias("month")
        )
        .distinct()
        .withColumn("due", F.add_months(F.lag("month").over(customer_window), 1))
        .groupBy("month")
        .agg(
            F.expr("count(*) AS buyers"),
            F.expr("count_if(due IS NULL) AS new_buyers"),
            F.expr("count_if(due = month) AS retained_buyers"),
            F.expr("count_if(due < month) AS returning_buyers"),
        )
    )
    month_spine = monthly.selectExpr(
        "explode(sequence(min(month), max(month), INTERVAL 1 MONTH))"
    )
    previous_month = monthly.selectExpr(
        "add_months(month, 1) AS month", "buyers AS buyers_before"
    )
    return (
        month_spine.toDF("month")
        .join(monthly, "month", "left")
        .join(previous_month, "month", "left")
        .fillna(0)
        .select(
            month_label("month").alias("purchase_month"),
            *monthly.drop("month").columns,
            F.expr("buyers_before - retained_buyers AS lapsed_buyers"),
        )
    )
