"""Order-level facts: an accumulating snapshot of fulfilment and a daily backlog snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstrata.functions.keys import date_key
from shopstrata.functions.measures import sum_counts, total_or_zero
from shopstrata.functions.text import trim_lower, coalesce_unknown
from shopstrata.functions.times import days_between, month_label
from shopstrata.gold.dimensions import CUSTOMER
from shopstrata.gold.facts import FACT_MONTH, Fact, publish_fact, with_dimension_keys
from shopstrata.operators.joins import lookup_join, union_all
from shopstrata.operators.ranges import build_date_spine
from shopstrata.runtime import checkpointed
from shopstrata.shop import Shop, open_shop
from shopstrata.sources.lakehouse import GOLD

# Maps each open order state to its start and end milestones.
OPEN_STATES = {
    "awaiting_approval": ("purchased", "approved"),
    "awaiting_shipment": ("approved", "shipped"),
    "in_transit": ("shipped", "closed"),
    "overdue": ("promise_broken", "closed"),
}

# Maps each milestone to the exported order statuses that indicate it was reached.
_MILESTONE_STATUSES = {
    "approved": ["approved"],
    "shipped": ["shipped"],
    "delivered": ["delivered"],
    "canceled": ["canceled", "unavailable"],
}


def fulfilment_rows(shop: Shop) -> DataFrame:
    """Return one row per order with days between milestones, line totals and latest review."""
    line_totals = (
        shop.order_lines()
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count("returned_at").alias("return_count"),
            F.sum("net_amount").alias("net_amount"),
        )
    )
    reviews = (
        shop.order_reviews()
        .filter("score BETWEEN 1 AND 5")
        .groupBy("order_id")
        .agg(F.expr("max_by(score, (reviewed_at, review_id)) AS review_score"))
    )
    orders = (
        shop.orders()
        .join(line_totals, "order_id", "left")
        .join(reviews, "order_id", "left")
    )
    return with_dimension_keys(orders, shop, CUSTOMER).select(
        "order_id",
        date_key("purchased_at").alias("purchase_date_key"),
        date_key("delivered_at").alias("delivery_date_key"),
        "customer_key",
        "customer_id",
        "order_status",
        days_between("purchased_at", "approved_at").alias("days_to_approve"),
        days_between("approved_at", "shipped_at").alias("days_to_ship"),
        days_between("shipped_at", "delivered_at").alias("days_in_transit"),
        days_between("promised_date", "delivered_at").alias("days_past_promise"),
        *(F.zeroifnull(name).alias(name) for name in ("line_count", "return_count")),
        total_or_zero("net_amount").alias("net_amount"),
        "review_score",
        coalesce_unknown(month_label("purchased_at")).alias(FACT_MONTH),
    )


FULFILMENT = Fact(
    "fact_order_fulfilment", fulfilment_rows, "net_amount", ("customer_key",)
)


def fact_order_fulfilment(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Write each order's lead times between milestones, for analysing delays and their impact."""
    return publish_fact(spark, source, FULFILMENT)


def compute_milestone_dates(
    orders: DataFrame, exports: DataFrame, cancellations: DataFrame
) -> DataFrame:
    """Return each order's milestone dates, clamped to chronological order.

    No milestone precedes the purchase, and reaching one implies the earlier ones. A missing
    timestamp falls back to the first export with that status. An order that is currently canceled
    or unavailable closes at that export, or at an earlier cancellation notice.
    """
    status = trim_lower("order_status")
    status_first_seen = exports.groupBy("order_id").agg(
        *(
            F.min(F.when(status.isin(statuses), F.col("exported_at"))).alias(
                f"shown_{milestone}"
            )
            for milestone, statuses in _MILESTONE_STATUSES.items()
        )
    )
    first_cancellations = (
        lookup_join(cancellations, orders, "order_id", "inner")
        .filter("canceled_at >= purchased_at")
        .groupBy("order_id")
        .agg(F.min("canceled_at").alias("canceled_at"))
    )

    def to_clamped_date(ts: Column) -> Column:
        return F.when(
            ts.isNotNull(), F.greatest(F.to_date(ts), F.to_date("purchased_at"))
        )

    approved, shipped, delivered = (
        to_clamped_date(F.coalesce(f"{milestone}_at", f"shown_{milestone}"))
        for milestone in ("approved", "shipped", "delivered")
    )
    is_canceled = F.col("order_status").isin(_MILESTONE_STATUSES["canceled"])
    canceled = to_clamped_date(
        F.when(is_canceled, F.least("canceled_at", "shown_canceled"))
    )
    closed = F.least(delivered, canceled)
    return (
        orders.dropna(subset="purchased_at")
        .join(status_first_seen, "order_id")
        .join(first_cancellations, "order_id", "left")
        .select(
            F.to_date("purchased_at").alias("purchased"),
            F.least(approved, shipped, closed).alias("approved"),
            F.least(shipped, closed).alias("shipped"),
            F.least(to_clamped_date(F.date_add("promised_date", 1)), closed).alias(
                "promise_broken"
            ),
            closed.alias("closed"),
        )
    )


def compute_daily_backlog(milestones: DataFrame) -> DataFrame:
    """Count end-of-day orders in each of the ``OPEN_STATES``, from first to last purchase date.

    An order emits +1 on the day it enters a state and -1 on the day it leaves, so the cost is
    independent of how long it stays open. Each state's running sum processes one row per day.
    """
    stack_args = ", ".join(
        f"'{state}', {start}, 1, '{state}', {end}, -1"
        for state, (start, end) in OPEN_STATES.items()
    )
    deltas = checkpointed(
        milestones.selectExpr(
            f"stack({2 * len(OPEN_STATES)}, {stack_args}) AS (state, day, change)"
        )
        .groupBy("state", "day")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("entered"),
        )
    )
    purchase_dates = deltas.filter("state = 'awaiting_approval' AND entered > 0")
    date_spine = build_date_spine(purchase_dates, "day").select(
        "day",
        F.explode(F.lit(list(OPEN_STATES))).alias("state"),
        F.lit(True).alias("is_shown"),
    )
    open_orders = F.sum("change").over(Window.partitionBy("state").orderBy("day"))
    return (
        union_all([deltas.dropna(subset="day"), date_spine])
        .groupBy("state", "day")
        .agg(sum_counts("change").alias("change"), F.some("is_shown").alias("is_shown"))
        .withColumn("open_orders", open_orders)
        .filter("is_shown")
        .select(date_key("day").alias("date_key"), "state", "open_orders")
    )


def fact_order_backlog(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Write daily counts of orders awaiting approval, awaiting shipment, in transit and overdue."""
    shop = open_shop(spark, source)
    cancellations = shop.optional("order_cancellations")
    milestones = compute_milestone_dates(
        shop.orders(), shop.raw("market_orders"), cancellations
    )
    return shop.lake.store(
        GOLD, "fact_order_backlog", compute_daily_backlog(milestones)
    )
