"""Net revenue by month, category, state, product and cohort. All order statuses are included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstrata.functions.measures import sum_money, safe_divide, total_or_zero
from shopstrata.functions.text import UNKNOWN
from shopstrata.functions.times import month_label
from shopstrata.gold.histories import with_state_at_purchase
from shopstrata.operators.joins import lookup_join
from shopstrata.operators.ranking import top_k
from shopstrata.runtime import checkpointed
from shopstrata.shop import Shop, open_shop
from shopstrata.silver.orders import with_order_value

TOP_PRODUCTS = 5


def get_purchased_orders(shop: Shop) -> DataFrame:
    """Return ``order_id``, ``customer_id`` and ``purchased_at`` for orders with a purchase time."""
    orders = shop.orders().dropna(subset="purchased_at")
    return orders.select("order_id", "customer_id", "purchased_at")


def purchased_lines(shop: Shop) -> DataFrame:
    """Return the lines of purchased orders, with each order's customer and purchase time."""
    return lookup_join(
        shop.order_lines(), get_purchased_orders(shop), "order_id", "inner"
    )


def with_category(df: DataFrame, shop: Shop) -> DataFrame:
    """Add the English ``category`` for ``product_id``, or 'unknown' if it is not in the catalog."""
    categories = shop.products().select("product_id", "category")
    return lookup_join(df, categories, "product_id").fillna(UNKNOWN, "category")


def revenue_rollup(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Roll up lines, orders, buyers and net revenue by month, category and state, with subtotals.

    Aggregating by order, then buyer, then group gives both distinct counts without the 3x row
    expansion that two ``count(DISTINCT)`` calls would cause. An order has one month, buyer and
    state, so lines need only two grouping sets: per order, and per order and category.
    """
    shop = open_shop(spark, source)
    states = shop.customers().select("customer_id", "state_code")
    lines = (
        lookup_join(with_category(purchased_lines(shop), shop), states, "customer_id")
        .fillna(UNKNOWN, "state_code")
        .withColumn("purchase_month", month_label("purchased_at"))
    )
    dims = ["purchase_month", "category", "state_code"]
    order_keys = ["customer_id", "order_id"]
    # Each grouping set also produces its parent rollup level by nulling out its last dimension.
    rollup_expr = f"""stack(2,
        purchase_month, category, state_code,
        IF(category IS NULL, NULL, purchase_month), category, NULL) AS ({", ".join(dims)})"""
    sum_exprs = F.sum("line_count").alias("line_count"), F.sum("revenue").alias(
        "revenue"
    )
    return (
        lines.groupingSets(
            [[*dims, *order_keys], [dims[0], *order_keys]], *dims, *order_keys
        )
        .agg(F.count("*").alias("line_count"), F.sum("net_amount").alias("revenue"))
        .selectExpr(rollup_expr, "customer_id", "line_count", "revenue")
        .groupBy(*dims, "customer_id")
        .agg(*sum_exprs, F.count("*").alias("orders"))
        .groupBy(*dims)
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("orders").alias("order_count"),
            F.count("customer_id").alias("buyer_count"),
            sum_money("revenue").alias("net_revenue"),
        )
        .select(F.size(F.array_compact(F.array(*dims))).alias("level_no"), "*")
        .fillna("all", dims)
    )


def revenue_by_state_at_purchase(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Aggregate monthly orders and revenue by the customer's state at the time of purchase.

    ``changed_orders`` counts the orders where that state differs from the customer's current one.
    """
    shop = open_shop(spark, source)
    orders = checkpointed(
        with_order_value(get_purchased_orders(shop), shop.order_lines())
    )
    orders_with_state = with_state_at_purchase(orders, shop.raw("market_customers"))
    current_states = shop.customers().selectExpr(
        "customer_id", "state_code AS current_state"
    )
    return (
        lookup_join(orders_with_state, current_states, "customer_id")
        .fillna(UNKNOWN, ["state_code", "current_state"])
        .groupBy(month_label("purchased_at").alias("purchase_month"), "state_code")
        .agg(
            F.count("*").alias("order_count"),
            sum_money("order_value").alias("net_revenue"),
            F.expr("count_if(state_code <> current_state) AS changed_orders"),
        )
    )


def top_products_by_category(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Return the top five products by net revenue per category and quarter, with revenue share."""
    shop = open_shop(spark, source)
    quarter = F.date_format(F.to_date("purchased_at"), "yyyy-'Q'Q").alias(
        "purchase_quarter"
    )
    per_product = (
        purchased_lines(shop)
        .dropna(subset=["product_id", "net_amount"])
        .groupBy(quarter, "product_id")
        .agg(F.count("*").alias("units"), sum_money("net_amount").alias("net_revenue"))
    )
    sales = checkpointed(with_category(per_product, shop))
    group_cols = ["purchase_quarter", "category"]
    totals = sales.groupBy(*group_cols).agg(F.sum("net_revenue").alias("total"))
    share = F.when(F.col("total") > 0, safe_divide("net_revenue", "total")).alias(
        "revenue_share"
    )
    return (
        top_k(sales, group_cols, [F.desc("net_revenue"), "product_id"], TOP_PRODUCTS)
        .join(totals, group_cols)
        .select(*group_cols, "rank_no", "product_id", "units", "net_revenue", share)
    )


def cohort_retention(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Compute retention and cumulative revenue by monthly first-purchase cohort and month offset.

    Orders are pre-aggregated by customer and month, so each window has at most one row per month.
    """
    shop = open_shop(spark, source)
    orders = get_purchased_orders(shop).dropna(subset="customer_id")
    activity = checkpointed(
        with_order_value(orders, shop.order_lines())
        .groupBy(
            "customer_id", F.trunc(F.to_date("purchased_at"), "month").alias("month")
        )
        .agg(F.sum("order_value").alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    )
    cohort_spine = (
        activity.filter("month = cohort")
        .withColumn("last_month", activity.select(F.max("month")).scalar())
        .selectExpr(
            "cohort",
            "active_customers AS cohort_size",
            "explode(sequence(0, int(months_between(last_month, cohort)))) AS month_offset",
        )
        .withColumn("month", F.add_months("cohort", "month_offset"))
    )
    cohort_window = Window.partitionBy("cohort").orderBy("month_offset")
    return (
        cohort_spine.join(activity, ["cohort", "month"], "left")
        .fillna(0, "active_customers")
        .select(
            month_label("cohort").alias("cohort_month"),
            "month_offset",
            "cohort_size",
            "active_customers",
            safe_divide("active_customers", "cohort_size").alias("retention"),
            total_or_zero(F.sum("revenue").over(cohort_window)).alias(
                "cumulative_revenue"
            ),
        )
    )
