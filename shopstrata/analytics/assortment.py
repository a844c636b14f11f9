"""Product assortment reports: ABC classification, conversion rates and price realization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.analytics.revenue import purchased_lines, with_category
from shopstrata.functions.flags import first_flag
from shopstrata.functions.measures import sum_money, safe_divide
from shopstrata.functions.times import month_label
from shopstrata.operators.asof import asof_join
from shopstrata.operators.joins import union_all
from shopstrata.operators.ranking import running_total
from shopstrata.runtime import checkpointed
from shopstrata.shop import Shop, open_shop

# Cumulative revenue thresholds, in percent, for class A and for classes A and B combined.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95

_ACTION_EVENT_TYPES = {
    "viewed": "page_view",
    "carted": "add_to_cart",
    "bought": "purchase",
}


def product_abc_classes(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Classify every cataloged or sold product as A, B or C to prioritize inventory.

    Products are ranked by descending net revenue and assigned to a class until it reaches its
    threshold. Products with zero or negative revenue rank last and fall into class C.
    """
    shop = open_shop(spark, source)
    sales = (
        shop.order_lines()
        .dropna(subset="product_id")
        .select("product_id", "net_amount")
    )
    products = checkpointed(
        union_all([sales, shop.products().select("product_id")])
        .groupBy("product_id")
        .agg(sum_money("net_amount").alias("net_revenue"))
        .withColumn("earned", F.greatest("net_revenue", F.lit(0)))
    )
    scaled_prior_revenue = "100 * (reached - earned)"
    abc_class = first_flag(
        A=f"{scaled_prior_revenue} < {CLASS_A_PERCENT} * total",
        B=f"{scaled_prior_revenue} < {CLASS_B_PERCENT} * total",
        C="true",
    )
    return (
        running_total(products, [F.desc("earned"), "product_id"], "earned", "reached")
        .withColumn("total", products.select(F.sum("earned")).scalar())
        .withColumns(
            {
                "cumulative_share": safe_divide("reached", "total"),
                "abc_class": abc_class,
            }
        )
        .drop("earned", "reached", "total")
    )


def _count_sessions_per_product(events: DataFrame) -> DataFrame:
    return (
        events.dropna(subset="product_id")
        .groupBy("user_id", "session_start", "product_id")
        .agg(
            *(
                F.some(F.col("event_type") == event_type).alias(action)
                for action, event_type in _ACTION_EVENT_TYPES.items()
            )
        )
    )


def product_conversion(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Count sessions that viewed, carted and bought each product, to find low-converting pages.

    ``cart_rate`` is the share of viewing sessions that also added the product to the cart, and
    ``buy_rate`` is the share of add-to-cart sessions that also bought it.
    """
    return (
        open_shop(spark, source)
        .over_sessions(_count_sessions_per_product, "event_type", "product_id")
        .groupBy("product_id")
        .agg(
            *(
                F.count_if(action).alias(f"{action}_sessions")
                for action in _ACTION_EVENT_TYPES
            ),
            safe_divide(
                F.expr("count_if(viewed AND carted)"), F.count_if("viewed")
            ).alias("cart_rate"),
            safe_divide(
                F.expr("count_if(carted AND bought)"), F.count_if("carted")
            ).alias("buy_rate"),
        )
    )


def price_realization(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Compute the list price value lost to markdowns and discounts per month and category.

    Each line with a price is valued at the latest list price exported as of its purchase. Lines
    without a positive list price contribute only to ``unlisted_lines``.
    """
    shop = open_shop(spark, source)
    lines = purchased_lines(shop).dropna(subset="price")
    sales = checkpointed(
        lines.select("product_id", "purchased_at", "price", "discount")
    )
    prices = shop.raw("market_products").select(
        "product_id", "exported_at", "list_price"
    )
    sales_with_list_price = asof_join(
        sales, prices, ["product_id"], "purchased_at", "exported_at"
    )
    amount_exprs = {
        "list_value": "list_price",
        "markdowns": "list_price - price",
        "discounts": "discount",
        "net_revenue": "price - discount",
    }
    return (
        with_category(sales_with_list_price, shop)
        .groupBy(month_label("purchased_at").alias("purchase_month"), "category")
        .agg(
            F.expr("count_if(list_price > 0) AS listed_lines"),
            F.expr("count_if((list_price > 0) IS NOT TRUE) AS unlisted_lines"),
            *(
                sum_money(F.expr(f"IF(list_price > 0, {amount_expr}, NULL)")).alias(
                    name
                )
                for name, amount_expr in amount_exprs.items()
            ),
        )
        .withColumn("realized_share", safe_divide("net_revenue", "list_value"))
    )
