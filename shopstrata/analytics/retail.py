"""Retail invoice reports: RFM scores, return matching and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.functions.flags import first_flag
from shopstrata.functions.measures import sum_money, safe_divide
from shopstrata.functions.times import days_between
from shopstrata.operators.asof import asof_join
from shopstrata.operators.companions import top_cooccurring_items
from shopstrata.operators.itemsets import frequent_itemsets
from shopstrata.operators.joins import lookup_join
from shopstrata.operators.quantiles import with_rfm_scores
from shopstrata.runtime import checkpointed
from shopstrata.shop import Shop, open_shop

MAX_RELATED_ITEMS = 10
MIN_PAIR_BASKETS = 3
MAX_BUNDLE_SIZE = 4
MIN_BUNDLE_BASKETS = 5
MIN_BUNDLE_PERCENT = 1


def aggregate_customer_totals(lines: DataFrame) -> DataFrame:
    """Compute recency, frequency, gross spend and spend net of credits per customer with a sale."""
    is_sale = "line_type = 'sale'"
    totals = checkpointed(
        lines.filter("line_type <> 'adjustment'")
        .dropna(subset=["customer_no", "invoice_date", "amount"])
        .groupBy("customer_no", "invoice")
        .agg(
            F.expr(f"max(invoice_date) FILTER (WHERE {is_sale}) AS sold_at"),
            F.expr(f"sum(amount) FILTER (WHERE {is_sale}) AS gross"),
            F.sum("amount").alias("net"),
        )
        .groupBy("customer_no")
        .agg(
            F.max("sold_at").alias("last_sale_at"),
            F.count("sold_at").alias("frequency"),
            sum_money("gross").alias("gross_spend"),
            sum_money("net").alias("monetary"),
        )
        .filter("frequency > 0")
    )
    recency = days_between(
        "last_sale_at", totals.select(F.max("last_sale_at")).scalar()
    )
    return totals.select(
        "customer_no",
        recency.alias("recency_days"),
        "frequency",
        "gross_spend",
        "monetary",
    )


def retail_rfm_scores(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Score the retailer's customers from 1 to 5 on recency, frequency and spend net of credits."""
    totals = aggregate_customer_totals(open_shop(spark, source).retail_lines()).drop(
        "gross_spend"
    )
    return with_rfm_scores(totals, "recency_days", "frequency", "monetary")


def retail_return_matching(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Match each credited item to the customer's latest purchase of it as of the credit time."""
    invoice_items = checkpointed(
        open_shop(spark, source)
        .retail_lines()
        .filter("line_type = 'sale' OR (line_type = 'credit' AND quantity < 0)")
        .dropna(subset=["stock_code", "invoice_date"])
        .groupBy("invoice", "stock_code", "customer_no", "invoice_date")
        .agg(F.sum("quantity").alias("units"))
    )
    join_keys = ["stock_code", "customer_no"]
    credits = invoice_items.filter("units < 0").selectExpr(
        "invoice AS credit_invoice",
        *join_keys,
        "invoice_date AS credited_at",
        "-units AS returned_units",
    )
    sales = invoice_items.filter("units > 0").selectExpr(
        *join_keys,
        "invoice_date AS sold_at",
        "invoice AS sale_invoice",
        "units AS sold_units",
    )
    # Most sales are never credited, so filter them out to avoid sorting them in the as-of join.
    credited_sales = lookup_join(
        sales, credits.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    status = first_flag(
        unmatched="sold_at IS NULL",
        excess="returned_units > sold_units",
        matched="true",
    )
    return asof_join(
        credits, credited_sales, join_keys, "credited_at", "sold_at"
    ).select(
        *credits.columns,
        "sale_invoice",
        "sold_at",
        "sold_units",
        status.alias("status"),
    )


def _get_basket_items(shop: Shop) -> tuple[DataFrame, int]:
    """Return the distinct (``basket``, ``item``) pairs across all sales, and the basket count."""
    basket_items = checkpointed(
        shop.retail_lines()
        .filter("line_type = 'sale' AND stock_code <> ''")
        .selectExpr("invoice AS basket", "stock_code AS item")
        .distinct()
    )
    return basket_items, basket_items.select("basket").distinct().count()


def retail_basket_pairs(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Return each product's ten most frequently co-purchased products, with confidence and lift."""
    basket_items, basket_count = _get_basket_items(open_shop(spark, source))
    supports = checkpointed(
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .filter(f"baskets >= {MIN_PAIR_BASKETS}")
    )
    frequent_items = lookup_join(basket_items, supports, "item", "left_semi")
    top_pairs = top_cooccurring_items(
        frequent_items, MAX_RELATED_ITEMS, MIN_PAIR_BASKETS
    )
    confidence = safe_divide("shared", "baskets")
    other_supports = supports.toDF("other", "other_baskets")
    return lookup_join(
        lookup_join(top_pairs, supports, "item"), other_supports, "other"
    ).select(
        F.expr("item AS stock_code"),
        "rank_no",
        F.expr("other AS other_code"),
        F.expr("shared AS pair_baskets"),
        confidence.alias("confidence"),
        safe_divide(confidence * basket_count, "other_baskets").alias("lift"),
    )


def retail_frequent_itemsets(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Find bundle candidates: itemsets of 2 to 4 products with at least 1% support and 5 baskets."""
    basket_items, basket_count = _get_basket_items(open_shop(spark, source))
    min_baskets = max(
        MIN_BUNDLE_BASKETS, (basket_count * MIN_BUNDLE_PERCENT + 99) // 100
    )
    return frequent_itemsets(basket_items, min_baskets, MAX_BUNDLE_SIZE).select(
        F.array_join("items", "|").alias("item_codes"),
        F.size("items").alias("set_size"),
        "basket_count",
        safe_divide("basket_count", F.lit(basket_count)).alias("support"),
    )
