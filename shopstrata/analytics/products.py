"""Product rating summaries and PageRank centrality in the browsing graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.functions.json_values import json_boolean, json_number, json_string
from shopstrata.functions.measures import safe_divide
from shopstrata.operators.pagerank import pagerank
from shopstrata.operators.sessions import transition_counts
from shopstrata.runtime import checkpointed
from shopstrata.shop import Shop, open_shop
from shopstrata.sources.json_lines import json_field, parse_objects

# Bayesian average prior: each product gets this many pseudo-reviews at the overall mean rating.
PRIOR_REVIEW_COUNT = 10


def product_rating_summary(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Summarize each product's ratings, using only each user's latest review.

    Reads the raw feed because duplicate lines, which silver drops, can affect tie-breaking.
    """
    reviews = parse_objects(open_shop(spark, source).raw("review_feed")).select(
        json_string(json_field("user_id")).alias("user_id"),
        json_string(json_field("product_id")).alias("product_id"),
        json_number(json_field("timestamp")).alias("written"),
        "line_no",
        json_number(json_field("rating")).alias("rating"),
        json_boolean(json_field("verified_purchase")).alias("verified"),
    )
    products = checkpointed(
        reviews.filter(
            "user_id IS NOT NULL AND product_id IS NOT NULL AND rating BETWEEN 1 AND 5"
        )
        .groupBy("product_id", "user_id")
        .agg(F.expr("max((written, line_no, rating, verified)) AS kept"))
        .groupBy("product_id")
        .agg(
            F.expr("count(*) AS review_count"),
            F.expr("count_if(kept.rating <= 2) AS low_count"),
            F.expr("count_if(kept.verified) AS verified_count"),
            F.expr("sum(kept.rating) AS rating_sum"),
        )
    )
    overall_mean = products.select(
        safe_divide(F.sum("rating_sum"), F.sum("review_count"))
    ).scalar()
    weighted_rating = safe_divide(
        F.col("rating_sum") + PRIOR_REVIEW_COUNT * overall_mean,
        F.col("review_count") + PRIOR_REVIEW_COUNT,
    )
    rating_exprs = {
        "mean_rating": safe_divide("rating_sum", "review_count"),
        "weighted_rating": weighted_rating,
    }
    return products.withColumns(rating_exprs).drop("rating_sum")


def product_browse_rank(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Rank products by PageRank over user transitions between product pages."""
    views = (
        open_shop(spark, source)
        .deliveries("event_type", "product_id")
        .filter("event_type = 'page_view' AND product_id IS NOT NULL")
    )
    transitions = checkpointed(transition_counts(views, "product_id"))
    ranks = pagerank(
        transitions.select("later"), transitions.filter("earlier <> later")
    )
    return ranks.withColumnRenamed("node", "product_id")
