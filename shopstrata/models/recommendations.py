"""Recommend products that are popular among visitors with similar preferences.

Scoring every visitor-product pair does not scale, so the model is structured to allow exact top-k
retrieval in linear time:

1. Assign each product an anchor: the more popular product whose browsing transitions with it most
   exceed the count expected by chance. Anchors represent clusters of related products.
2. Assign each visitor a segment (``taste``): the anchor with the highest total weight among their
   viewed products, with rare products weighted above popular ones.
3. Score each product by the number of visitors in the segment who viewed it, plus its share of all
   visitors, which breaks ties and fills short lists.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.operators.joins import lookup_join, union_all
from shopstrata.operators.ranges import explode_range
from shopstrata.operators.ranking import most_frequent, number_rows, top_k
from shopstrata.operators.sessions import transition_counts
from shopstrata.runtime import checkpointed
from shopstrata.shop import Shop, open_shop

# Minimum ratio of observed to expected transitions between a product and its anchor.
MIN_ANCHOR_LIFT = 3


def _find_anchor_products(events_df: DataFrame, popularity_df: DataFrame) -> DataFrame:
    edges_df = checkpointed(
        transition_counts(events_df, "product_id")
        .filter("earlier <> later")
        .selectExpr(
            "stack(2, earlier, later, later, earlier) AS (product_id, anchor)", "steps"
        )
        .groupBy("product_id", "anchor")
        .agg(F.sum("steps").alias("steps"))
    )
    nodes_df = checkpointed(
        edges_df.groupBy("product_id")
        .agg(F.sum("steps").alias("degree"))
        .join(popularity_df.select("product_id", "visitors"), "product_id")
    )
    anchor_nodes_df = nodes_df.toDF("anchor", "anchor_degree", "anchor_visitors")
    total_degree = nodes_df.select(F.sum("degree")).scalar()
    return (
        lookup_join(
            lookup_join(edges_df, nodes_df, "product_id"), anchor_nodes_df, "anchor"
        )
        .withColumn("chance", F.col("degree") / total_degree * F.col("anchor_degree"))
        .filter(f"anchor_visitors > visitors AND steps >= {MIN_ANCHOR_LIFT} * chance")
        .withColumn("excess", F.expr("steps - chance"))
        .groupBy("product_id")
        .agg(most_frequent("anchor", "excess").alias("anchor"))
    )


def _infer_preferences(
    interactions_df: DataFrame, popularity_df: DataFrame, anchors_df: DataFrame
) -> DataFrame:
    """Return each visitor's segment (``taste``) and number of viewed products."""
    # Decimal sums are order-independent, so ties don't depend on the partitioning.
    product_segments_df = popularity_df.join(
        anchors_df, "product_id", "left"
    ).selectExpr(
        "product_id",
        "coalesce(anchor, product_id) AS taste",
        "CAST(log1p(1 / share) AS decimal(9,6)) AS rarity",
    )
    return (
        lookup_join(interactions_df, product_segments_df, "product_id", "inner")
        .groupBy("user_id", "taste")
        .agg(F.sum("rarity").alias("votes"), F.count("*").alias("products"))
        .groupBy("user_id")
        .agg(
            most_frequent("taste", "votes").alias("taste"),
            F.sum("products").alias("seen_count"),
        )
    )


def _rank_products(
    interactions_df: DataFrame, popularity_df: DataFrame, preferences_df: DataFrame
) -> DataFrame:
    """Rank products by descending ``score``, per segment and overall.

    ``place`` is a global row number across all rankings. ``chart`` identifies each ranking by an
    array of segments, so the overall ranking can use the empty array as its key.
    """
    segment_counts_df = (
        lookup_join(interactions_df, preferences_df, "user_id", "inner")
        .groupBy("taste", "product_id")
        .count()
    )
    segment_scores_df = lookup_join(
        segment_counts_df, popularity_df, "product_id", "inner"
    ).selectExpr("array(taste) AS chart", "product_id", "count + share AS score")
    overall_scores_df = popularity_df.selectExpr(
        "array() AS chart", "product_id", "share AS score"
    )
    order_by = ["chart", F.desc("score"), "product_id"]
    return number_rows(
        union_all([segment_scores_df, overall_scores_df]), order_by, "place"
    )


def _generate_candidates(
    preferences_df: DataFrame, rankings_df: DataFrame, size: int
) -> DataFrame:
    """Select the top products in each visitor's segment, plus the overall top if too few exist."""
    ranges_df = rankings_df.groupBy("chart").agg(
        F.min("place").alias("top"), F.count("*").alias("length")
    )
    overall_range = (
        ranges_df.filter("size(chart) = 0").select(F.struct("top", "length")).scalar()
    )
    num_candidates = f"seen_count + {size}"
    user_ranges_df = (
        lookup_join(
            preferences_df.withColumn("chart", F.array("taste")),
            ranges_df,
            "chart",
            "inner",
        )
        .withColumns({"own": F.struct("top", "length"), "overall": overall_range})
        .selectExpr(
            "user_id",
            "seen_count",
            f"inline(IF(length < {num_candidates}, array(own, overall), array(own)))",
        )
    )
    positions_df = explode_range(
        user_ranges_df, "place", "top", f"top + least(length, {num_candidates}) - 1"
    )
    return lookup_join(
        positions_df.select("user_id", "place"), rankings_df, "place", "inner"
    )


def recommend(events_df: DataFrame, size: int) -> DataFrame:
    """Return up to ``size`` top-scoring products that each visitor has not interacted with.

    For a visitor who has seen n products, the best unseen ones are within the top n + ``size`` of a
    ranking, so the cost scales with the number of events rather than visitor-product pairs.
    """
    interactions_df = checkpointed(events_df.select("user_id", "product_id").distinct())
    total_visitors = interactions_df.select(F.count_distinct("user_id")).scalar()
    popularity_df = checkpointed(
        interactions_df.groupBy("product_id")
        .agg(F.count("*").alias("visitors"))
        .withColumn("share", F.col("visitors") / (total_visitors + 1))
    )
    preferences_df = checkpointed(
        _infer_preferences(
            interactions_df,
            popularity_df,
            _find_anchor_products(events_df, popularity_df),
        )
    )
    candidates_df = _generate_candidates(
        preferences_df,
        _rank_products(interactions_df, popularity_df, preferences_df),
        size,
    )
    # Union seen products with null scores, so one shuffle both deduplicates and excludes them.
    unseen_df = (
        union_all([candidates_df, interactions_df])
        .groupBy("user_id", "product_id")
        .agg(
            F.max("score").alias("score"),
            F.every(F.isnotnull("score")).alias("is_unseen"),
        )
        .filter("is_unseen")
    )
    recommendations_df = top_k(
        unseen_df, ["user_id"], [F.desc("score"), "product_id"], size
    )
    return recommendations_df.select("user_id", "rank_no", "product_id", "score")


def product_recommendations(
    spark: SparkSession,
    source: str | Shop,
    cutoff: date = date(2024, 10, 1),
    size: int = 10,
) -> DataFrame:
    """Recommend unseen products to every visitor, based on events before ``cutoff``."""
    events_df = (
        open_shop(spark, source).deliveries("product_id").dropna(subset="product_id")
    )
    return recommend(events_df.filter(F.to_date("event_at") < cutoff), size)
