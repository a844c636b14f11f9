"""Clean and flag order reviews from the marketplace and product reviews from the review feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.flags import all_flags, first_flag
from shopstrata.functions.json_values import (
    json_array_length,
    json_boolean,
    json_integer,
    json_number,
    json_string,
)
from shopstrata.functions.text import fingerprint, is_blank_line, trim_to_null
from shopstrata.functions.times import from_epoch_millis
from shopstrata.operators.joins import lookup_join, flag_key_exists
from shopstrata.operators.versions import deduplicate_with_count
from shopstrata.sources.json_lines import json_field, parse_objects


def clean_order_reviews(reviews: DataFrame) -> DataFrame:
    distinct_reviews = deduplicate_with_count(reviews, "review_id", "order_id")
    return distinct_reviews.withColumn("review_message", trim_to_null("review_message"))


def flag_order_reviews(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``message_length``, ``same_text_count``, ``is_latest`` and data quality flags.

    The count per message and the latest review per order are aggregated and joined back to avoid
    skew. A window would send all reviews with the same boilerplate or null message to one task.
    """
    hashed_reviews = reviews.withColumn("text_key", fingerprint("review_message"))
    text_counts = (
        hashed_reviews.filter("review_message IS NOT NULL")
        .groupBy("text_key")
        .agg(F.count("*").alias("same_text_count"))
    )
    latest_reviews = reviews.groupBy("order_id").agg(
        F.expr("max((reviewed_at, review_id)).review_id AS latest_review_id")
    )
    order_lookup = flag_key_exists(latest_reviews, orders, "order_id", "has_order")
    flags = all_flags(
        bad_score="score IS NULL OR score NOT BETWEEN 1 AND 5",
        unknown_order="NOT has_order",
        missing_time="reviewed_at IS NULL",
    )
    return lookup_join(
        lookup_join(hashed_reviews, text_counts, "text_key"), order_lookup, "order_id"
    ).select(
        *reviews.columns,
        F.expr("coalesce(length(review_message), 0) AS message_length"),
        "same_text_count",
        F.expr("review_id = latest_review_id AS is_latest"),
        flags.alias("dq_flags"),
    )


def clean_product_reviews(feed: DataFrame) -> DataFrame:
    """Parse each distinct, well-formed line into a typed row, setting mistyped fields to null."""
    distinct_lines = feed.groupBy("raw_line").agg(
        F.min("line_no").alias("line_no"), F.count("*").alias("source_rows")
    )
    return (
        parse_objects(distinct_lines)
        .filter("fields IS NOT NULL")
        .select(
            "line_no",
            json_string(json_field("user_id")).alias("user_id"),
            json_string(json_field("product_id")).alias("product_id"),
            json_number(json_field("rating")).alias("rating"),
            trim_to_null(json_string(json_field("text"))).alias("review_text"),
            from_epoch_millis(json_integer(json_field("timestamp"))).alias(
                "reviewed_at"
            ),
            json_integer(json_field("helpful_vote")).alias("helpful_vote"),
            json_boolean(json_field("verified_purchase")).alias("verified_purchase"),
            json_array_length(json_field("images")).alias("image_count"),
            "source_rows",
        )
    )


def flag_product_reviews(reviews: DataFrame) -> DataFrame:
    flags = all_flags(
        bad_rating="rating IS NULL OR rating NOT BETWEEN 1 AND 5",
        missing_user="user_id IS NULL",
        missing_product="product_id IS NULL",
        missing_time="reviewed_at IS NULL",
    )
    return reviews.withColumn("dq_flags", flags)


def rejected_feed_lines(feed: DataFrame) -> DataFrame:
    """Return lines that are not a single well-formed JSON object, with a rejection ``reason``."""
    reason = first_flag(blank=is_blank_line("raw_line"), malformed="true")
    rejected_lines = parse_objects(feed).filter("fields IS NULL")
    return rejected_lines.select("line_no", "raw_line", reason.alias("reason"))
