"""Detect hot keys (heavy hitters) in a column, such as shared accounts and bots."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.shop import Shop, open_shop

HOT_KEY_MIN_FRACTION = 0.01


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_fraction: float = HOT_KEY_MIN_FRACTION
) -> DataFrame:
    """Find all non-null values that occur in at least ``min_fraction`` of the rows.

    The result may include less frequent values, but none below half of ``min_fraction``.

    A single scan builds a frequent-items sketch per column, and only the sketches are shuffled.
    They are sized to keep the count error within ``min_fraction / 10`` of the total row count.
    """
    threshold = 0.75 * min_fraction
    top_k = math.ceil(2 / min_fraction)
    max_items_tracked = math.ceil(40 / min_fraction)
    sketches = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr(
                f"approx_top_k(string(`{name}`), {top_k}, {max_items_tracked}) AS top"
            ),
        )
        for name in columns
    ]
    return (
        df.agg(F.array(*sketches).alias("sketches"), F.count("*").alias("total_rows"))
        .select("total_rows", F.inline("sketches"))
        .selectExpr(
            "column_name", "inline(top) AS (key_value, approx_rows)", "total_rows"
        )
        .filter(f"key_value IS NOT NULL AND approx_rows >= {threshold} * total_rows")
    )


def approx_hot_keys(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Find users, products and referrers that each make up at least 1% of the raw clickstream."""
    raw_events = open_shop(spark, source).raw("clickstream")
    return find_heavy_hitters(raw_events, ["user_id", "product_id", "referrer"])
