"""Hourly traffic, sessions and cart conversions, each written once its time window has closed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstrata.functions.text import UNKNOWN
from shopstrata.operators.sessions import SESSION_GAP_SECS
from shopstrata.sources.lakehouse import GOLD, Lakehouse
from shopstrata.streaming.events import (
    as_wall_clock,
    read_delivery_stream,
    deduplicate_on_time_events,
)
from shopstrata.streaming.queries import Pace, append_to_table

HOURLY_TRAFFIC_TABLE = "live_hourly_traffic"
SESSIONS_TABLE = "live_sessions"
CART_CONVERSIONS_TABLE = "live_cart_conversions"

CONVERSION_WINDOW_SECS = 1800


def hourly_traffic(raw_events: DataFrame) -> DataFrame:
    """Count events and exact distinct users per hour and event type.

    Aggregating by user first keeps one small state row per user and open window, distributed
    across partitions. Collecting a set of users per hour would create one unbounded state value.
    """
    return (
        deduplicate_on_time_events(raw_events)
        .fillna(UNKNOWN, "event_type")
        .groupBy(F.window("event_at", "1 hour"), "event_type", "user_id")
        .count()
        .groupBy("window", "event_type")
        .agg(
            F.sum("count").alias("event_count"), F.count("user_id").alias("user_count")
        )
        .withColumn("hour_start", F.expr(as_wall_clock("window.start")))
        .select("hour_start", "event_type", "event_count", "user_count")
    )


def closed_sessions(raw_events: DataFrame) -> DataFrame:
    """Aggregate events into one row per session. An out-of-order event may merge two open ones."""
    return (
        deduplicate_on_time_events(raw_events, "user_id IS NOT NULL")
        .groupBy("user_id", F.session_window("event_at", f"{SESSION_GAP_SECS} seconds"))
        .agg(
            F.expr(f"{as_wall_clock('min(event_at)')} AS session_start"),
            F.expr(f"{as_wall_clock('max(event_at)')} AS session_end"),
            F.expr("count(*) AS event_count"),
            F.expr("count_if(event_type = 'add_to_cart') AS cart_adds"),
            F.expr("count_if(event_type = 'purchase') AS purchases"),
        )
        .withColumn("converted", F.expr("purchases > 0"))
        .drop("session_window")
    )


def cart_conversions(raw_events: DataFrame) -> DataFrame:
    """Left join each cart addition to the user's purchases of that product in the next 30 minutes.

    The addition's 30-minute time bucket is part of the join key, and each purchase is exploded
    into its own bucket and the previous one. This limits comparisons to adjacent buckets and
    spreads a hot key's events across partitions.
    """

    def select_events(event_type: str) -> DataFrame:
        has_ids = "user_id IS NOT NULL AND product_id IS NOT NULL"
        return deduplicate_on_time_events(
            raw_events, f"event_type = '{event_type}' AND {has_ids}"
        )

    time_bucket = f"floor(unix_seconds(event_at) / {CONVERSION_WINDOW_SECS})"
    cart_adds = select_events("add_to_cart").selectExpr(
        "event_id AS cart_event_id",
        "user_id",
        "product_id",
        "event_at AS added_at",
        f"{time_bucket} AS period",
    )
    purchases = select_events("purchase").selectExpr(
        "event_id AS purchase_event_id",
        "user_id AS buyer_id",
        "product_id AS bought_id",
        "event_at AS bought_at",
        f"explode(array({time_bucket} - 1, {time_bucket})) AS offered_to",
    )
    join_condition = f"""user_id = buyer_id AND product_id = bought_id AND period = offered_to
        AND bought_at >= added_at AND bought_at <= added_at + INTERVAL {CONVERSION_WINDOW_SECS} SECONDS"""
    return cart_adds.join(purchases, F.expr(join_condition), "left").selectExpr(
        "cart_event_id",
        "purchase_event_id",
        "user_id",
        "product_id",
        f"{as_wall_clock('added_at')} AS added_at",
        "unix_seconds(bought_at) - unix_seconds(added_at) AS secs_to_purchase",
    )


def start_hourly_traffic(lake: Lakehouse, pace: Pace = Pace()) -> StreamingQuery:
    """Append each hour's traffic to its gold table once the window has closed."""
    traffic = hourly_traffic(read_delivery_stream(lake, pace))
    return append_to_table(lake, GOLD, HOURLY_TRAFFIC_TABLE, traffic, pace)


def start_sessions(lake: Lakehouse, pace: Pace = Pace()) -> StreamingQuery:
    """Append each session to its gold table once no on-time event can extend it."""
    sessions = closed_sessions(read_delivery_stream(lake, pace))
    return append_to_table(lake, GOLD, SESSIONS_TABLE, sessions, pace)


def start_cart_conversions(lake: Lakehouse, pace: Pace = Pace()) -> StreamingQuery:
    """Append conversions as they occur, and unconverted cart additions once their window closes."""
    conversions = cart_conversions(read_delivery_stream(lake, pace))
    return append_to_table(lake, GOLD, CART_CONVERSIONS_TABLE, conversions, pace)
