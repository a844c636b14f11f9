"""Session reports: summaries, funnel conversion and cart abandonment."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstrata.functions.measures import safe_divide
from shopstrata.functions.text import coalesce_unknown
from shopstrata.functions.times import WEEK_SECS
from shopstrata.operators.asof import asof_join
from shopstrata.operators.joins import lookup_join
from shopstrata.operators.sessions import session_slices
from shopstrata.runtime import checkpointed
from shopstrata.shop import Shop, open_shop
from shopstrata.sources.lakehouse import SILVER

FUNNEL_STEPS = ("page_view", "add_to_cart", "checkout", "purchase")


def _first_event_of_type(event_type: str) -> Column:
    """Return an aggregate expression for the timestamp and id of the first event of a type."""
    return F.expr(
        f"min((event_at, event_id)) FILTER (WHERE event_type = '{event_type}')"
    )


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Summarize deduplicated events by session: duration, event and product counts, entry device."""
    return (
        events.groupBy("user_id", "session_start")
        .agg(
            F.expr("max(event_at) AS session_end"),
            F.expr("bigint(max(event_at) - session_start) AS duration_secs"),
            F.expr("count(*) AS event_count"),
            F.expr("count_if(event_type = 'page_view') AS page_views"),
            F.expr("count_if(event_type = 'add_to_cart') AS cart_adds"),
            F.expr("count_if(event_type = 'checkout') AS checkouts"),
            F.expr("count_if(event_type = 'purchase') AS purchases"),
            F.expr("count(DISTINCT product_id) AS product_count"),
            coalesce_unknown(F.expr("min_by(device, (event_at, event_id))")).alias(
                "entry_device"
            ),
        )
        .withColumn("converted", F.expr("purchases > 0"))
    )


def session_summary(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Write a summary of each session, including whether it converted, to the silver layer."""
    shop = open_shop(spark, source)
    sessions = shop.over_sessions(
        summarize_sessions, "event_type", "product_id", "device"
    )
    return shop.lake.store(SILVER, "silver_sessions", sessions)


def session_funnel(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Count the sessions that reach or drop off at each funnel step, per entry device.

    A session reaches a step if it reached the previous step and the two steps' first events occur
    in order. Only first occurrences matter, so events don't need to be deduplicated.
    """
    events = open_shop(spark, source).deliveries("event_type", "device")
    first_events = [_first_event_of_type(step).alias(step) for step in FUNNEL_STEPS]
    sessions = (
        session_slices(
            events, F.expr("min((event_at, event_id, device)) AS entry"), *first_events
        )
        .groupBy("user_id", "session_start")
        .agg(*(F.min(name).alias(name) for name in ("entry", *FUNNEL_STEPS)))
    )
    conditions = [f"{FUNNEL_STEPS[0]} IS NOT NULL"]
    for previous, step in pairwise(FUNNEL_STEPS):
        conditions.append(f"{conditions[-1]} AND {step} > {previous}")
    previous_count = F.lag("sessions_reached").over(
        Window.partitionBy("entry_device").orderBy("step")
    )
    return (
        sessions.groupBy(coalesce_unknown("entry.device").alias("entry_device"))
        .agg(
            F.array(*(F.count_if(F.expr(condition)) for condition in conditions)).alias(
                "counts"
            )
        )
        .selectExpr("entry_device", "posexplode(counts) AS (step, sessions_reached)")
        .select(
            "entry_device",
            F.expr("step + 1 AS step_no"),
            F.get(F.lit(list(FUNNEL_STEPS)), "step").alias("step_name"),
            "sessions_reached",
            (previous_count - F.col("sessions_reached")).alias("dropped"),
            safe_divide("sessions_reached", previous_count).alias("step_rate"),
        )
    )


def _find_abandoned_cart_items(events: DataFrame) -> DataFrame:
    """Return each session's products with no purchase after their last add-to-cart event."""
    return (
        events.filter(
            "product_id IS NOT NULL AND event_type IN ('add_to_cart', 'purchase')"
        )
        .groupBy("user_id", "session_start", "product_id")
        .agg(F.expr("max((event_at, event_id, event_type)) AS last"))
        .filter("last.event_type = 'add_to_cart'")
        .selectExpr(
            "user_id", "session_start", "product_id", "last.event_at AS last_added_at"
        )
    )


def cart_abandonment(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Return each session's abandoned cart items, with a recovery time if bought within a week."""
    shop = open_shop(spark, source)
    abandoned = checkpointed(
        shop.over_sessions(_find_abandoned_cart_items, "event_type", "product_id")
    )
    purchases = (
        shop.deliveries("event_type", "product_id")
        .filter("event_type = 'purchase'")
        .selectExpr("user_id", "product_id", "event_at AS bought_at")
    )
    join_keys = ["user_id", "product_id"]
    with_next_purchase = asof_join(
        abandoned,
        purchases,
        join_keys,
        "last_added_at",
        "bought_at",
        forward=True,
        strict=True,
    )
    is_recovered = f"bought_at - last_added_at <= INTERVAL {WEEK_SECS} SECONDS"
    prices = shop.products().select("product_id", "list_price")
    return lookup_join(with_next_purchase, prices, "product_id").selectExpr(
        *abandoned.columns,
        "list_price",
        f"IF({is_recovered}, bought_at, NULL) AS recovered_at",
    )
