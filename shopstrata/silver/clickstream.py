"""Parse and deduplicate web events, and sessionize them by user and inactivity gap.

The client-supplied ``session_id`` is reused across users, so it is not used for sessionization.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopstrata.functions.evaluation import prevent_filter_pushdown
from shopstrata.functions.flags import all_flags, first_flag, is_not_one_of
from shopstrata.functions.text import trim_lower
from shopstrata.functions.times import parse_event_time
from shopstrata.operators.sessions import sessionize
from shopstrata.sources.schemas import EVENT_TYPES

# Maximum delay between event time and arrival at the collector before an event is flagged late.
MAX_LATENESS_SECS = 3600


def typed_events(deliveries: DataFrame) -> DataFrame:
    """Normalize event type and device, and add ``event_at`` (null if the time is unparseable)."""
    return deliveries.withColumns(
        {
            "event_type": trim_lower("event_type"),
            "device": trim_lower("device"),
            "event_at": prevent_filter_pushdown(parse_event_time("event_time")),
        }
    )


def clean_events(deliveries: DataFrame) -> DataFrame:
    """Return normalized events that have a user ID and a valid timestamp, without deduplicating."""
    return typed_events(deliveries).filter(
        "user_id IS NOT NULL AND event_at IS NOT NULL"
    )


def rejected_events(deliveries: DataFrame) -> DataFrame:
    """Return the raw events that ``clean_events`` filters out, with a rejection ``reason``."""
    reason = first_flag(
        missing_user="user_id IS NULL",
        unreadable_time=parse_event_time("event_time").isNull(),
    )
    return deliveries.withColumn("reason", reason).filter("reason IS NOT NULL")


def flag_events(events: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Deduplicate and sessionize events, then add data quality flags."""
    prepared_events = events.drop("event_time").withColumnRenamed(
        "session_id", "source_session_id"
    )
    flags = all_flags(
        unknown_type=is_not_one_of("event_type", EVENT_TYPES),
        missing_product="product_id IS NULL",
        late=f"received_at - event_at > INTERVAL {MAX_LATENESS_SECS} SECONDS",
    )
    return sessionize(prepared_events, counted=raw_events).withColumn("dq_flags", flags)
