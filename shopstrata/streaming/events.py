"""Streaming clickstream source and event-time handling for the windowed jobs.

Windowed jobs count only on-time events: those received at or up to an hour after their event time.
Deliveries land in order of receipt, so an on-time event is never more than an hour older than one
from an earlier delivery. A watermark delay of just over an hour therefore never drops one, as long
as each batch reads all available files. Future-dated events from skewed device clocks are filtered
out before they can advance the watermark. Dropped events are counted; ``monitor_stream`` logs them.

Without traffic the watermark stalls and the last windows stay open. The collector can then write a
heartbeat, a line ``{"heartbeat_at": T}`` indicating that everything received before T has landed.
"""

from __future__ import annotations

import logging
from collections import Counter
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstrata.functions.times import timestamp_ntz_literal
from shopstrata.operators.versions import thin_copies
from shopstrata.silver.clickstream import MAX_LATENESS_SECS, typed_events
from shopstrata.sources.lakehouse import Lakehouse
from shopstrata.sources.schemas import LANDED_CLICKSTREAM_SCHEMA
from shopstrata.streaming.queries import Pace, create_file_stream_reader

log = logging.getLogger(__name__)

LANDED_EVENT_SCHEMA = f"{LANDED_CLICKSTREAM_SCHEMA}, heartbeat_at timestamp_ntz"

# Spark's watermark starts at 1970 and drops anything older, so event time is shifted exactly
# 2000 years ahead: a watermark of 4024-05-01 in a progress report means 2024-05-01.
_CLOCK_ORIGIN = "TIMESTAMP_NTZ '-0030-01-01 00:00:00'"


def landing_folder(lake: Lakehouse) -> str:
    return lake.config.landing_path(lake.config.clickstream.subpath)


def read_event_stream(lake: Lakehouse, pace: Pace) -> DataFrame:
    """Stream the clickstream landing files with the declared schema, including heartbeats."""
    return create_file_stream_reader(lake.spark, LANDED_EVENT_SCHEMA, pace).json(
        landing_folder(lake)
    )


def read_delivery_stream(lake: Lakehouse, pace: Pace) -> DataFrame:
    """Read the event stream for a watermarked job, whose batches must not split a delivery."""
    if pace.max_files:
        raise ValueError(
            "A job that closes time windows takes no max_files: the watermark would pass the "
            "events in the files that are left for later."
        )
    return read_event_stream(lake, pace)


def write_heartbeat(lake: Lakehouse, heartbeat_at: datetime) -> None:
    """Write a heartbeat indicating that every event received before ``heartbeat_at`` has landed."""
    one_row = lake.spark.range(0, 1, numPartitions=1)
    heartbeat = one_row.select(
        timestamp_ntz_literal(heartbeat_at).alias("heartbeat_at")
    )
    heartbeat.write.json(landing_folder(lake), mode="append")


def deduplicate_on_time_events(
    raw_events: DataFrame, condition: str = "true"
) -> DataFrame:
    """Return deduplicated on-time events matching ``condition``, watermarked on ``event_at``.

    Watermarks require a ``timestamp`` column, so ``event_at`` holds shifted event time, which
    ``as_wall_clock`` converts back. Pass filters as ``condition`` so that heartbeats are preserved.
    """
    is_on_time = f"received_at BETWEEN event_at AND event_at + INTERVAL {MAX_LATENESS_SECS} SECONDS"

    def to_shifted_timestamp(column: str) -> str:
        return f"timestamp_seconds(bigint({column} - {_CLOCK_ORIGIN}))"

    is_untimely = (
        f"heartbeat_at IS NULL AND ({condition}) AND ({is_on_time}) IS NOT TRUE"
    )
    return (
        typed_events(raw_events.withColumnRenamed("timestamp", "event_time"))
        .observe(condition, F.expr(f"count_if({is_untimely}) AS untimely"))
        .filter(f"heartbeat_at IS NOT NULL OR ({is_on_time} AND ({condition}))")
        .selectExpr(
            "event_id",
            "user_id",
            "event_type",
            "product_id",
            f"{to_shifted_timestamp('coalesce(heartbeat_at, event_at)')} AS event_at",
            f"{to_shifted_timestamp('heartbeat_at')} AS heartbeat_at",
        )
        .transform(thin_copies)
        .withWatermark("event_at", f"{MAX_LATENESS_SECS + 1} seconds")
        # Reference event_at so that Spark doesn't push this filter down below the watermark.
        .filter(~F.col("event_at").eqNullSafe(F.col("heartbeat_at")))
        .drop("heartbeat_at")
        .dropDuplicates(["event_id", "event_at"])
    )


def as_wall_clock(timestamp_expr: str) -> str:
    """Return SQL that converts a shifted event time back to its original ``timestamp_ntz``."""
    return f"timestampadd(SECOND, unix_seconds({timestamp_expr}), {_CLOCK_ORIGIN})"


def monitor_stream(
    query: StreamingQuery, poll_interval_secs: float = 10
) -> Counter[str]:
    """Log dropped event counts per batch until the query terminates, then return the totals.

    ``untimely`` counts events that arrived early, over an hour late or missing either timestamp.
    ``behind_watermark`` counts on-time events delivered out of order, after their window closed.
    """
    totals: Counter[str] = Counter()
    last_batch_id, terminated = -1, False
    while not terminated:
        terminated = query.awaitTermination(poll_interval_secs)
        for progress in query.recentProgress:
            if progress.batchId > last_batch_id and progress.numInputRows:
                last_batch_id = progress.batchId
                untimely = sum(
                    metrics["untimely"] for metrics in progress.observedMetrics.values()
                )
                behind_watermark = sum(
                    op.numRowsDroppedByWatermark for op in progress.stateOperators
                )
                if dropped_counts := +Counter(
                    untimely=untimely, behind_watermark=behind_watermark
                ):
                    log.warning(
                        "Batch %d left out events: %s",
                        last_batch_id,
                        dict(dropped_counts),
                    )
                    totals += dropped_counts
    return totals
