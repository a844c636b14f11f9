"""Skew-resistant sessionization by user and inactivity gap.

A non-skewed user's events go through a single window, which also removes duplicate deliveries. That
would put a shared account or a bot into one task, so hot users are handled differently:

* Their events are bucketed into time slices as wide as the gap. A slice cannot contain a session
  boundary, so events are aggregated to one row per slice, and only those rows go through the user's
  window: at most 17,568 a year for a 30-minute gap, regardless of the user's event count.
* Where event order matters, a window per slice numbers the events. If a slice is itself too large
  for that, a range sort distributes them across all tasks even if they share a timestamp.

Events have ``event_id``, ``user_id`` and ``event_at``, in whole seconds. They are ordered by time
and then by id, and rows with the same id are duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shopstrata.functions.times import time_bucket
from shopstrata.operators.joins import broadcast_if_small, lookup_join
from shopstrata.operators.ranking import number_rows, with_offset_value
from shopstrata.operators.skew import Transform, apply_with_skew_handling
from shopstrata.runtime import checkpointed

SESSION_GAP_SECS = 1800

# The slice number comes first because it sorts much faster than ids with a common prefix.
_SLICE_KEYS = ["slice_no", "user_id"]


def _user_window(*partition_cols: str) -> WindowSpec:
    return Window.partitionBy(*partition_cols, "user_id").orderBy(
        "event_at", "event_id"
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _with_time_slice(events: DataFrame, gap_secs: int) -> DataFrame:
    return events.withColumn("slice_no", time_bucket("event_at", gap_secs))


def _session_columns(user_window: WindowSpec, time_col: str) -> dict[str, Column]:
    """Build the session number and start time columns from the ``opens_session`` flag."""
    return {
        "session_seq": F.count_if("opens_session").over(
            _cumulative_window(user_window)
        ),
        "session_start": F.max(F.expr(f"IF(opens_session, {time_col}, NULL)")).over(
            _cumulative_window(user_window)
        ),
    }


def session_slices(
    events: DataFrame, *aggregates: Column, gap_secs: int = SESSION_GAP_SECS
) -> DataFrame:
    """Aggregate events to one row per user and non-empty time slice, and assign each a session.

    ``first_at`` and ``last_at`` are the slice's first and last event times, and ``previous_at`` is
    the user's last event time before it. ``opens_session`` flags a gap of more than ``gap_secs``;
    ``session_seq`` and ``session_start`` identify the session. Slices are partially aggregated
    before the shuffle, so this is the cheapest plan for any user if duplicates can't affect the
    aggregates.
    """
    user_window = Window.partitionBy("user_id").orderBy("slice_no")
    is_new_session = (
        f"previous_at IS NULL OR first_at - previous_at > INTERVAL {gap_secs} SECONDS"
    )
    return (
        _with_time_slice(events, gap_secs)
        .groupBy(*_SLICE_KEYS)
        .agg(
            F.min("event_at").alias("first_at"),
            F.max("event_at").alias("last_at"),
            *aggregates,
        )
        .withColumn("previous_at", F.lag("last_at").over(user_window))
        .withColumn("opens_session", F.expr(is_new_session))
        .withColumns(_session_columns(user_window, "first_at"))
    )


def _sessionize_windowed(
    raw_events: DataFrame, gap_secs: int, *partition_cols: str
) -> DataFrame:
    """Deduplicate and sessionize events using one window per user.

    Duplicates are adjacent after sorting, so the row-number difference to the next event gives
    their count. ``partition_cols`` split a user's history into independently sessionized parts.
    """
    user_window = _user_window(*partition_cols)
    next_delivery_no = F.coalesce(
        F.lead("delivery_no").over(user_window), F.col("deliveries") + 1
    )
    first_event_no = F.max(F.expr("IF(opens_session, event_no, NULL)")).over(
        _cumulative_window(user_window)
    )
    return (
        raw_events.withColumns(
            {
                "previous_id": F.lag("event_id").over(user_window),
                "previous_at": F.lag("event_at").over(user_window),
                "delivery_no": F.row_number().over(user_window),
                "deliveries": F.count("*").over(
                    user_window.rowsBetween(
                        Window.unboundedPreceding, Window.unboundedFollowing
                    )
                ),
            }
        )
        .filter("NOT previous_id <=> event_id")
        .withColumn("secs_since_prev", F.expr("bigint(event_at - previous_at)"))
        .withColumn(
            "opens_session", F.expr(f"(secs_since_prev <= {gap_secs}) IS NOT TRUE")
        )
        .withColumns(
            {
                "source_rows": next_delivery_no - F.col("delivery_no"),
                "event_no": F.count("*").over(_cumulative_window(user_window)),
                **_session_columns(user_window, "event_at"),
            }
        )
        .withColumn("event_index", F.col("event_no") - first_event_no + 1)
    )


def _deduplicate_and_number_events(raw_events: DataFrame) -> DataFrame:
    """Deduplicate events, adding ``source_rows`` and a global ``event_no`` by user and time."""
    events = raw_events.groupBy(*raw_events.columns).agg(
        F.count("*").alias("source_rows")
    )
    return number_rows(events, ["user_id", "event_at", "event_id"], "event_no")


def _with_previous_event(numbered_events: DataFrame, *columns: str) -> DataFrame:
    """Add ``previous``, a struct of the given columns of the user's previous event."""
    return with_offset_value(
        numbered_events, "user_id", "event_no", -1, F.struct(*columns).alias("previous")
    )


def _order_within_slices(raw_events: DataFrame, gap_secs: int) -> DataFrame:
    """Deduplicate events and add ``event_no`` and ``previous_at``, valid only within a slice."""
    sliced_events = _with_time_slice(raw_events, gap_secs)
    output_cols = [*sliced_events.columns, "source_rows", "event_no", "previous_at"]

    def order_with_window(df: DataFrame) -> DataFrame:
        return _sessionize_windowed(df, gap_secs, "slice_no").select(output_cols)

    def order_with_range_sort(df: DataFrame) -> DataFrame:
        events = _with_previous_event(_deduplicate_and_number_events(df), "event_at")
        return events.withColumn("previous_at", F.col("previous.event_at")).select(
            output_cols
        )

    return apply_with_skew_handling(
        sliced_events, _SLICE_KEYS, whole=order_with_window, split=order_with_range_sort
    )


def _sessionize_skewed(raw_events: DataFrame, gap_secs: int) -> DataFrame:
    events = checkpointed(_order_within_slices(raw_events, gap_secs))
    aggregates = F.min("event_no").alias("first_no"), F.count("*").alias("size")
    session_window = Window.partitionBy("user_id", "session_seq").orderBy("slice_no")
    slices = session_slices(events, *aggregates, gap_secs=gap_secs).select(
        *_SLICE_KEYS,
        "session_seq",
        "session_start",
        "first_no",
        F.col("previous_at").alias("before_slice"),
        (F.sum("size").over(_cumulative_window(session_window)) - F.col("size")).alias(
            "earlier_events"
        ),
    )
    slices = broadcast_if_small(
        checkpointed(slices), F.octet_length("user_id") * 2 + 128
    )
    return lookup_join(events, slices, _SLICE_KEYS).selectExpr(
        "*",
        "earlier_events + event_no - first_no + 1 AS event_index",
        "bigint(event_at - IF(event_no = first_no, before_slice, previous_at)) AS secs_since_prev",
    )


def sessionize(
    raw_events: DataFrame,
    gap_secs: int = SESSION_GAP_SECS,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate events and assign each to a user session.

    Adds ``source_rows`` (the event's input row count), ``session_seq`` (1-based per user),
    ``session_start``, ``event_index`` (1-based per session) and ``secs_since_prev`` (across
    sessions, null for the user's first event). See ``apply_with_skew_handling`` for ``counted``.
    """
    added_cols = [
        "source_rows",
        "session_seq",
        "session_start",
        "event_index",
        "secs_since_prev",
    ]
    return apply_with_skew_handling(
        raw_events,
        ["user_id"],
        whole=lambda df: _sessionize_windowed(df, gap_secs).select(
            df.columns + added_cols
        ),
        split=lambda df: _sessionize_skewed(df, gap_secs).select(
            df.columns + added_cols
        ),
        counted=counted,
    )


def over_sessions(
    raw_events: DataFrame,
    transform: Transform,
    gap_secs: int = SESSION_GAP_SECS,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform`` to deduplicated events with ``session_start``.

    ``transform`` must process each user independently. Events of non-skewed users are already
    partitioned by user, so aggregating them per session or per day needs no additional shuffle.
    """

    def transform_regular(df: DataFrame) -> DataFrame:
        return transform(
            _sessionize_windowed(df, gap_secs).select(*df.columns, "session_start")
        )

    def transform_skewed(df: DataFrame) -> DataFrame:
        df = checkpointed(df.distinct())
        slices = session_slices(df, gap_secs=gap_secs)
        events = lookup_join(_with_time_slice(df, gap_secs), slices, _SLICE_KEYS)
        return transform(events.select(*df.columns, "session_start"))

    return apply_with_skew_handling(
        raw_events,
        ["user_id"],
        whole=transform_regular,
        split=transform_skewed,
        counted=counted,
    )


def transition_counts(
    raw_events: DataFrame, column: str, gap_secs: int = SESSION_GAP_SECS
) -> DataFrame:
    """Count transitions (``steps``) from each ``earlier`` to each ``later`` value of ``column``.

    Every distinct event is one transition from the user's previous event; ``earlier`` is null if
    the gap between them exceeds ``gap_secs``.
    """
    event_cols = ("event_at", "event_id", "later")
    sequenced_events = apply_with_skew_handling(
        raw_events.withColumnRenamed(column, "later").select("user_id", *event_cols),
        ["user_id"],
        whole=lambda df: df.withColumn(
            "previous", F.lag(F.struct(*event_cols)).over(_user_window())
        ),
        split=lambda df: _with_previous_event(
            _deduplicate_and_number_events(df), *event_cols
        ).drop("event_no", "source_rows"),
    )
    is_within_gap = f"event_at - previous.event_at <= INTERVAL {gap_secs} SECONDS"
    return (
        sequenced_events.filter("NOT previous.event_id <=> event_id")
        .groupBy(
            F.expr(f"IF({is_within_gap}, previous.later, NULL) AS earlier"), "later"
        )
        .agg(F.count("*").alias("steps"))
    )
