"""Tests for streaming jobs on synthetic data, restarting each job after new files land."""

import os
import shutil
import time
import uuid
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shopstrata.runtime import session_settings
from shopstrata.sources.lakehouse import BRONZE, GOLD, Lakehouse
from shopstrata.streaming import ingest, orders, profiles, reviews, windows
from shopstrata.streaming.events import monitor_stream, write_heartbeat
from shopstrata.streaming.queries import Pace
from tests.comparison import sorted_rows
from tests.landing_files import to_csv_text, to_json_lines, write_landing_file


def timestamp_at(minute: float) -> datetime:
    """Return the time `minute` minutes after 01:00 on the session time zone's DST start date."""
    return datetime(2024, 3, 10, 1) + timedelta(minutes=minute)


def make_event(
    event_id,
    minute,
    event_type="page_view",
    user="user_1",
    product="prod_1",
    received=None,
):
    return {
        "event_id": event_id,
        "user_id": user,
        "event_type": event_type,
        "product_id": product,
        "timestamp": timestamp_at(minute).isoformat(),
        "received_at": timestamp_at(
            minute if received is None else received
        ).isoformat(),
    }


def run(lake, start, *events):
    """Land any events, run the job on all new input and return its last progress."""
    if events:
        write_landing_file(
            lake.config, f"clickstream/{uuid.uuid4()}.json", to_json_lines(events)
        )
    query = start(lake, Pace(state_partitions=2))
    query.awaitTermination()
    return query.lastProgress


def flush_and_assert_empty_state(lake, start):
    """Advance the watermark to close all windows and assert that the state stores are empty."""
    write_heartbeat(lake, timestamp_at(10_000))
    assert {operator.numRowsTotal for operator in run(lake, start).stateOperators} == {
        0
    }


def replay_last_batch(lake, start):
    """Restart as if the job crashed between writing a batch and committing its checkpoint."""
    (commits_dir,) = Path(lake.config.checkpoint_path("streams")).glob("*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in commits_dir.glob(f"*{last_batch_id}*"):
        path.unlink()
    run(lake, start)


def test_ingests_each_file_exactly_once(lake):
    start = ingest.start_clickstream_ingest
    run(lake, start, make_event("a", 0), make_event("a", 0))
    run(lake, start, make_event("b", 1))
    replay_last_batch(lake, start)
    bronze_df = lake.read(BRONZE, ingest.STREAMED_EVENTS_TABLE).where(
        "_ingested_at IS NOT NULL"
    )
    assert sorted_rows(bronze_df.select("event_id", "run_no")) == [
        ("a", 1),
        ("a", 1),
        ("b", 2),
    ]


def test_ingests_backdated_file_once_and_preserves_unknown_fields(lake):
    start = ingest.start_clickstream_ingest
    run(lake, start, make_event("a", 0))
    old_file = write_landing_file(
        lake.config,
        "clickstream/old.json",
        to_json_lines([make_event("b", 1) | {"ad": 7}]),
    )
    os.utime(old_file, (time.time() - 30 * 86_400,) * 2)
    run(lake, start)
    run(lake, start)
    bronze_df = lake.read(BRONZE, ingest.STREAMED_EVENTS_TABLE)
    actual = sorted_rows(bronze_df.selectExpr("event_id", "to_json(_other_keys)"))
    assert actual == [("a", None), ("b", '{"ad":7}')]


@pytest.mark.parametrize(
    "start",
    [
        windows.start_hourly_traffic,
        windows.start_sessions,
        windows.start_cart_conversions,
        reviews.start_review_routing,
    ],
)
def test_jobs_that_depend_on_arrival_order_reject_max_files(lake, start):
    with pytest.raises(ValueError, match="max_files"):
        start(lake, Pace(max_files=1))


def test_counts_events_dropped_by_windowed_job(spark, lake):
    original_conf = spark.conf.getAll
    run(lake, windows.start_sessions, make_event("a", 500))
    no_received_at = make_event("c", 501) | {"received_at": None}
    write_landing_file(
        lake.config,
        "clickstream/more.json",
        to_json_lines([make_event("b", 0), no_received_at, no_received_at]),
    )
    dropped_counts = monitor_stream(windows.start_sessions(lake))
    assert dropped_counts == {"untimely": 2, "behind_watermark": 1}
    assert spark.conf.getAll == original_conf


def test_events_are_deduplicated_before_shuffle(lake):
    events = [make_event("a", 5)] * 3000 + [
        make_event("b", 5, user=None),
        make_event("c", 5, user=None),
    ]
    write_landing_file(lake.config, "clickstream/flood.json", to_json_lines(events))
    query = windows.start_hourly_traffic(lake, Pace(state_partitions=2))
    query.awaitTermination()
    state_metrics = [
        operator.customMetrics for operator in query.recentProgress[0].stateOperators
    ]
    dropped_counts = [
        metrics.get("numDroppedDuplicateRows") for metrics in state_metrics
    ]
    assert [count for count in dropped_counts if count is not None] == [0]
    flush_and_assert_empty_state(lake, windows.start_hourly_traffic)
    assert sorted_rows(lake.read(GOLD, windows.HOURLY_TRAFFIC_TABLE)) == [
        (timestamp_at(0), "page_view", 3, 1)
    ]


def test_hourly_windows_emit_on_close_and_future_timestamps_cause_no_data_loss(lake):
    start = windows.start_hourly_traffic
    run(
        lake,
        start,
        make_event("a", 5),
        make_event("future", 5000, received=6),
        make_event("b", 119),
    )
    assert lake.read(GOLD, windows.HOURLY_TRAFFIC_TABLE).isEmpty()

    boundary_event = make_event("c", 59, user=None, received=119)
    late_event = make_event("late", 58, received=119)
    run(
        lake,
        start,
        boundary_event,
        late_event,
        make_event("b", 119),
        make_event("d", 121),
    )
    assert sorted_rows(lake.read(GOLD, windows.HOURLY_TRAFFIC_TABLE)) == [
        (timestamp_at(0), "page_view", 2, 1)
    ]
    flush_and_assert_empty_state(lake, start)
    later_windows = sorted_rows(lake.read(GOLD, windows.HOURLY_TRAFFIC_TABLE))[1:]
    assert later_windows == [
        (timestamp_at(60), "page_view", 1, 1),
        (timestamp_at(120), "page_view", 1, 1),
    ]


def test_corrupt_state_file_fails_query(lake, tmp_path):
    run(lake, windows.start_sessions, make_event("a", 0))
    # Copy the checkpoint to force the job to load its state from disk instead of memory.
    checkpoint_copy = shutil.copytree(lake.config.checkpoint_path(), tmp_path / "copy")
    restored_lake = Lakehouse(
        lake.spark, replace(lake.config, checkpoint_folder=str(checkpoint_copy))
    )
    for state_file in checkpoint_copy.rglob("[0-9]*.delta"):
        state_file.write_bytes(state_file.read_bytes()[:-1] + b"?")
    with pytest.raises(
        StreamingQueryException, match="CANNOT_LOAD_STATE_STORE"
    ) as exc_info:
        run(restored_lake, windows.start_sessions, make_event("b", 1))
    with session_settings(
        lake.spark, {"spark.sql.pyspark.jvmStacktrace.enabled": True}
    ):
        assert "CHECKSUM_VERIFICATION_FAILED" in str(exc_info.value)


def test_out_of_order_event_merges_two_sessions(lake):
    start = windows.start_sessions
    run(lake, start, make_event("a", 0), make_event("c", 60, " Purchase"))
    run(
        lake,
        start,
        make_event("b", 30, "add_to_cart", received=70),
        make_event("d", 90.5),
    )
    flush_and_assert_empty_state(lake, start)
    assert sorted_rows(lake.read(GOLD, windows.SESSIONS_TABLE)) == [
        ("user_1", timestamp_at(0), timestamp_at(60), 3, 1, 1, True),
        ("user_1", timestamp_at(90.5), timestamp_at(90.5), 1, 0, 0, False),
    ]


def test_cart_conversions_match_purchase_arriving_before_cart_event(lake):
    start = windows.start_cart_conversions
    run(
        lake,
        start,
        make_event("at once", 10, "purchase"),
        make_event("just in time", 40, "purchase"),
    )
    cart_event = make_event("cart", 10, "add_to_cart", received=41)
    run(
        lake,
        start,
        cart_event,
        make_event("too late", 41, "purchase"),
        make_event("left", 42, "add_to_cart"),
    )
    flush_and_assert_empty_state(lake, start)
    conversions_df = lake.read(GOLD, windows.CART_CONVERSIONS_TABLE).drop(
        "user_id", "product_id", "added_at"
    )
    assert sorted_rows(conversions_df) == [
        ("cart", "at once", 0),
        ("cart", "just in time", 1800),
        ("left", None, None),
    ]


def test_profiles_use_event_time_and_emit_only_changes(lake):
    start = profiles.start_profiles
    cart_events = make_event("a", 10, "add_to_cart"), make_event(
        "b", 10, "add_to_cart", product="prod_2"
    )
    other_user_event = make_event("c", 20, user="user_2")
    run(lake, start, *cart_events, other_user_event)
    late_event = make_event("d", -9000, "purchase", received=30)
    run(
        lake,
        start,
        late_event,
        make_event("e", 30, "purchase", product="prod_2"),
        other_user_event,
        cart_events[1],
    )
    replay_last_batch(lake, start)
    changed = (
        "user_1",
        timestamp_at(-9000),
        timestamp_at(30),
        timestamp_at(30),
        None,
        1,
    )
    unchanged = ("user_2", timestamp_at(20), timestamp_at(20), None, "prod_1", 0)
    assert sorted_rows(profiles.read_profiles(lake)) == [changed, unchanged]
    assert sorted_rows(profiles.read_profiles(lake, changed_since=1)) == [changed]


def test_cart_tracks_repeated_adds_and_purchases_without_pandas_operators(lake):
    add, buy = "add_to_cart", "purchase"
    batches = [
        ([make_event("a", 10, buy)], 0),
        ([make_event("b", 20, add), make_event("c", 15, buy)], 1),
        (
            [
                make_event("d", 30, add),
                make_event("e", 25, buy),
                make_event("b", 20, add),
            ],
            1,
        ),
        ([make_event("f", 30, buy)], 0),
        ([make_event("g", 5, add), make_event("d", 30, add)], 0),
        ([make_event("h", 40, add)], 1),
    ]
    for events, expected_open_items in batches:
        progress = run(lake, profiles.start_profiles, *events)
        assert (
            profiles.read_profiles(lake).first().open_cart_items == expected_open_items
        )
        assert not any(
            "Pandas" in operator.operatorName for operator in progress.stateOperators
        )


def test_upserting_older_order_export_only_updates_first_exported_at(lake):
    header = orders.current_orders(lake).columns[:-1]
    for status, minute in ((" Shipped", 20), ("created", 10)):
        export_csv = to_csv_text(
            header, [(1, "user_1", status, *[None] * 6, timestamp_at(minute))]
        )
        write_landing_file(
            lake.config, f"{orders.ORDER_EXPORTS_FOLDER}/{minute}.csv", export_csv
        )
        run(lake, orders.start_order_upsert)
    replay_last_batch(lake, orders.start_order_upsert)
    orders_df = orders.current_orders(lake).read()
    actual = sorted_rows(
        orders_df.select("order_status", "exported_at", "first_exported_at")
    )
    assert actual == [("shipped", timestamp_at(20), timestamp_at(10))]


def test_review_lines_are_accepted_or_quarantined_once_after_replay(lake):
    valid_line = '{"user_id": "user_1", "product_id": "prod_1", "rating": 5}'
    other_line = valid_line.replace("5", "4")
    batches = [
        {1: valid_line, 2: " \t", 3: "{"},
        {
            4: valid_line,
            5: "{}",
            6: valid_line.replace("5", '"5"'),
            7: other_line,
            8: other_line,
        },
    ]
    for batch_id, batch in enumerate(batches):
        lines = to_json_lines(
            {"line_no": line_no, "raw_line": line} for line_no, line in batch.items()
        )
        write_landing_file(
            lake.config, f"{reviews.REVIEW_LINES_FOLDER}/{batch_id}.json", lines
        )
        run(lake, reviews.start_review_routing)
    replay_last_batch(lake, reviews.start_review_routing)
    accepted_df = reviews.accepted_reviews(lake).read().select("line_no", "rating")
    quarantined_df = reviews.quarantined_lines(lake).read().select("line_no", "reason")
    assert sorted_rows(accepted_df) == [(1, 5.0), (7, 4.0)]
    assert dict(sorted_rows(quarantined_df)) == {
        3: "malformed",
        4: "repeat",
        5: "missing_id",
        6: "bad_rating",
        8: "repeat",
    }
