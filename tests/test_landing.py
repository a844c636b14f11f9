"""Tests for the jobs that populate the landing zone."""

import re
import uuid
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pandas as pd
import pytest

from shopstrata.bronze.clickstream import ingest_clickstream
from shopstrata.bronze.csv_sources import ingest_retail
from shopstrata.config import GeneratorSettings
from shopstrata.landing.generator import (
    SESSION_FUNNEL,
    generate_events,
    land_clickstream,
)
from shopstrata.landing.retail_sheets import export_sheets
from shopstrata.landing.review_lines import get_first_records, land_review_feed
from shopstrata.sources.lakehouse import BRONZE
from shopstrata.sources.schemas import DEVICES, SOURCE_SCHEMAS
from tests.comparison import sorted_rows

REVIEW_FEED_SCHEMA = SOURCE_SCHEMAS["review_feed"]
SMALL_GENERATOR_SETTINGS = GeneratorSettings(
    num_events=250, batch_size=100, num_sessions=8
)


@pytest.fixture(scope="module")
def events(spark):
    events_pdf = (
        generate_events(spark, GeneratorSettings(num_events=60_000))
        .toArrow()
        .to_pandas()
    )
    elapsed = pd.to_datetime(
        events_pdf.event_time, format="%Y-%m-%dT%H:%M:%S"
    ) - datetime(2024, 1, 1)
    return events_pdf.assign(second=elapsed.dt.total_seconds()).sort_values(
        ["batch_no", "event_no"]
    )


def test_batches_contain_ordered_sessions_followed_by_noise(events):
    full_batch, partial_batch = (batch for _, batch in events.groupby("batch_no"))
    assert list(full_batch.event_no) == list(range(1, 50_001))
    assert list(partial_batch.event_no) == list(range(1, 10_001))
    assert list(full_batch[~full_batch.is_noise].session_id.unique()) == [
        f"sess_{n}" for n in range(1, 5001)
    ]
    assert full_batch.is_noise.is_monotonic_increasing
    assert not partial_batch.is_noise.any()


def test_sessions_follow_funnel_order_and_have_one_user(events):
    session_events = events[(events.batch_no == 1) & ~events.is_noise]
    sessions = session_events.groupby("session_id")
    step = sessions.cumcount()
    start = sessions.second.transform("first")
    assert set(sessions.size()) == set(range(3, 13))
    assert set(sessions.user_id.nunique()) == {1}
    assert all(
        set(session_events.event_type[step == n]) == {event_type}
        for n, event_type in enumerate(SESSION_FUNNEL)
    )
    assert set(start % 60) == {0} and start.between(0, 500_000 * 60).all()
    assert set(((session_events.second - start) / step)[step > 0]) == set(
        range(15, 181)
    )


def test_sampled_attributes_are_uniform_and_independent(events):
    assert set(events.product_id) == {f"prod_{number}" for number in range(1, 501)}
    assert set(events.device) == set(DEVICES)
    observed = events.groupby(["product_id", "device", events.referrer.isna()]).size()
    expected = len(events) / (500 * 3 * 2)
    assert ((observed - expected) ** 2 / expected).mean() == pytest.approx(1, abs=0.1)


def test_event_ids_are_distinct_uuids_and_referrers_are_urls(events):
    assert len({uuid.UUID(event_id) for event_id in events.event_id}) == len(events)
    assert all(
        re.fullmatch(r"https://[\w.]+/\w+", url) for url in events.referrer.dropna()
    )


def test_generates_only_allowed_event_types(spark):
    events_df = generate_events(
        spark, replace(SMALL_GENERATOR_SETTINGS, event_types=["purchase", "search"])
    )
    assert sorted_rows(events_df.select("event_type").distinct()) == [
        ("purchase",),
        ("search",),
    ]
    assert generate_events(
        spark, replace(SMALL_GENERATOR_SETTINGS, num_events=0)
    ).isEmpty()
    assert (
        generate_events(spark, replace(SMALL_GENERATOR_SETTINGS, num_sessions=0))
        .where("is_noise")
        .count()
        == 250
    )


def test_land_clickstream_overwrites_and_is_deterministic_per_seed(spark, lake):
    reseeded_settings = replace(SMALL_GENERATOR_SETTINGS, seed=1)
    land_clickstream(lake, reseeded_settings)
    assert land_clickstream(lake, SMALL_GENERATOR_SETTINGS) == (
        lake.config.landing_path("clickstream"),
        250,
    )
    ingested_rows = sorted_rows(lake.read(BRONZE, ingest_clickstream(lake).table))
    assert [row[:8] for row in ingested_rows] == sorted(
        row[3:] for row in sorted_rows(generate_events(spark, SMALL_GENERATOR_SETTINGS))
    )
    assert (
        generate_events(spark, reseeded_settings)
        .intersect(generate_events(spark, SMALL_GENERATOR_SETTINGS))
        .isEmpty()
    )


@pytest.mark.parametrize(("cap", "kept"), [(2, 2), (3, 3), (9, 4), (0, 4), (None, 4)])
def test_record_limit_counts_all_non_empty_lines(table, cap, kept):
    lines = [(-(10**9), "a"), (5, " "), (7, "a"), (10**12, "{")]
    records_df = get_first_records(
        table(REVIEW_FEED_SCHEMA, [(6, ""), *reversed(lines)]), cap
    )
    expected = [
        (line_no, record_no, text)
        for record_no, (line_no, text) in enumerate(lines, start=1)
    ]
    assert sorted_rows(records_df) == expected[:kept]


def test_empty_review_feed_writes_no_files(spark, lake, table):
    path = lake.config.landing_path(lake.config.reviews.subpath)
    land_review_feed(lake, table(REVIEW_FEED_SCHEMA, [(1, "")]))
    assert not Path(path).exists()
    land_review_feed(lake, table(REVIEW_FEED_SCHEMA, [(1, ""), (2, "{}")]))
    assert sorted_rows(spark.read.text(path)) == [("{}",)]


def test_reexporting_sheet_overwrites_only_that_sheet(lake, table):
    def export(*year_ranges):
        rows = [
            ("1", None, "a, b", 2, None, None, None, "", f"Year {years}")
            for years in year_ranges
        ]
        return sorted_rows(
            export_sheets(lake, table(SOURCE_SCHEMAS["retail_lines"], rows))
        )

    export("2009-2010", "2009-2010", "2010-2011", "2010-2011")
    assert export("2010-2011") == [("Year_2010_2011", 1)]
    assert [outcome.row_count for outcome in ingest_retail(lake)] == [2, 1]
