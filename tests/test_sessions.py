"""Test sessions, transitions and attribution against plain Python, with and without skew handling."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import groupby

import pytest

from shopstrata.analytics.attribution import DIRECT_HOST, attribute_purchases
from shopstrata.operators.ranking import number_rows
from shopstrata.operators.sessions import (
    over_sessions,
    session_slices,
    sessionize,
    transition_counts,
)
from shopstrata.operators.skew import MIN_HOT_ROWS_SETTING
from shopstrata.runtime import session_settings
from tests.comparison import sorted_rows

EVENTS_SCHEMA = "user_id string, event_at timestamp_ntz, event_id string, page string"
START_TIME = datetime(1969, 12, 31, 23, 50)
SESSION_GAP = 20


@pytest.fixture(params=["whole", "split"], autouse=True)
def route(request, spark, partitions_stay_apart):
    with session_settings(
        spark, {MIN_HOT_ROWS_SETTING: 0 if request.param == "split" else 10**9}
    ):
        yield


@pytest.fixture(scope="module")
def deliveries():
    rng = random.Random(5)
    events = [
        (
            rng.choice(["robot", f"user_{rng.randrange(8)}"]),
            START_TIME
            + timedelta(seconds=rng.randrange(0, 3000, 5) + rng.choice([0, 0, 1])),
            f"{rng.getrandbits(40):x}",
            rng.choice("abc"),
        )
        for _ in range(600)
    ]
    return events + rng.choices(events, k=80) + [events[0]] * 40


def get_events_with_gaps(raw_events):
    """Yield (event, previous event, gap in seconds) for each user's distinct events, in order."""
    for _, events in groupby(sorted(set(raw_events)), key=lambda event: event[0]):
        previous = None
        for event in events:
            yield event, previous, previous and int(
                (event[1] - previous[1]).total_seconds()
            )
            previous = event


def test_sessionize_matches_reference_implementation(table, deliveries):
    expected = []
    for event, previous, gap in get_events_with_gaps(deliveries):
        if previous is None:
            session_seq = 0
        if previous is None or gap > SESSION_GAP:
            session_seq = session_seq + 1
            session_start = event[1]
            index = 0
        index += 1
        expected.append(
            (*event, deliveries.count(event), session_seq, session_start, index, gap)
        )
    events_df = table(EVENTS_SCHEMA, deliveries)
    assert sorted_rows(sessionize(events_df, SESSION_GAP)) == expected

    sessions_df = session_slices(events_df, gap_secs=SESSION_GAP).filter(
        "opens_session"
    )
    expected_starts = sorted({(row[0], row[5], row[6]) for row in expected})
    assert (
        sorted_rows(sessions_df.select("user_id", "session_seq", "session_start"))
        == expected_starts
    )

    sizes_df = over_sessions(
        events_df,
        lambda df: df.groupBy("user_id", "session_start").count(),
        SESSION_GAP,
    )
    actual = {(user, start): size for user, start, size in sorted_rows(sizes_df)}
    assert actual == Counter((row[0], row[6]) for row in expected)


def test_events_with_same_timestamp_are_ordered_by_event_id(table):
    events = [("robot", START_TIME, f"{index:04d}", "a") for index in range(1, 501)]
    result_df = sessionize(table(EVENTS_SCHEMA, events[::-1])).select(
        "event_id", "event_index"
    )
    assert sorted_rows(result_df) == [
        (f"{index:04d}", index) for index in range(1, 501)
    ]


def test_range_sort_applies_only_to_hot_user_bursts(table, monkeypatch):
    sorted_row_counts = []

    def number_rows_spy(df, *args):
        sorted_row_counts.append(df.count())
        return number_rows(df, *args)

    monkeypatch.setattr("shopstrata.operators.sessions.number_rows", number_rows_spy)
    offsets = sorted([*range(0, 100, 2), *[11] * 100, *[71] * 100])
    events = [
        ("robot", START_TIME + timedelta(seconds=offset), f"{index:03d}", "a")
        for index, offset in enumerate(offsets)
    ]
    gaps = [
        None,
        *(current - previous for previous, current in zip(offsets, offsets[1:])),
    ]
    result_df = sessionize(table(EVENTS_SCHEMA, events), SESSION_GAP)
    assert sorted_rows(
        result_df.select("event_id", "event_index", "secs_since_prev")
    ) == [(f"{index:03d}", index + 1, gap) for index, gap in enumerate(gaps)]
    assert sum(sorted_row_counts) <= 220


def test_session_ends_only_when_gap_exceeds_30_minutes(table):
    offsets = [0, 1799, 1799 + 1800, 1799 + 1800 + 1801]
    events = [
        ("user_1", START_TIME + timedelta(seconds=offset), str(offset), "a")
        for offset in offsets
    ]
    result_df = sessionize(table(EVENTS_SCHEMA, events)).select(
        "session_seq", "event_index"
    )
    assert sorted_rows(result_df) == [(1, 1), (1, 2), (1, 3), (2, 1)]


def test_transition_counts_match_reference_implementation(table, deliveries):
    expected = Counter(
        (previous[3] if previous and gap <= SESSION_GAP else None, event[3])
        for event, previous, gap in get_events_with_gaps(deliveries)
    )
    actual = sorted_rows(
        transition_counts(table(EVENTS_SCHEMA, deliveries), "page", SESSION_GAP)
    )
    assert {
        (from_page, to_page): count for from_page, to_page, count in actual
    } == expected


def test_attribution_matches_brute_force_reference(table, deliveries):
    def make_attribution_event(event):
        rng = random.Random(event[2])
        host = rng.choice([None, None, "one.example", "two.example", "three.example"])
        return *event[:3], rng.choice(["purchase", "page_view", None]), host

    events = sorted(
        set(map(make_attribution_event, deliveries)), key=lambda event: event[:3]
    )
    expected = defaultdict(lambda: [0, 0, 0.0])
    for buyer, purchased_at, *_ in (
        event for event in events if event[3] == "purchase"
    ):
        hosts = [
            host
            for user, event_at, _, _, host in events
            if host
            and user == buyer
            and 0 <= (purchased_at - event_at).total_seconds() <= SESSION_GAP
        ] or [DIRECT_HOST]
        expected[hosts[0]][0] += 1
        expected[hosts[-1]][1] += 1
        for host in hosts:
            expected[host][2] += 1 / len(hosts)

    ddl = EVENTS_SCHEMA.replace("page string", "event_type string, host string")
    df = table(ddl, map(make_attribution_event, deliveries)).selectExpr(
        "*", "'https://' || host AS referrer"
    )
    actual = {
        host: credit
        for host, *credit in sorted_rows(attribute_purchases(df, SESSION_GAP))
    }
    assert actual == {host: pytest.approx(credit) for host, credit in expected.items()}
