"""Test as-of joins, validity periods and deduplication against plain Python reference results."""

import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest

from shopstrata.operators.asof import asof_join
from shopstrata.operators.history import build_validity_periods
from shopstrata.operators.versions import deduplicate_with_count, get_latest_records
from tests.comparison import sorted_rows

pytestmark = pytest.mark.usefixtures("partitions_stay_apart")


def generate_skewed_rows(seed: int, num_rows: int, keys: list) -> list[tuple]:
    """Generate random (key, timestamp, value) rows, about half of them with the key 'hot'."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(["hot", rng.choice(keys)]),
            datetime(1969, 12, 31, 12) + timedelta(minutes=rng.randrange(0, 1800, 15)),
            rng.randrange(3),
        )
        for _ in range(num_rows)
    ]


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("strict", [False, True])
def test_asof_join_matches_brute_force_search(table, forward, strict):
    keys = [None, *"abcdef"]
    left_rows = [
        (i, key, ts)
        for i, (key, ts, _) in enumerate(generate_skewed_rows(1, 200, keys))
    ]
    left_rows += [(200, "hot", None), (201, "a", None)]
    right_rows = generate_skewed_rows(2, 60, keys) * 2 + [("hot", None, 9)]

    def find_match(key, left_ts):
        def is_candidate(right_ts):
            return (
                not strict if right_ts == left_ts else (right_ts > left_ts) == forward
            )

        key_rows = [
            row[1:]
            for row in right_rows
            if key and left_ts and row[1] and row[0] == key
        ]
        candidates = [row for row in key_rows if is_candidate(row[0])]
        return (min if forward else max)(candidates, default=(None, None))

    joined_df = asof_join(
        table("probe_no int, key string, at timestamp_ntz", left_rows),
        table("key string, since timestamp_ntz, value int", right_rows),
        ["key"],
        "at",
        "since",
        forward=forward,
        strict=strict,
    )
    assert sorted_rows(joined_df) == [
        (*row, *find_match(*row[1:])) for row in left_rows
    ]


def test_validity_periods_match_reference_implementation(table):
    rows = generate_skewed_rows(3, 300, list("abcdefghijkl"))
    states = {(key, ts): "moved" if value == 0 else None for key, ts, value in rows}
    exports = [(*export_key, states[export_key]) for export_key in sorted(states)]
    expected = []
    for key, key_exports in groupby(exports, key=lambda export: export[0]):
        changes = [
            next(group)
            for _, group in groupby(key_exports, key=lambda export: export[2])
        ]
        end_times = [ts for _, ts, _ in changes[1:]] + [None]
        for version, ((_, start, state), end) in enumerate(
            zip(changes, end_times), start=1
        ):
            expected.append((key, version, state, start, end, end is None))

    duplicates = [export for export in exports if export[0] == "hot"]
    df = table(
        "key string, exported_at timestamp_ntz, city string", exports[::-1] + duplicates
    )
    assert sorted_rows(build_validity_periods(df, "key", ["city"])) == expected


def test_get_latest_records_does_not_fill_nulls_from_older_versions(table):
    df = table(
        "key int, city string, version int", [(1, "old", 1), (1, None, 2), (1, None, 2)]
    )
    assert sorted_rows(get_latest_records(df, "key", version="version")) == [
        (1, None, 2, 1, 3)
    ]


def test_deduplication_counts_rows_per_key(table):
    df = table("key int, note string", [(1, None), (1, None), (2, "b")])
    assert sorted_rows(deduplicate_with_count(df, "key")) == [(1, None, 2), (2, "b", 1)]
