"""Edge-case tests for the shared column expressions."""

from datetime import datetime

import pytest

from shopstrata.functions.geo import haversine_km
from shopstrata.functions.json_values import (
    json_integer,
    json_number,
    json_string,
    json_type,
)
from shopstrata.functions.keys import UNKNOWN_KEY, date_key, surrogate_key
from shopstrata.functions.text import trim_lower, url_host
from shopstrata.functions.times import parse_event_time
from shopstrata.sources.json_lines import json_field, parse_objects
from tests.awkward_tables import BAD_EVENT_TIMES


@pytest.fixture
def evaluate(table):
    def evaluate(expression, values, dtype="string"):
        return [
            row[0]
            for row in table(f"value {dtype}", zip(values)).select(expression).collect()
        ]

    return evaluate


def test_parse_event_time_requires_exact_format(evaluate):
    dst_gap_time = "2024-03-10T02:30:00"
    parsed = evaluate(parse_event_time("value"), [dst_gap_time, *BAD_EVENT_TIMES])
    assert parsed == [datetime(2024, 3, 10, 2, 30)] + [None] * len(BAD_EVENT_TIMES)


def test_trimming_removes_spaces_only(evaluate):
    assert evaluate(trim_lower("value"), [" É b ", "  ", "\tA\n"]) == [
        "é b",
        None,
        "\ta\n",
    ]


def test_url_host_excludes_port_path_query_and_fragment(evaluate):
    urls = [
        "https://A.example:8/x",
        "x://b?u=http://c",
        "x://d#e",
        "https:///path",
        "no url",
    ]
    assert evaluate(url_host("value"), urls) == ["a.example", "b", "d", None, None]


def test_only_null_maps_to_unknown_key(evaluate):
    null_key, *keys = evaluate(surrogate_key("value"), [None, "-1", "", "a", "A", "a "])
    assert null_key == UNKNOWN_KEY
    assert len({null_key, *keys}) == 6
    timestamps = [datetime(2024, 12, 31, 23, 59), None]
    assert evaluate(date_key("value"), timestamps, "timestamp_ntz") == [20241231, -1]


def test_haversine_handles_nearby_antipodal_and_null_points(table):
    points = [(0.0, 0.0, 0.0, 1.0), (10.0, 20.0, -10.0, -160.0), (None, 0.0, 0.0, 0.0)]
    points_df = table("a double, b double, c double, d double", points)
    actual = [row[0] for row in points_df.select(haversine_km(*"abcd")).collect()]
    assert actual == [
        pytest.approx(111.195, abs=0.001),
        pytest.approx(20015.087, abs=0.001),
        None,
    ]


def test_parse_objects_requires_exactly_one_json_object_per_line(table):
    # The invalid lines are synthetic test data.
    valid_lines = ["{}", ' {"a": 1}\t', '{"a": 1, "a": 2}']
    invalid_lines = [
        "",
        "[]",
        "null",
        '"{}"',
        '{"a": 1',
        '{"a": 1} x',
        "{},{}",
        "{}]",
        "{'a': 1}",
    ]
    parsed_df = parse_objects(
        table("raw_line string", zip(valid_lines + invalid_lines))
    )
    valid_df = parsed_df.filter("fields IS NOT NULL").select("raw_line")
    assert [row.raw_line for row in valid_df.collect()] == valid_lines


def test_json_values_are_never_coerced(table):
    values = ["4", "4.0", "4e0", '"4"', "9223372036854775808", "true", "null", "[4]"]
    parsed_df = parse_objects(
        table("raw_line string", [(f'{{"v": {value}}}',) for value in values])
    )
    extractors = (json_type, json_integer, json_number, json_string)
    assert parsed_df.select(
        *(extract(json_field("v")) for extract in extractors)
    ).collect() == [
        ("number", 4, 4.0, None),
        ("number", None, 4.0, None),
        ("number", None, 4.0, None),
        ("string", None, None, "4"),
        ("number", None, 2.0**63, None),
        ("boolean", None, None, None),
        ("null", None, None, None),
        ("array", None, None, None),
    ]
