"""Tests for row numbers, running totals, quantiles, modes and ranges across many partitions."""

import math
import random
from datetime import date
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from shopstrata.operators.quantiles import quantile_cuts, with_rfm_scores
from shopstrata.operators.ranges import build_date_spine, explode_range
from shopstrata.operators.ranking import (
    most_frequent,
    number_rows,
    running_total,
    top_k,
)
from tests.comparison import sorted_rows

pytestmark = pytest.mark.usefixtures("partitions_stay_apart")


def test_row_numbers_and_running_totals_continue_across_partitions(table):
    values = random.Random(1).sample(range(-500, 500), 200)
    df = table("value int", zip(values))
    values_desc = sorted(values, reverse=True)
    row_numbers = sorted_rows(number_rows(df, [F.desc("value")], "row_no"))
    totals = sorted_rows(running_total(df, [F.desc("value")], "value", "total"))
    assert row_numbers[::-1] == list(zip(values_desc, range(1, 201)))
    assert totals[::-1] == list(zip(values_desc, accumulate(values_desc)))


def test_quantile_cuts_are_exact_for_tied_close_and_negative_values(table):
    rng = random.Random(2)
    columns = {
        "tied": [rng.choice([1, 1, 1, 2, 90]) for _ in range(203)],
        "close": [Decimal(rng.randrange(10**9, 10**9 + 500)) / 100 for _ in range(203)],
        "wide": [rng.choice([-1, 1]) * 10 ** rng.randrange(15) for _ in range(203)],
        "single": [7] + [None] * 202,
        "absent": [None] * 203,
    }
    ddl = "tied int, close decimal(18,2), wide bigint, single int, absent int"
    cuts = quantile_cuts(table(ddl, zip(*columns.values())), list(columns), parts=5)
    for name, values in columns.items():
        non_null = sorted(value for value in values if value is not None)
        indices = [
            math.ceil(len(non_null) * quintile / 5) - 1
            for quintile in range(1, 5)
            if non_null
        ]
        assert cuts[name] == [non_null[index] for index in indices], name


def test_null_recency_is_excluded_from_rfm_scores_and_quantiles(table):
    rows = [(value, value, value) for value in range(1, 6)] + [(None, 0, 0)] * 5
    scored_df = with_rfm_scores(
        table("r int, f int, m int", rows), "r", "f", "m"
    ).distinct()
    expected = [(value, 6 - value, value, value) for value in range(1, 6)]
    assert sorted_rows(scored_df.drop("f", "m")) == [*expected, (None,) * 4]


def test_ties_resolve_to_smallest_value_and_mode_ignores_nulls(table):
    df = table(
        "key int, value string, seen int", [(1, "b", 2), (1, "a", 2), (1, None, 9)]
    )
    assert df.agg(most_frequent("value", "seen")).first()[0] == "a"
    top_df = top_k(df.dropna(), ["key"], [F.desc("seen"), "value"], 1)
    assert sorted_rows(top_df) == [(1, "a", 2, 1)]


def test_ranges_are_complete_across_chunks_and_empty_when_reversed(table):
    df = table("low int, high int", [(1, 10), (20, 20), (31, 30)])
    exploded_df = explode_range(df, "number", "low", "high", chunk=3).select("number")
    assert sorted_rows(exploded_df) == list(zip([*range(1, 11), 20]))


def test_date_spine_includes_leap_day(table):
    df = table("day date", [(date(2024, 3, 1),), (None,), (date(2024, 2, 28),)])
    assert [day.day for (day,) in sorted_rows(build_date_spine(df, "day"))] == [
        28,
        29,
        1,
    ]
