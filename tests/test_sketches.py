"""Tests that sketch estimates match exact results within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from shopstrata.sketches import distinct_counts
from shopstrata.sketches.hot_keys import approx_hot_keys
from shopstrata.sketches.order_values import QUANTILES, approx_order_value_quantiles
from shopstrata.sql_specs import load_sql_specs
from tests.comparison import sorted_rows, sql_rows

SQL_SPECS = load_sql_specs()


@pytest.fixture(params=["large_tables", "awkward_tables", "empty_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def approx_count(count: int, of: int | None = None):
    return pytest.approx(count, abs=max(2, 0.05 * (of or count)))


def test_active_users(spark, folder):
    exact = sql_rows(
        f"""SELECT grain, label, count(*), count(DISTINCT user_id)
            FROM ({SQL_SPECS["usable_events"]}), LATERAL (
                VALUES ('day', event_time[:10]), ('month', event_time[:7]), ('all', 'all')
            ) periods(grain, label)
            GROUP BY ALL""",
        folder,
    )
    result = sorted_rows(distinct_counts.approx_active_users(spark, folder))
    assert result == [
        (*period, approx_count(user_count)) for *period, user_count in exact
    ]


def test_audience_overlap(spark, folder):
    audiences = sql_rows(
        f"""SELECT category, list(DISTINCT user_id)
            FROM clickstream JOIN ({SQL_SPECS["current_products"]}) USING (product_id)
            WHERE user_id IS NOT NULL AND category_english IS NOT NULL GROUP BY ALL""",
        folder,
    )
    assert sorted_rows(distinct_counts.approx_audience_overlap(spark, folder)) == [
        (
            name_a,
            name_b,
            approx_count(len({*a, *b})),
            approx_count(len({*a} & {*b}), of=len({*a, *b})),
        )
        for (name_a, a), (name_b, b) in combinations(audiences, 2)
    ]


def test_column_profile(spark, folder):
    result = sorted_rows(distinct_counts.approx_column_profile(spark, folder))
    assert len(result) == 39
    column_queries = (
        f"""SELECT '{table}', '{name}', count(*), count(*) - count({name}),
                count(*) FILTER (trim({name}::TEXT, ' ') = ''), count(DISTINCT {name})
            FROM {table}""" for table, name, *_ in result
    )
    exact = sql_rows(" UNION ALL ".join(column_queries), folder)
    assert result == [
        (*counts, approx_count(distinct_count)) for *counts, distinct_count in exact
    ]


def test_hot_keys(spark, folder):
    ((total,),) = sql_rows("SELECT count(*) FROM clickstream", folder)
    counts = sql_rows(
        """SELECT name, value, count(*) FROM (UNPIVOT clickstream ON user_id, product_id, referrer)
           GROUP BY ALL""",
        folder,
    )
    exact = {(name, value): count for name, value, count in counts}
    result = {
        tuple(row[:2]): row[2:] for row in sorted_rows(approx_hot_keys(spark, folder))
    }
    assert {
        key for key, count in exact.items() if count >= 0.01 * total
    } <= result.keys()
    for key, estimate in result.items():
        assert exact[key] >= 0.005 * total
        assert estimate == (
            pytest.approx(exact[key], abs=math.ceil(0.002 * total)),
            total,
        )


def test_order_value_quantiles(spark, folder):
    groups = sql_rows(
        f"""SELECT coalesce(bought_in, 'all'), list(amount ORDER BY amount) FROM (
                SELECT strftime(purchased_at, '%Y-%m') AS bought_in, sum(net_amount) AS amount
                FROM ({SQL_SPECS["purchased_lines"]}) GROUP BY order_id, bought_in)
            WHERE amount IS NOT NULL GROUP BY ROLLUP (bought_in) HAVING count(*) > 0""",
        folder,
    )
    result = sorted_rows(approx_order_value_quantiles(spark, folder))
    assert [row[:2] for row in result] == [
        (month, len(values)) for month, values in groups
    ]
    for (_, count, *estimates), (_, values) in zip(result, groups):
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.002) * count + 1
            assert bisect_right(values, estimate) >= (quantile - 0.002) * count - 1
