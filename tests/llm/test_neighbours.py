"""Tests for Hilbert curve keys and the recall of approximate nearest-neighbour search."""

import math
from itertools import product

import numpy as np
import pytest

from shopstrata.llm.corpus import read_table
from shopstrata.llm.hilbert import compute_hilbert_keys
from shopstrata.llm.neighbours import CurveIndexConfig, nearest_neighbours
from shopstrata.llm.queries import embedding_neighbours
from tests.comparison import sorted_rows
from tests.llm.brute_force import exact_nearest_neighbours

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def recall(neighbours, vectors: dict, query_ids: list[int], k: int) -> float:
    """Return recall@k, counting a true neighbour only if its score also matches exactly."""
    rows = sorted_rows(neighbours)
    assert [row[:2] for row in rows] == list(product(query_ids, range(1, k + 1)))
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))
    actual = {(query_id, vec_id, score) for query_id, _, vec_id, score in rows}
    expected = {
        (query_id, *pair)
        for query_id in query_ids
        for pair in exact_nearest_neighbours(vectors, query_id, k)
    }
    return len(actual & expected) / len(expected)


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_small_window_reaches_target_recall_on_clustered_vectors(table):
    rng = np.random.default_rng(9)
    points = rng.normal(size=(150, 32))[rng.integers(150, size=6000)]
    points += 0.1 * rng.normal(size=points.shape)
    vectors = dict(
        enumerate((points / np.linalg.norm(points, axis=1)[:, None]).tolist())
    )
    df = table(VECTOR_SCHEMA, vectors.items())
    config = CurveIndexConfig(sample_queries=50)
    result = nearest_neighbours(df, df.filter("vec_id % 40 = 0"), 10, config)
    assert result.window < 60 and result.sample_recall >= 0.95
    assert recall(result.neighbours, vectors, list(range(0, 6000, 40)), 10) >= 0.9


def test_inner_product_favours_large_norms_and_breaks_ties_by_lowest_id(table):
    rng = np.random.default_rng(10)
    points = rng.integers(1, 4, size=(600, 5)) * rng.choice([-1.0, 1.0], size=(600, 5))
    points[::3] = [9, 0, 0, 0, 0]
    vectors = dict(enumerate(points.tolist()))
    df = table(VECTOR_SCHEMA, vectors.items())
    result = nearest_neighbours(
        df, df.filter("vec_id % 10 = 0"), 5, CurveIndexConfig(recall=1)
    )
    assert recall(result.neighbours, vectors, list(range(0, 600, 10)), 5) == 1


def test_ignores_invalid_vectors_and_deduplicates_ids(table):
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, math.nan], [-math.inf, 1]]
    valid_vector_rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [3]),
        (3, [0, 1]),
        (3, [0, -1]),
        (None, [5, 5]),
    ]
    df = table(VECTOR_SCHEMA, [*valid_vector_rows, *enumerate(invalid_vectors, 10)])
    df = df.selectExpr("*", "0 AS score", "0 AS id", "0 AS vector", "0 AS rank_no")
    result_df = nearest_neighbours(df, df.filter("vec_id <> 3"), 20).neighbours
    assert sorted_rows(result_df) == [
        (1, 1, 2, 3),
        (1, 2, 3, 2),
        (2, 1, 1, 3),
        (2, 2, 3, 0),
    ]
    single_row_df = df.filter("vec_id = 2")
    for vectors, queries in (
        (df, df.limit(0)),
        (df.limit(0), df),
        (single_row_df, single_row_df),
    ):
        empty_df = nearest_neighbours(vectors, queries, 20).neighbours
        assert (empty_df.count(), empty_df.dtypes) == (0, result_df.dtypes)


def test_query_reaches_target_recall_on_unclustered_vectors(spark, large_tables):
    df = read_table(spark, large_tables, "embeddings").select("vec_id", "embedding")
    vectors = dict(sorted_rows(df))
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    assert (
        recall(embedding_neighbours(spark, large_tables), vectors, query_ids, 20) >= 0.9
    )
