"""Connected components and PageRank results match reference solutions."""

import random
from collections import defaultdict

import numpy as np
import pytest

from shopstrata.analytics.products import product_browse_rank
from shopstrata.operators import pagerank
from shopstrata.operators.components import connected_components
from shopstrata.sql_specs import load_sql_specs
from tests.comparison import sorted_rows, sql_rows


@pytest.mark.parametrize("chunk_edges", [7, 10_000])
def test_connected_components_on_chain_star_and_small_graphs(table, chunk_edges):
    rng = random.Random(1)
    chain = rng.sample(range(120), 120)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(501, 600))]
    edges += [(700, 701), (701, 700), (800, 800), (900, None)]
    rng.shuffle(edges)
    components = defaultdict(list)
    for node, label in sorted_rows(
        connected_components(table("a int, b int", edges), chunk_edges)
    ):
        components[label].append(node)
    assert sorted(components.values()) == [
        [*range(120)],
        [*range(500, 600)],
        [700, 701],
        [800],
    ]
    assert all(label in nodes for label, nodes in components.items())


def solve_reference_ranks(nodes: list, edges: list[tuple]) -> list[tuple]:
    """Solve the PageRank linear system and return (node, in-weight, out-weight, score) rows."""
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    transition_matrix = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    scores = np.linalg.solve(np.eye(len(nodes)) - 0.85 * transition_matrix.T, teleport)
    approx_scores = (pytest.approx(score, rel=1e-6) for score in scores)
    return list(zip(nodes, weights.sum(axis=0), weights.sum(axis=1), approx_scores))


def test_pagerank_handles_hub_dangling_and_isolated_nodes(table, monkeypatch):
    monkeypatch.setattr(pagerank, "MAX_EDGES_PER_TASK", 3)
    nodes = list(range(9))
    edges = [
        *((0, leaf, leaf) for leaf in range(1, 8)),
        (1, 2, 5),
        (2, 0, 1),
        (2, 3, 1),
    ]
    ranks_df = pagerank.pagerank(
        table("n int", zip(nodes)), table("a int, b int, w bigint", edges)
    )
    assert sorted_rows(ranks_df) == solve_reference_ranks(nodes, edges)


def test_pagerank_is_uniform_without_edges(table):
    ranks_df = pagerank.pagerank(
        table("n int", [(1,), (2,)]), table("a int, b int, w bigint", [])
    )
    assert sorted_rows(ranks_df) == [(1, 0, 0, 0.5), (2, 0, 0, 0.5)]


def test_browse_rank_matches_pagerank_of_consecutive_views(
    spark, awkward_tables, empty_tables
):
    transitions = sql_rows(
        f"""SELECT lag(product_id) OVER views, product_id,
                event_at - lag(event_at) OVER views <= INTERVAL 30 MINUTE
            FROM ({load_sql_specs()["usable_events"]})
            WHERE event_type = 'page_view' AND product_id IS NOT NULL
            WINDOW views AS (PARTITION BY user_id ORDER BY event_at, event_id)""",
        awkward_tables,
    )
    products = sorted({dst for _, dst, _ in transitions})
    edges = [
        (src, dst, 1)
        for src, dst, within_timeout in transitions
        if within_timeout and src != dst
    ]
    assert sorted_rows(
        product_browse_rank(spark, awkward_tables)
    ) == solve_reference_ranks(products, edges)
    assert product_browse_rank(spark, empty_tables).isEmpty()
