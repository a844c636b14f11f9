"""Tests that histogram thresholds select the same documents as a full sort by sampling key."""

import random
from collections import Counter, defaultdict

import pytest

from shopstrata.llm import mixing, queries
from shopstrata.llm.mixing import assign_round_robin_weights, plan_mix
from tests.comparison import sorted_rows
from tests.llm.brute_force import capped_targets, split_words
from tests.llm.odd_rows import EDGE_CASE_ROWS

SHARES = (0.3, 0.8, 1.5, 2.5)
WEIGHTS = {"B": 3, "a": 1, "hot": 2, "é": 3, None: 1}


@pytest.fixture(scope="module")
def corpus(table):
    rng = random.Random(4)
    sources = rng.choices(list(WEIGHTS), [1, 6, 20, 4, 3], k=900)
    rows = [(i, "w " * rng.randint(0, 30), source) for i, source in enumerate(sources)]
    return table("doc_id bigint, text string, source string", rows)


def test_assigns_weights_in_code_point_order_with_nulls_last(corpus):
    assert dict(assign_round_robin_weights(corpus, (3, 1, 2)).collect()) == WEIGHTS


def test_samples_match_full_sort_and_are_nested_across_budgets(corpus, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_BITS", 4)
    mix = plan_mix(corpus, assign_round_robin_weights(corpus, (3, 1, 2)), SHARES)
    rows_by_source = defaultdict(list)
    for row in sorted(
        mix.measured.filter("size > 0").collect(), key=lambda row: row.draw
    ):
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }

    previous_counts = Counter()
    for budget_ratio in SHARES:
        targets = capped_targets(sizes, WEIGHTS, budget_ratio, 2)
        expected = Counter()
        for source, rows in rows_by_source.items():
            remaining_budget = round(targets[source])
            for row in rows * 2:
                if 2 * remaining_budget <= row.size:
                    break
                expected[row.doc_id] += 1
                remaining_budget -= row.size
        allocation = mix.allocation(budget_ratio).collect()
        assert {row.source: row.target for row in allocation} == pytest.approx(targets)
        assert Counter({row.doc_id: row.copies for row in allocation}) == expected
        assert (
            Counter(row.doc_id for row in mix.apply(corpus, budget_ratio).collect())
            == expected
        )
        assert previous_counts < expected
        previous_counts = expected
    with pytest.raises(ValueError, match="planned"):
        mix.allocation(1.0)


def test_excludes_sources_without_positive_weight(corpus, table):
    weights = table(
        "source string, weight double", [("hot", 1), ("a", 0), ("B", None), ("é", -1)]
    )
    mixed_df = plan_mix(corpus, weights).apply(corpus, 1.0)
    assert sorted_rows(mixed_df.select("source").distinct()) == [("hot",)]


def test_computes_edge_case_row_sizes_and_preserves_columns(
    odd_documents, no_documents
):
    mix = queries.plan_default_mix(odd_documents)
    allocation = mix.allocation(queries.MIX_SHARE).collect()
    expected = Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert Counter((row.doc_id, row.size) for row in allocation) == expected
    assert all(row.copies <= (2 if row.size else 0) for row in allocation)
    mixed_df = mix.apply(odd_documents, queries.MIX_SHARE)
    assert mixed_df.columns == odd_documents.columns
    assert mixed_df.count() == sum(row.copies for row in allocation)
    assert (
        queries.plan_default_mix(no_documents).allocation(queries.MIX_SHARE).count()
        == 0
    )


def test_query_is_deterministic_and_meets_targets_within_tolerance(
    spark, sample_tables
):
    rows = sorted(queries.source_mix(spark, sample_tables).collect())
    assert rows == sorted(queries.source_mix(spark, sample_tables).collect())
    for source in {row.source for row in rows}:
        source_rows = [row for row in rows if row.source == source]
        abs_error = abs(sum(row.taken for row in source_rows) - source_rows[0].target)
        assert abs_error <= (max(row.size for row in source_rows) + 1) / 2
