"""Item co-occurrence and frequent itemset results match brute-force counts."""

import random
from collections import Counter
from itertools import chain, combinations, groupby, permutations

import pytest

from shopstrata.operators import companions
from shopstrata.operators.itemsets import frequent_itemsets
from tests.comparison import sorted_rows


@pytest.fixture(scope="module")
def baskets():
    """Generate many small baskets of popular items and a few large ones containing most items."""
    rng = random.Random(3)
    small_baskets = [rng.sample(range(15), rng.randint(1, 6)) for _ in range(70)]
    return [
        sorted(items)
        for items in small_baskets + [rng.sample(range(30), 22) for _ in range(5)]
    ]


@pytest.fixture(scope="module")
def members(table, baskets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return table("basket int, item int", rows)


@pytest.mark.parametrize(
    ("tile_items", "wholesale_orders"),
    [(500, 0), (8, 0), (3, 0), (8, 200)],
    ids=["no large ones", "few large ones", "half are large", "hundreds are large"],
)
def test_top_cooccurring_items_match_brute_force(
    table, baskets, tile_items, wholesale_orders
):
    rng = random.Random(4)
    item_ranges = [range(start, start + 9) for start in range(10, 100, 9)]
    baskets = baskets + [
        list(chain(*rng.sample(item_ranges, 3))) for _ in range(wholesale_orders)
    ]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    basket_items_df = table("basket int, item int", rows)
    counts = Counter(pair for items in baskets for pair in permutations(items, 2))
    ranked = sorted(
        (item, -count, other) for (item, other), count in counts.items() if count >= 3
    )
    expected = [
        (item, other, -negated_count, rank_no)
        for _, item_pairs in groupby(ranked, key=lambda entry: entry[0])
        for rank_no, (item, negated_count, other) in zip(range(1, 5), item_pairs)
    ]
    actual_df = companions.top_cooccurring_items(basket_items_df, 4, 3, tile_items)
    assert sorted_rows(
        actual_df.select("item", "other", "shared", "rank_no")
    ) == sorted(expected)


def test_frequent_itemsets_match_brute_force(members, baskets):
    counts = Counter(
        itemset
        for items in baskets
        for size in (2, 3, 4)
        for itemset in combinations(items, size)
    )
    expected = sorted(
        (list(itemset), count) for itemset, count in counts.items() if count >= 5
    )
    assert any(len(itemset) == 4 for itemset, _ in expected)
    actual_df = frequent_itemsets(members, min_baskets=5, max_size=4, spread_from=10)
    assert sorted_rows(actual_df) == expected
