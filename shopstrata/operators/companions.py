"""Exact top-k co-occurring items per item, for baskets of any size.

Identical baskets are deduplicated into one weighted basket. Small baskets use a self-join that
emits each pair once and partially aggregates, so only counts are shuffled. That is quadratic in
basket size, so large baskets are handled separately. Items that appear in exactly the same large
baskets, however many, form an equivalence class, and only one representative per class is joined:

* Item pairs that also share a small basket add their classes' co-occurrence count.
* Ties resolve to the smallest item, so only the first k + 1 items of the top k + 1 classes can
  reach a top-k list through large baskets alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.operators.joins import lookup_join
from shopstrata.operators.ranking import top_k
from shopstrata.runtime import checkpointed, shuffle_partitions

TILE_ITEMS = 500

_SIGNATURE_COLUMNS = ["size", "low_hash", "high_hash"]


def _signature_aggregates(member_col: str) -> list[Column]:
    """Return aggregates that fingerprint a set by size and 128-bit hash without collecting it."""
    hashes = (F.bit_xor(F.xxhash64(F.lit(seed), member_col)) for seed in (0, 1))
    return [
        agg.alias(name)
        for agg, name in zip([F.count("*"), *hashes], _SIGNATURE_COLUMNS)
    ]


def _top_k_by_shared_count(counts: DataFrame, key: str, k: int) -> DataFrame:
    return top_k(counts, [key], [F.desc("shared"), "other"], k)


def _deduplicate_baskets(basket_items: DataFrame) -> DataFrame:
    """Keep one copy of each distinct basket, adding its ``size`` and ``weight`` (copy count)."""
    deduped = (
        basket_items.groupBy("basket")
        .agg(*_signature_aggregates("item"))
        .groupBy(*_SIGNATURE_COLUMNS)
        .agg(F.min("basket").alias("basket"), F.count("*").alias("weight"))
    )
    return lookup_join(
        basket_items, deduped.select("basket", "size", "weight"), "basket", "inner"
    )


def _count_pairs(basket_items: DataFrame, condition: str, tile_items: int) -> DataFrame:
    """Count the baskets ``shared`` by each (``item``, ``other``) pair matching ``condition``.

    The join key is salted by hashing each basket's items into tiles of about ``tile_items``, so no
    single key or task handles an entire large basket.
    """
    num_tiles = f"ceil(size / {tile_items})"
    left = basket_items.selectExpr(
        "basket", "item", f"explode(sequence(0, {num_tiles} - 1)) AS tile"
    )
    right = basket_items.selectExpr(
        "basket",
        "item AS other",
        "weight",
        f"pmod(xxhash64(item), {num_tiles}) AS tile",
    )
    # The join output is far larger than its input, so AQE must not coalesce by input size.
    num_partitions = shuffle_partitions(basket_items.sparkSession)
    return (
        left.repartition(num_partitions, "basket", "tile")
        .join(right.repartition(num_partitions, "basket", "tile"), ["basket", "tile"])
        .filter(condition)
        .groupBy("item", "other")
        .agg(F.sum("weight").alias("shared"))
    )


def _symmetrize_pairs(counts: DataFrame) -> DataFrame:
    stack_expr = "stack(2, item, other, true, other, item, item <> other) AS (item, other, is_new)"
    return counts.selectExpr(stack_expr, "shared").filter("is_new").drop("is_new")


def _count_candidate_pairs(
    small_basket_pairs: DataFrame,
    large_baskets: DataFrame,
    k: int,
    min_shared: int,
    tile_items: int,
) -> DataFrame:
    """Compute exact, symmetric counts for candidate pairs that include every item's top ``k``."""
    signatures = large_baskets.groupBy("item").agg(*_signature_aggregates("basket"))
    class_reps = signatures.groupBy(*_SIGNATURE_COLUMNS).agg(
        F.min("item").alias("head")
    )
    classes = checkpointed(
        lookup_join(signatures, class_reps, _SIGNATURE_COLUMNS).select("item", "head")
    )
    rep_basket_items = lookup_join(
        large_baskets, classes.filter("item = head"), "item", "semi"
    )
    class_counts = _count_pairs(rep_basket_items, "item <= other", tile_items)

    top_classes = _top_k_by_shared_count(
        _symmetrize_pairs(class_counts.filter(f"shared >= {min_shared}")), "item", k + 1
    )
    top_classes = top_classes.selectExpr(
        "item AS head", "other AS other_head", "shared"
    )
    first_items = (
        top_k(classes, ["head"], ["item"], k + 1)
        .drop("rank_no")
        .toDF("other", "other_head")
    )
    top_items = _top_k_by_shared_count(
        lookup_join(top_classes, first_items, "other_head", "inner"), "head", k + 1
    )
    large_basket_pairs = lookup_join(classes, top_items, "head", "inner").filter(
        "item <> other"
    )

    other_classes = classes.toDF("other", "other_head")
    rep_pair = F.sort_array(F.array("head", "other_head"))
    pairs = lookup_join(
        lookup_join(small_basket_pairs, classes, "item"), other_classes, "other"
    )
    pairs = pairs.withColumns({"low": rep_pair[0], "high": rep_pair[1]})
    totals = lookup_join(
        pairs, class_counts.toDF("low", "high", "in_large"), ["low", "high"]
    )
    totals = totals.withColumn("shared", F.expr("shared + zeroifnull(in_large)"))
    return (
        _symmetrize_pairs(totals.filter(f"shared >= {min_shared}"))
        .union(large_basket_pairs.select("item", "other", "shared"))
        .groupBy("item", "other")
        .agg(F.max("shared").alias("shared"))
    )


def top_cooccurring_items(
    basket_items: DataFrame, k: int, min_shared: int, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Return the ``k`` items that co-occur most often with each item.

    ``basket_items`` must contain distinct (``basket``, ``item``) rows and is read twice. Output
    columns are ``item``, ``other``, ``shared`` and ``rank_no``. Pairs must share at least
    ``min_shared`` baskets; ties resolve to the smallest ``other``. Baskets with more than
    ``tile_items`` items are treated as large.
    """
    basket_items = checkpointed(_deduplicate_baskets(basket_items))
    large_baskets = basket_items.filter(f"size > {tile_items}")
    small_basket_pairs = _count_pairs(
        basket_items.filter(f"size <= {tile_items}"), "item < other", tile_items
    )
    if large_baskets.isEmpty():
        return _top_k_by_shared_count(
            _symmetrize_pairs(small_basket_pairs.filter(f"shared >= {min_shared}")),
            "item",
            k,
        )
    return _top_k_by_shared_count(
        _count_candidate_pairs(
            small_basket_pairs, large_baskets, k, min_shared, tile_items
        ),
        "item",
        k,
    )
