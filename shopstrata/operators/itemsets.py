"""Level-wise frequent itemset mining with a maximum itemset size.

MLlib's FP-growth has no size limit, so a few large, similar baskets make it enumerate
exponentially many subsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.operators.joins import lookup_join, union_all
from shopstrata.runtime import checkpointed, shuffle_partitions


def _repartition_long_cursors(cursors: DataFrame, spread_from: int) -> DataFrame:
    """Repartition cursors with long suffixes so no single task expands an entire large basket."""
    is_long = F.size("later") >= spread_from
    num_partitions = shuffle_partitions(cursors.sparkSession)
    return cursors.filter(~is_long).union(
        cursors.filter(is_long).repartition(num_partitions)
    )


def frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, max_size: int, spread_from: int = 50
) -> DataFrame:
    """Return sorted ``items`` and ``basket_count`` for frequent itemsets of size 2 to ``max_size``.

    ``basket_items`` must contain distinct (``basket``, ``item``) rows. Infrequent items are pruned
    first, which bounds every basket's size by the input row count / ``min_baskets``. For each
    basket and frequent prefix, each level then keeps only the suffix items that extended the
    prefix's parent to a frequent itemset. No other extension can be frequent (the Apriori
    property), so the result is exact.
    """
    frequent = (
        basket_items.groupBy("item")
        .count()
        .filter(f"count >= {min_baskets}")
        .select("item")
    )
    # Later levels are far larger than the baskets, so AQE must not coalesce these partitions.
    cursors = checkpointed(
        lookup_join(basket_items, frequent, "item", "inner")
        .repartition(shuffle_partitions(basket_items.sparkSession), "basket")
        .groupBy("basket")
        .agg(F.expr("sort_array(collect_list(item)) AS later"))
        .selectExpr("slice(later, 1, 0) AS prefix", "later")
    )
    levels = []
    for size in range(2, max_size + 1):
        cursors = (
            cursors.filter("size(later) > 1")
            .selectExpr("*", "posexplode(later)")
            .selectExpr(
                "array_append(prefix, col) AS prefix",
                "slice(later, pos + 2, size(later)) AS later",
            )
        )
        if size == 2:
            cursors = _repartition_long_cursors(cursors, spread_from)
        level = checkpointed(
            cursors.selectExpr("prefix", "explode(later) AS item")
            .groupBy("prefix", "item")
            .agg(F.count("*").alias("basket_count"))
            .filter(f"basket_count >= {min_baskets}")
        )
        levels.append(
            level.selectExpr("array_append(prefix, item) AS items", "basket_count")
        )
        extensions = level.groupBy("prefix").agg(
            F.collect_list("item").alias("extensions")
        )
        cursors = lookup_join(cursors, extensions, "prefix", "inner").selectExpr(
            "prefix", "array_intersect(later, extensions) AS later"
        )
    return union_all(levels)
