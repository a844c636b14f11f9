"""A skew-tolerant as-of join that avoids a per-key Cartesian product."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.operators.joins import union_all
from shopstrata.operators.ranking import with_range_id
from shopstrata.operators.skew import apply_with_skew_handling


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    *,
    forward: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Left join each row to the nearest right row in time with the same key.

    The match is the latest right row at or before ``left_time``; with ``forward`` it is the
    earliest at or after it, and ``strict`` excludes equal timestamps. Ties resolve to the greatest
    right row, compared column by column (the smallest with ``forward``). Null keys and timestamps
    never match.

    Both sides are unioned into one timeline per key, and a window fills in the nearest match. Hot
    keys are range-partitioned, with each range seeded by the best match from the preceding ranges.
    """
    value_cols = [
        right_time,
        *(name for name in right.columns if name not in (*keys, right_time)),
    ]
    match_agg, sort_fn = (
        (F.min, F.desc_nulls_first) if forward else (F.max, F.asc_nulls_first)
    )
    probes = left.withColumns({"_at": F.col(left_time), "_is_probe": F.lit(True)})
    candidates = right.dropna(subset=[*keys, right_time]).select(
        *keys,
        F.col(right_time).alias("_at"),
        F.struct(*value_cols).alias("_match"),
        F.lit(False).alias("_is_probe"),
    )
    order_by = [sort_fn("_at"), F.desc("_is_probe") if strict else F.asc("_is_probe")]

    def fill_matches(timeline: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        matched = timeline.withColumn(
            "_match", match_agg("_match").over(running_window)
        )
        return matched.filter("_is_probe").select(*left.columns, "_match.*")

    def fill_matches_by_range(timeline: DataFrame) -> DataFrame:
        sides = [
            timeline.filter("_is_probe"),
            timeline.filter("NOT _is_probe").distinct(),
        ]
        # The hash lets range boundaries split left rows that have the same timestamp.
        ranges = with_range_id(
            union_all(sides), [*keys, *order_by, F.xxhash64(*left.columns)]
        )
        range_window = Window.partitionBy(*keys).orderBy("_range")
        preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
        # Seed rows have a null timestamp, so they sort first within their range.
        seeds = (
            ranges.groupBy(*keys, "_range")
            .agg(match_agg("_match").alias("_match"))
            .withColumn("_match", match_agg("_match").over(preceding_window))
        )
        return fill_matches(union_all([ranges, seeds]), *keys, "_range")

    return apply_with_skew_handling(
        union_all([probes, candidates]),
        keys,
        whole=lambda timeline: fill_matches(timeline, *keys),
        split=fill_matches_by_range,
    )
