"""Exact quantile scores without a global sort.

``ntile`` and ``percentile_disc`` both move all values into one task. This module instead builds a
histogram with narrow logarithmic bins, then sorts only the few bins that contain a cut point.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.functions.measures import MONEY_TOTAL_TYPE

# A bin is 0.1% wide, so all of decimal(38,2) fits into fewer than 170,000 bins.
_BIN_EXPR = "floor(signum(value) * log1p(abs(value)) * 1000)"


def quantile_cuts(
    df: DataFrame, measures: Sequence[str], parts: int
) -> dict[str, list[Decimal]]:
    """Return each measure's exact cut points at quantiles 1/parts, 2/parts, and so on.

    A cut point is the smallest value with at least that fraction of values at or below it. Measures
    must be counts or amounts. Nulls are ignored; a measure with no values has no cut points.
    """
    counts = (
        df.select(*(F.col(name).cast(MONEY_TOTAL_TYPE) for name in measures))
        .unpivot([], list(measures), "measure", "value")
        .filter("value IS NOT NULL")
        .groupBy("measure", "value")
        .agg(F.count("*").alias("value_rows"))
        .withColumn("bin", F.expr(_BIN_EXPR))
    )
    measure_window = Window.partitionBy("measure")
    bins_with_cuts = (
        counts.groupBy("measure", "bin")
        .agg(F.sum("value_rows").alias("bin_rows"))
        .withColumn(
            "below",
            F.sum("bin_rows").over(measure_window.orderBy("bin")) - F.col("bin_rows"),
        )
        .withColumn("total", F.sum("bin_rows").over(measure_window))
        .filter(f"below * {parts} DIV total < (below + bin_rows) * {parts} DIV total")
    )
    bin_window = Window.partitionBy("measure", "bin").orderBy("value")
    cut_aggs = [
        F.expr(f"min(value) FILTER (WHERE at_or_below * {parts} >= {part} * total)")
        for part in range(1, parts)
    ]
    # At most ``parts`` bins per measure are broadcast.
    cut_points = (
        counts.join(F.broadcast(bins_with_cuts), ["measure", "bin"])
        .withColumn(
            "at_or_below", F.col("below") + F.sum("value_rows").over(bin_window)
        )
        .groupBy("measure")
        .agg(F.array(*cut_aggs))
    )
    return {name: [] for name in measures} | dict(cut_points.collect())


def with_rfm_scores(
    customers: DataFrame, recency: str, frequency: str, monetary: str
) -> DataFrame:
    """Add ``r_score``, ``f_score`` and ``m_score``: each measure's quintile, 5 being best.

    Customers with null recency are excluded from scoring and from the cut points. Equal values get
    equal scores. ``customers`` is read twice, so it should be materialized or checkpointed.
    """
    is_scored = F.isnotnull(recency)
    cuts = quantile_cuts(
        customers.filter(is_scored), [recency, frequency, monetary], parts=5
    )

    def score_quintile(measure: str) -> Column:
        above_cut_flags = ((F.col(measure) > cut).cast("int") for cut in cuts[measure])
        return F.when(is_scored, sum(above_cut_flags, F.lit(1)))

    return customers.withColumns(
        {
            "r_score": 6 - score_quintile(recency),
            "f_score": score_quintile(frequency),
            "m_score": score_quintile(monetary),
        }
    )
