"""Attribute web purchases to referring sites over a one-week lookback window.

Joining each purchase to its touches is quadratic for a high-volume user, and so is Spark's sliding
window. Instead, each weekly total is computed as the difference of two running totals, and each
touch is credited from the purchases in the following week.

For skewed users, events are pre-aggregated to one row per second and partitioned into overlapping
periods. This caps each window partition at two weeks' worth of seconds, regardless of event volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstrata.functions.measures import sum_counts
from shopstrata.functions.text import url_host
from shopstrata.functions.times import WEEK_SECS, epoch_seconds
from shopstrata.operators.joins import lookup_join
from shopstrata.operators.skew import apply_with_skew_handling
from shopstrata.runtime import checkpointed
from shopstrata.shop import Shop, open_shop

DIRECT_HOST = "(direct)"

_CREDIT_COLUMNS = ("first_touch", "last_touch", "linear_credit")


def _with_attribution_credit(
    counts: DataFrame, partition_cols: Sequence[str], lookback_secs: int
) -> DataFrame:
    """Add attribution credit to rows with ``touches`` and ``purchases`` counts at a ``second``.

    Rows with touches get first-touch, last-touch and per-touch linear credit. Rows without touches
    are kept only if their purchases have no touch in the lookback window, and get the full credit.
    """
    time_window = Window.partitionBy(*partition_cols).orderBy("second")
    event_window = Window.partitionBy(*partition_cols).orderBy("second", "event_id")

    def running_sum(name: str, offset_secs: int) -> Column:
        frame = time_window.rangeBetween(Window.unboundedPreceding, offset_secs)
        return F.coalesce(F.sum(name).over(frame), F.lit(0))

    # A touch covers the purchases numbered (bought_before, bought_by_end]. It is the first touch
    # for those the previous touch doesn't cover, and the last touch for those before the next one.
    start = F.col("bought_before")
    end = F.col("bought_by_end")
    is_touch = F.col("touches") > 0
    credit_exprs = {
        "first_touch": end
        - F.greatest(start, F.lag(F.when(is_touch, end)).over(event_window)),
        "last_touch": F.least(end, F.lead(start).over(event_window)) - start,
        "linear_credit": F.col("shares_ahead"),
    }
    return (
        counts.withColumn(
            "seen",
            running_sum("touches", 0) - running_sum("touches", -lookback_secs - 1),
        )
        .withColumn("share", F.try_divide("purchases", "seen"))
        .withColumns(
            {
                "bought_before": running_sum("purchases", -1),
                "bought_by_end": running_sum("purchases", lookback_secs),
                "shares_ahead": running_sum("share", lookback_secs)
                - running_sum("share", -1),
            }
        )
        .filter("touches > 0 OR seen = 0")
        .withColumns(
            {
                name: F.when(is_touch, credit_exprs[name]).otherwise(F.col("purchases"))
                for name in credit_exprs
            }
        )
    )


def _attribute_by_event(events: DataFrame, lookback_secs: int) -> DataFrame:
    event_window = Window.partitionBy("user_id").orderBy("second", "event_id")
    with_previous_id = events.withColumn(
        "previous_id", F.lag("event_id").over(event_window)
    )
    deduplicated = with_previous_id.filter("NOT previous_id <=> event_id")
    return _with_attribution_credit(deduplicated, ["user_id"], lookback_secs).select(
        "host", *_CREDIT_COLUMNS
    )


def _attribute_by_second(events: DataFrame, lookback_secs: int) -> DataFrame:
    """Compute credit per user and second, then allocate it to that second's referring hosts."""
    keys = ["user_id", "second"]
    agg_exprs = (
        F.sum("touches").alias("touches"),
        F.sum("purchases").alias("purchases"),
        F.expr("min(event_id) FILTER (WHERE touches > 0) AS event_id"),
        F.expr("max(last_id) FILTER (WHERE touches > 0) AS last_id"),
    )
    deduplicated = events.distinct().withColumn("last_id", F.col("event_id"))
    per_host = checkpointed(deduplicated.groupBy(*keys, "host").agg(*agg_exprs))
    # Purchases count only in their own period. Touches are also replicated into the next period.
    per_period = (
        per_host.groupBy(*keys)
        .agg(*agg_exprs)
        .withColumn(
            "carried", F.expr("explode(IF(touches > 0, array(0, 1), array(0)))")
        )
        .withColumn("period", F.expr(f"floor(second / {lookback_secs}) + carried"))
        .withColumn("purchases", F.expr("purchases * (1 - carried)"))
    )
    per_second = (
        _with_attribution_credit(per_period, ["user_id", "period"], lookback_secs)
        .groupBy(*keys, F.expr("event_id AS opener"), F.expr("last_id AS closer"))
        .agg(*(F.sum(name).alias(name) for name in _CREDIT_COLUMNS))
    )
    return lookup_join(per_host, per_second, keys, "inner").selectExpr(
        "host",
        "IF(event_id <=> opener, first_touch, 0) AS first_touch",
        "IF(last_id <=> closer, last_touch, 0) AS last_touch",
        "IF(opener IS NULL, 1, touches) * linear_credit AS linear_credit",
    )


def attribute_purchases(
    raw_events: DataFrame, lookback_secs: int = WEEK_SECS
) -> DataFrame:
    """Return first-touch, last-touch and linear credit for each referring host with any credit.

    Each column sums to the distinct purchase count. Purchases with no touch go to ``DIRECT_HOST``.
    """
    events = (
        raw_events.filter("referrer IS NOT NULL OR event_type = 'purchase'")
        .withColumns(
            {"host": url_host("referrer"), "second": epoch_seconds("event_at")}
        )
        .selectExpr(
            "user_id",
            "second",
            "event_id",
            "host",
            "bigint(host IS NOT NULL) AS touches",
            "bigint(event_type <=> 'purchase') AS purchases",
        )
    )
    credits = apply_with_skew_handling(
        events,
        ["user_id"],
        whole=lambda df: _attribute_by_event(df, lookback_secs),
        split=lambda df: _attribute_by_second(df, lookback_secs),
    )
    return (
        credits.filter("linear_credit > 0 OR first_touch > 0 OR last_touch > 0")
        .fillna(DIRECT_HOST, "host")
        .groupBy("host")
        .agg(*(sum_counts(name).alias(name) for name in _CREDIT_COLUMNS))
    )


def referrer_attribution(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Attribute purchases to referring sites using first-touch, last-touch and linear models."""
    return attribute_purchases(
        open_shop(spark, source).deliveries("event_type", "referrer")
    )
