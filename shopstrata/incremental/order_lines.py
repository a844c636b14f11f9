"""Current order lines partitioned by purchase month, refreshed by rewriting affected partitions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.measures import sum_money
from shopstrata.functions.text import coalesce_unknown
from shopstrata.functions.times import month_label, timestamp_ntz_literal
from shopstrata.operators.joins import lookup_join, flag_key_exists, union_all
from shopstrata.operators.versions import get_latest_records
from shopstrata.runtime import checkpointed
from shopstrata.sources.lakehouse import SILVER, Lakehouse

TABLE = "order_lines_by_month"
MONTH = "purchase_month"

_LINE_KEY = ["order_id", "item_no"]


def _get_latest_order_lines(
    order_exports: DataFrame, line_exports: DataFrame
) -> DataFrame:
    orders = get_latest_records(order_exports, "order_id").select(
        "order_id", "purchased_at"
    )
    return lookup_join(
        get_latest_records(line_exports, *_LINE_KEY), orders, "order_id"
    ).select(
        *line_exports.columns,
        coalesce_unknown(month_label("purchased_at")).alias(MONTH),
    )


def build_order_lines(
    lake: Lakehouse, order_exports: DataFrame, line_exports: DataFrame
) -> None:
    """Run a full load. Lines without a purchase date go to the 'unknown' partition."""
    lake.write(
        SILVER,
        TABLE,
        _get_latest_order_lines(order_exports, line_exports),
        partition_by=MONTH,
    )


def _flag_affected_lines(
    existing: DataFrame, new_orders: DataFrame, new_lines: DataFrame
) -> DataFrame:
    new_keys = new_lines.select(
        *_LINE_KEY, F.lit(True).alias("has_new_version")
    ).distinct()
    return (
        flag_key_exists(existing, new_orders, "order_id", "has_new_order")
        .join(new_keys, _LINE_KEY, "left")
        .selectExpr(
            *existing.columns,
            "has_new_order OR has_new_version IS NOT NULL AS is_touched",
        )
    )


def refresh_order_lines(
    lake: Lakehouse, order_exports: DataFrame, line_exports: DataFrame, since: datetime
) -> list[str]:
    """Apply rows exported at or after ``since`` and return the months that were rewritten.

    A line is affected if it or its order has such a row. Partitions containing an affected line,
    before or after the refresh, are overwritten in one step; all other files are unchanged.
    Earlier line exports aren't read, but ``order_exports`` must include every order that a new
    line may reference.
    """
    is_new = F.col("exported_at") >= timestamp_ntz_literal(since)
    new_lines = line_exports.filter(is_new)
    existing = _flag_affected_lines(
        lake.read(SILVER, TABLE), order_exports.filter(is_new), new_lines
    )
    stale_lines = checkpointed(existing.filter("is_touched").drop("is_touched"))

    line_versions = stale_lines.drop(MONTH).unionByName(new_lines)
    order_ids = line_versions.select("order_id").distinct()
    affected_orders = lookup_join(order_exports, order_ids, "order_id", "left_semi")
    updated_lines = checkpointed(
        _get_latest_order_lines(affected_orders, line_versions)
    )

    affected_months = stale_lines.unionByName(updated_lines).select(MONTH).distinct()
    months = sorted(row[MONTH] for row in affected_months.collect())
    if months:
        unchanged_lines = existing.filter(
            F.col(MONTH).isin(months) & ~F.col("is_touched")
        ).drop("is_touched")
        lake.rewrite(SILVER, TABLE, unchanged_lines.unionByName(updated_lines), months)
    return months


def _compute_monthly_totals(lake: Lakehouse, suffix: str) -> DataFrame:
    return (
        lake.read(SILVER, TABLE)
        .groupBy(MONTH)
        .agg(
            F.count("*").alias(f"lines_{suffix}"),
            F.expr("sum(price - coalesce(discount, 0))").alias(f"net_{suffix}"),
        )
    )


def refresh_with_report(
    lake: Lakehouse, order_exports: DataFrame, line_exports: DataFrame, since: datetime
) -> DataFrame:
    """Refresh the table and compare each month's line count and net amount before and after."""
    totals_before = checkpointed(_compute_monthly_totals(lake, "before"))
    rewritten_months = refresh_order_lines(lake, order_exports, line_exports, since)
    return (
        union_all([totals_before, _compute_monthly_totals(lake, "after")])
        .groupBy(MONTH)
        .agg(
            *(
                F.sum(F.zeroifnull(name)).alias(name)
                for name in ("lines_before", "lines_after")
            ),
            *(sum_money(name).alias(name) for name in ("net_before", "net_after")),
        )
        .withColumn("rewritten", F.col(MONTH).isin(rewritten_months))
    )
