"""Reconciliation of the stored customer mart against the stored facts and dimensions."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.functions.keys import UNKNOWN_KEY
from shopstrata.functions.measures import MONEY_TOTAL_TYPE, sum_money
from shopstrata.gold.dimensions import CUSTOMER, PRODUCT, SELLER, write_dimension
from shopstrata.gold.facts import ACTIVITY, FACTS, ORDER_LINE, RETURN, write_fact
from shopstrata.gold.mart import MART_TABLE, write_mart
from shopstrata.operators.joins import flag_key_exists, union_all
from shopstrata.runtime import map_concurrently
from shopstrata.shop import Shop, open_shop
from shopstrata.sources.lakehouse import GOLD

VALIDATION_TABLE = "validate_mart"

_REFERENCED_DIMENSIONS = (CUSTOMER, PRODUCT, SELLER)


class Check(NamedTuple):
    """A comparison of two SQL expressions over the control totals.

    Passes if ``actual`` equals ``expected`` or, when ``is_limit`` is set, doesn't exceed it.
    """

    name: str
    expected: str
    actual: str
    is_limit: bool = False


CHECKS = (
    Check("mart_rows", "source_customers", "mart_rows"),
    Check("mart_keys", "source_customers", "mart_keys"),
    Check("net_spend", "fact_spend", "mart_spend"),
    Check("return_count", "fact_returns", "mart_returns"),
    Check("session_count", "fact_sessions", "mart_sessions"),
    Check("dangling_keys", "0", "dangling_lines"),
    Check("null_state_code", "mart_rows * 5 DIV 100", "stateless_rows", is_limit=True),
    Check(
        "unknown_customer_lines", "fact_lines DIV 100", "anonymous_lines", is_limit=True
    ),
)


def _with_foreign_key_flags(
    lines: DataFrame, dimensions: dict[str, DataFrame]
) -> DataFrame:
    """Add a ``has_<key>`` flag for each foreign key, true if it exists in its dimension.

    Distinct keys are checked first, so lines are shuffled only on columns with orphaned keys.
    """
    flagged = lines
    for key, dimension in dimensions.items():
        if lines.select(key).distinct().join(dimension, key, "anti").isEmpty():
            flagged = flagged.withColumn(f"has_{key}", F.lit(True))
        else:
            flagged = flag_key_exists(flagged, dimension, key, f"has_{key}")
    return flagged


def _compute_control_totals(shop: Shop) -> DataFrame:
    """Return a single row with all control totals used by the checks."""
    read_gold = partial(shop.lake.read, GOLD)
    is_known_customer = f"customer_key <> '{UNKNOWN_KEY}'"
    dimensions = {dim.key: read_gold(dim.table) for dim in _REFERENCED_DIMENSIONS}
    lines = _with_foreign_key_flags(read_gold(ORDER_LINE.table), dimensions)
    all_keys_exist = " AND ".join(f"has_{dim.key}" for dim in _REFERENCED_DIMENSIONS)
    customers = shop.raw("market_customers")
    table_totals = union_all(
        [
            customers.selectExpr("count(DISTINCT customer_id) AS source_customers"),
            read_gold(MART_TABLE).selectExpr(
                "count(*) AS mart_rows",
                "count(DISTINCT customer_id) AS mart_keys",
                "sum(net_spend) AS mart_spend",
                "sum(return_count) AS mart_returns",
                "sum(session_count) AS mart_sessions",
                "count_if(state_code IS NULL) AS stateless_rows",
            ),
            lines.selectExpr(
                "count(*) AS fact_lines",
                f"sum(net_amount) FILTER (WHERE {is_known_customer}) AS fact_spend",
                f"count_if(NOT {is_known_customer}) AS anonymous_lines",
                f"count_if(NOT ({all_keys_exist})) AS dangling_lines",
            ),
            read_gold(RETURN.table)
            .filter(is_known_customer)
            .selectExpr("count(*) AS fact_returns"),
            read_gold(ACTIVITY.table)
            .filter(is_known_customer)
            .selectExpr("sum(sessions_started) AS fact_sessions"),
        ]
    )
    return table_totals.select(
        *(sum_money(name).alias(name) for name in table_totals.columns)
    )


def check_mart(shop: Shop) -> DataFrame:
    """Run all checks on the stored gold tables without failing fast, and write the results."""
    results = [
        F.struct(
            F.lit(check.name).alias("check_name"),
            F.expr(f"CAST({check.expected} AS {MONEY_TOTAL_TYPE}) AS expected"),
            F.expr(f"{check.actual} AS actual"),
            F.expr(
                f"{check.actual} {'<=' if check.is_limit else '='} {check.expected} AS passed"
            ),
        )
        for check in CHECKS
    ]
    shop.build(
        GOLD,
        VALIDATION_TABLE,
        lambda: _compute_control_totals(shop).select(F.inline(F.array(*results))),
    )
    return shop.lake.read(GOLD, VALIDATION_TABLE)


def validate_mart(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Rebuild stale gold tables, then check the mart's counts, keys, totals and null thresholds."""
    shop = open_shop(spark, source)
    dim_builders = {
        dim.table: partial(write_dimension, shop, dim) for dim in _REFERENCED_DIMENSIONS
    }
    fact_builders = {fact.table: partial(write_fact, shop, fact) for fact in FACTS}
    for builders in (
        dim_builders,
        {MART_TABLE: partial(write_mart, shop), **fact_builders},
    ):
        rebuilds = [
            build for table, build in builders.items() if not shop.is_fresh(GOLD, table)
        ]
        map_concurrently(spark, lambda build: build(), rebuilds)
    return check_mart(shop)
