"""Aggregates and ratios with consistent handling of monetary types and empty groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"


def to_money(expression: str) -> Column:
    """Cast a column or SQL expression to ``MONEY_TYPE``."""
    return F.expr(f"CAST({expression} AS {MONEY_TYPE})")


def total_or_zero(column: Column | str) -> Column:
    """Cast an amount to ``MONEY_TOTAL_TYPE``, replacing null with 0."""
    return F.coalesce(column, F.lit(0)).cast(MONEY_TOTAL_TYPE)


def sum_money(column: Column | str) -> Column:
    """Sum amounts as an exact decimal, returning 0 for empty or all-null input."""
    return total_or_zero(F.sum(column))


def sum_counts(column: Column | str) -> Column:
    """Sum counts, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def has_multiple_values(column_name: str) -> Column:
    """Check whether a group has more than one distinct non-null value in the column.

    Values are compared by 64-bit hash. Aggregating the strings directly would make Spark fall back
    from hash aggregation to sort aggregation.
    """
    hashed = F.when(F.isnotnull(column_name), F.xxhash64(column_name))
    return ~F.min(hashed).eqNullSafe(F.max(hashed))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null on division by zero. Decimals would lose precision."""
    numerator, denominator = (
        F.col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
