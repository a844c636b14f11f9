"""Build data quality flags from named conditions. A null condition is treated as false."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _build_flag_columns(conditions: dict[str, Column | str]) -> list[Column]:
    return [
        F.when(F.expr(condition) if isinstance(condition, str) else condition, name)
        for name, condition in conditions.items()
    ]


def all_flags(**conditions: Column | str) -> Column:
    """Return the comma-separated names of all true conditions, in argument order."""
    return F.concat_ws(",", *_build_flag_columns(conditions))


def first_flag(**conditions: Column | str) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return F.coalesce(*_build_flag_columns(conditions))


def is_not_one_of(column_name: str, values: Iterable[str]) -> Column:
    """Check whether the column is null or not in ``values``."""
    return ~F.col(column_name).isin(*values).eqNullSafe(True)
