"""Helpers to avoid re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_filter_pushdown(expression: Column) -> Column:
    """Wrap an expression so that downstream filters reuse its result instead of recomputing it.

    Spark inlines a column's expression into every filter that it pushes below the projection.
    Filters on a generator's output are not pushed down, and this generator yields exactly one row
    per input row. Only one such column is allowed per select.
    """
    return F.explode(F.array(expression))
