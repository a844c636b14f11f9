"""Build slowly changing dimension (SCD Type 2) validity periods from successive snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.operators.joins import lookup_join
from shopstrata.operators.ranking import number_rows, with_offset_value
from shopstrata.operators.skew import apply_with_skew_handling

_IS_CHANGE = "NOT state <=> previous_state"


def _build_periods_windowed(states: DataFrame, key: str) -> DataFrame:
    window = Window.partitionBy(key).orderBy("valid_from")
    return (
        states.withColumn("previous_state", F.lag("state").over(window))
        .filter(_IS_CHANGE)
        .select(
            *states.columns,
            F.row_number().over(window).alias("version_no"),
            F.lead("valid_from").over(window).alias("valid_to"),
        )
    )


def _build_periods_skewed(states: DataFrame, key: str) -> DataFrame:
    """Build validity periods for hot keys, using range sorts and joins instead of a window."""
    numbered = number_rows(states.distinct(), [key, "valid_from"], "row_no")
    lagged = with_offset_value(
        numbered, key, "row_no", -1, F.expr("state AS previous_state")
    )
    changes = lagged.filter(_IS_CHANGE).select(*states.columns)
    versions = number_rows(changes, [key, "valid_from"], "row_no")
    periods = with_offset_value(
        versions, key, "row_no", 1, F.expr("valid_from AS valid_to")
    )
    first_row_numbers = versions.groupBy(key).agg(F.min("row_no").alias("first_no"))
    return lookup_join(periods, first_row_numbers, key).selectExpr(
        *states.columns, "int(row_no - first_no + 1) AS version_no", "valid_to"
    )


def build_validity_periods(
    snapshots: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return one row per period in which a key's ``tracked_cols`` are unchanged (null-safe).

    Periods are contiguous and numbered by ``version_no``. ``valid_from`` is the period's first
    ``exported_at``; ``valid_to`` is exclusive, and null where ``is_current``. The key must be
    non-null, and snapshots with the same key and timestamp must have the same tracked values.
    """
    periods = apply_with_skew_handling(
        snapshots.select(
            key,
            F.struct(*tracked_cols).alias("state"),
            F.expr("exported_at AS valid_from"),
        ),
        [key],
        whole=lambda states: _build_periods_windowed(states, key),
        split=lambda states: _build_periods_skewed(states, key),
    )
    return periods.selectExpr(
        key,
        "version_no",
        "state.*",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )
