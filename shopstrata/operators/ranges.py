"""Generate contiguous date and integer sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_date_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per day from the earliest to the latest date in ``date_col``."""
    date_range = df.agg(F.sequence(F.min(date_col), F.max(date_col)).alias("days"))
    return date_range.select(F.explode("days").alias(date_col))


def explode_range(
    df: DataFrame, output_col: str, start_expr: str, end_expr: str, chunk: int = 100_000
) -> DataFrame:
    """Repeat each row for every integer from ``start_expr`` to ``end_expr``, inclusive.

    Both bounds are SQL expressions, and the integer is added as ``output_col``. Long ranges are
    chunked and repartitioned so no single array or task holds an entire range.
    """
    chunks = (
        df.withColumn("_last", F.expr(end_expr))
        .filter(f"{start_expr} <= _last")
        .withColumn("_from", F.expr(f"explode(sequence({start_expr}, _last, {chunk}))"))
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
    )
    numbers = F.expr(f"explode(sequence(_from, least(_from + {chunk} - 1, _last)))")
    return chunks.select(*df.columns, numbers.alias(output_col))
