"""Per-column control totals for verifying that a load did not drop or truncate values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.bronze.loads import INGESTED_AT
from shopstrata.functions.measures import sum_counts
from shopstrata.functions.text import quoted_column
from shopstrata.operators.joins import union_all
from shopstrata.sources.lakehouse import BRONZE, Lakehouse


def _column_stats(
    table: str, column_no: int, column_name: str, data_type: str
) -> Column:
    column = quoted_column(column_name)
    if data_type == "string":
        filled_count = F.count_if(column != "")
        char_count = sum_counts(F.length(column))
    else:
        filled_count = F.count(column)
        char_count = F.lit(None).cast("bigint")
    return F.struct(
        F.lit(table),
        F.lit(column_no),
        F.lit(column_name),
        F.count("*"),
        filled_count,
        char_count,
    )


def compute_column_fill_stats(lake: Lakehouse, tables: Iterable[str]) -> DataFrame:
    """Count rows, filled (non-null, non-empty) values and characters per bronze source column."""

    def compute_table_stats(table: str) -> DataFrame:
        df = lake.read(BRONZE, table).drop(INGESTED_AT)
        indexed_columns = enumerate(df.dtypes, start=1)
        stats = [
            _column_stats(table, column_no, *column)
            for column_no, column in indexed_columns
        ]
        return df.select(F.inline(F.array(*stats)))

    return union_all(map(compute_table_stats, tables)).toDF(
        "bronze_table",
        "column_no",
        "column_name",
        "row_count",
        "filled_count",
        "char_count",
    )
