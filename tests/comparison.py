"""Helpers for comparing job results with reference SQL run by DuckDB on the same Parquet tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shopstrata.runtime import map_concurrently
from shopstrata.sources.schemas import OPTIONAL_SCHEMAS, SOURCE_SCHEMAS


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run SQL in DuckDB with every source table in ``folder`` registered as a view."""
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS | OPTIONAL_SCHEMAS:
            if (path := Path(folder, f"{name}.parquet")).exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def sql_rows(sql: str, folder: str) -> list[tuple]:
    return _to_sorted_tuples(run_sql(sql, folder))


def sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted ascending with nulls last."""
    return _to_sorted_tuples(df.toArrow())


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    is_float = [pa.types.is_floating(dtype) for dtype in table.schema.types]
    sort_indices = sorted(range(table.num_columns), key=is_float.__getitem__)
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_indices]
    )


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-12)
    return found == expected


def _column_definitions(table: pa.Table) -> list[str]:
    return [f"{field.name} {field.type}" for field in table.schema]


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    """Assert that the result matches the SQL's column names, types and rows, ignoring row order."""
    found = result.toArrow()
    expected = run_sql(sql, folder)
    assert _column_definitions(found) == _column_definitions(
        expected
    ), f"{_column_definitions(found)} != {_column_definitions(expected)}"
    for row, expected_row in zip(_to_sorted_tuples(found), _to_sorted_tuples(expected)):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{folder}: {row} != {expected_row}"
    assert len(found) == len(
        expected
    ), f"{folder}: {len(found)} rows, not {len(expected)}"


def assert_job_matches_sql(
    spark: SparkSession,
    job: Callable[[SparkSession, str], DataFrame],
    sql: str,
    folders: Iterable[str],
) -> None:
    """Assert that a job matches the SQL on each dataset, running concurrently to save time."""

    def compare(folder: str) -> None:
        assert_matches_sql(job(spark, folder), sql, folder)

    map_concurrently(spark, compare, folders)
