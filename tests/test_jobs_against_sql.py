"""Every job with a ``.sql`` spec of the same name matches that query's result in DuckDB."""

import pytest

from shopstrata.jobs import BATCH_JOBS
from shopstrata.sql_specs import load_sql_specs
from tests.comparison import assert_job_matches_sql

SQL_SPECS = load_sql_specs()


@pytest.mark.parametrize("name", [name for name in BATCH_JOBS if name in SQL_SPECS])
def test_job_matches_sql_spec_on_sample_edge_case_and_empty_tables(
    spark, table_sets, name
):
    assert_job_matches_sql(spark, BATCH_JOBS[name], SQL_SPECS[name], table_sets)
