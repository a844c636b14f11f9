"""Shared fixtures for the Spark session and source tables."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from shopstrata.config import LakehouseConfig
from shopstrata.operators.skew import MIN_HOT_ROWS_SETTING
from shopstrata.runtime import build_session, session_settings, create_small_dataframe
from shopstrata.sources.lakehouse import Lakehouse
from tests.awkward_tables import generate_edge_case_rows, write_tables

TEST_SETTINGS = {
    "spark.driver.memory": "6g",
    # Tests run many small plans, so the optimizing JIT compiler isn't worth its overhead.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.shuffle.partitions": "4",
    "spark.default.parallelism": "4",
    # Results must not depend on the session time zone, so run the tests in one that observes DST.
    "spark.sql.session.timeZone": "America/New_York",
    # Exercise hot-key handling on the most frequent keys, even in small test tables.
    MIN_HOT_ROWS_SETTING: "0",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


def _tables_path(scale: str) -> str:
    if not (folder := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(folder, scale))


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return _tables_path("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    """Return the path to tables large enough to evaluate a model or an estimate."""
    return _tables_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory, spark) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory, spark) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def table_sets(sample_tables, awkward_tables, empty_tables) -> list[str]:
    return [sample_tables, awkward_tables, empty_tables]


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a multi-partition DataFrame from a DDL schema and rows."""
    return lambda ddl, rows: create_small_dataframe(spark, rows, ddl)


@pytest.fixture
def partitions_stay_apart(spark):
    """Disable AQE partition coalescing so that tests exercise partition boundaries."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        yield


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    """Create an empty lakehouse with a unique schema prefix."""
    prefix = f"test_{uuid.uuid4().hex[:12]}_"
    return Lakehouse(
        spark, LakehouseConfig(str(tmp_path / "lake"), schema_prefix=prefix)
    )
