"""Tests for config loading, schema validation and Spark session helpers."""

import json
from pathlib import Path

import pytest

from shopstrata.config import GeneratorSettings, LakehouseConfig, load_config
from shopstrata.runtime import (
    checkpointed,
    map_concurrently,
    session_settings,
    get_shared_folder,
)
from shopstrata.sources.schemas import (
    SchemaError,
    conform_to_schema,
    schema_differences,
)

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"


def test_config_file_overrides_defaults_and_allows_utf8_bom(tmp_path):
    path = tmp_path / "settings.json"
    path.write_text(
        json.dumps({"root": "/a", "generator": {"seed": 3}}), encoding="utf-8-sig"
    )
    assert load_config(str(path)) == LakehouseConfig(
        "/a", generator=GeneratorSettings(seed=3)
    )
    assert load_config(str(path), root="/b/").landing_path("x") == "/b/landing/x"


def test_example_config_matches_default_sources():
    example = load_config(str(EXAMPLES_DIR / "lakehouse.yaml"))
    defaults = LakehouseConfig("/")
    assert (example.marketplace, example.retail) == (
        defaults.marketplace,
        defaults.retail,
    )


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"root": "/a", "landing_zoen": "/b"},
        {"root": "/a", "generator": {"events_per_session_min": 20}},
        {"root": "/a", "generator": {"event_types": []}},
    ],
)
def test_invalid_config_is_rejected(tmp_path, settings):
    path = tmp_path / "settings.json"
    path.write_text(json.dumps(settings))
    with pytest.raises((TypeError, ValueError)):
        load_config(str(path))


def test_schema_differences_and_conformance(table):
    df = table("b string, a int, c int", [("7", 1, 2)])
    assert schema_differences(df.schema, "a int, b bigint, d date") == [
        ("b", "mistyped", "bigint", "string"),
        ("d", "missing", "date", None),
        ("c", "extra", None, "int"),
    ]
    assert conform_to_schema(df, "a int, b bigint").collect() == [(1, 7)]
    with pytest.raises(SchemaError, match="d"):
        conform_to_schema(df, "a int, d date")


def test_session_settings_are_restored_after_exception(spark):
    overrides = {"spark.sql.shuffle.partitions": 99, "spark.shopstrata.trial": "on"}
    original_values = [spark.conf.get(name, None) for name in overrides]
    with pytest.raises(KeyError), session_settings(spark, overrides):
        raise KeyError
    assert [spark.conf.get(name, None) for name in overrides] == original_values


def test_checkpoints_are_written_to_shared_folder(spark):
    assert checkpointed(spark.range(5)).count() == 5
    checkpoint_dir = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    assert checkpoint_dir.startswith(get_shared_folder(spark).removeprefix("file:"))
    assert any(Path(checkpoint_dir).glob("rdd-*/part-*"))


def test_map_concurrently_completes_remaining_actions_after_failure(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda divisor: results.append(6 // divisor), [0, 2, 3])
    assert sorted(results) == [2, 3]
