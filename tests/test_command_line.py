"""End-to-end tests from landing files to reports, invoking the CLI as a scheduler would."""

import json
from pathlib import Path

import pytest

from shopstrata.cli import main
from shopstrata.gold import facts
from shopstrata.jobs import BATCH_JOBS
from shopstrata.plans.all_layers import REPORT_TABLE
from shopstrata.runtime import map_concurrently
from shopstrata.shop import Shop
from shopstrata.sources.lakehouse import BRONZE, GOLD, SILVER
from shopstrata.sql_specs import load_sql_specs
from tests.comparison import assert_matches_sql, sorted_rows, sql_rows
from tests.landing_files import write_landing_tables

SQL_SPECS = load_sql_specs()


@pytest.fixture
def shopstrata(lake, tmp_path):
    """Provide a function that runs a CLI command on the test lakehouse and returns its exit code."""
    config_path = tmp_path / "settings.json"
    config_path.write_text(json.dumps({"schema_prefix": lake.config.schema_prefix}))
    return lambda *args: main(
        ["--config", str(config_path), "--root", lake.config.root, *args]
    )


def test_list_command_describes_every_job(capsys):
    assert main(["list"]) == 0
    stdout = capsys.readouterr().out
    assert all(f"job {name}: " in stdout for name in BATCH_JOBS)


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("setup", "root folder"),
        ("--root shop job dim_date --cutoff 2024-01-01", "no cutoff"),
    ],
)
def test_usage_errors_fail_fast(capsys, command, complaint):
    with pytest.raises(SystemExit, match="2"):
        main(command.split())
    assert complaint in capsys.readouterr().err


def test_generated_events_are_ingested_when_other_sources_are_missing(shopstrata, lake):
    assert shopstrata("setup") == 0
    assert shopstrata("generate", "--events", "300") == 0
    assert shopstrata("ingest") == 1
    assert shopstrata("ingest", "--clickstream-only", "--mode", "append") == 0
    assert lake.read(BRONZE, "bronze_clickstream_json").count() == 600
    assert shopstrata("stream", "clickstream_ingest") == 0
    assert lake.read(BRONZE, "bronze_clickstream_stream").count() == 300
    assert shopstrata("job", "session_funnel", "--save-as", "funnel") == 0
    assert lake.read(GOLD, "funnel").count() == 12


def test_quality_checks_and_incremental_updates_run_on_table_directory(
    shopstrata, lake, awkward_tables
):
    table_args = "--tables", awkward_tables
    rules_path = str(Path(__file__).parents[1] / "examples" / "quality_rules.yaml")
    assert (
        shopstrata("check", rules_path, "--max-failure-rate", "0.1", *table_args) == 1
    )
    assert lake.read(SILVER, "dq_rule_metrics").count() == 7
    assert shopstrata("upsert-customers", *table_args) == 0
    assert shopstrata("refresh-order-lines", "2024-11-01", *table_args) == 0
    assert lake.exists(SILVER, "order_lines_by_month")


def test_interrupted_run_resumes_and_outputs_match_sql_specs(
    spark, shopstrata, lake, sample_tables, monkeypatch
):
    write_landing_tables(lake.config, sample_tables)
    original_write_fact = facts.write_fact

    def write_return_fact_or_interrupt(shop, fact):
        if fact is not facts.RETURN:
            raise InterruptedError
        return original_write_fact(shop, fact)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(facts, "write_fact", write_return_fact_or_interrupt)
        shopstrata("run", "nightly")
    all_checks_pass = all(
        check[-1] for check in sql_rows(SQL_SPECS["validate_mart"], sample_tables)
    )
    assert shopstrata("run", "nightly") == (0 if all_checks_pass else 1)

    stage_counts_df = (
        lake.read(GOLD, REPORT_TABLE).groupBy("finished_in", "stage").count()
    )
    assert sorted_rows(stage_counts_df) == [
        *((1, "bronze", 13), (1, "dimensions", 7), (1, "silver", 9)),
        *((2, "facts", 3), (2, "mart", 1), (2, "validation", 1)),
    ]
    for name in ("mart_customer_360", "validate_mart", "dim_product", "dim_date"):
        assert_matches_sql(lake.read(GOLD, name), SQL_SPECS[name], sample_tables)

    def assert_report_matches_sql(name):
        assert_matches_sql(
            BATCH_JOBS[name](spark, Shop(lake)), SQL_SPECS[name], sample_tables
        )

    reports = (
        "session_summary",
        "referrer_attribution",
        "seller_scorecard",
        "retail_rfm_scores",
    )
    map_concurrently(spark, assert_report_matches_sql, reports)
