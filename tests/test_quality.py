"""Tests for data quality rules, volume alerts, and silver and gold layer validation."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopstrata.gold.mart import MART_TABLE
from shopstrata.gold.validation import check_mart, validate_mart
from shopstrata.quality import rules
from shopstrata.quality.volumes import detect_volume_anomalies
from shopstrata.runtime import checkpointed
from shopstrata.shop import FolderShop
from shopstrata.silver.tables import build_silver_layer, silver_clickstream
from shopstrata.sources.lakehouse import GOLD, SILVER
from shopstrata.sources.schemas import SchemaError
from shopstrata.sql_specs import load_sql_specs
from tests.awkward_tables import write_tables
from tests.comparison import sorted_rows, sql_rows

QUALITY_RULES = [
    rules.NotNull("present", "lines", "code"),
    rules.Unique("unique", "lines", "code"),
    rules.InRange("range", "lines", "low", 1, 5),
    rules.AcceptedValues("accepted", "lines", "code", ["A1", "a"]),
    rules.Pattern("pattern", "lines", "code", "[A-Z][0-9]"),
    rules.Referential("known", "lines", "code", "codes", ["name"]),
    rules.CrossColumn("ordered", "lines", ["low", "high"], "low <= high"),
]


@pytest.fixture
def read(table):
    lines = [
        (1, "A1", 1, 1),
        (2, None, None, 1),
        (3, "a", 6, 2),
        (4, "a", 5, 9),
        (5, "B2\n", 0, 1),
    ]
    tables = {
        "lines": table("id int, code string, low int, high int", lines),
        "codes": table("name string", zip(["A1", "A1", "a", None])),
    }
    return tables.__getitem__


def test_flag_rows_lists_failed_rules_per_row(read):
    flagged_df = rules.flag_rows("lines", QUALITY_RULES, read).select(
        "id", "dq_flags", "failed_count"
    )
    assert sorted_rows(flagged_df) == [
        (1, "", 0),
        (2, "present", 1),
        (3, "unique,range,pattern,ordered", 4),
        (4, "unique,pattern", 2),
        (5, "range,accepted,pattern,known", 4),
    ]


def test_rule_metrics_count_only_applicable_rows(read):
    assert sorted_rows(rules.measure_rules(QUALITY_RULES, read).drop("table_name")) == [
        ("accepted", 4, 1, 0.25),
        ("known", 4, 1, 0.25),
        ("ordered", 4, 1, 0.25),
        ("pattern", 4, 3, 0.75),
        ("present", 5, 1, 0.2),
        ("range", 4, 2, 0.5),
        ("unique", 4, 2, 0.5),
    ]


def test_duplicate_rule_names_are_rejected(read):
    with pytest.raises(ValueError, match="name of its own"):
        rules.flag_rows("lines", QUALITY_RULES * 2, read)


def test_example_file_covers_every_rule_type():
    loaded_rules = rules.load_rules(
        str(Path(__file__).parents[1] / "examples" / "quality_rules.yaml")
    )
    assert list(map(type, loaded_rules)) == list(rules.RULE_KINDS.values())


def test_missing_high_and_low_volumes_raise_one_alert_each(table):
    volumes = [100] * 30 + [0, 100, 200, 30] + [100] * 14
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(len(volumes))]
    arrivals = [
        ("orders", day) for day, volume in zip(days, volumes) for _ in range(volume)
    ]
    status_df = detect_volume_anomalies(
        table("source_name string, arrival_date date", arrivals)
    )
    alerts_df = status_df.filter("status NOT IN ('normal', 'no_history')").select(
        "arrival_date", "status"
    )
    assert sorted_rows(alerts_df) == [
        (days[30], "missing"),
        (days[32], "high"),
        (days[33], "low"),
    ]


@pytest.mark.parametrize(("as_of", "silent_days"), [(None, 50), (date(2024, 4, 9), 60)])
def test_stale_source_is_flagged_missing_every_day(table, as_of, silent_days):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(100)]
    arrivals = [("small", day) for day in days[:40] * 16] + [("other", days[89])]
    status_df = detect_volume_anomalies(
        table("source_name string, arrival_date date", arrivals), as_of
    )
    missing_df = status_df.filter("status = 'missing'").drop("row_count", "status")
    assert sorted_rows(missing_df) == [
        ("small", day, 16) for day in days[40 : 40 + silent_days]
    ]


def test_silver_rejects_source_with_missing_column(spark, tmp_path):
    folder = write_tables(tmp_path, {})
    sellers_path = tmp_path / "market_sellers.parquet"
    pq.write_table(pq.read_table(sellers_path).drop_columns("city"), sellers_path)
    with pytest.raises(SchemaError, match="market_sellers lacks the column city"):
        build_silver_layer(spark, folder)


def test_rejected_events_are_quarantined_with_reason(spark, lake, awkward_tables):
    silver_clickstream(spark, FolderShop(awkward_tables, lake))
    rejected_df = lake.read(SILVER, "silver_clickstream_quarantine").select(
        "event_id", "reason"
    )
    assert sorted_rows(rejected_df.distinct()) == sql_rows(
        f"""SELECT event_id, if(user_id IS NULL, 'missing_user', 'unreadable_time')
            FROM ({load_sql_specs()["typed_events"]}) WHERE user_id IS NULL OR event_at IS NULL""",
        awkward_tables,
    )


def test_validation_detects_corrupted_gold_tables(spark, lake, awkward_tables):
    def get_failed_checks(checks_df):
        return {check.check_name for check in checks_df.collect() if not check.passed}

    shop = FolderShop(awkward_tables, lake)
    baseline_failures = get_failed_checks(validate_mart(spark, shop))
    assert baseline_failures == {"null_state_code", "unknown_customer_lines"}

    mart_df = lake.read(GOLD, MART_TABLE)
    sellers_df = lake.read(GOLD, "dim_seller")
    lake.write(GOLD, MART_TABLE, checkpointed(mart_df.union(mart_df)))
    lake.write(
        GOLD, "dim_seller", checkpointed(sellers_df.filter(F.isnull("seller_id")))
    )
    new_failures = {
        "mart_rows",
        "net_spend",
        "return_count",
        "session_count",
        "dangling_keys",
    }
    assert get_failed_checks(check_mart(shop)) == baseline_failures | new_failures
