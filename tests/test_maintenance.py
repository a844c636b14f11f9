"""Tests for table refresh, compaction and data erasure. All rows are synthetic."""

from datetime import datetime
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

from shopstrata.analytics.visits import session_summary
from shopstrata.bronze.loads import load_rows, get_quarantine_table_name
from shopstrata.gold.dimensions import DIMENSIONS
from shopstrata.lineage import SOURCES_BY_TABLE
from shopstrata.maintenance import compaction
from shopstrata.maintenance.compaction import compact_table, file_sizes
from shopstrata.maintenance.retention import erase_dormant_customers
from shopstrata.plans.refresh import refresh_stale_tables
from shopstrata.runtime import map_concurrently
from shopstrata.shop import FolderShop, Shop
from shopstrata.silver.tables import SILVER_TABLES, silver_clickstream
from shopstrata.sources import files
from shopstrata.sources.lakehouse import BRONZE, Lakehouse
from shopstrata.sources.schemas import SOURCE_SCHEMAS
from tests.awkward_tables import write_tables
from tests.comparison import sorted_rows
from tests.hand_made import build_source_rows
from tests.stage_metrics import count_shuffled_rows

OLD = datetime(2024, 6, 30)
CUTOFF = datetime(2024, 7, 1)


def load(lake: Lakehouse, table, source: str, *records: dict) -> None:
    source_df = table(SOURCE_SCHEMAS[source], build_source_rows(source, records))
    landing_df = source_df.withColumnRenamed("event_time", "timestamp")
    load_rows(lake, *Shop(lake).bronze_tables(source), landing_df)


def test_report_does_not_read_stale_silver_table(spark, lake, table):
    events = [
        {"event_id": u, "user_id": u, "event_time": "2024-01-01T00:00:00"}
        for u in "abc"
    ]
    load(lake, table, "clickstream", events[0])
    silver_clickstream(spark, Shop(lake))
    load(lake, table, "clickstream", *events)
    assert session_summary(spark, Shop(lake)).count() == 3


def test_refresh_rebuilds_only_tables_downstream_of_changed_source(
    lake, tmp_path, table
):
    shop = FolderShop(write_tables(tmp_path, {}), lake)
    assert len(refresh_stale_tables(shop)) == 21
    sellers_df = table(
        SOURCE_SCHEMAS["market_sellers"], [(1, None, None, None, None, OLD)]
    )
    sellers_df.write.parquet(str(tmp_path / "market_sellers.parquet"), mode="overwrite")
    expected = ["silver_sellers", "dim_seller", "fact_order_line", "validate_mart"]
    assert refresh_stale_tables(shop) == expected
    assert refresh_stale_tables(shop) == []


def test_declared_lineage_covers_silver_and_dimension_inputs(lake, empty_tables):
    for spec in SILVER_TABLES:
        assert {spec.source, *spec.related} <= set(SOURCES_BY_TABLE[spec.name])
    for dimension in DIMENSIONS:
        paths = dimension.members(FolderShop(empty_tables, lake)).inputFiles()
        assert {Path(path).stem for path in paths} <= set(
            SOURCES_BY_TABLE[dimension.table]
        )


@pytest.mark.parametrize("partition_by", ["month", None])
def test_compaction_rewrites_files_and_preserves_rows(
    spark, lake, monkeypatch, partition_by
):
    def make_events(start: int, end: int, month_expr: str, num_partitions: int):
        ids_df = spark.range(start, end, numPartitions=num_partitions)
        return ids_df.selectExpr(
            "id", "sha2(string(id), 256) AS text", f"string({month_expr}) AS month"
        )

    events_df = make_events(0, 3000, "'a b/+'", 30).union(make_events(0, 9, "NULL", 3))
    events_df = events_df.union(make_events(0, 5, "'tidy'", 1)).union(
        make_events(0, 3000, "'one large file'", 1)
    )
    lake.write(
        BRONZE, "events", events_df, partition_by=partition_by, layout=lambda df: df
    )
    monkeypatch.setattr(files, "_made_by_this_run", set())
    expected = sorted_rows(events_df)
    original_state = lake.state(BRONZE, "events")
    target_bytes = 60_000

    rewritten = compact_table(lake, BRONZE, "events", target_bytes)
    assert len(rewritten) == (3 if partition_by else 1) and "tidy" not in rewritten
    assert sorted_rows(lake.read(BRONZE, "events")) == expected
    assert (
        lake.state(BRONZE, "events") == original_state
        and lake.superseded_folders(BRONZE) == []
    )
    for stats in file_sizes(lake, BRONZE, "events").collect():
        assert (
            stats.files <= 1 + 2 * stats.bytes / target_bytes
            and stats.largest <= 2 * target_bytes
        )
    assert compact_table(lake, BRONZE, "events", target_bytes) == []


def write_small_files(spark, lake: Lakehouse) -> list[tuple]:
    ids_df = spark.range(6000, numPartitions=12)
    events_df = ids_df.selectExpr(
        "id", "sha2(string(id), 256) AS text", "nullif(id % 2, 0) AS month"
    )
    lake.write(BRONZE, "events", events_df, partition_by="month", layout=lambda df: df)
    return sorted_rows(events_df)


def test_small_files_are_compacted_without_shuffling_data_rows(spark, lake):
    expected = write_small_files(spark, lake)
    target_bytes = 80_000
    original_conf = spark.conf.getAll
    assert (
        count_shuffled_rows(
            spark, lambda: compact_table(lake, BRONZE, "events", target_bytes)
        )
        < 200
    )
    assert (
        sorted_rows(lake.read(BRONZE, "events")) == expected
        and spark.conf.getAll == original_conf
    )
    for stats in file_sizes(lake, BRONZE, "events").collect():
        assert (
            1 < stats.files <= 1 + 2 * stats.bytes / target_bytes
            and stats.largest <= target_bytes
        )


@pytest.mark.parametrize("finished_writes", [1, 2, 4])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, lake, monkeypatch, finished_writes
):
    expected = write_small_files(spark, lake)
    original_save = DataFrameWriter.save
    save_results = []
    monkeypatch.setattr(compaction, "_PARTITIONS_PER_REWRITE", 1)

    def save_then_interrupt(*args, **kwargs):
        save_results.append(original_save(*args, **kwargs))
        if len(save_results) == finished_writes:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "save", save_then_interrupt)
        compact_table(lake, BRONZE, "events")
    assert sorted_rows(lake.read(BRONZE, "events")) == expected
    compact_table(lake, BRONZE, "events")
    assert sorted_rows(lake.read(BRONZE, "events")) == expected
    assert len(list(Path(lake.config.root).rglob("*.parquet"))) == 2


def test_interrupted_erasure_resumes_and_purges_dormant_customer_data(
    spark, lake, table, monkeypatch
):
    export_times = {"sleeper": OLD, "browser": OLD, "newcomer": CUTOFF}
    lines = ['{"user_id": "sleeper"}', '"sleeper", cut', '{"user_id": "browser"}']
    sources = {
        "market_customers": [
            {"customer_id": customer_id, "exported_at": ts}
            for customer_id, ts in export_times.items()
        ],
        "market_orders": [
            {"order_id": order_id, "customer_id": customer_id, "exported_at": OLD}
            for order_id, customer_id in enumerate(["sleeper", "browser", "stranger"])
        ],
        "market_reviews": [
            {"order_id": 0, "review_message": "words of the sleeper"},
            {"order_id": 0},
            {"order_id": 1, "review_title": "stays"},
        ],
        "clickstream": [
            {"user_id": "sleeper", "received_at": OLD},
            {"user_id": "browser", "received_at": CUTOFF},
            {"received_at": OLD},
        ],
        "review_feed": [
            {"line_no": line_no, "raw_line": line} for line_no, line in enumerate(lines)
        ],
    }
    map_concurrently(
        spark, lambda source: load(lake, table, source, *sources[source]), sources
    )
    load_rows(
        lake,
        get_quarantine_table_name(lake.config.reviews.table),
        table("raw_line string", zip(lines)),
    )
    monkeypatch.setattr(files, "_made_by_this_run", set())
    original_rewrite = Lakehouse.rewrite

    def interrupt_orders_rewrite(self, layer, name, rows):
        if name == "bronze_orders_csv":
            raise InterruptedError
        original_rewrite(self, layer, name, rows)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Lakehouse, "rewrite", interrupt_orders_rewrite)
        erase_dormant_customers(lake, CUTOFF)
    assert sorted_rows(erase_dormant_customers(lake, CUTOFF)) == [
        ("clickstream", 2, 2, 0, 0),
        ("market_customers", 3, 2, 0, 1),
        ("market_orders", 3, 3, 1, 1),
        ("market_reviews", 3, 3, 0, 0),
        ("review_feed", 1, 1, 0, 0),
    ]
    paths = Path(lake.config.root).rglob("*.parquet")
    stored_data = str([duckdb.read_parquet(str(path)).fetchall() for path in paths])
    assert (
        "sleeper" not in stored_data
        and "stranger" in stored_data
        and "stays" in stored_data
    )
