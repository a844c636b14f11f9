"""Tests for lakehouse tables, batch appends and merges, including failure recovery and replay."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from shopstrata.config import SchemaNames
from shopstrata.runtime import session_settings
from shopstrata.sources import files
from shopstrata.sources.batch_tables import BatchTable, latest_per_key
from shopstrata.sources.lakehouse import GOLD, Lakehouse
from tests.comparison import sorted_rows

ORDERS_SCHEMA = "key int, state string, exported_at int"
SALES_SCHEMA = "sale int, month string"


def reopen_with_new_schemas(lake: Lakehouse) -> Lakehouse:
    """Reopen the same storage under unregistered schema names to simulate a new session."""
    new_schema_prefix = f"{lake.config.schema_prefix}again_"
    return Lakehouse(lake.spark, replace(lake.config, schema_prefix=new_schema_prefix))


def make_df_failing_on_last_row(spark):
    return spark.range(0, 5000, numPartitions=2).selectExpr(
        "int(id) AS key",
        "IF(id = 4999, raise_error('stop'), 'paid') AS state",
        "2 AS exported_at",
    )


def test_set_up_is_idempotent(spark, lake):
    lake = Lakehouse(spark, replace(lake.config, schemas=SchemaNames(gold="serving")))
    lake.set_up()
    names = [
        row.name.removeprefix(lake.config.schema_prefix)
        for row in lake.set_up().collect()
    ]
    assert names == ["bronze", "silver", "serving"]
    assert Path(lake.config.landing_path()).is_dir()


def test_new_catalog_discovers_existing_tables_and_partitions(spark, lake, table):
    rows = [(1, "2024-01"), (2, "2024-02")]
    assert (
        lake.write(GOLD, "sales", table(SALES_SCHEMA, rows), partition_by="month").rows
        == 2
    )
    reopened = reopen_with_new_schemas(lake)
    assert sorted_rows(reopened.read(GOLD, "sales")) == rows
    assert sorted_rows(spark.table(reopened.table_name(GOLD, "sales"))) == rows
    with pytest.raises(LookupError):
        reopened.read(GOLD, "absent")


def test_compression_defaults_to_zstd_unless_session_overrides_it(spark, lake):
    lake = Lakehouse(
        spark, replace(Lakehouse.scratch(spark).config, root=lake.config.root)
    )

    def get_codecs() -> set[str]:
        footers = map(pq.read_metadata, Path(lake.config.root).rglob("*.parquet"))
        return {footer.row_group(0).column(0).compression for footer in footers}

    lake.write(GOLD, "numbers", spark.range(100))
    assert get_codecs() == {"ZSTD"}
    lake.rewrite(GOLD, "numbers", spark.range(50))
    assert get_codecs() == {"ZSTD"}
    with session_settings(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        lake.write(GOLD, "numbers", spark.range(100))
    assert get_codecs() == {"SNAPPY"}


def test_catalog_table_reflects_each_overwrite_and_append(spark, lake):
    counts = []
    for num_rows, mode in ((3, "overwrite"), (2, "append"), (1, "overwrite")):
        Lakehouse(spark, lake.config).write(
            GOLD, "numbers", spark.range(num_rows), mode=mode
        )
        counts.append(spark.table(lake.table_name(GOLD, "numbers")).count())
    assert counts == [3, 5, 1]


@pytest.mark.parametrize("mode", ["overwrite", "append"])
def test_failed_write_preserves_existing_rows(spark, lake, table, mode):
    with pytest.raises(PySparkException):
        lake.write(GOLD, "orders", make_df_failing_on_last_row(spark), mode=mode)
    assert not lake.exists(GOLD, "orders")
    lake.write(GOLD, "orders", table(ORDERS_SCHEMA, [(1, "new", 1)]))
    with pytest.raises(PySparkException):
        lake.write(GOLD, "orders", make_df_failing_on_last_row(spark), mode=mode)
    assert sorted_rows(spark.table(lake.table_name(GOLD, "orders"))) == [(1, "new", 1)]
    assert sorted_rows(reopen_with_new_schemas(lake).read(GOLD, "orders")) == [
        (1, "new", 1)
    ]


def test_roots_with_same_schema_names_are_isolated(spark, lake, tmp_path):
    other_lake = Lakehouse(spark, replace(lake.config, root=str(tmp_path / "other")))
    lake.write(GOLD, "numbers", spark.range(3))
    assert not other_lake.exists(GOLD, "numbers")
    other_lake.write(GOLD, "numbers", spark.range(7))
    assert [
        lakehouse.read(GOLD, "numbers").count() for lakehouse in (lake, other_lake)
    ] == [3, 7]
    assert spark.table(lake.table_name(GOLD, "numbers")).count() == 3


def test_cleanup_only_removes_versions_written_by_current_run(spark, lake, monkeypatch):
    lake.write(GOLD, "numbers", spark.range(1))
    previous_run_path = lake.data_path(GOLD, "numbers")
    monkeypatch.setattr(files, "_made_by_this_run", set())
    lake.write(GOLD, "numbers", spark.range(2))
    lake.write(GOLD, "numbers", spark.range(3))
    assert lake.superseded_folders(GOLD) == [previous_run_path]


@pytest.mark.parametrize("finished_writes", [0, 1, 2, 3])
def test_interrupted_partition_rewrite_is_atomic(
    lake, table, monkeypatch, finished_writes
):
    before = [(1, "a"), (2, "b"), (3, None)]
    after = [(1, "a"), (2, "c"), (3, None)]
    lake.write(GOLD, "sales", table(SALES_SCHEMA, before), partition_by="month")
    original_save = DataFrameWriter.save
    completed_saves = []

    def save_then_interrupt(*args, **kwargs):
        if len(completed_saves) < finished_writes:
            completed_saves.append(original_save(*args, **kwargs))
        if len(completed_saves) == finished_writes:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "save", save_then_interrupt)
        lake.rewrite(GOLD, "sales", table(SALES_SCHEMA, [(2, "c")]), ["b", "c"])
    expected = after if finished_writes > 1 else before
    assert sorted_rows(reopen_with_new_schemas(lake).read(GOLD, "sales")) == expected
    lake.write(GOLD, "sales", table(SALES_SCHEMA, [(4, "b")]), mode="append")
    assert sorted_rows(lake.read(GOLD, "sales")) == [*expected, (4, "b")]


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path, table):
    orders = BatchTable(spark, str(tmp_path), ORDERS_SCHEMA)
    orders.append(1, table(ORDERS_SCHEMA, [(1, "new", 1)]))
    orders.append(1, table(ORDERS_SCHEMA, [(99, "replayed", 1)]))
    with pytest.raises(PySparkException):
        orders.append(2, make_df_failing_on_last_row(spark))
    assert (sorted_rows(orders.read()), orders.last_number()) == ([(1, "new", 1)], 1)
    orders.append(2, table(ORDERS_SCHEMA, [(2, "new", 1)]))
    assert orders.read().count() == 2
    with pytest.raises(ValueError, match="can't follow"):
        orders.append(0, table(ORDERS_SCHEMA, []))


def test_merge_keeps_latest_records_across_compactions(spark, tmp_path, table):
    merge = latest_per_key("key", "exported_at")
    orders = BatchTable(spark, str(tmp_path), ORDERS_SCHEMA, merge, fold_at=2)
    batches = [
        [],
        [(1, "new", 5), (2, "new", 5)],
        [(1, None, 6), (2, "late", 4)],
        [(3, "new", 1)],
    ]
    for batch_id, rows in enumerate(batches):
        orders.append(batch_id, table(ORDERS_SCHEMA, rows))
    assert sorted_rows(orders.read()) == [(1, None, 6), (2, "new", 5), (3, "new", 1)]
    assert sorted_rows(orders.read(since=3)) == [(3, "new", 1)]


def test_small_batches_are_compacted_without_reading_large_file(spark, tmp_path):
    def make_exports(start: int, end: int):
        keys_df = spark.range(start, end, numPartitions=1)
        return keys_df.selectExpr(
            "int(id) AS key", "uuid() AS state", f"{end} AS exported_at"
        )

    orders = BatchTable(
        spark, str(tmp_path), ORDERS_SCHEMA, latest_per_key("key", "exported_at")
    )
    orders.append(0, make_exports(1000, 21_000))
    (large_file,) = tmp_path.glob("data-*/*.parquet")
    original_bytes = large_file.read_bytes()
    # Corrupt the large file so that any attempt to read it fails.
    large_file.write_bytes(bytes(len(original_bytes)))
    for batch_id in range(1, 101):
        orders.append(batch_id, make_exports(batch_id, batch_id + 2))
        assert len(list(tmp_path.glob("data-*"))) <= 20
    large_file.write_bytes(original_bytes)
    assert orders.read().count() == 20_101
