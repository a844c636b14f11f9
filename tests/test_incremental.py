"""Incremental updates match a full rebuild and do not rewrite unaffected files."""

from datetime import datetime
from pathlib import Path

from shopstrata.incremental import order_lines
from shopstrata.incremental.customers import (
    get_current_customers_table,
    upsert_customers,
)
from shopstrata.sources.lakehouse import SILVER
from shopstrata.sources.schemas import SOURCE_SCHEMAS
from tests.comparison import sorted_rows

JANUARY, FEBRUARY, MARCH, APRIL, MAY = (
    datetime(2024, month, 1) for month in range(1, 6)
)


def test_customer_upsert_handles_late_and_replayed_batches(lake, table):
    def upsert_batch(*records):
        rows = [
            (customer_id, None, None, None, city, None, exported_at)
            for customer_id, city, exported_at in records
        ]
        return upsert_customers(lake, table(SOURCE_SCHEMAS["market_customers"], rows))

    upsert_batch(("user_1", "first", JANUARY))
    recent_batch = [("user_1", "second", MARCH), ("user_1", None, APRIL)]
    upsert_batch(*recent_batch)
    upsert_batch(("user_1", "late", FEBRUARY), ("user_2", "late", FEBRUARY))
    assert upsert_batch(*recent_batch) == 4
    customers_df = get_current_customers_table(lake).read()
    actual_df = customers_df.select("customer_id", "city", "inserted_in", "written_in")
    assert sorted_rows(actual_df) == [("user_1", None, 1, 2), ("user_2", "late", 3, 3)]


def test_refresh_rewrites_only_affected_partitions_and_matches_full_rebuild(
    lake, table
):
    # Order 1 is unchanged, order 2 changes month partition, and order 3 arrives after its line item.
    orders_df = table(
        "order_id int, purchased_at timestamp_ntz, exported_at timestamp_ntz",
        [(1, JANUARY, APRIL), (2, FEBRUARY, APRIL), (2, MARCH, MAY), (3, MARCH, MAY)],
    )
    lines_df = table(
        "order_id int, item_no int, price int, exported_at timestamp_ntz",
        [
            (1, 1, 10, APRIL),
            (2, 1, 20, APRIL),
            (3, 1, 30, APRIL),
            (3, 1, 31, MAY),
            (4, 1, 40, MAY),
        ],
    )

    def read_order_lines():
        return sorted_rows(lake.read(SILVER, order_lines.TABLE))

    def get_january_file_mtimes():
        (partition_dir,) = Path(lake.config.root, SILVER, order_lines.TABLE).glob(
            "*/*=2024-01"
        )
        return {
            (path.name, path.stat().st_mtime_ns) for path in partition_dir.iterdir()
        }

    before_may = "month(exported_at) < 5"
    order_lines.build_order_lines(
        lake, orders_df.filter(before_may), lines_df.filter(before_may)
    )
    original_mtimes = get_january_file_mtimes()
    refreshed_months = order_lines.refresh_order_lines(lake, orders_df, lines_df, MAY)
    assert refreshed_months == ["2024-02", "2024-03", "unknown"]
    refreshed_rows = read_order_lines()

    order_lines.refresh_order_lines(lake, orders_df, lines_df, MAY)
    assert (read_order_lines(), get_january_file_mtimes()) == (
        refreshed_rows,
        original_mtimes,
    )
    order_lines.build_order_lines(lake, orders_df, lines_df)
    assert read_order_lines() == refreshed_rows
