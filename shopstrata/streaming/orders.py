"""Streaming upserts into the current orders table from CSV exports that may arrive out of order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shopstrata.silver.orders import clean_orders
from shopstrata.sources.batch_tables import BatchTable, latest_per_key
from shopstrata.sources.csv_files import read_options
from shopstrata.sources.lakehouse import SILVER, Lakehouse
from shopstrata.sources.schemas import SOURCE_SCHEMAS
from shopstrata.streaming.queries import Pace, create_file_stream_reader, for_each_batch

ORDER_EXPORTS_FOLDER = "streams/orders"

_TABLE = "current_orders"


def current_orders(lake: Lakehouse) -> BatchTable:
    """Return the table of each order's latest cleaned record and earliest export time."""
    schema = f"{SOURCE_SCHEMAS['market_orders']}, first_exported_at timestamp_ntz"
    merge = latest_per_key("order_id", "exported_at", least=["first_exported_at"])
    return BatchTable(lake.spark, lake.table_path(SILVER, _TABLE), schema, merge)


def merge_orders(lake: Lakehouse, exports: DataFrame, batch_no: int) -> None:
    """Upsert one batch. The merge is order-independent, so late rows and duplicates are safe."""
    current_orders(lake).append(batch_no, clean_orders(exports))


def start_order_upsert(lake: Lakehouse, pace: Pace = Pace()) -> StreamingQuery:
    """Upsert order exports as they land. The query fails if one violates the declared schema."""
    exports = (
        create_file_stream_reader(lake.spark, SOURCE_SCHEMAS["market_orders"], pace)
        .options(**read_options(keep_empty_text=True))
        .csv(
            lake.config.landing_path(ORDER_EXPORTS_FOLDER),
            mode="FAILFAST",
            enforceSchema=False,
        )
    )
    return for_each_batch(lake, _TABLE, exports, partial(merge_orders, lake), pace)
