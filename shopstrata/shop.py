"""Data access layer that gives jobs one interface to the shop's data, regardless of storage.

Every job takes ``(spark, source)``. If ``source`` is a ``Shop``, the job reads the bronze and
silver tables of its lakehouse and writes there. If it is a path, the job reads a directory of raw
Parquet tables, cleans what it needs on the fly and writes to a new scratch lakehouse.

A stored table is used only if it is fresh, i.e. built from the current load of each of its sources.
Otherwise the data is recomputed from the raw sources, so results never mix old and new loads.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.bronze.loads import INGESTED_AT
from shopstrata.lineage import SOURCES_BY_TABLE
from shopstrata.operators.joins import union_all
from shopstrata.operators.sessions import over_sessions
from shopstrata.operators.skew import Transform
from shopstrata.runtime import create_small_dataframe
from shopstrata.silver.clickstream import clean_events
from shopstrata.silver.orders import clean_order_lines, clean_orders
from shopstrata.silver.parties import clean_customers, clean_sellers
from shopstrata.silver.products import clean_products
from shopstrata.silver.retail import clean_retail_lines
from shopstrata.silver.reviews import clean_order_reviews, clean_product_reviews
from shopstrata.sources.json_lines import EXTRA_KEYS_COLUMN
from shopstrata.sources.lakehouse import BRONZE, SILVER, Lakehouse, WriteResult
from shopstrata.sources.schemas import (
    OPTIONAL_SCHEMAS,
    SOURCE_SCHEMAS,
    conform_to_schema,
)

log = logging.getLogger(__name__)

_SILVER_EVENTS = "silver_clickstream"

_CLEANSERS = {
    "clickstream": clean_events,
    "market_customers": clean_customers,
    "market_sellers": clean_sellers,
    "market_orders": clean_orders,
    "market_order_items": clean_order_lines,
    "market_reviews": clean_order_reviews,
    "retail_lines": clean_retail_lines,
    "review_feed": clean_product_reviews,
}


class Shop:
    """A shop whose raw sources are the bronze tables of ``lake``."""

    def __init__(self, lake: Lakehouse):
        self.lake = lake

    def bronze_tables(self, source: str) -> list[str]:
        config = self.lake.config
        if source == "retail_lines":
            return [sheet.table for sheet in config.retail.sources.values()]
        feed_configs = {
            "clickstream": config.clickstream,
            "review_feed": config.reviews,
        }
        return [{**config.marketplace.sources, **feed_configs}[source].table]

    def as_stored(self, source: str) -> DataFrame:
        """Read a raw source with its declared column names, without casting the stored types."""
        tables = self.bronze_tables(source)
        dfs = [
            self.lake.read(BRONZE, table).drop(INGESTED_AT, EXTRA_KEYS_COLUMN)
            for table in tables
        ]
        if source == "clickstream":
            return dfs[0].withColumnRenamed("timestamp", "event_time")
        if source == "review_feed":
            return dfs[0].select("line_no", "raw_line")
        if source == "retail_lines":
            sheets = union_all(
                sheet.withColumn("sheet_name", F.lit(name))
                for name, sheet in zip(self.lake.config.retail.sources, dfs)
            )
            return sheets.withColumnRenamed("customer_id", "customer_no")
        return dfs[0]

    def load_id(self, source: str) -> str:
        """Return an identifier that changes whenever the raw source's data changes."""
        states = (
            self.lake.state(BRONZE, table) for table in self.bronze_tables(source)
        )
        return " ".join(state.load_id for state in states if state)

    def is_fresh(self, layer: str, table: str) -> bool:
        """Return whether the table exists and no source has been reloaded since it was built."""
        state = self.lake.state(layer, table)
        return state is not None and all(
            self.load_id(source) == load_id
            for source, load_id in state.built_from.items()
        )

    def build(
        self, layer: str, table: str, build_fn: Callable[[], DataFrame], **options
    ) -> WriteResult:
        """Overwrite a derived table with ``build_fn()`` and record the load IDs of its sources."""
        load_ids = {source: self.load_id(source) for source in SOURCES_BY_TABLE[table]}
        return self.lake.write(layer, table, build_fn(), built_from=load_ids, **options)

    def export_lake(self) -> Lakehouse:
        """Return a lakehouse whose landing zone can hold exports without overwriting inputs."""
        export_dir = f"{self.lake.config.root.rstrip('/')}/exports"
        return Lakehouse(
            self.lake.spark, replace(self.lake.config, landing_zone=export_dir)
        )

    def raw(self, source: str) -> DataFrame:
        """Read a source with its declared schema, including duplicates and superseded versions."""
        return conform_to_schema(self.as_stored(source), SOURCE_SCHEMAS[source])

    def optional(self, source: str) -> DataFrame:
        """Read the optional table ``bronze_<source>``, or return an empty DataFrame if missing."""
        table = f"bronze_{source}"
        schema = OPTIONAL_SCHEMAS[source]
        if self.lake.exists(BRONZE, table):
            return conform_to_schema(self.lake.read(BRONZE, table), schema)
        return create_small_dataframe(self.lake.spark, [], schema)

    def cleanse(self, source: str) -> DataFrame:
        """Recompute a source's cleaned rows from its raw data."""
        if source == "market_products":
            return clean_products(self.raw(source), self.raw("category_translation"))
        return _CLEANSERS[source](self.raw(source))

    def _silver(self, table: str, source: str) -> DataFrame:
        if self.is_fresh(SILVER, table):
            return self.lake.read(SILVER, table)
        if self.lake.exists(SILVER, table):
            log.warning("%s is behind its sources, so they are cleansed afresh", table)
        return self.cleanse(source)

    def customers(self) -> DataFrame:
        return self._silver("silver_customers", "market_customers")

    def sellers(self) -> DataFrame:
        return self._silver("silver_sellers", "market_sellers")

    def products(self) -> DataFrame:
        return self._silver("silver_products", "market_products")

    def orders(self) -> DataFrame:
        return self._silver("silver_orders", "market_orders")

    def order_lines(self) -> DataFrame:
        return self._silver("silver_order_items", "market_order_items")

    def order_reviews(self) -> DataFrame:
        return self._silver("silver_order_reviews", "market_reviews")

    def retail_lines(self) -> DataFrame:
        return self._silver("silver_retail_lines", "retail_lines")

    def deliveries(self, *columns: str) -> DataFrame:
        """Return ``event_id``, ``user_id``, ``event_at`` and ``columns`` for valid web events.

        The result may contain duplicates. This avoids a shuffle for jobs that deduplicate
        downstream or are unaffected by duplicates.
        """
        events = self._silver(_SILVER_EVENTS, "clickstream")
        return events.select("event_id", "user_id", "event_at", *columns)

    def events(self, *columns: str) -> DataFrame:
        """Return ``deliveries`` with duplicate events removed."""
        events = self.deliveries(*columns)
        return events if self.is_fresh(SILVER, _SILVER_EVENTS) else events.distinct()

    def over_sessions(self, transform: Transform, *columns: str) -> DataFrame:
        """Apply ``transform`` to sessionized ``events``. It must process users independently.

        Sessions are keyed by ``user_id`` and ``session_start``, and are recomputed unless the
        silver table is fresh.
        """
        if self.is_fresh(SILVER, _SILVER_EVENTS):
            return transform(self.deliveries("session_start", *columns))
        return over_sessions(
            self.deliveries(*columns), transform, counted=self.raw("clickstream")
        )


class FolderShop(Shop):
    """A shop whose raw sources are the Parquet tables ``<folder>/<source>.parquet``."""

    def __init__(self, folder: str, lake: Lakehouse):
        super().__init__(lake)
        self.folder = folder.rstrip("/")

    def as_stored(self, source: str) -> DataFrame:
        return self.lake.spark.read.parquet(f"{self.folder}/{source}.parquet")

    def raw(self, source: str) -> DataFrame:
        reader = self.lake.spark.read.schema(SOURCE_SCHEMAS[source])
        return reader.parquet(f"{self.folder}/{source}.parquet")

    def optional(self, source: str) -> DataFrame:
        if self.load_id(source):
            return conform_to_schema(self.as_stored(source), OPTIONAL_SCHEMAS[source])
        return super().optional(source)

    def load_id(self, source: str) -> str:
        return self.lake.files.signature(f"{self.folder}/{source}.parquet")

    def export_lake(self) -> Lakehouse:
        return self.lake


def open_shop(spark: SparkSession, source: str | Shop) -> Shop:
    """Return a ``Shop`` as is, or open a path as a ``FolderShop`` with a new scratch lakehouse."""
    if isinstance(source, Shop):
        return source
    return FolderShop(str(source), Lakehouse.scratch(spark))
