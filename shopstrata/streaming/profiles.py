"""Live user profiles, updated from every event regardless of how late it arrives.

All state is in Spark's keyed state store, so a batch updates only the users it contains. Cart state
is keyed by user and product, since a single value per user would grow unbounded for shared
accounts. A profile stores only the open item count, updated incrementally from each batch's deltas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstrata.operators.joins import union_all
from shopstrata.runtime import checkpointed
from shopstrata.silver.clickstream import clean_events
from shopstrata.sources.batch_tables import BatchTable, latest_per_key
from shopstrata.sources.lakehouse import GOLD, Lakehouse
from shopstrata.streaming.events import read_event_stream
from shopstrata.streaming.queries import Pace, for_each_batch

_PROFILES_TABLE_NAME = "live_profiles"
_PROFILE_SCHEMA = """
    user_id string, first_seen_at timestamp_ntz, last_seen_at timestamp_ntz,
    last_purchase_at timestamp_ntz, last_viewed_product string, open_cart_items bigint,
    batch_no bigint
"""

# Chained stateful operators can drop late rows, but without a watermark no row is late.
_CHAINED_STATEFUL_SETTINGS = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": False
}

# State never expires, so keep it off-heap in RocksDB unless the caller has configured a provider.
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def _profile_table(lake: Lakehouse) -> BatchTable:
    path = lake.table_path(GOLD, _PROFILES_TABLE_NAME)
    return BatchTable(
        lake.spark, path, _PROFILE_SCHEMA, latest_per_key("user_id", "batch_no")
    )


def read_profiles(lake: Lakehouse, changed_since: int = 0) -> DataFrame:
    """Read the current profiles changed in batch ``changed_since`` or later (all by default)."""
    profiles = _profile_table(lake).read(changed_since)
    return profiles.filter(F.col("batch_no") >= changed_since).drop("batch_no")


def _cart_changes(events: DataFrame) -> DataFrame:
    """Emit ``user_id`` and ``count_change`` whenever a product enters or leaves a user's cart.

    An aggregation emits an item's current state but not its previous one, so each update gets an
    increasing ``version``. Consecutive updates in the same state share a ``stay`` key: the last
    version in the opposite state. Deduplicating on that key leaves one row per state transition.
    """
    item_key = ["user_id", "product_id"]
    return (
        events.filter(
            "product_id IS NOT NULL AND event_type IN ('add_to_cart', 'purchase')"
        )
        .withColumn("in_cart", F.expr("event_type = 'add_to_cart'"))
        .groupBy(item_key)
        .agg(
            F.expr("max((event_at, event_id, in_cart)) AS latest"),
            F.expr("count(*) AS version"),
        )
        .groupBy(item_key)
        .agg(
            F.expr("max(IF(latest.in_cart, version, 0)) AS last_in"),
            F.expr("max(IF(latest.in_cart, 0, version)) AS last_out"),
        )
        .filter("last_in > 0")
        .withColumn("stay", F.least("last_in", "last_out"))
        .dropDuplicates([*item_key, "stay"])
        .selectExpr("user_id", "IF(last_in > last_out, 1, -1) AS count_change")
    )


def changed_profiles(events: DataFrame) -> DataFrame:
    """Aggregate cleaned events, emitting the profiles changed by each batch in update mode.

    Each min/max value records the timestamp of the batch that first produced it, so a batch
    containing only duplicate events emits no changes.
    """
    batch_timestamp = "unix_micros(current_timestamp())"
    is_purchase = "event_type = 'purchase'"
    is_view = "event_type = 'page_view' AND product_id IS NOT NULL"
    aggregates = (
        "min((event_at, batch)) FILTER (WHERE event_at IS NOT NULL) AS first",
        "max((event_at, -batch AS age)) AS last",
        f"max((event_at, -batch AS age)) FILTER (WHERE {is_purchase}) AS purchase",
        f"max((event_at, event_id, product_id, -batch AS age)) FILTER (WHERE {is_view}) AS view",
        "zeroifnull(sum(count_change)) AS open_cart_items",
        "max(batch) FILTER (WHERE count_change <> 0) AS cart_batch",
    )
    return (
        union_all([events, _cart_changes(events)])
        .withColumn("batch", F.expr(batch_timestamp))
        .groupBy("user_id")
        .agg(*map(F.expr, aggregates))
        .filter(
            f"{batch_timestamp} <= greatest(first.batch, -last.age, -purchase.age, -view.age, cart_batch)"
        )
        .selectExpr(
            "user_id",
            "first.event_at AS first_seen_at",
            "last.event_at AS last_seen_at",
            "purchase.event_at AS last_purchase_at",
            "view.product_id AS last_viewed_product",
            "open_cart_items",
        )
    )


def start_profiles(lake: Lakehouse, pace: Pace = Pace()) -> StreamingQuery:
    """Stream events from the landing folder and write the profiles changed by each batch."""

    def write_batch(updates: DataFrame, batch_no: int) -> None:
        # Materialize even a replayed batch, since computing it is what updates the state store.
        materialized = checkpointed(updates)
        _profile_table(lake).append(
            batch_no, materialized.withColumn("batch_no", F.lit(batch_no))
        )

    events = clean_events(
        read_event_stream(lake, pace).withColumnRenamed("timestamp", "event_time")
    )
    provider = pace.settings.get(_STATE_STORE_SETTING) or lake.spark.conf.get(
        _STATE_STORE_SETTING, _ROCKSDB_PROVIDER
    )
    settings = {**_CHAINED_STATEFUL_SETTINGS, _STATE_STORE_SETTING: provider}
    return for_each_batch(
        lake,
        _PROFILES_TABLE_NAME,
        changed_profiles(events),
        write_batch,
        pace,
        settings,
    )
