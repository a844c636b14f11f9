"""Lakehouse configuration: storage locations, source definitions and data generator settings."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, is_dataclass, replace
from pathlib import Path
from typing import Any

from shopstrata.sources.schemas import EVENT_TYPES, RETAIL_EXPORT_SCHEMA, SOURCE_SCHEMAS


@dataclass(frozen=True)
class CsvSource:
    """A CSV source and its target bronze table.

    ``schema`` is a DDL string; column types are inferred if it is omitted. ``path`` is relative to
    the group's folder and applies to groups that aren't discovered by listing. ``multiline`` lets
    quoted fields span lines, but each file must then be read by a single task. When it is disabled,
    files are splittable across tasks and the lines of multiline records are quarantined.
    """

    table: str
    schema: str | None = None
    path: str | None = None
    multiline: bool = True


@dataclass(frozen=True)
class CsvGroup:
    """CSV sources that share a landing zone folder, keyed by source name."""

    subpath: str
    sources: Mapping[str, CsvSource]


@dataclass(frozen=True)
class ReviewFeedSource:
    """Source settings for the JSON Lines product review feed.

    A ``numbered`` feed wraps each line as ``{"line_no": ..., "raw_line": ...}``; otherwise lines
    are numbered by their position in the files. ``max_records`` limits the number of records
    written to the landing zone.
    """

    subpath: str = "reviews/product_reviews.jsonl"
    table: str = "bronze_review_feed"
    numbered: bool = False
    max_records: int | None = 100_000


@dataclass(frozen=True)
class ClickstreamSource:
    """Source settings for the JSON Lines clickstream events."""

    subpath: str = "clickstream"
    table: str = "bronze_clickstream_json"


@dataclass(frozen=True)
class SchemaNames:
    """The catalog schema name for each layer."""

    bronze: str = "bronze"
    silver: str = "silver"
    gold: str = "gold"


@dataclass(frozen=True)
class GeneratorSettings:
    """Synthetic clickstream settings. Output is deterministic for the same settings."""

    num_events: int = 1_000_000
    event_types: Sequence[str] = EVENT_TYPES
    num_users: int = 10_000
    num_products: int = 500
    num_sessions: int = 5_000
    events_per_session_min: int = 3
    events_per_session_max: int = 12
    batch_size: int = 50_000
    seed: int = 42

    def __post_init__(self) -> None:
        if not self.event_types:
            raise ValueError("event_types must name at least one type")
        if not 1 <= self.events_per_session_min <= self.events_per_session_max:
            raise ValueError("session lengths must satisfy 1 <= min <= max")
        if min(self.num_users, self.num_products, self.batch_size) < 1:
            raise ValueError("num_users, num_products and batch_size must be positive")
        if min(self.num_events, self.num_sessions) < 0:
            raise ValueError("num_events and num_sessions must not be negative")


# Maps each marketplace folder to its bronze table.
MARKETPLACE_TABLES = {
    "market_orders": "bronze_orders_csv",
    "market_order_items": "bronze_order_items_csv",
    "market_products": "bronze_products_csv",
    "market_customers": "bronze_customers_csv",
    "market_sellers": "bronze_sellers_csv",
    "market_reviews": "bronze_reviews_csv",
    "market_geolocation": "bronze_geolocation_csv",
    "market_payments": "bronze_order_payments_csv",
    "category_translation": "bronze_product_category_translation_csv",
}

# Marketplace sources that contain only IDs, codes, amounts and timestamps.
_SOURCES_WITHOUT_FREE_TEXT = ("market_orders", "market_order_items", "market_payments")


def _default_marketplace() -> CsvGroup:
    sources = {
        name: CsvSource(
            table,
            SOURCE_SCHEMAS[name],
            multiline=name not in _SOURCES_WITHOUT_FREE_TEXT,
        )
        for name, table in MARKETPLACE_TABLES.items()
    }
    return CsvGroup("marketplace", sources)


def _default_retail() -> CsvGroup:
    sources = {
        f"year_{years}": CsvSource(
            f"bronze_retail_{years}", RETAIL_EXPORT_SCHEMA, f"folder=Year_{years}"
        )
        for years in ("2009_2010", "2010_2011")
    }
    return CsvGroup("retail", sources)


@dataclass(frozen=True)
class LakehouseConfig:
    """Top-level pipeline configuration. Only ``root`` is required.

    Tables are stored under ``<root>/<layer>/<table>`` and named
    ``<catalog>.<schema_prefix><schema>.<table>``. The landing zone and the checkpoint folder
    default to subfolders of ``root``. Batch jobs compress Parquet tables with
    ``default_codec`` unless a codec is set on the Spark session.
    """

    root: str
    landing_zone: str | None = None
    checkpoint_folder: str | None = None
    catalog: str = "spark_catalog"
    schema_prefix: str = ""
    schemas: SchemaNames = SchemaNames()
    table_format: str = "parquet"
    keep_empty_text: bool = False
    marketplace: CsvGroup = field(default_factory=_default_marketplace)
    retail: CsvGroup = field(default_factory=_default_retail)
    reviews: ReviewFeedSource = ReviewFeedSource()
    clickstream: ClickstreamSource = ClickstreamSource()
    generator: GeneratorSettings = GeneratorSettings()
    default_codec: str = "snappy"

    def landing_path(self, *parts: str) -> str:
        return _join_path(self.landing_zone or _join_path(self.root, "landing"), *parts)

    def checkpoint_path(self, *parts: str) -> str:
        return _join_path(
            self.checkpoint_folder or _join_path(self.root, "checkpoints"), *parts
        )


def _join_path(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])


def parse_settings(text: str, path: str) -> Any:
    """Parse settings as JSON or YAML (requires PyYAML), ignoring a leading byte-order mark."""
    text = text.removeprefix("\N{BYTE ORDER MARK}")
    if path.endswith(".json"):
        return json.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise RuntimeError(
            f"Reading {path} needs PyYAML; a .json file doesn't."
        ) from error
    return yaml.safe_load(text)


def read_settings(path: str) -> Any:
    return parse_settings(Path(path).read_text(encoding="utf-8"), path)


def build_config(settings: Mapping[str, Any]) -> LakehouseConfig:
    """Build a config by merging ``settings`` over the defaults. Unknown keys raise an error."""
    if "root" not in settings:
        raise ValueError("The lakehouse needs a root folder.")
    defaults, settings = LakehouseConfig(settings["root"]), dict(settings)
    for name in [
        name for name in settings if is_dataclass(getattr(defaults, name, None))
    ]:
        section = dict(settings[name])
        if "sources" in section:
            section["sources"] = {
                key: CsvSource(**options) for key, options in section["sources"].items()
            }
        settings[name] = replace(getattr(defaults, name), **section)
    return replace(defaults, **settings)


def load_config(path: str | None = None, *, root: str | None = None) -> LakehouseConfig:
    """Load the config from an optional settings file. ``root`` overrides the file's value."""
    settings = (read_settings(path) if path else None) or {}
    return build_config({**settings, "root": root} if root else settings)
