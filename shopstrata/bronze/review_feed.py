"""Ingest the JSON Lines review feed into bronze: one column per declared key, a map for the rest.

The table schema is fixed regardless of the feed's contents, and each line is parsed once.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shopstrata.bronze.loads import (
    LoadResult,
    load_rows,
    get_quarantine_table_name,
    write_quarantine,
)
from shopstrata.functions.json_values import (
    json_boolean,
    json_integer,
    json_number,
    json_type,
)
from shopstrata.functions.text import is_blank_line
from shopstrata.operators.joins import union_all
from shopstrata.runtime import checkpointed
from shopstrata.sources.json_lines import (
    EXTRA_KEYS_COLUMN,
    json_field,
    json_text,
    parse_objects,
    read_numbered_lines,
)
from shopstrata.sources.lakehouse import BRONZE, Lakehouse
from shopstrata.sources.schemas import REVIEW_FIELDS, SOURCE_SCHEMAS

# Parsers for the declared keys that require a specific JSON type.
_FIELD_PARSERS = {
    "rating": json_number,
    "timestamp": json_integer,
    "helpful_vote": json_integer,
    "verified_purchase": json_boolean,
}


def _parse_json_lines(lines: DataFrame) -> DataFrame:
    """Add the declared columns and ``EXTRA_KEYS_COLUMN`` (null unless the line is a JSON object)."""

    def parse_field(key: str) -> Column:
        if key in _FIELD_PARSERS:
            return _FIELD_PARSERS[key](json_field(key))
        return json_text(key) if REVIEW_FIELDS[key] == "string" else json_field(key)

    def is_undeclared_or_mistyped(key: Column, value: Column) -> Column:
        null_fields = F.array(
            *(F.when(F.isnull(name), name) for name in _FIELD_PARSERS)
        )
        is_mistyped = F.array_contains(null_fields, key) & (json_type(value) != "null")
        return ~key.isin(*REVIEW_FIELDS) | is_mistyped

    return (
        parse_objects(lines)
        .withColumns({key: parse_field(key) for key in REVIEW_FIELDS})
        .withColumn(
            EXTRA_KEYS_COLUMN, F.map_filter("fields", is_undeclared_or_mistyped)
        )
        .drop("fields")
    )


def _read_lines(lake: Lakehouse, path: str, is_append: bool) -> DataFrame:
    """Read and parse the feed. On append, generated line numbers start after the stored maximum."""
    feed = lake.config.reviews
    if feed.numbered:
        lines = lake.spark.read.json(
            path, schema=SOURCE_SCHEMAS["review_feed"], mode="FAILFAST"
        )
        return checkpointed(_parse_json_lines(lines))
    lines = read_numbered_lines(lake.spark, path, _parse_json_lines)
    if not is_append:
        return lines
    tables = [
        name
        for name in (feed.table, get_quarantine_table_name(feed.table))
        if lake.exists(BRONZE, name)
    ]
    existing_line_numbers = union_all(
        lake.read(BRONZE, name).select("line_no") for name in tables
    )
    max_line_no = existing_line_numbers.agg(F.max("line_no")).first()[0] or 0
    return lines.withColumn("line_no", F.col("line_no") + max_line_no)


def ingest_review_feed(
    lake: Lakehouse, path: str | None = None, mode: str = "overwrite"
) -> LoadResult:
    """Load the review feed into bronze. Defaults to the configured path.

    Blank lines are skipped, and lines that are not a single JSON object are quarantined.
    Undeclared keys and values with a type mismatch are stored as variants in the
    ``_other_keys`` map. ``line_no`` and ``raw_line`` are also retained.
    """
    feed = lake.config.reviews
    path = path or lake.config.landing_path(feed.subpath)
    lines = _read_lines(
        lake, path, mode == "append" and lake.exists(BRONZE, feed.table)
    )

    is_object = F.isnotnull(EXTRA_KEYS_COLUMN)
    is_blank = is_blank_line("raw_line")
    is_malformed = ~is_object & ~is_blank
    metrics = F.count_if(is_blank).alias("skipped"), F.count_if(is_malformed).alias(
        "quarantined"
    )
    observation = Observation()
    result = load_rows(
        lake, feed.table, lines.observe(observation, *metrics).filter(is_object), mode
    )
    if result.outcome == "ignored":
        return result
    result = replace(result, **observation.get)
    rejected_df = lines.filter(is_malformed).selectExpr(
        "line_no", "raw_line", "'malformed' AS reason"
    )
    write_quarantine(lake, feed.table, rejected_df, result.quarantined, mode)
    return result
