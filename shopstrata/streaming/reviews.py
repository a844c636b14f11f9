"""Streaming validation and deduplication of the review feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstrata.bronze.loads import get_quarantine_table_name
from shopstrata.functions.flags import first_flag
from shopstrata.functions.json_values import json_number, json_string
from shopstrata.functions.text import fingerprint, is_blank_line
from shopstrata.operators.joins import lookup_join, union_all
from shopstrata.runtime import checkpointed
from shopstrata.sources.batch_tables import BatchTable
from shopstrata.sources.json_lines import json_field, parse_objects
from shopstrata.sources.lakehouse import SILVER, Lakehouse
from shopstrata.sources.schemas import SOURCE_SCHEMAS
from shopstrata.streaming.queries import Pace, create_file_stream_reader, for_each_batch

REVIEW_LINES_FOLDER = "streams/review_feed"

_TABLE = "live_reviews"


def accepted_reviews(lake: Lakehouse) -> BatchTable:
    schema = "line_no bigint, user_id string, product_id string, rating double, raw_line string"
    return BatchTable(lake.spark, lake.table_path(SILVER, _TABLE), schema)


def quarantined_lines(lake: Lakehouse) -> BatchTable:
    path = lake.table_path(SILVER, get_quarantine_table_name(_TABLE))
    return BatchTable(
        lake.spark, path, "line_no bigint, reason string, raw_line string"
    )


def read_line_outcomes(lake: Lakehouse) -> DataFrame:
    """Return each processed line's destination with its parsed values or rejection reason."""
    accepted = accepted_reviews(lake).read().withColumn("destination", F.lit("reviews"))
    rejected = (
        quarantined_lines(lake).read().withColumn("destination", F.lit("quarantine"))
    )
    outcomes = union_all([accepted, rejected])
    return outcomes.select(
        "line_no", "destination", "reason", "user_id", "product_id", "rating"
    )


def with_first_line_numbers(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines plus one extra row with ``first_no`` per distinct line text.

    Spark's state store tracks the minimum line number per ``line_key`` (the text's fingerprint),
    so a batch looks up only the keys it contains.
    """
    keyed = lines.filter(~is_blank_line("raw_line")).withColumn(
        "line_key", fingerprint("raw_line")
    )
    return union_all(
        [keyed, keyed.groupBy("line_key").agg(F.min("line_no").alias("first_no"))]
    )


def route_lines(lake: Lakehouse, batch: DataFrame, batch_no: int) -> None:
    """Write each line of a ``with_first_line_numbers`` batch to the reviews or quarantine table."""
    batch = checkpointed(batch)
    lines = batch.filter("raw_line IS NOT NULL").drop("first_no")
    first_line_numbers = batch.filter("raw_line IS NULL").select("line_key", "first_no")
    review_columns = {
        "user_id": json_string(json_field("user_id")),
        "product_id": json_string(json_field("product_id")),
        "rating": json_number(json_field("rating")),
    }
    reason = first_flag(
        malformed="fields IS NULL",
        missing_id="user_id IS NULL OR product_id IS NULL",
        bad_rating="rating IS NULL OR rating NOT BETWEEN 1 AND 5",
        repeat="line_no > first_no",
    )
    parsed = parse_objects(lookup_join(lines, first_line_numbers, "line_key"))
    classified = checkpointed(
        parsed.withColumns(review_columns).withColumn("reason", reason).drop("fields")
    )
    accepted_reviews(lake).append(batch_no, classified.filter("reason IS NULL"))
    quarantined_lines(lake).append(batch_no, classified.filter("reason IS NOT NULL"))


def start_review_routing(lake: Lakehouse, pace: Pace = Pace()) -> StreamingQuery:
    """Route ``{"line_no": ..., "raw_line": ...}`` feed records, which must arrive in line order."""
    if pace.max_files:
        raise ValueError(
            "Review routing takes no max_files, which could put lines out of order."
        )
    reader = create_file_stream_reader(lake.spark, SOURCE_SCHEMAS["review_feed"], pace)
    lines = reader.json(lake.config.landing_path(REVIEW_LINES_FOLDER), mode="FAILFAST")
    return for_each_batch(
        lake, _TABLE, with_first_line_numbers(lines), partial(route_lines, lake), pace
    )
