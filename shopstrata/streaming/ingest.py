"""Streaming ingestion of clickstream files into the bronze layer."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstrata.bronze.loads import with_ingestion_timestamp
from shopstrata.sources.json_lines import decode_records
from shopstrata.sources.lakehouse import BRONZE, Lakehouse
from shopstrata.streaming.events import LANDED_EVENT_SCHEMA, landing_folder
from shopstrata.streaming.queries import (
    Pace,
    append_to_table,
    create_file_stream_reader,
)

STREAMED_EVENTS_TABLE = "bronze_clickstream_stream"


def start_clickstream_ingest(lake: Lakehouse, pace: Pace = Pace()) -> StreamingQuery:
    """Append every landed file to bronze exactly once, across restarts.

    Rows get an ingestion timestamp and ``run_no``, the job run that wrote them. Undeclared keys
    are kept in ``_other_keys``, and malformed lines as rows with their raw text. The table is
    separate from the batch load's, because a streaming table exposes only files in its sink log.
    """
    runs_path = lake.config.checkpoint_path("stream_runs", STREAMED_EVENTS_TABLE)
    run_no = lake.files.take_next_number(runs_path)
    lines = create_file_stream_reader(lake.spark, "value string", pace).text(
        landing_folder(lake)
    )
    events = (
        decode_records(lines, LANDED_EVENT_SCHEMA)
        .filter("heartbeat_at IS NULL")
        .drop("heartbeat_at")
    )
    bronze_events = with_ingestion_timestamp(events.withColumn("run_no", F.lit(run_no)))
    return append_to_table(lake, BRONZE, STREAMED_EVENTS_TABLE, bronze_events, pace)
