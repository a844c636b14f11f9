"""Helpers for configuring and starting streaming queries against a lakehouse."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from shopstrata.runtime import session_settings
from shopstrata.sources.lakehouse import Lakehouse

# By default Spark skips files over a week older than the newest, which could miss restored files.
_MAX_FILE_AGE = "1000000d"

# Merge sessions locally so that a hot key shuffles partial sessions rather than individual events.
_STREAM_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": True
}

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger options for a streaming query. By default it processes available data, then stops.

    With an ``interval`` such as '30 seconds' it keeps running. ``max_files`` limits the files per
    batch; jobs that depend on arrival order reject it. ``state_partitions`` is the number of state
    store partitions. It defaults to the session's shuffle partitions and is fixed on the first
    run for the life of the checkpoint. ``settings`` are additional SQL settings that apply only to
    this query.
    """

    interval: str | None = None
    max_files: int | None = None
    state_partitions: int | None = None
    settings: Mapping[str, object] = field(default_factory=dict)


def create_file_stream_reader(
    spark: SparkSession, schema: str, pace: Pace
) -> DataStreamReader:
    """Create a stream reader that processes every file once, regardless of its age."""
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", pace.max_files)
        if pace.max_files
        else reader
    )


@contextmanager
def _writer(
    lake: Lakehouse,
    name: str,
    rows: DataFrame,
    pace: Pace,
    needed: Mapping[str, object],
) -> Iterator[DataStreamWriter]:
    """Yield a writer. Start it inside the block so the query captures the temporary settings."""
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    checkpoint = lake.files.qualified(lake.config.checkpoint_path("streams", name))
    settings = {**_STREAM_SETTINGS, **pace.settings, **needed}
    if pace.state_partitions:
        settings["spark.sql.shuffle.partitions"] = pace.state_partitions
    with _query_start_lock, session_settings(lake.spark, settings):
        yield rows.writeStream.option("checkpointLocation", checkpoint).trigger(
            **trigger
        )


def append_to_table(
    lake: Lakehouse, layer: str, table: str, rows: DataFrame, pace: Pace
) -> StreamingQuery:
    """Append a stream to a lakehouse table. The sink's log guarantees exactly-once writes."""
    path = lake.stream_path(layer, table, rows)
    with _writer(lake, table, rows, pace, {}) as writer:
        return writer.start(path, lake.config.table_format)


def for_each_batch(
    lake: Lakehouse,
    name: str,
    rows: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    pace: Pace,
    settings: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Call ``write_batch`` with each batch's new or updated rows and ID. Batches may be replayed."""
    with _writer(lake, name, rows, pace, settings or {}) as writer:
        return writer.outputMode("update").foreachBatch(write_batch).start()
