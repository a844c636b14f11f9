"""Date and time helpers. Values are ``timestamp_ntz``, so the session time zone has no effect."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopstrata.functions.text import is_full_match

HOUR_SECS = 3600
DAY_SECS = 24 * HOUR_SECS
WEEK_SECS = 7 * DAY_SECS

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_EVENT_TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"


def parse_event_time(column_name: str) -> Column:
    """Strictly parse ``yyyy-MM-ddTHH:mm:ss``, returning null for other formats or invalid dates."""
    return F.when(
        is_full_match(column_name, _EVENT_TIME_PATTERN),
        F.col(column_name).try_cast("timestamp_ntz"),
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a naive datetime to a literal. Plain ``F.lit`` would apply the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def epoch_seconds(column_name: str) -> Column:
    """Convert a timestamp column to whole seconds since the Unix epoch."""
    return F.expr(f"CAST({column_name} - {_EPOCH} AS BIGINT)")


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC ``timestamp_ntz``, or null outside years 1970 to 9999."""
    max_epoch_millis = 253_402_300_799_999
    timestamp = F.timestamp_add("MILLISECOND", millis, F.expr(_EPOCH))
    return F.when(millis.between(0, max_epoch_millis), timestamp)


def time_bucket(column_name: str, width_secs: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return F.floor(epoch_seconds(column_name) / width_secs)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, ignoring the time of day."""
    return F.datediff(F.to_date(end), F.to_date(start))


def month_label(column: Column | str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.date_format(F.to_date(column), "yyyy-MM")
