"""String cleaning and matching. Trimming removes spaces only, not tabs or line breaks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def trim_to_null(column: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(column), F.lit(""))


def trim_lower(column: Column | str) -> Column:
    return F.lower(trim_to_null(column))


def trim_upper(column: Column | str) -> Column:
    return F.upper(trim_to_null(column))


def coalesce_unknown(column: Column | str) -> Column:
    return F.coalesce(column, F.lit(UNKNOWN))


def is_full_match(column: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this doesn't ignore a final newline."""
    return F.regexp_like(column, F.lit(rf"\A(?:{pattern})\z"))


def is_blank_line(column: Column | str) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return is_full_match(column, r"[ \t]*")


def url_host(column: Column | str) -> Column:
    """Extract the lowercased host between the first ``://`` and the port, path, query or fragment."""
    return F.lower(F.nullif(F.regexp_extract(column, "://([^/?#:]*)", 1), F.lit("")))


def fingerprint(column: Column | str) -> Column:
    """Return a 32-byte SHA-256 hash, for comparing long strings without shuffling them."""
    return F.unhex(F.sha2(column, 256))


def quoted_column(name: str) -> Column:
    """Reference a top-level column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
