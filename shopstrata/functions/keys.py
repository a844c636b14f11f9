"""Surrogate keys and date keys for the star schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_KEY = "-1"
UNKNOWN_DATE_KEY = -1


def surrogate_key(natural_key: str) -> Column:
    """Return a 128-bit hash of the natural key column, or ``UNKNOWN_KEY`` if it is null.

    Unlike a sequence number, a hash needs no global sort and is stable across rebuilds.
    """
    digest = F.expr(f"left(sha2(CAST({natural_key} AS STRING), 256), 32)")
    return F.coalesce(digest, F.lit(UNKNOWN_KEY))


def date_key(name: str) -> Column:
    """Convert a date column to a yyyymmdd integer, or ``UNKNOWN_DATE_KEY`` if it is null."""
    key = F.expr(f"year({name}) * 10000 + month({name}) * 100 + day({name})")
    return F.coalesce(key, F.lit(UNKNOWN_DATE_KEY))
