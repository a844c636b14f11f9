"""Helpers for building source rows from only the columns that matter to a test."""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path

from shopstrata.sources.schemas import OPTIONAL_SCHEMAS, SOURCE_SCHEMAS
from tests.awkward_tables import write_tables


def build_source_rows(source: str, records: Iterable[dict]) -> list[tuple]:
    """Build rows matching the source's schema, filling unspecified columns with null."""
    columns = re.findall(r"(?:^|, )(\w+)", (SOURCE_SCHEMAS | OPTIONAL_SCHEMAS)[source])
    return [tuple(map(record.get, columns)) for record in records]


def write_fixture_tables(folder: Path, **sources: Iterable[dict]) -> str:
    return write_tables(
        folder, {name: build_source_rows(name, rows) for name, rows in sources.items()}
    )
