"""Helpers that write landing files with the standard library to simulate a non-Spark producer."""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq

from shopstrata.config import LakehouseConfig
from shopstrata.sources.schemas import RETAIL_HEADERS


def write_landing_file(config: LakehouseConfig, relative_path: str, text: str) -> str:
    path = Path(config.landing_path(relative_path))
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def to_csv_text(
    header: Sequence[str], rows: Iterable[Iterable], line_terminator: str = "\r\n"
) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows([header, *rows])
    return buffer.getvalue()


def to_json_lines(records: Iterable[dict]) -> str:
    return "".join(json.dumps(record, default=str) + "\n" for record in records)


def write_landing_tables(config: LakehouseConfig, folder: str) -> None:
    """Export every Parquet source in ``folder`` to its default landing path."""

    def read_records(name: str) -> list[dict]:
        return pq.read_table(f"{folder}/{name}.parquet").to_pylist()

    for name in config.marketplace.sources:
        rows = read_records(name)
        write_landing_file(
            config,
            f"marketplace/{name}/export.csv",
            to_csv_text(rows[0], map(dict.values, rows)),
        )

    retail = read_records("retail_lines")
    header = [RETAIL_HEADERS.get(name, name) for name in retail[0]][:-1]
    for sheet, source in zip(
        ("Year 2009-2010", "Year 2010-2011"), config.retail.sources.values()
    ):
        rows = [list(row.values())[:-1] for row in retail if row["sheet_name"] == sheet]
        write_landing_file(
            config, f"retail/{source.path}/export.csv", to_csv_text(header, rows)
        )

    feed = sorted(read_records("review_feed"), key=lambda row: row["line_no"])
    write_landing_file(
        config, config.reviews.subpath, "".join(row["raw_line"] + "\n" for row in feed)
    )
    events = [
        {"timestamp": row.pop("event_time"), **row}
        for row in read_records("clickstream")
    ]
    write_landing_file(config, "clickstream/events.json", to_json_lines(events))
