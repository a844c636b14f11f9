"""Read and write RFC 4180 CSV exports with a header. Backslash is not an escape character.

An export is a single file or a folder of part files. Multiline CSV files aren't splittable, so a
large export needs multiple part files to be read in parallel.
"""

from __future__ import annotations

import csv
import re
import uuid
from collections.abc import Iterable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT_RECORD_COLUMN = "_unreadable_line"

# The characters that table formats forbid in column names.
_FORBIDDEN_IN_NAMES = re.compile(r"[,;{}()\n\t= ]+")

WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    # Limit file size, since each part file has to be read by a single task.
    "maxRecordsPerFile": 100_000,
}


def sanitize_names(raw_names: Iterable[str | None]) -> list[str]:
    """Convert header fields to valid, case-insensitively unique column names.

    Consecutive forbidden characters become one underscore, and leading and trailing underscores
    are stripped. Duplicate names get the suffix ``_2``, ``_3`` and so on.
    """
    names: dict[str, str] = {}
    for raw_name in raw_names:
        base_name = (
            _FORBIDDEN_IN_NAMES.sub("_", raw_name or "").strip("_") or "unnamed_column"
        )
        name, suffix = base_name, 1
        while name.lower() in names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        names[name.lower()] = name
    return list(names.values())


def read_options(
    *, multiline: bool = True, keep_empty_text: bool = False
) -> dict[str, object]:
    """Return CSV reader options. With ``keep_empty_text``, ``""`` is read as an empty string."""
    options: dict[str, object] = {"header": True, "escape": '"', "multiLine": multiline}
    if keep_empty_text:
        # Unquoted empty fields are always null. Quoted ones are null only if nullValue is empty.
        options["nullValue"] = uuid.uuid4().hex
    return options


def write_csv(
    df: DataFrame, path: str, mode: str = "overwrite", **options: object
) -> None:
    """Write CSV part files, encoding nulls as empty fields and empty strings as ``""``.

    ``options`` are additional options for Spark's CSV writer, such as ``compression``.
    """
    df.write.mode(mode).options(**{**WRITE_OPTIONS, **options}).csv(path)


def _read_header(spark: SparkSession, path: str) -> tuple[list[str], str]:
    """Return the header fields of one part file and the line separator that follows them."""
    first_blocks_df = spark.read.text(path, lineSep="\n").filter(
        "_metadata.file_block_start = 0"
    )
    # Quoted header fields may contain newlines, so fetch more lines until the record is complete.
    for line_limit in (4**power for power in count(1)):
        lines = [f"{row.value}\n" for row in first_blocks_df.take(line_limit)]
        reader = csv.reader(lines)
        header = next(filter(None, reader), None)
        if reader.line_num < line_limit:
            break
    if header is None:
        raise ValueError(f"{path} has no header line.")
    return header, "\r\n" if lines[reader.line_num - 1].endswith("\r\n") else "\n"


def _are_valid_column_names(names: list[str]) -> bool:
    are_distinct = len({name.lower() for name in names}) == len(names)
    return are_distinct and all(re.fullmatch(r'[^"\r\n]+', name) for name in names)


def _check_headers_match(
    spark: SparkSession, path: str, num_columns: int, options: dict
) -> None:
    """Raise ``ValueError`` if the part files have different headers. Requires a full scan."""
    columns = [f"cell_{index}" for index in range(num_columns + 1)]
    schema = StructType([StructField(name, StringType()) for name in columns])
    headers_df = (
        spark.read.options(**options)
        .csv(path, schema, header=False)
        .filter("_metadata.file_block_start = 0")
        .select(
            "_metadata.file_path",
            F.monotonically_increasing_id().alias("place"),
            *columns,
        )
        .groupBy("file_path")
        .agg(F.min_by(F.array(*columns), "place").alias("header"))
    )
    if len(distinct_headers := headers_df.select("header").distinct().take(2)) > 1:
        raise ValueError(
            f"The parts of {path} have different headers: {distinct_headers}"
        )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    *,
    multiline: bool = True,
    keep_empty_text: bool = False,
) -> DataFrame:
    """Read a CSV export and sanitize its column names.

    Without a ``schema``, types are inferred, which requires an extra scan. With one, types are
    matched to the header by name and undeclared columns are read as strings. The added
    ``CORRUPT_RECORD_COLUMN`` then holds the raw text of any record with the wrong number of fields
    or a type mismatch.

    The read fails unless all part files have the same header, so columns are never misaligned.
    """
    header, line_sep = _read_header(spark, path)
    names = sanitize_names(header)
    options = read_options(multiline=multiline, keep_empty_text=keep_empty_text)
    if multiline and line_sep == "\r\n":
        # Line separator auto-detection would also normalize CRLF to LF inside fields.
        options["lineSep"] = line_sep

    # Spark can validate each file's header on read, but only if the schema uses the header's names.
    use_spark_validation = _are_valid_column_names(header)
    if not use_spark_validation:
        _check_headers_match(spark, path, len(header), options)
    reader = spark.read.options(**options, enforceSchema=not use_spark_validation)
    if schema is None:
        return reader.csv(path, inferSchema=True).toDF(*names)
    types = {field.name.lower(): field.dataType for field in StructType.fromDDL(schema)}
    fields = [
        StructField(
            raw_name if use_spark_validation else name,
            types.get(name.lower(), StringType()),
        )
        for raw_name, name in zip(header, names)
    ]
    read_schema = StructType(fields).add(CORRUPT_RECORD_COLUMN, StringType())
    df = reader.csv(
        path, schema=read_schema, columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN
    )
    return df.toDF(*names, CORRUPT_RECORD_COLUMN)
