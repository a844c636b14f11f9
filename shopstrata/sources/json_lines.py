"""Parse JSON Lines data that may contain malformed records and arbitrary keys.

JSON allows duplicate keys. All parsers in this module keep the last value.
"""

from __future__ import annotations

import threading

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from shopstrata.functions.evaluation import prevent_filter_pushdown
from shopstrata.functions.json_values import json_string, json_type
from shopstrata.functions.text import is_blank_line
from shopstrata.operators.joins import broadcast_if_small
from shopstrata.operators.ranking import running_total
from shopstrata.operators.skew import Transform
from shopstrata.runtime import checkpointed, session_settings
from shopstrata.sources.csv_files import CORRUPT_RECORD_COLUMN

# Map column holding the keys that aren't in the schema, along with their values.
EXTRA_KEYS_COLUMN = "_other_keys"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ALLOW_DUPLICATE_KEYS_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": True}
_planning_lock = threading.Lock()

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:[^"\d-]++|{_STRING_PATTERN})*+)({_NUMBER_PATTERN})(?!\s*:)'
)
_NUMBER_SENTINEL = "#number-5f0c9a7e1b3d#"


def read_numbered_lines(
    spark: SparkSession, path: str, decode: Transform = lambda df: df
) -> DataFrame:
    """Read a file or folder as ``line_no`` and ``raw_line``, numbering lines in file name order.

    ``decode`` adds columns to each line. Its output is checkpointed, so it is evaluated only once.
    """
    block = F.struct("_metadata.file_path", "_metadata.file_block_start").alias(
        "_block"
    )
    row_id = F.monotonically_increasing_id().alias("_place")
    lines_df = spark.read.text(path).select(
        block, row_id, F.col("value").alias("raw_line")
    )
    lines_df = checkpointed(decode(lines_df))
    blocks_df = lines_df.groupBy("_block").agg(
        F.count("*").alias("size"), F.min("_place").alias("first")
    )
    offsets_df = running_total(blocks_df, ["_block"], "size", "reached").selectExpr(
        "_block", "reached - size - first + 1 AS _shift"
    )
    offsets_df = broadcast_if_small(
        checkpointed(offsets_df), F.length("_block.file_path") * 2 + 128
    )
    numbered_df = lines_df.join(offsets_df, "_block").selectExpr(
        "_place + _shift AS line_no", "*"
    )
    return numbered_df.drop("_block", "_place", "_shift")


def parse_objects(df: DataFrame, line_col: str = "raw_line") -> DataFrame:
    """Add ``fields``, a map from each top-level JSON key in ``line_col`` to its variant value.

    ``fields`` is null unless the line is exactly one well-formed JSON object. Spark's parsers
    ignore anything after the first value, so the line is wrapped in an array with its own hash as
    the second element. Trailing content is detected because it displaces the hash.
    """
    line_hash = F.xxhash64(line_col).cast("string")
    wrapped_json = F.concat(F.lit("["), line_col, F.lit(","), line_hash, F.lit("]"))
    # try_parse_json rejects duplicate keys. The from_json fallback accepts them if the session
    # allows them at planning time, but it would fail on malformed input, so it needs a guard.
    is_well_formed = (
        F.get(F.from_json(wrapped_json, "array<string>", _STRICT_JSON_OPTIONS), 1)
        == line_hash
    )
    fallback = F.when(is_well_formed, F.from_json(wrapped_json, "variant"))
    with _planning_lock, session_settings(
        df.sparkSession, _ALLOW_DUPLICATE_KEYS_SETTINGS
    ):
        parsed_df = df.withColumn(
            "_sealed",
            prevent_filter_pushdown(
                F.coalesce(F.try_parse_json(wrapped_json), fallback)
            ),
        )
    fields = F.when(
        F.try_variant_get("_sealed", "$[1]", "string") == line_hash,
        F.try_variant_get("_sealed", "$[0]", "map<string,variant>"),
    )
    return parsed_df.withColumn("fields", prevent_filter_pushdown(fields)).drop(
        "_sealed"
    )


def json_field(key: str) -> Column:
    """Return the variant value of a top-level key in a parsed line, or null if it is absent."""
    return F.try_element_at("fields", F.lit(key))


def _parse_as_struct(line: Column, schema: str) -> Column:
    options = {
        **_STRICT_JSON_OPTIONS,
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    }
    return F.from_json(line, f"{schema}, {CORRUPT_RECORD_COLUMN} string", options)


def _escape_numbers(line_col: str) -> Column:
    """Encode JSON numbers as sentinel-delimited strings so Spark doesn't round them to doubles."""
    return F.regexp_replace(
        line_col, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_SENTINEL}$2{_NUMBER_SENTINEL}"'
    )


def _unescape_numbers(text: Column) -> Column:
    unescaped = F.regexp_replace(text, f'"?{_NUMBER_SENTINEL}"?', "")
    return F.when(text.contains(_NUMBER_SENTINEL), unescaped).otherwise(text)


def json_text(key: str) -> Column:
    """Return a parsed line's string at ``key``, or other non-null values as full-precision JSON."""
    json_value = _unescape_numbers(
        _parse_as_struct(_escape_numbers("raw_line"), f"`{key}` string")[key]
    )
    is_not_null = json_type(json_field(key)) != "null"
    return F.coalesce(json_string(json_field(key)), F.when(is_not_null, json_value))


def decode_records(text_df: DataFrame, schema: str) -> DataFrame:
    """Parse batch or streaming JSON lines into the ``schema`` columns and ``EXTRA_KEYS_COLUMN``.

    String columns accept any value as its JSON text. Blank lines are skipped.
    ``CORRUPT_RECORD_COLUMN`` holds any line that isn't a single JSON object or has a value
    incompatible with its column's type.
    """
    target_schema = StructType.fromDDL(schema)
    # Fast path: a line with only declared keys and string or null values is parsed just once.
    member_pattern = rf'\s*+"(?:{"|".join(target_schema.names)})"\s*+:\s*+(?:{_STRING_PATTERN}|null)\s*+,?'
    fast_path_pattern = rf"\A\s*+\{{(?:{member_pattern})*+\}}\s*+\z"
    line = F.col("_line")
    record = _parse_as_struct(F.coalesce(_escape_numbers("_unusual"), line), schema)
    records_df = (
        text_df.filter(~is_blank_line("value"))
        .withColumnRenamed("value", "_line")
        .withColumn("_unusual", F.when(~line.rlike(fast_path_pattern), line))
        .select("*", F.inline(F.array(record)))
    )
    string_cols = [
        field.name for field in target_schema if field.dataType == StringType()
    ]
    is_corrupt = F.isnotnull(CORRUPT_RECORD_COLUMN) | (
        F.isnotnull("_unusual") & F.isnull("fields")
    )
    return parse_objects(records_df, "_unusual").select(
        *(
            _unescape_numbers(F.col(name)).alias(name) if name in string_cols else name
            for name in target_schema.names
        ),
        F.map_filter("fields", lambda key, _: ~key.isin(target_schema.names)).alias(
            EXTRA_KEYS_COLUMN
        ),
        F.when(is_corrupt, line).alias(CORRUPT_RECORD_COLUMN),
    )
