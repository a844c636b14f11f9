"""Strictly typed accessors for JSON values in variant columns: ``"4"`` is a string, not a number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps the three-letter prefix of each variant type name to its JSON type.
_JSON_TYPES = {
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "ARR": "array",
    "OBJ": "object",
    "VOI": "null",
}


def json_type(value: Column) -> Column:
    """Return the JSON type (string, number, boolean, array, object, null), or SQL null if missing."""
    entries = ", ".join(f"'{prefix}', '{name}'" for prefix, name in _JSON_TYPES.items())
    return F.try_element_at(
        F.expr(f"map({entries})"), F.left(F.schema_of_variant(value), F.lit(3))
    )


def _extract_if_variant_type(value: Column, type_name: str) -> Column:
    return F.when(
        F.schema_of_variant(value) == type_name,
        F.try_variant_get(value, "$", type_name),
    )


def json_string(value: Column) -> Column:
    return _extract_if_variant_type(value, "STRING")


def json_boolean(value: Column) -> Column:
    return _extract_if_variant_type(value, "BOOLEAN")


def json_integer(value: Column) -> Column:
    """Extract a 64-bit integer with no decimal point or exponent; return null for other values."""
    return _extract_if_variant_type(value, "BIGINT")


def json_number(value: Column) -> Column:
    return F.when(json_type(value) == "number", F.try_variant_get(value, "$", "double"))


def json_array_length(value: Column) -> Column:
    return F.array_size(F.try_variant_get(value, "$", "array<variant>"))
