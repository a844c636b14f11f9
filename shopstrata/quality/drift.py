"""Schema drift detection for the review feed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.functions.flags import first_flag
from shopstrata.functions.json_values import json_type
from shopstrata.shop import Shop, open_shop
from shopstrata.sources.json_lines import parse_objects
from shopstrata.sources.schemas import REVIEW_FIELDS


def measure_schema_drift(
    lines: DataFrame, declared_schema: Mapping[str, str]
) -> DataFrame:
    """Count well-formed lines per top-level key and JSON type, compared to ``declared_schema``."""
    declared_names = F.lit(list(declared_schema))
    declared_types = F.map_from_arrays(
        declared_names, F.lit(list(declared_schema.values()))
    )
    present_fields = F.map_entries(
        F.transform_values("fields", lambda _, value: json_type(value))
    )
    missing_fields = F.transform(
        F.array_except(declared_names, F.map_keys("fields")),
        lambda name: F.struct(name.alias("key"), F.lit("absent").alias("value")),
    )
    status = first_flag(
        extra="declared_type IS NULL",
        missing="found_type = 'absent'",
        ok="found_type IN (declared_type, 'null')",
        mistyped="true",
    )
    return (
        parse_objects(lines)
        .select(
            F.inline(F.concat(present_fields, missing_fields)).alias(
                "field_name", "found_type"
            )
        )
        .groupBy("field_name", "found_type")
        .agg(F.count("*").alias("line_count"))
        .withColumn("declared_type", F.try_element_at(declared_types, "field_name"))
        .select(
            "field_name",
            "found_type",
            "declared_type",
            status.alias("status"),
            "line_count",
        )
    )


def schema_drift_report(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Count the review feed's missing, extra and mistyped fields."""
    return measure_schema_drift(
        open_shop(spark, source).raw("review_feed"), REVIEW_FIELDS
    )
