"""Profile the JSON keys in a bronze table to detect schema drift, such as new tracking fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopstrata.functions.json_values import json_type
from shopstrata.operators.joins import union_all
from shopstrata.runtime import checkpointed
from shopstrata.sources.json_lines import EXTRA_KEYS_COLUMN
from shopstrata.sources.schemas import LANDED_CLICKSTREAM_SCHEMA


def profile_json_keys(
    table: DataFrame, schema: str = LANDED_CLICKSTREAM_SCHEMA
) -> DataFrame:
    """Return ``filled_rows`` and ``distinct_values`` per scalar ``key_path`` and ``value_type``.

    Keys declared in ``schema`` are treated as strings. Undeclared keys are flattened recursively
    into dot-separated paths. Arrays and nulls are excluded.
    """
    declared_columns = [
        F.col(name).cast("string") for name in StructType.fromDDL(schema).names
    ]
    declared_values = (
        table.select(*declared_columns).unpivot([], None, "key_path", "text").dropna()
    )
    scalar_dfs = [declared_values.withColumn("value_type", F.lit("string"))]

    objects = table.select(
        F.lit("").alias("prefix"), F.col(EXTRA_KEYS_COLUMN).alias("members")
    )
    while not objects.isEmpty():
        entries = checkpointed(
            objects.select("prefix", F.explode("members")).select(
                F.concat("prefix", "key").alias("key_path"),
                json_type(F.col("value")).alias("value_type"),
                "value",
            )
        )
        scalars = entries.filter("value_type IN ('string', 'number', 'boolean')")
        scalar_dfs.append(
            scalars.select("key_path", "value_type", F.to_json("value").alias("text"))
        )
        objects = entries.filter("value_type = 'object'").selectExpr(
            "key_path || '.' AS prefix", "CAST(value AS map<string,variant>) AS members"
        )
    return (
        union_all(scalar_dfs)
        .groupBy("key_path", "value_type")
        .agg(
            F.count("*").alias("filled_rows"),
            F.count_distinct("text").alias("distinct_values"),
        )
    )
