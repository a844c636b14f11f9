"""Select the latest record for each product and translate its category to English."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.flags import all_flags
from shopstrata.functions.measures import to_money
from shopstrata.functions.text import trim_lower, coalesce_unknown, trim_to_null
from shopstrata.operators.joins import lookup_join
from shopstrata.operators.versions import get_latest_records


def clean_products(raw_products: DataFrame, translations: DataFrame) -> DataFrame:
    products = get_latest_records(raw_products, "product_id").withColumns(
        {
            "product_name": trim_to_null("product_name"),
            "brand": trim_lower("brand"),
            "list_price": to_money("list_price"),
        }
    )
    # Grouping tells the optimizer that the join key is unique, so it can eliminate the join for
    # jobs that don't use categories.
    category_lookup = translations.groupBy("category_name").agg(
        F.min("category_english").alias("category_english")
    )
    return lookup_join(products, category_lookup, "category_name").select(
        *products.columns,
        coalesce_unknown("category_english").alias("category"),
        F.isnotnull("category_english").alias("is_translated"),
    )


def flag_products(products: DataFrame) -> DataFrame:
    has_valid_measurements = (
        "weight_g > 0 AND length_cm > 0 AND height_cm > 0 AND width_cm > 0"
    )
    flags = all_flags(
        missing_category="category_name IS NULL",
        untranslated_category="category_name IS NOT NULL AND NOT is_translated",
        bad_price="list_price IS NULL OR list_price <= 0",
        bad_measures=f"({has_valid_measurements}) IS NOT TRUE",
    )
    return products.withColumn("dq_flags", flags)
