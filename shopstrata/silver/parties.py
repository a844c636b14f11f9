"""Select the latest record for each customer and seller, and normalize their addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.flags import all_flags
from shopstrata.functions.text import (
    trim_lower,
    is_full_match,
    trim_to_null,
    trim_upper,
)
from shopstrata.operators.joins import flag_key_exists
from shopstrata.operators.versions import get_latest_records
from shopstrata.sources.schemas import ZIP_PREFIX_PATTERN


def clean_address(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "zip_prefix": trim_to_null("zip_prefix"),
            "city": trim_lower("city"),
            "state_code": trim_upper("state_code"),
        }
    )


def _has_valid_zip() -> Column:
    return is_full_match("zip_prefix", ZIP_PREFIX_PATTERN).eqNullSafe(True)


def clean_customers(exports: DataFrame) -> DataFrame:
    customers = clean_address(get_latest_records(exports, "customer_id"))
    return customers.withColumn("email", trim_lower("email"))


def flag_customers(customers: DataFrame) -> DataFrame:
    flags = all_flags(
        missing_email="email IS NULL",
        bad_zip=~_has_valid_zip(),
        missing_city="city IS NULL",
        missing_state="state_code IS NULL",
    )
    return customers.withColumn("dq_flags", flags)


def clean_sellers(exports: DataFrame) -> DataFrame:
    sellers = clean_address(get_latest_records(exports, "seller_id"))
    return sellers.withColumn("seller_name", trim_to_null("seller_name"))


def flag_sellers(sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    flags = all_flags(
        missing_name="seller_name IS NULL",
        bad_zip=~_has_valid_zip(),
        unmapped_zip=_has_valid_zip() & ~F.col("is_mapped"),
        missing_state="state_code IS NULL",
    )
    joined_sellers = flag_key_exists(sellers, geolocation, "zip_prefix", "is_mapped")
    return joined_sellers.select(*sellers.columns, flags.alias("dq_flags"))
