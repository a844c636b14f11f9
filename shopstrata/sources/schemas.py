"""Schemas and allowed values for the raw sources, with schema validation and enforcement."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

EVENT_TYPES = ("page_view", "add_to_cart", "checkout", "purchase")
DEVICES = ("mobile", "desktop", "tablet")
ORDER_STATUSES = (
    "created",
    "approved",
    "shipped",
    "delivered",
    "canceled",
    "unavailable",
)
PAYMENT_TYPES = ("credit_card", "bank_slip", "debit_card", "voucher")
RETURN_REASONS = (
    "damaged",
    "wrong size",
    "not as described",
    "changed mind",
    "came too late",
)
ZIP_PREFIX_PATTERN = "[0-9]{5}"

SOURCE_SCHEMAS = {
    "clickstream": (
        "event_id string, session_id string, user_id string, event_type string, "
        "product_id string, event_time string, device string, referrer string, "
        "received_at timestamp_ntz"
    ),
    "market_customers": (
        "customer_id string, email string, phone_hash string, zip_prefix string, city string, "
        "state_code string, exported_at timestamp_ntz"
    ),
    "market_sellers": (
        "seller_id bigint, seller_name string, zip_prefix string, city string, "
        "state_code string, exported_at timestamp_ntz"
    ),
    "market_products": (
        "product_id string, product_name string, category_name string, brand string, "
        "list_price decimal(12,2), weight_g int, length_cm int, height_cm int, width_cm int, "
        "exported_at timestamp_ntz"
    ),
    "category_translation": "category_name string, category_english string",
    "market_geolocation": (
        "zip_prefix string, lat double, lng double, city string, state_code string"
    ),
    "market_orders": (
        "order_id bigint, customer_id string, order_status string, shipping_method string, "
        "purchased_at timestamp_ntz, approved_at timestamp_ntz, shipped_at timestamp_ntz, "
        "delivered_at timestamp_ntz, promised_date date, exported_at timestamp_ntz"
    ),
    "market_order_items": (
        "order_id bigint, item_no int, product_id string, seller_id bigint, "
        "price decimal(12,2), freight decimal(12,2), promotion_code string, "
        "discount decimal(12,2), returned_at timestamp_ntz, return_reason string, "
        "exported_at timestamp_ntz"
    ),
    "market_payments": (
        "order_id bigint, payment_no int, payment_type string, installments int, "
        "amount decimal(12,2)"
    ),
    "market_reviews": (
        "review_id bigint, order_id bigint, score int, review_title string, "
        "review_message string, reviewed_at timestamp_ntz"
    ),
    "retail_lines": (
        "invoice string, stock_code string, description string, quantity int, "
        "invoice_date timestamp_ntz, price decimal(12,2), customer_no bigint, country string, "
        "sheet_name string"
    ),
    "review_feed": "line_no bigint, raw_line string",
}

# Optional sources that a shop may not provide. They aren't part of the landing zone.
OPTIONAL_SCHEMAS = {
    "order_cancellations": "order_id bigint, canceled_at timestamp_ntz, cancel_reason string",
    "promotion_calendar": "promotion_code string, first_day date, last_day date",
}

# Raw web events: "timestamp" holds the client-side event time, and received_at is optional.
LANDED_CLICKSTREAM_SCHEMA = SOURCE_SCHEMAS["clickstream"].replace(
    "event_time", "timestamp"
)

# Retail sheet headers that differ from their column names, followed by the sheet's schema.
RETAIL_HEADERS = {
    "stock_code": "stock code",
    "invoice_date": "invoice date",
    "customer_no": "customer id",
}
RETAIL_EXPORT_SCHEMA = (
    "invoice string, stock_code string, description string, quantity int, "
    "invoice_date timestamp_ntz, price decimal(12,2), customer_id bigint, country string"
)

# The JSON type of each top-level key of a product review.
REVIEW_FIELDS = {
    "rating": "number",
    "title": "string",
    "text": "string",
    "images": "array",
    "product_id": "string",
    "user_id": "string",
    "timestamp": "number",
    "helpful_vote": "number",
    "verified_purchase": "boolean",
}


class SchemaError(ValueError):
    """Raised when a source is missing columns declared in its schema."""


class SchemaDifference(NamedTuple):
    column: str
    problem: str
    declared_type: str | None
    found_type: str | None


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def schema_differences(actual_schema: StructType, ddl: str) -> list[SchemaDifference]:
    """Return the missing columns, extra columns and type mismatches relative to ``ddl``."""
    expected_types = _column_types(StructType.fromDDL(ddl))
    actual_types = _column_types(actual_schema)
    differences = []
    for name in expected_types | actual_types:
        expected_type = expected_types.get(name)
        actual_type = actual_types.get(name)
        if expected_type != actual_type:
            problem = (
                "missing"
                if not actual_type
                else "mistyped" if expected_type else "extra"
            )
            differences.append(
                SchemaDifference(name, problem, expected_type, actual_type)
            )
    return differences


def conform_to_schema(df: DataFrame, ddl: str) -> DataFrame:
    """Select the columns in ``ddl`` and cast them to their declared types, dropping any others.

    A missing column raises ``SchemaError``, since filling it with nulls would silently produce
    empty results downstream.
    """
    expected_types = _column_types(StructType.fromDDL(ddl))
    missing_cols = [name for name in expected_types if name not in df.columns]
    if missing_cols:
        raise SchemaError(f"Missing columns: {', '.join(missing_cols)}")
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in expected_types.items()
        )
    )
