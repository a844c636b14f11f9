"""A table of current customers, upserted from successive exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.operators.versions import get_latest_records
from shopstrata.sources.batch_tables import BatchTable, latest_per_key
from shopstrata.sources.lakehouse import SILVER, Lakehouse
from shopstrata.sources.schemas import SOURCE_SCHEMAS


def get_current_customers_table(lake: Lakehouse) -> BatchTable:
    """Return the table of latest customer records, with the loads that first and last wrote each."""
    schema = f"{SOURCE_SCHEMAS['market_customers']}, inserted_in int, written_in int"
    merge = latest_per_key(
        "customer_id", "(exported_at, -written_in)", least=["inserted_in"]
    )
    return BatchTable(
        lake.spark, lake.table_path(SILVER, "current_customers"), schema, merge
    )


def upsert_customers(lake: Lakehouse, exports: DataFrame) -> int:
    """Upsert one load of customer exports and return its 1-based load number.

    Only a strictly later export replaces an existing row, so late and replayed loads are safe.
    """
    table = get_current_customers_table(lake)
    load_number = (table.last_number() or 0) + 1
    audit_columns = {
        "inserted_in": F.lit(load_number),
        "written_in": F.lit(load_number),
    }
    table.append(
        load_number,
        get_latest_records(exports, "customer_id").withColumns(audit_columns),
    )
    return load_number
