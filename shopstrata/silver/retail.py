"""Clean retail invoice lines and deduplicate them across overlapping yearly sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.functions.flags import all_flags, first_flag
from shopstrata.functions.measures import (
    MONEY_TOTAL_TYPE,
    to_money,
    has_multiple_values,
)


def clean_retail_lines(sheets: DataFrame) -> DataFrame:
    """Deduplicate lines, ignoring ``sheet_name``, and label as 'credit', 'sale' or 'adjustment'."""
    line_type = first_flag(
        credit="startswith(invoice, 'C')",
        sale="invoice IS NOT NULL AND quantity > 0 AND price > 0",
        adjustment="true",
    )
    return (
        sheets.groupBy(*(name for name in sheets.columns if name != "sheet_name"))
        .agg(
            F.count("*").alias("source_rows"),
            has_multiple_values("sheet_name").alias("in_several_sheets"),
        )
        .withColumns(
            {
                "stock_code": F.upper(F.trim("stock_code")),
                "description": F.trim("description"),
                "price": to_money("price"),
                "amount": F.expr("quantity * price").cast(MONEY_TOTAL_TYPE),
                "line_type": line_type,
            }
        )
    )


def flag_retail_lines(lines: DataFrame) -> DataFrame:
    flags = all_flags(
        missing_customer="customer_no IS NULL",
        missing_stock_code="stock_code IS NULL",
        missing_date="invoice_date IS NULL",
        in_several_sheets="in_several_sheets",
    )
    flagged_lines = lines.withColumns(
        {"copies": F.col("source_rows"), "dq_flags": flags}
    )
    return flagged_lines.drop("in_several_sheets")
