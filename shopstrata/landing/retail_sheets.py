"""Export the retailer's spreadsheet rows to one CSV landing folder per sheet."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.functions.measures import to_money
from shopstrata.shop import Shop, open_shop
from shopstrata.sources.csv_files import WRITE_OPTIONS
from shopstrata.sources.lakehouse import Lakehouse
from shopstrata.sources.schemas import RETAIL_HEADERS

log = logging.getLogger(__name__)


def prepare_export_rows(lines_df: DataFrame) -> DataFrame:
    """Replace ``sheet_name`` with a ``folder`` partition column and fill null strings with ""."""
    folder = F.translate("sheet_name", " -", "__").alias("folder")
    return lines_df.select(folder, "*").drop("sheet_name").fillna("")


def export_sheets(lake: Lakehouse, lines_df: DataFrame) -> DataFrame:
    """Write all sheets in one pass to ``folder=<name>`` partitions and return their row counts.

    Dynamic partition overwrite replaces earlier exports of these sheets and preserves the others.
    """
    export_df = prepare_export_rows(lines_df)
    (
        export_df.withColumnsRenamed(RETAIL_HEADERS)
        .write.partitionBy("folder")
        .options(**WRITE_OPTIONS, partitionOverwriteMode="dynamic")
        .csv(lake.config.landing_path(lake.config.retail.subpath), mode="overwrite")
    )
    return export_df.groupBy("folder").agg(F.count("*").alias("row_count"))


def retail_sheet_export(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Export every retail sheet to the landing zone and return the exported rows."""
    shop = open_shop(spark, source)
    lines_df = shop.raw("retail_lines")
    for folder, row_count in export_sheets(
        shop.export_lake(), lines_df
    ).toLocalIterator():
        log.info("Exported %d rows to sheet folder %s", row_count, folder)
    return prepare_export_rows(lines_df).withColumn("price", to_money("price"))
