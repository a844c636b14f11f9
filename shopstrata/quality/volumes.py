"""Monitor daily row counts per source to detect outages and duplicate exports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstrata.functions.flags import first_flag
from shopstrata.operators.joins import union_all
from shopstrata.runtime import checkpointed
from shopstrata.shop import Shop, open_shop

# Arrival timestamp column for each source.
ARRIVAL_TIMES = {
    "clickstream": "received_at",
    "market_customers": "exported_at",
    "market_orders": "exported_at",
    "market_order_items": "exported_at",
}

BASELINE_WEEKS = 4

# A day is anomalous if its deviation exceeds both this fraction of the baseline and this many
# Poisson standard errors.
ALERT_SHARE = 0.5
ALERT_ERRORS = 4


def detect_volume_anomalies(
    arrivals: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compare row counts per ``source_name`` and ``arrival_date`` with the preceding weeks.

    Each source is checked daily from its first arrival through ``as_of``, which defaults to the
    latest arrival date of any source. ``expected_rows`` is the median for the same weekday, so it
    is robust to a single earlier incident. It is frozen while a source delivers no rows, so that
    an outage never becomes the baseline. Windows operate on one row per day.
    """
    source_window = Window.partitionBy("source_name").orderBy("arrival_date")
    baseline_window = (
        Window.partitionBy("source_name", F.weekday("arrival_date"))
        .orderBy("arrival_date")
        .rowsBetween(-BASELINE_WEEKS, -1)
    )
    has_history = F.count("*").over(baseline_window) == BASELINE_WEEKS
    history = F.sort_array(F.collect_list("row_count").over(baseline_window))
    median = (
        F.get(history, (BASELINE_WEEKS - 1) // 2) + F.get(history, BASELINE_WEEKS // 2)
    ) / 2
    tolerance = f"greatest({ALERT_SHARE} * expected_rows, {ALERT_ERRORS} * sqrt(expected_rows + 1))"
    status = first_flag(
        no_history="expected_rows IS NULL",
        missing="row_count = 0 AND expected_rows >= 1",
        normal=f"abs(row_count - expected_rows) <= {tolerance}",
        low="row_count < expected_rows",
        high="true",
    )
    outage_window = Window.partitionBy(
        "source_name",
        F.weekday("arrival_date"),
        "last_arrival",
        F.col("row_count") == 0,
    ).orderBy("arrival_date")

    daily_counts = checkpointed(arrivals.groupBy("source_name", "arrival_date").count())
    end_date = F.lit(as_of or daily_counts.agg(F.max("arrival_date")).first()[0]).cast(
        "date"
    )
    return (
        daily_counts.filter(F.col("arrival_date") <= end_date)
        .withColumn(
            "until",
            F.coalesce(F.lead("arrival_date").over(source_window) - 1, end_date),
        )
        .withColumnRenamed("arrival_date", "last_arrival")
        .withColumn("arrival_date", F.explode(F.sequence("last_arrival", "until")))
        .withColumn("row_count", F.expr("IF(arrival_date = last_arrival, count, 0)"))
        .withColumn("expected_rows", F.when(has_history, median))
        .withColumn("expected_rows", F.first("expected_rows").over(outage_window))
        .select(
            "source_name",
            "arrival_date",
            "row_count",
            "expected_rows",
            status.alias("status"),
        )
    )


def source_volume_anomalies(
    spark: SparkSession, source: str | Shop, as_of: date | None = None
) -> DataFrame:
    """Flag days on which a source's volume is missing, unusually low or unusually high."""
    shop = open_shop(spark, source)
    arrivals = union_all(
        shop.raw(name).selectExpr(
            f"'{name}' AS source_name", f"to_date({time_col}) AS arrival_date"
        )
        for name, time_col in ARRIVAL_TIMES.items()
    )
    return detect_volume_anomalies(arrivals.dropna(), as_of)
