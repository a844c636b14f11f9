"""Daily audit of clickstream event arrivals at the collector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.functions.measures import has_multiple_values
from shopstrata.functions.times import parse_event_time
from shopstrata.shop import Shop, open_shop
from shopstrata.silver.clickstream import MAX_LATENESS_SECS

_COUNT_AGGREGATES = {
    "raw_rows": "sum(count)",
    "event_count": "count(*)",
    "anonymous_events": "count_if(user_id IS NULL)",
    "unreadable_events": "count_if(delay IS NULL)",
    "early_events": "count_if(delay < 0)",
    "timely_events": f"count_if(delay BETWEEN 0 AND {MAX_LATENESS_SECS})",
    "late_events": f"count_if(delay > {MAX_LATENESS_SECS})",
}


def clickstream_arrival_audit(spark: SparkSession, source: str | Shop) -> DataFrame:
    """Report duplicate, anonymous, unparseable, early and late events per arrival date.

    ``shared_session_ids`` counts the session ids sent by multiple users that day. Aggregating by
    session before rolling up to the day finds them without a second scan.
    """
    delay = (F.col("received_at") - parse_event_time("event_time")).cast(
        "decimal(18,6)"
    )
    return (
        open_shop(spark, source)
        .raw("clickstream")
        .groupBy("event_id", "session_id", "user_id", "event_time", "received_at")
        .count()
        .withColumn("delay", delay)
        .groupBy(F.to_date("received_at").alias("received_date"), "session_id")
        .agg(
            *(
                F.expr(f"{aggregate} AS {name}")
                for name, aggregate in _COUNT_AGGREGATES.items()
            ),
            F.expr("max(delay) AS max_delay"),
            has_multiple_values("user_id").alias("is_shared"),
        )
        .groupBy("received_date")
        .agg(
            *(F.sum(name).alias(name) for name in _COUNT_AGGREGATES),
            F.expr("bigint(floor(max(max_delay))) AS max_delay_secs"),
            F.expr(
                "count_if(is_shared AND session_id IS NOT NULL) AS shared_session_ids"
            ),
        )
    )
