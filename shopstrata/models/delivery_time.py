"""Predict an order's delivery time in days from the information available at purchase."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.functions.text import UNKNOWN
from shopstrata.functions.times import DAY_SECS, days_between
from shopstrata.gold.histories import with_state_at_purchase
from shopstrata.runtime import checkpointed
from shopstrata.shop import Shop, open_shop

# Predictions are clamped to this range of days to guard against outlier promised dates.
VALID_DELIVERY_DAYS_RANGE = (0.01, 365.0)

_FEATURES = ["shipping_method", "state_code", "log_promised_days", "has_promise"]


def _build_examples(shop: Shop) -> DataFrame:
    delivery_secs = F.expr("double(CAST(delivered_at - purchased_at AS decimal(20,6)))")
    promised_days = F.greatest(days_between("purchased_at", "promised_date"), F.lit(1))
    orders_df = (
        shop.orders()
        .filter("purchased_at IS NOT NULL")
        .select(
            "order_id",
            "customer_id",
            "purchased_at",
            "delivered_at",
            "shipping_method",
            F.when(delivery_secs > 0, delivery_secs / DAY_SECS).alias("actual_days"),
            F.log(promised_days).alias("log_promised_days"),
            F.isnotnull("promised_date").alias("has_promise"),
        )
    )
    enriched_df = with_state_at_purchase(orders_df, shop.raw("market_customers"))
    return enriched_df.fillna(UNKNOWN, ["shipping_method", "state_code"])


def delivery_time_model(
    spark: SparkSession, source: str | Shop, cutoff: date = date(2024, 9, 1)
) -> DataFrame:
    """Predict days to delivery for orders placed on or after ``cutoff``.

    The model is trained on orders delivered before the cutoff. Linear regression on the
    log-transformed target handles long-tailed delays and estimates the median. The features are
    shipping method, promised days and the customer's state at purchase. Without training data,
    the prediction falls back to the promised days.
    """
    hasher = FeatureHasher(inputCols=_FEATURES, outputCol="features", numFeatures=512)
    examples_df = hasher.transform(
        checkpointed(_build_examples(open_shop(spark, source)))
    )
    training_df = examples_df.filter(F.to_date("delivered_at") < cutoff).dropna(
        subset="actual_days"
    )
    scoring_df = examples_df.filter(F.to_date("purchased_at") >= cutoff)
    if training_df.isEmpty():
        predictions_df = scoring_df.withColumn("prediction", F.col("log_promised_days"))
    else:
        labeled_df = training_df.withColumn("label", F.log("actual_days"))
        predictions_df = (
            LinearRegression(regParam=0.001, solver="normal")
            .fit(labeled_df)
            .transform(scoring_df)
        )
    min_log_days, max_log_days = (
        F.lit(math.log(days)) for days in VALID_DELIVERY_DAYS_RANGE
    )
    predicted_days = F.exp(
        F.least(F.greatest("prediction", min_log_days), max_log_days)
    )
    return predictions_df.select(
        "order_id", "actual_days", predicted_days.alias("predicted_days")
    )
