"""Predict repeat-purchase probability to identify customers at risk of churn."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.analytics.revenue import get_purchased_orders
from shopstrata.models.classifier import predict_probability
from shopstrata.runtime import checkpointed
from shopstrata.shop import Shop, open_shop

TRAINING_SNAPSHOTS = 2


def _build_snapshots(
    orders_df: DataFrame, snapshot_dates: list[date], horizon_days: int
) -> DataFrame:
    """Build point-in-time features and labels per snapshot date and customer with a prior order."""
    feature_exprs = (
        "count_if(age > 0)",
        "count_if(age BETWEEN 1 AND 90)",
        "count_if(age BETWEEN 1 AND 365)",
        "min(age) FILTER (WHERE age > 0)",
        "max(age)",
    )
    return (
        orders_df.withColumn("as_of", F.explode(F.lit(snapshot_dates)))
        .withColumn("age", F.datediff("as_of", F.to_date("purchased_at")))
        .groupBy("customer_id", "as_of")
        .agg(
            F.expr("count_if(age > 0) AS prior_orders"),
            F.expr(f"some(age <= 0 AND age > -{horizon_days}) AS bought_again"),
            F.array(*(F.log1p(F.expr(expr)) for expr in feature_exprs)).alias(
                "features"
            ),
        )
        .filter("prior_orders > 0")
    )


def repeat_purchase_model(
    spark: SparkSession,
    source: str | Shop,
    cutoff: date = date(2024, 9, 1),
    horizon_days: int = 90,
) -> DataFrame:
    """Predict repeat purchases within ``horizon_days`` from ``cutoff``, alongside actual outcomes.

    The model is trained on customer snapshots taken one and two horizons earlier, so all training
    labels are known by the cutoff.
    """
    orders_df = get_purchased_orders(open_shop(spark, source)).dropna(
        subset="customer_id"
    )
    snapshot_dates = [
        cutoff - timedelta(horizon_days * lag) for lag in range(TRAINING_SNAPSHOTS + 1)
    ]
    snapshots_df = checkpointed(
        _build_snapshots(orders_df, snapshot_dates, horizon_days)
    )
    snapshots_df = snapshots_df.withColumn("features", array_to_vector("features"))
    is_before_cutoff = F.col("as_of") < cutoff
    training_df = snapshots_df.filter(is_before_cutoff)
    scoring_df = snapshots_df.filter(~is_before_cutoff).drop("as_of")
    return predict_probability(training_df, scoring_df, "bought_again", regParam=0.01)
