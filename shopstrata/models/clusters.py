"""Segment the retailer's customers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.analytics.retail import aggregate_customer_totals
from shopstrata.runtime import checkpointed
from shopstrata.shop import Shop, open_shop

_RFM_COLUMNS = ("recency_days", "frequency", "gross_spend")


def customer_clusters(
    spark: SparkSession, source: str | Shop, clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster customers with k-means on log-transformed, standardized RFM features.

    ``cluster_no`` starts at 1 and is assigned in ascending order of mean spend.
    """
    customers_df = aggregate_customer_totals(
        open_shop(spark, source).retail_lines()
    ).drop("monetary")
    log_features = F.array(*(F.log1p(name) for name in _RFM_COLUMNS))
    features_df = checkpointed(
        customers_df.withColumn("logs", array_to_vector(log_features))
    )
    if features_df.isEmpty():
        return customers_df.withColumn("cluster_no", F.lit(1))
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    features_df = scaler.fit(features_df).transform(features_df)
    clustered_df = (
        KMeans(k=clusters, seed=seed, maxIter=200, tol=1e-3)
        .fit(features_df)
        .transform(features_df)
    )

    mean_spend_df = clustered_df.groupBy("prediction").agg(
        F.avg("gross_spend").alias("mean_spend")
    )
    cluster_order = [
        row.prediction
        for row in sorted(mean_spend_df.collect(), key=lambda row: row.mean_spend)
    ]
    cluster_no = F.array_position(F.lit(cluster_order), F.col("prediction")).cast("int")
    return clustered_df.select(*customers_df.columns, cluster_no.alias("cluster_no"))
