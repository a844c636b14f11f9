"""Logistic regression with a base-rate fallback for empty or single-class training data."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.runtime import checkpointed


def predict_probability(
    training_df: DataFrame,
    scoring_df: DataFrame,
    label_col: str,
    **model_params: object,
) -> DataFrame:
    """Replace ``features`` in ``scoring_df`` with the ``probability`` that the label is true.

    ``model_params`` are passed to MLlib's ``LogisticRegression``. If the training data does not
    contain both classes, every row gets the smoothed base rate of the training labels.
    """
    training_df = checkpointed(
        training_df.select("features", F.col(label_col).cast("double").alias("label"))
    )
    num_examples, num_positives = training_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    passthrough_cols = scoring_df.drop("features").columns
    if num_positives in (0, num_examples):
        return scoring_df.select(
            *passthrough_cols,
            F.lit((num_positives + 1) / (num_examples + 2)).alias("probability"),
        )
    model = LogisticRegression(**model_params).fit(training_df)
    # Avoid model.transform: it serializes the training summary, which references the SparkSession,
    # and the session is no longer serializable once it has observed a write.
    weighter = ElementwiseProduct(
        scalingVec=model.coefficients, inputCol="features", outputCol="terms"
    )
    terms = F.unwrap_udt("terms")["values"]
    margin = F.aggregate(terms, F.lit(model.intercept), lambda acc, term: acc + term)
    return weighter.transform(scoring_df).select(
        *passthrough_cols, (1 / (1 + F.exp(-margin))).alias("probability")
    )
