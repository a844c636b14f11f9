"""Detect negative sentiment using only the review message."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import HashingTF, NGram, Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.models.classifier import predict_probability
from shopstrata.shop import Shop, open_shop

NUM_HASH_FEATURES = 1 << 16

# A word in any script, or a single symbol such as an emoji.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}']+|\p{So}"


def _with_features(reviews_df: DataFrame) -> DataFrame:
    """Hash the full message's unigrams and bigrams. Bigrams distinguish 'not good' from 'good'."""
    tokens = F.regexp_extract_all(F.lower("review_message"), F.lit(_TOKEN_PATTERN), 0)
    ngram = NGram(n=2, inputCol="words", outputCol="pairs")
    hashing_tf = HashingTF(
        numFeatures=NUM_HASH_FEATURES, binary=True, inputCol="terms", outputCol="found"
    )
    normalizer = Normalizer(inputCol="found", outputCol="features")
    bigrams_df = ngram.transform(reviews_df.withColumn("words", tokens))
    hashed_df = hashing_tf.transform(
        bigrams_df.withColumn("terms", F.concat("words", "pairs"))
    )
    return normalizer.transform(hashed_df).select(
        "review_id", "order_id", "is_negative", "features"
    )


def review_sentiment_model(
    spark: SparkSession, source: str | Shop, cutoff: date = date(2024, 9, 1)
) -> DataFrame:
    """Train on reviews before ``cutoff`` and predict the probability that the rest score 1 or 2."""
    reviews_df = (
        open_shop(spark, source)
        .order_reviews()
        .dropna(subset=["review_message", "reviewed_at"])
        .withColumn(
            "is_negative", F.expr("IF(score BETWEEN 1 AND 5, score <= 2, NULL)")
        )
    )
    is_before_cutoff = F.to_date("reviewed_at") < cutoff
    training_df = _with_features(
        reviews_df.filter(is_before_cutoff).dropna(subset="is_negative")
    )
    scoring_df = _with_features(reviews_df.filter(~is_before_cutoff))
    return predict_probability(
        training_df,
        scoring_df,
        "is_negative",
        regParam=0.001,
        standardization=False,
        maxIter=25,
    )
