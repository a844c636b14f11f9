"""Toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration.

The features use a list of common insults and a lexicon learned from the labels. A lexicon overfits
its training texts, so the trees would rely on it too heavily. To avoid this target leakage,
labelled texts are split into folds and their features are computed with out-of-fold weights.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.llm.batches import make_text_udf
from shopstrata.llm.corpus import get_labelled_texts, text_or_empty
from shopstrata.llm.toxicity_features import (
    Lexicon,
    extract_dense_features,
    lexicon_terms,
)
from shopstrata.runtime import checkpointed, materialize_to_parquet

NUM_FOLDS = 5
MIN_WEIGHT = 0.2

_WILSON_Z_SCORE = 2.0  # standard deviations
_EXAMPLES_PER_TASK = 20_000


def _term_weight(n_toxic: Column, total: Column, base_rate: float) -> Column:
    """Weight a term by how far the Wilson lower bound of its toxic rate exceeds the base rate."""
    z = _WILSON_Z_SCORE
    margin = z * F.sqrt(
        n_toxic * (total - n_toxic) / F.greatest(total, F.lit(1)) + z * z / 4
    )
    weight = ((n_toxic + z * z / 2 - margin) / (total + z * z) - base_rate) / (
        1 - base_rate
    )
    return F.when(weight >= MIN_WEIGHT, weight).otherwise(0.0)


def _learn_lexicon(examples: DataFrame, base_rate: float, max_terms: int) -> Lexicon:
    """Learn out-of-fold term weights for each fold, followed by weights from all folds."""
    terms = make_text_udf(examples.sparkSession, lexicon_terms, "array<string>")("text")
    fold_weights = [
        _term_weight(
            F.count_if((F.col("fold") != held_out_fold) & (F.col("label") == 1)),
            F.count_if(F.col("fold") != held_out_fold),
            base_rate,
        )
        for held_out_fold in range(NUM_FOLDS + 1)
    ]
    top_terms = (
        examples.select("fold", "label", F.explode(terms).alias("term"))
        .groupBy("term")
        .agg(F.array(*fold_weights).alias("weights"))
        .filter(F.array_max("weights") > 0)
        .orderBy(F.array_max("weights").desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    weights = (
        top_terms["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FOLDS + 1)
    )
    return Lexicon(top_terms["term"].combine_chunks(), weights.T.astype(np.float32))


def _feature_vector(spark: SparkSession, lexicon: Lexicon, fold: Column) -> Column:
    broadcast_lexicon = spark.sparkContext.broadcast(lexicon)

    def build_vectors(texts: pa.Array, folds: pa.Array) -> pa.Array:
        matrix = np.column_stack(
            list(extract_dense_features(texts, folds, broadcast_lexicon.value).values())
        )
        offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, matrix.ravel())

    values = make_text_udf(spark, build_vectors, "array<double>")("text", fold)
    return array_to_vector(values).alias("features")


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and calibrated trees, or only ``base_rate`` if a class had no training examples."""

    base_rate: float
    lexicon: Lexicon | None = None
    calibrated_trees: PipelineModel | None = None

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability that the document is toxic.

        The score depends only on the text, which is never truncated. Null or blank texts have an
        all-zero feature vector. Returns one row per input row and ignores other columns.
        """
        if self.calibrated_trees is None:
            return documents.select("doc_id", F.lit(self.base_rate).alias("score"))
        texts = documents.select(
            "doc_id", F.make_valid_utf8(text_or_empty()).alias("text")
        )
        features = _feature_vector(
            documents.sparkSession, self.lexicon, F.lit(NUM_FOLDS)
        )
        scored = self.calibrated_trees.transform(texts.select("doc_id", features))
        return scored.select("doc_id", "score")


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    trees: int = 20,
    max_depth: int = 3,
    max_terms: int = 50_000,
    max_examples: int = 500_000,
) -> ToxicityModel:
    """Train on ``documents`` and ``labels`` (``doc_id``, ``label``), where 1 is toxic and 0 is not.

    Up to ``max_examples`` labelled documents are sampled by hash. The lexicon keeps the top
    ``max_terms`` terms by weight, breaking ties by code point. The trees are trained on 75% of the
    examples and calibrated on the rest; if either split lacks a class, both steps use all examples.

    Null labels and ids are ignored, and labelled texts are deduplicated. If either class is
    missing, every score is the smoothed toxic rate, which is 0.5 with no labels or documents.
    """
    examples = materialize_to_parquet(
        get_labelled_texts(documents, labels, max_examples)
    )
    total, n_toxic = examples.selectExpr("count(*)", "count_if(label = 1)").first()
    base_rate = (n_toxic + 1) / (total + 2)
    if n_toxic in (0, total):
        return ToxicityModel(base_rate)

    text_hash = F.xxhash64("text")
    examples = examples.withColumns(
        {"draw": text_hash, "fold": F.pmod(text_hash, F.lit(NUM_FOLDS))}
    )
    lexicon = _learn_lexicon(examples, base_rate, max_terms)
    features = _feature_vector(documents.sparkSession, lexicon, F.col("fold"))
    # Make partitioning and row order deterministic: the trees' sampled split points depend on both.
    training = calibration = checkpointed(
        examples.select("draw", "label", features)
        .repartitionById(math.ceil(total / _EXAMPLES_PER_TASK), F.hash("draw"))
        .sortWithinPartitions("draw", "label")
    )
    is_calibration = F.col("draw") % 4 == 0
    if training.select(is_calibration, "label").distinct().count() == 4:
        training, calibration = training.filter(~is_calibration), training.filter(
            is_calibration
        )
    gbt_model = GBTClassifier(
        maxIter=trees, maxDepth=max_depth, stepSize=0.2, seed=0
    ).fit(training)
    isotonic_model = IsotonicRegression(
        featuresCol="rawPrediction", featureIndex=1, predictionCol="score"
    ).fit(gbt_model.transform(calibration))
    return ToxicityModel(base_rate, lexicon, PipelineModel([gbt_model, isotonic_model]))
