"""Text quality classifier: a linear SVM over naive Bayes features (NBSVM).

Each text is represented by binary indicators of its hashed n-grams. Each indicator is scaled by the
n-gram's log-count ratio between good and bad texts (Wang and Manning, "Baselines and bigrams",
2012), and a linear model with hinge loss is fitted by dual coordinate descent (Hsieh et al., 2008).

N-grams are built from words and from word shapes: case, surrounding punctuation, and whether the
word repeats the previous one. Shape features generalise to languages that the labels don't cover.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shopstrata.llm.batches import (
    PUNCTUATION,
    WordBatch,
    distinct_per_text,
    make_text_udf,
)
from shopstrata.llm.corpus import get_labelled_texts, text_or_empty
from shopstrata.runtime import materialize_to_parquet

# Shapes use a separate bucket range so that the many words of a long text can't collide with them.
WORD_BITS, SHAPE_BITS = 20, 16
NUM_BUCKETS = (1 << WORD_BITS) + (1 << SHAPE_BITS)

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def _encode_word_shapes(words: WordBatch, stripped: pa.Array) -> np.ndarray:
    """Encode each distinct word's case and leading and trailing punctuation as an integer."""
    punctuation = pa.array(list(PUNCTUATION))
    shapes = np.ones(len(stripped), np.uint64)
    for bounds in ((0, 1), (-1, None)):
        punct_index = pc.index_in(
            pc.utf8_slice_codeunits(words.spellings, *bounds), punctuation
        )
        shapes = shapes * 64 + punct_index.fill_null(
            len(punctuation)
        ).to_numpy().astype(np.uint64)
    for predicate in (
        pc.utf8_is_lower,
        pc.utf8_is_upper,
        pc.utf8_is_title,
        pc.utf8_is_alpha,
    ):
        shapes = shapes * 2 + np.asarray(predicate(stripped))
    return shapes


def ngram_buckets(texts: pa.Array) -> pa.ListArray:
    """Return each text's distinct hash buckets for n-grams of up to two words or three shapes."""
    words = WordBatch.of(texts)
    stripped = words.bare()
    lowercased = np.asarray(pc.utf8_lower(stripped).cast(pa.binary()))
    terms = words.spread(np.fromiter(map(xxh3_64_intdigest, lowercased), np.uint64))
    shapes = words.spread(_encode_word_shapes(words, stripped)) * 2
    shapes[1:] += (words.rows[1:] == words.rows[:-1]) & (terms[1:] == terms[:-1])

    rows, buckets = [], []
    feature_groups = ((terms, 2, WORD_BITS, 0), (shapes, 3, SHAPE_BITS, 1 << WORD_BITS))
    for codes, max_n, bits, bucket_offset in feature_groups:
        hashes = np.zeros(len(codes) + 1, np.uint64)
        for n in range(1, max_n + 1):
            hashes = (
                hashes[:-1] ^ (hashes[:-1] >> 32) ^ codes[n - 1 :]
            ) * _GOLDEN_RATIO
            in_same_text = words.rows[: len(hashes)] == words.rows[n - 1 :]
            rows.append(words.rows[n - 1 :][in_same_text])
            buckets.append(
                (hashes[in_same_text] >> (64 - bits)).astype(np.int32) + bucket_offset
            )
    return distinct_per_text(np.concatenate(rows), np.concatenate(buckets), len(texts))


def dual_coordinate_descent(
    rows: Sequence[np.ndarray],
    targets: np.ndarray,
    scales: np.ndarray,
    cost: float,
    tolerance: float = 0.05,
    max_epochs: int = 100,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise ``(|w|^2 + b^2) / 2 + cost * sum of hinge losses``.

    Each row lists its active feature indices. Its feature vector holds their ``scales`` and is
    L2-normalised. Between full epochs, only the support vectors are visited.
    """
    weights = np.zeros(len(scales))
    bias = 0.0
    duals = np.zeros(len(rows))
    norms = [np.linalg.norm(scales[row]) for row in rows]
    shuffle = np.random.default_rng(0).permutation
    is_full_epoch = True
    for epoch in range(1, max_epochs + 1):
        max_step = 0.0
        for i in shuffle(len(rows) if is_full_epoch else np.flatnonzero(duals)):
            row = rows[i].astype(np.intp)
            vector = scales[row] / (norms[i] or 1)
            curvature = 2 if norms[i] else 1
            gradient = targets[i] * (weights[row] @ vector + bias) - 1
            step = min(max(duals[i] - gradient / curvature, 0), cost) - duals[i]
            if step:
                duals[i] += step
                weights[row] += step * targets[i] * vector
                bias += step * targets[i]
                max_step = max(max_step, abs(step) * curvature)
        if is_full_epoch and max_step < tolerance:
            break
        is_full_epoch = max_step < tolerance or epoch % 10 == 0
    return weights, float(bias)


@dataclass(frozen=True)
class QualityModel:
    """NBSVM with one log-count ratio and weight per bucket, independent of the corpus size."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, texts: pa.Array) -> np.ndarray:
        features = ngram_buckets(texts)
        rows = pc.list_parent_indices(features).to_numpy()
        buckets = features.flatten().to_numpy()
        ratios = self.ratios[buckets]
        norms = np.sqrt(np.bincount(rows, ratios * ratios, len(texts)))
        dot_products = np.bincount(rows, ratios * self.weights[buckets], len(texts))
        return dot_products / np.where(norms > 0, norms, 1) + self.bias

    def _score(self, spark: SparkSession) -> Column:
        broadcast_model = spark.sparkContext.broadcast(self)

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array((1 + np.tanh(broadcast_model.value.margins(texts))) / 2)

        return make_text_udf(spark, score_batch, "double")(
            F.make_valid_utf8(text_or_empty())
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` from 0 to 1, with the decision boundary at 0.5.

        The score depends only on the text, which is never truncated. Null or blank texts are scored
        from the bias alone. Returns one row per input row and ignores other columns.
        """
        return documents.select(
            "doc_id", self._score(documents.sparkSession).alias("score")
        )

    def keep_good(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving all columns."""
        return documents.filter(self._score(documents.sparkSession) >= threshold)


def _compute_log_count_ratios(examples: DataFrame, smoothing: float) -> np.ndarray:
    counts = (
        examples.select("label", F.explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .agg(F.sum("label").alias("good"), F.sum(1 - F.col("label")).alias("bad"))
        .toArrow()
    )
    good, bad = (counts[name].to_numpy() + smoothing for name in ("good", "bad"))
    ratios = np.zeros(NUM_BUCKETS, np.float32)
    ratios[counts["bucket"].to_numpy()] = np.log(good / good.sum()) - np.log(
        bad / bad.sum()
    )
    return ratios


def _collect_bounded_sample(
    examples: DataFrame, max_examples: int, max_indicators: int
) -> tuple[list, np.ndarray]:
    """Collect feature indices and -1/+1 targets in hash order until either limit is reached.

    There can be more examples than labels, since any number of texts may share a labelled id.
    """
    sizes = examples.selectExpr("draw", "size + 1L AS size").orderBy("draw")
    sizes = sizes.limit(max_examples + 1).toArrow()
    cumulative_sizes = np.cumsum(sizes["size"].to_numpy()[:max_examples])
    sample_size = np.searchsorted(cumulative_sizes, max_indicators, side="right")
    if sample_size < len(sizes):
        examples = examples.filter(F.col("draw") < sizes["draw"][sample_size].as_py())
    sample = examples.toArrow()
    order = np.argsort(sample["draw"].to_numpy())
    rows = [row.values.to_numpy() for row in sample["buckets"]]
    return [rows[i] for i in order], 2.0 * sample["label"].to_numpy()[order] - 1


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    cost: float = 10.0,
    smoothing: float = 1.0,
    max_examples: int = 500_000,
    max_indicators: int = 12_000_000,
) -> QualityModel:
    """Train on ``documents`` and ``labels`` (``doc_id``, ``label``), where 1 is good and 0 is bad.

    Spark counts the n-grams of up to ``max_examples`` labelled documents. Coordinate descent is
    sequential, so it runs on the driver, on a subsample with at most ``max_indicators`` n-grams in
    total (four bytes each). Both samples are selected by hash, so training is deterministic.

    Null labels and ids are ignored, and labelled texts are deduplicated. If only one class is
    present, all scores are biased towards it. With no labels or documents, every score is 0.5.
    """
    buckets_udf = make_text_udf(documents.sparkSession, ngram_buckets, "array<int>")
    sample_hash = F.xxhash64("text", "label").alias("draw")
    examples = materialize_to_parquet(
        get_labelled_texts(documents, labels, max_examples)
        .select(sample_hash, "label", buckets_udf("text").alias("buckets"))
        .withColumn("size", F.size("buckets"))
    )
    ratios = _compute_log_count_ratios(examples, smoothing)
    rows, targets = _collect_bounded_sample(examples, max_examples, max_indicators)
    weights, bias = dual_coordinate_descent(rows, targets, ratios, cost)
    return QualityModel(ratios, weights.astype(np.float32), bias)
