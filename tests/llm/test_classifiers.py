"""Tests for the quality and toxicity classifiers. All toxic and low-quality examples are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopstrata.llm import quality, queries
from shopstrata.llm.corpus import get_labelled_texts, read_table
from shopstrata.llm.quality import dual_coordinate_descent, fit_quality, ngram_buckets
from shopstrata.llm.toxicity import fit_toxicity
from shopstrata.llm.toxicity_features import (
    Lexicon,
    extract_dense_features,
    lexicon_terms,
)
from tests.comparison import sorted_rows
from tests.llm.odd_rows import EDGE_CASE_ROWS

LABEL_SCHEMA = "doc_id bigint, label int"


def fit_small_forest(documents, labels):
    return fit_toxicity(documents, labels, trees=3)


def held_out_confusion_matrix(
    spark, data_dir: str, query, label_column: str
) -> Counter:
    labels = read_table(spark, data_dir, "labels")
    scored = query(spark, data_dir).join(labels, "doc_id", "left").collect()
    assert len(scored) == read_table(spark, data_dir, "documents").count()
    assert all(0 <= row.score <= 1 for row in scored)
    return Counter((row[label_column], row.predicted) for row in scored if row.held_out)


def test_dual_coordinate_descent_minimises_hinge_objective():
    rng = np.random.default_rng(11)
    indicators = rng.random((80, 12)) < 0.4
    scales = rng.normal(size=12)
    indicators[0] = False
    signed_labels = np.where(indicators[:, 0] ^ (rng.random(80) < 0.15), 1.0, -1.0)
    vectors = indicators * scales
    vectors /= np.linalg.norm(vectors, axis=1).clip(min=1e-12)[:, None]

    def objective(params: np.ndarray) -> float:
        losses = np.maximum(1 - signed_labels * (vectors @ params[:-1] + params[-1]), 0)
        return params @ params / 2 + 0.5 * losses.sum()

    sparse_rows = [np.flatnonzero(row) for row in indicators]
    fitted = np.append(
        *dual_coordinate_descent(sparse_rows, signed_labels, scales, 0.5, 1e-9, 5000)
    )
    perturbations = 0.01 * rng.normal(size=(2000, 13))
    assert all(
        objective(fitted) <= objective(fitted + delta) + 1e-6 for delta in perturbations
    )


def test_ngrams_are_independent_of_other_texts_in_batch():
    texts = pa.array(["a b", "b", "", "b B! b", " é "])
    unbatched = [ngram_buckets(texts[i : i + 1])[0].as_py() for i in range(len(texts))]
    assert ngram_buckets(texts).to_pylist() == unbatched
    assert [len(buckets) for buckets in unbatched[:3]] == [5, 2, 0]


def test_log_count_ratios_count_each_ngram_once_per_text(documents, table):
    texts = ["good good", "good", "bad"]
    model = fit_quality(documents(texts), table(LABEL_SCHEMA, enumerate([1, 1, 0])))
    buckets = ngram_buckets(pa.array(texts)).to_pylist()
    seen = sorted(set().union(*buckets))
    pos_counts = np.array(
        [1 + (bucket in buckets[0]) + (bucket in buckets[1]) for bucket in seen]
    )
    neg_counts = np.array([1 + (bucket in buckets[2]) for bucket in seen])
    assert model.ratios[seen] == pytest.approx(
        np.log(pos_counts / pos_counts.sum() * neg_counts.sum() / neg_counts)
    )


def test_toxicity_features_detect_obfuscation_and_second_person_targeting():
    lexicon = Lexicon(pa.array(["blarg*", "zorp"]), np.array([[0.5, 0.8], [0, 0]]))
    texts = ["idiot", "YOU big 1d10t!!", "you", "a s.c.u.m zorp, blargish", "zorp", ""]
    features = extract_dense_features(
        pa.array(texts), pa.array([0, 0, 0, 0, 1, 0]), lexicon
    )
    expected = {
        "insult_density": [1, 1 / 3, 0, 1 / 4, 0, 0],
        "word_lexicon_density": [0, 0, 0, 0.8 / 4, 0, 0],
        "stem_lexicon_density": [0, 0, 0, 0.5 / 4, 0, 0],
        "second_person_proximity": [0, 1 / 2, 0, 0, 0, 0],
        "capitals_rate": [0, 1 / 3, 0, 0, 0, 0],
        "punctuation_rate": [0, 2 / 3, 0, 1 / 4, 0, 0],
        "obfuscation_rate": [0, 1 / 3, 0, 1 / 4, 0, 0],
    }
    for name, values in expected.items():
        assert features[name] == pytest.approx(values), name
    terms = lexicon_terms(pa.array(["Blargy, blargy a", ""])).to_pylist()
    assert list(map(sorted, terms)) == [["a", "blar*", "blarg*", "blargy"], []]


@pytest.mark.parametrize("fit", [fit_quality, fit_small_forest])
def test_learns_marker_word_at_end_of_text(documents, table, fit):
    rng = random.Random(12)
    fillers = [" ".join(f"w{rng.randrange(50)}" for _ in range(20)) for _ in range(260)]
    texts = [text + " zorp" * (doc_id % 3 == 0) for doc_id, text in enumerate(fillers)]
    labels = table(
        LABEL_SCHEMA, [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(200)]
    )
    scores = sorted_rows(fit(documents(texts), labels).score(documents(texts)))
    assert all((score >= 0.7) == (doc_id % 3 == 0) for doc_id, score in scores[200:])
    repartitioned_df = documents(texts).repartition(5)
    assert sorted_rows(fit(repartitioned_df, labels).score(repartitioned_df)) == scores


@pytest.mark.parametrize("fit", [fit_quality, fit_small_forest])
def test_handles_edge_case_rows_and_labels(odd_documents, no_documents, table, fit):
    labels = table(
        LABEL_SCHEMA,
        [(1, 0), (2, 0), (4, 0), (5, 1), (5, 0), (6, None), (None, 1), (99, 1)],
    )
    scores = fit(odd_documents, labels).score(odd_documents).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert all(0 <= row.score <= 1 for row in scores)
    assert len({row.score for row in scores if row.doc_id in (1, 2, 3)}) == 1

    single_class_scores = fit(odd_documents, labels.filter("label = 1")).score(
        odd_documents
    )
    assert single_class_scores.agg(F.min("score")).first()[0] > 0.5
    untrained_model = fit(no_documents, labels)
    assert {row.score for row in untrained_model.score(odd_documents).collect()} == {
        0.5
    }
    assert untrained_model.score(no_documents).count() == 0


def test_training_samples_respect_size_limits(documents, table):
    docs_df = documents(
        ["fine words", "JUNK!! JUNK!!"][n % 2] + f" n{n}" for n in range(200)
    )
    labels = table(LABEL_SCHEMA, [(doc_id, 1 - doc_id % 2) for doc_id in range(200)])
    assert get_labelled_texts(docs_df, labels, max_examples=50).count() == 50
    scores = sorted_rows(
        fit_quality(docs_df, labels, max_indicators=300).score(docs_df)
    )
    assert all((score >= 0.5) == (doc_id % 2 == 0) for doc_id, score in scores)


def test_max_examples_is_enforced_with_duplicate_doc_ids(table, monkeypatch):
    sample_sizes = []

    def solver_spy(rows, *args):
        sample_sizes.append(len(rows))
        return dual_coordinate_descent(rows, *args)

    monkeypatch.setattr(quality, "dual_coordinate_descent", solver_spy)
    docs_df = table(
        "doc_id bigint, text string", [(1, f"text {i}") for i in range(200)]
    )
    fit_quality(docs_df, table(LABEL_SCHEMA, [(1, 1)]), max_examples=50)
    assert sample_sizes == [50]


def test_duplicate_texts_do_not_dominate_training_sample(documents, table):
    docs_df = documents(
        ["JUNK!! JUNK!!", "other words", *["the same fine words"] * 500]
    )
    labels = table(LABEL_SCHEMA, [(doc_id, int(doc_id > 0)) for doc_id in range(502)])
    scores = sorted_rows(
        fit_quality(docs_df, labels, max_indicators=100).score(docs_df)
    )
    assert [score > 0.5 for _, score in scores[:3]] == [False, True, True]


def test_training_labels_exclude_held_out_split(spark, sample_tables):
    training_labels = queries.read_training_labels(spark, sample_tables, "toxic")
    split_buckets = training_labels.selectExpr("crc32(string(doc_id)) % 3").distinct()
    assert sorted_rows(split_buckets) == [(0,), (2,)]


def test_quality_model_is_accurate_on_held_out_documents(spark, large_tables):
    confusion = held_out_confusion_matrix(
        spark, large_tables, queries.quality_scores, "quality"
    )
    assert (
        confusion[1, 0] <= 0.01 * confusion[1, 1]
        and confusion[0, 1] <= 0.03 * confusion[0, 0]
    )


def test_toxicity_model_is_accurate_on_held_out_documents(spark, large_tables):
    confusion = held_out_confusion_matrix(
        spark, large_tables, queries.toxicity_scores, "toxic"
    )
    assert (
        confusion[1, 0] <= 0.15 * confusion[1, 1]
        and confusion[0, 1] <= 0.01 * confusion[0, 0]
    )
