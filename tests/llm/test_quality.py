"""Tests for the label model on simulated votes and the classifier on held-out labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from smeltery.llm import queries
from smeltery.llm.quality import LabelModel, train_quality_classifier
from smeltery.sources.files import read_dataset
from tests.llm.corpus import documents, has_extras, make_edge_case_rows, prose


def make_low_quality_text(seed):
    """Generate prose corrupted in one of three ways, selected by the seed."""
    words = prose(seed).split()
    return ["### ".join(words), "!! ".join(words).upper(), " ".join(words[:1] * 80)][
        seed % 3
    ]


def test_label_model_recovers_accuracies_from_votes():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6, 0.55])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((len(true_labels), 6)) < accuracies, true_labels, -true_labels
    )
    votes *= rng.random(votes.shape) < 0.7
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.classes[1] == pytest.approx(0.7, abs=0.02)
    is_positive = true_labels[:, 0] > 0
    majority_vote_accuracy = np.mean((votes.sum(axis=1) >= 0) == is_positive)
    assert (
        np.mean((model.posterior(votes) > 0.5) == is_positive) > majority_vote_accuracy
    )


def test_rejects_low_quality_and_blank_texts_regardless_of_partitioning():
    rows = [
        (n, make_low_quality_text(n) if n % 5 == 0 else prose(n)) for n in range(300)
    ] + make_edge_case_rows()
    classifier = train_quality_classifier(documents(rows), max_training_docs=150)
    predictions = classifier.classify(documents(rows)).collect()
    assert len(predictions) == len(rows) and all(map(has_extras, predictions))
    assert all(
        r.kept == (r.doc_id % 5 > 0) for r in predictions if r.doc_id in range(300)
    )
    assert all(
        r.quality_score == 0 and not r.kept
        for r in predictions
        if not (r.text or "").strip()
    )
    assert all(r.kept for r in predictions if len(r.text or "") > 100_000)
    assert classifier.keep_good(documents(rows)).count() == sum(
        r.kept for r in predictions
    )
    retrained = train_quality_classifier(
        documents(rows[::-1]).coalesce(1), max_training_docs=150
    )
    assert np.array_equal(retrained.weights, classifier.weights)


def test_training_sample_uses_stricter_of_document_and_feature_limits():
    texts = [make_low_quality_text(n) if n % 5 == 0 else prose(n) for n in range(60)]
    docs = documents(
        list(enumerate(text + " " * (2000 - len(text.encode())) for text in texts))
    )
    doc_limit_model = train_quality_classifier(docs, max_training_docs=20)
    feature_limit_model = train_quality_classifier(
        docs, max_training_features=20 * 1000
    )
    higher_limit_model = train_quality_classifier(docs, max_training_features=60 * 1000)
    assert np.array_equal(feature_limit_model.weights, doc_limit_model.weights)
    assert not np.array_equal(higher_limit_model.weights, doc_limit_model.weights)


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], list(enumerate(map(prose, range(50))))]
)
def test_classifier_trained_without_low_quality_text_keeps_prose(rows):
    classifier = train_quality_classifier(documents(rows))
    assert classifier.classify(documents(rows)).count() == len(rows)
    assert classifier.keep_good(documents([(1, prose(99))])).count() == 1


def test_predictions_match_held_out_labels(spark, sample_tables):
    docs = read_dataset(spark, sample_tables, "documents")
    labels = read_dataset(spark, sample_tables, "labels")
    classifier = train_quality_classifier(docs.join(labels, "doc_id", "left_anti"))
    for predictions_df in (
        classifier.classify(docs),
        queries.weak_label_quality(spark, sample_tables),
    ):
        by_label = predictions_df.join(labels, "doc_id").groupBy("quality")
        pass_rates = dict(by_label.agg(F.avg(F.col("kept").cast("int"))).collect())
        assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1
