"""A weakly supervised quality classifier that needs no labeled data.

Heuristic labeling functions vote on every document. Expectation-maximisation over the vote patterns
estimates each function's confusion matrix on good and junk text (Dawid and Skene, 1979), giving
every document a soft label. These labels train a linear scorer on hashed word features, which
generalises to texts where the labeling functions abstain or disagree.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm import arrays
from smeltery.llm.labellers import (
    GOOD,
    JUNK,
    LABELING_FUNCTIONS,
    apply_labeling_functions,
)
from smeltery.llm.memory import configure_arrow_batch_size
from smeltery.llm.repetition import share
from smeltery.llm.text import Texts, map_text_blocks, extend_rolling_hashes

NUM_FEATURES = 2**16
# Limits on the number of documents and total features in the scorer's training sample.
MAX_TRAINING_DOCS = 5_000
MAX_TRAINING_FEATURES = 4_000_000
MIN_QUALITY = 0.5

_EM_ROUNDS = 100
# Pseudocounts for each labeling function, by class (junk, good) and vote (junk, abstain, good).
# They prevent label switching and dominate when the corpus has too few examples of a class.
_PRIOR_VOTES = np.array([[1.0, 1.0, 0.25], [0.05, 1.0, 1.0]])
_TRAINING_STEPS = 80
_LEARNING_RATE = 4.0
_MOMENTUM = 0.9
_WEIGHT_DECAY = 1e-5
_EXAMPLE_SCHEMA = "votes array<tinyint>, features array<int>, values array<float>"


@dataclass(frozen=True)
class LabelModel:
    """Class priors (junk, good) and vote probabilities, ``behaviour[labeler, class, vote + 1]``."""

    classes: np.ndarray
    behaviour: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model to the distinct patterns in ``votes`` and their document counts."""
        one_hot_votes = np.eye(3)[votes + 1]
        prob_good = ((votes == JUNK).sum(axis=1) < 2).astype(float)
        for _ in range(_EM_ROUNDS):
            expected_counts = (
                np.column_stack([1 - prob_good, prob_good]) * counts[:, None]
            )
            class_counts = expected_counts.sum(axis=0) + 1
            vote_counts = (
                np.einsum("pc,plv->lcv", expected_counts, one_hot_votes) + _PRIOR_VOTES
            )
            model = cls(
                class_counts / class_counts.sum(),
                vote_counts / vote_counts.sum(axis=2, keepdims=True),
            )
            prob_good = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of ``votes``."""
        log_ratios = np.log(self.behaviour[:, 1] / self.behaviour[:, 0])
        total_log_ratio = log_ratios[np.arange(votes.shape[1]), votes + 1].sum(axis=1)
        return _sigmoid(total_log_ratio + np.log(self.classes[1] / self.classes[0]))

    def accuracies(self) -> np.ndarray:
        """Return the estimated accuracy of each labeling function, excluding abstentions."""
        joint = self.behaviour[:, :, [JUNK + 1, GOOD + 1]] * self.classes[:, None]
        return np.trace(joint, axis1=1, axis2=2) / joint.sum(axis=(1, 2))


@dataclass(frozen=True)
class QualityClassifier:
    """A linear scorer and the label model that produced its training labels."""

    label_model: LabelModel
    weights: np.ndarray
    bias: float

    def quality(self) -> Column:
        """Return the probability that the full ``text`` is good; 0 if null or without words."""
        return map_text_blocks(partial(_score_texts, self.weights, self.bias), "double")

    def classify(self, docs: DataFrame, min_quality: float = MIN_QUALITY) -> DataFrame:
        """Add ``quality_score`` and a ``kept`` flag for scores of at least ``min_quality``.

        Rows are scored independently with no shuffle; duplicate rows and null ids have no effect.
        """
        scored = docs.withColumn("quality_score", self.quality())
        return scored.withColumn("kept", F.col("quality_score") >= min_quality)

    def keep_good(self, docs: DataFrame, min_quality: float = MIN_QUALITY) -> DataFrame:
        """Filter to the documents that ``classify`` flags as ``kept``, without adding columns."""
        return docs.where(self.quality() >= min_quality)


def train_quality_classifier(
    docs: DataFrame,
    max_training_docs: int = MAX_TRAINING_DOCS,
    max_training_features: int = MAX_TRAINING_FEATURES,
) -> QualityClassifier:
    """Fit the label model to the votes on all ``docs``, and the scorer to a bounded sample.

    Only vote patterns are collected from the full corpus: at most 3**n for n labeling functions.
    Sampling is hash-based, so it does not depend on partitioning. Texts without words are ignored
    in training; if there are no others, the classifier accepts every text that has words.

    The sample is capped by both ``max_training_docs`` and ``max_training_features``. Each text is
    budgeted one feature per two bytes, up to ``NUM_FEATURES``, so the default is about 8 MB of
    text, or 61 texts of 131 KB or more. The sample must fit in memory on the driver.
    """
    configure_arrow_batch_size(docs.sparkSession)
    sample_hash = F.xxhash64("doc_id", "text").alias("draw")
    texts = docs.select(F.col("text").cast("string"), sample_hash)
    votes = map_text_blocks(_compute_votes, "array<tinyint>").alias("votes")
    patterns = texts.select(votes).groupBy("votes").count().toArrow()
    vote_matrix = _to_vote_matrix(patterns)
    counts = patterns["count"].to_numpy()
    order = np.lexsort(vote_matrix.T)
    label_model = LabelModel.fit(
        vote_matrix[order], (counts * vote_matrix.any(axis=1))[order]
    )

    is_sampled = _build_sample_filter(texts, max_training_docs, max_training_features)
    sample = texts.where(is_sampled).dropDuplicates(["draw"])
    examples = sample.select(
        "draw", map_text_blocks(_build_training_examples, _EXAMPLE_SCHEMA).alias("row")
    )
    examples = examples.select("draw", "row.*").toArrow().sort_by("draw")
    labels = label_model.posterior(_to_vote_matrix(examples))
    return QualityClassifier(label_model, *_fit_scorer(examples, labels))


def _build_sample_filter(texts: DataFrame, max_docs: int, max_features: int) -> Column:
    """Build a predicate selecting the lowest hashes within the document and feature limits."""
    # Upper bound: a word plus its separator takes at least two bytes, and features are distinct.
    feature_bound = F.least(F.octet_length("text") / 2, F.lit(NUM_FEATURES)).alias(
        "features"
    )
    candidates = (
        texts.where(F.col("text").isNotNull()).select("draw", feature_bound).distinct()
    )
    bottom_k = candidates.orderBy("draw").limit(max_docs).toArrow()
    within_budget = bottom_k["features"].to_numpy().cumsum() <= max_features
    sampled_hashes = bottom_k["draw"].to_numpy()[within_budget]
    return (
        F.col("draw") <= int(sampled_hashes[-1])
        if len(sampled_hashes)
        else F.lit(False)
    )


def _fit_scorer(examples: pa.Table, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit logistic regression to soft labels using gradient descent with momentum."""
    features, offsets = arrays.flatten_lists(examples["features"].combine_chunks())
    values, _ = arrays.flatten_lists(examples["values"].combine_chunks())
    sizes = np.diff(offsets)
    features = features.astype(np.intp)
    starts = offsets[:-1][sizes > 0]
    labels = labels[sizes > 0]
    sizes = sizes[sizes > 0]
    weights = np.zeros(NUM_FEATURES + 1)
    velocity = np.zeros(NUM_FEATURES + 1)
    for _ in range(_TRAINING_STEPS if len(labels) else 0):
        margins = np.add.reduceat(weights[features] * values, starts) + weights[-1]
        errors = (_sigmoid(margins) - labels) / len(labels)
        gradient = np.bincount(
            features, np.repeat(errors, sizes) * values, NUM_FEATURES + 1
        )
        gradient[-1] = errors.sum()
        velocity = _MOMENTUM * velocity - _LEARNING_RATE * (
            gradient + _WEIGHT_DECAY * weights
        )
        weights += velocity
    return weights[:-1], float(weights[-1])


def _hash_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return three hashed features per word (token, shape, novelty) and per-text word offsets."""
    words = texts.lowered().words()
    hashes = words.hashes()

    # Shape is the character classes of the last two bytes. Ordinary word endings share one class.
    char_classes = np.arange(256, dtype=np.uint64)
    for first, last in (b"az", b"AZ", b"09"):
        char_classes[first : last + 1] = first
    char_classes[0x80:] = char_classes[list(b".,")] = ord("a")
    positions = (np.maximum(words.ends - 2, words.starts), words.ends - 1)
    shapes = sum(
        char_classes[texts.data[pos]] << 8 * i for i, pos in enumerate(positions, 1)
    )

    doc_word_hashes = extend_rolling_hashes(arrays.mix64(words.owners()), hashes)
    next_hashes = np.where(words.remaining() > 1, np.roll(hashes, -1), 0)
    _, is_new_bigram = arrays.count_occurrences(
        extend_rolling_hashes(doc_word_hashes, next_hashes)
    )
    novelty = is_new_bigram + 2 * (hashes == next_hashes)

    features = np.column_stack([hashes, arrays.mix64(shapes), arrays.mix64(novelty)])
    return (features & (NUM_FEATURES - 1)).astype(np.int64), words.bounds


def _build_training_examples(texts: Texts) -> pa.StructArray:
    """Compute votes and feature frequencies in one UDF to avoid starting a worker for each."""
    features, offsets = _hash_features(texts)
    keys = arrays.get_parent_indices(offsets)[:, None] * NUM_FEATURES + features
    keys, counts = np.unique(keys, return_counts=True)
    doc_indices, features = np.divmod(keys, NUM_FEATURES)
    values = counts / np.diff(offsets)[doc_indices]
    offsets = doc_indices.searchsorted(np.arange(len(offsets)))
    return arrays.to_struct_array(
        votes=_compute_votes(texts),
        features=arrays.to_list_array(features.astype(np.int32), offsets),
        values=arrays.to_list_array(values.astype(np.float32), offsets),
    )


def _score_texts(weights: np.ndarray, bias: float, texts: Texts) -> pa.Array:
    features, offsets = _hash_features(texts)
    word_counts = np.diff(offsets)
    totals = np.bincount(
        arrays.get_parent_indices(offsets),
        weights[features].sum(axis=1),
        len(word_counts),
    )
    return pa.array(
        np.where(word_counts > 0, _sigmoid(share(totals, word_counts) + bias), 0)
    )


def _compute_votes(texts: Texts) -> pa.Array:
    return arrays.to_list_array(
        apply_labeling_functions(texts).ravel(),
        np.arange(len(texts) + 1) * len(LABELING_FUNCTIONS),
    )


def _to_vote_matrix(table: pa.Table) -> np.ndarray:
    return arrays.flatten_lists(table["votes"].combine_chunks())[0].reshape(
        -1, len(LABELING_FUNCTIONS)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
