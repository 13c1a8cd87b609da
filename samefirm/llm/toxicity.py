"""Toxicity classification with FTRL-proximal logistic regression (McMahan et al., 2013).

Each text is a bag of hashed word n-grams and skip-grams. Learning rates are per coordinate, and L1
regularization keeps uninformative weights at exactly zero, so the model is cheap to broadcast.
Weights are constrained to be non-negative so that benign words cannot offset toxic ones.
"""

from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from samefirm.llm.training import SampleLimit, Weights, fit_on_sample, sigmoid
from samefirm.llm.words import (
    iter_text_batches,
    normalized_words,
    apply_text_udf,
    run_starts,
    hash_uint64,
)

# Word prefixes of these byte lengths are also features: rough stemming for any inflected language.
STEM_BYTES = (5, 7)
# Word pairs are taken at these distances: bigrams, and skip-grams over one or two words.
PAIR_DISTANCES = (1, 2, 3)
# Each feature type has its own hash range, so the many word pairs cannot collide with unigrams.
_BITS_PER_KIND = 21
N_FEATURES = (1 + len(STEM_BYTES) + len(PAIR_DISTANCES)) << _BITS_PER_KIND
# Minimum word count for normalization, so one weak feature cannot dominate a short text's score.
_MIN_WORDS = 50


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer with per-coordinate rate ``alpha / (beta + sqrt(sum(gradient**2)))``."""

    alpha: float = 30.0
    beta: float = 0.06
    l1: float = 0.2
    l2: float = 0.0
    epochs: int = 3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Apply the proximal step to adjusted gradient sums ``z`` and squared gradient sums ``n``."""
        return np.maximum(-z - self.l1, 0) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )


class SparseFeatures(NamedTuple):
    """Sparse vectors sorted by text. Values are square roots of length-normalized feature counts."""

    text: np.ndarray
    feature: np.ndarray
    value: np.ndarray


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    learner: Ftrl = Ftrl(),
    bound: SampleLimit = SampleLimit(text_bytes=16 * 1024 * 1024),
) -> Weights:
    """Train on a bounded sample of the documents that ``labels`` marks as toxic (1) or not (0).

    The model contains the intercept and the features with non-zero weights. With empty input or no
    usable labels, it scores every text 0.5. See ``fit_on_sample`` for how invalid labels and
    duplicate rows are handled.
    """
    return fit_on_sample(documents, labels, bound, partial(train, learner))


def toxicity_score(spark: SparkSession, model: Weights) -> Column:
    """Return the probability that ``text`` is toxic, independent of other columns and rows.

    Texts are never truncated, and identical texts get the same score. A null text or one without
    words is scored from the intercept alone. The broadcast model has at most ``N_FEATURES``
    weights, and usually a few hundred.
    """
    broadcast_model = spark.sparkContext.broadcast(model)
    return apply_text_udf(
        lambda texts: pa.array(predict(broadcast_model.value, texts)), "double"
    )


def hash_features(texts: pa.Array) -> SparseFeatures:
    """Convert texts to sparse vectors using feature hashing."""
    words = normalized_words(texts)
    hashes = words.hashes()
    text_indices = words.text_numbers()
    ngrams = [(text_indices, hashes)]
    for stem_length in STEM_BYTES:
        stems = replace(words, ends=np.minimum(words.ends, words.starts + stem_length))
        ngrams.append((text_indices, stems.hashes()))
    left_hashes = hash_uint64(hashes)
    for distance in PAIR_DISTANCES:
        is_same_text = text_indices[:-distance] == text_indices[distance:]
        pair_hashes = left_hashes[:-distance] + hashes[distance:]
        ngrams.append(
            (text_indices[distance:][is_same_text], pair_hashes[is_same_text])
        )

    entries = np.concatenate(
        [
            row_idx << 32
            | kind << _BITS_PER_KIND
            | (ngram_hashes >> 64 - _BITS_PER_KIND).view(np.int64)
            for kind, (row_idx, ngram_hashes) in enumerate(ngrams)
        ]
    )
    entries.sort()
    starts = run_starts(entries)
    row_idx = entries[starts] >> 32
    counts = np.diff(starts, append=len(entries))
    values = np.sqrt(
        counts / np.maximum(words.counts, _MIN_WORDS)[row_idx], dtype=np.float32
    )
    return SparseFeatures(row_idx, entries[starts].astype(np.int32), values)


def predict(model: Weights, texts: pa.Array) -> np.ndarray:
    """Return the probability of label 1 for each text."""
    vectors = hash_features(texts)
    in_model = np.isin(vectors.feature, model["features"], kind="table")
    weights = model["weights"][
        np.searchsorted(model["features"], vectors.feature[in_model])
    ]
    dot_products = np.bincount(
        vectors.text[in_model], weights * vectors.value[in_model], len(texts)
    )
    return sigmoid(model["intercept"] + dot_products)


def train(learner: Ftrl, texts: pa.Array, labels: np.ndarray) -> Weights:
    """Run the online updates over all examples, once per epoch.

    Examples are shuffled each epoch, since the model would drift after a long run of one label.
    """
    examples = []
    for batch in iter_text_batches(texts):
        vectors = hash_features(batch)
        splits = np.searchsorted(vectors.text, np.arange(1, len(batch)))
        examples += zip(
            np.split(vectors.feature, splits),
            np.split(vectors.value.astype(np.float16), splits),
        )

    state = np.zeros((N_FEATURES, 2), np.float32)
    intercept = squared_errors = 0.0
    for epoch in range(learner.epochs):
        for i in np.random.default_rng(epoch).permutation(len(labels)):
            (features, values), label = examples[i], labels[i]
            z, n = state.take(features, axis=0).T
            weights = learner.weights(z, n)
            values = values.astype(np.float32)
            error = float(sigmoid(intercept + weights @ values) - label)
            gradient = error * values
            new_n = n + gradient**2
            rate_change = (np.sqrt(new_n) - np.sqrt(n)) / learner.alpha
            state[features, 0], state[features, 1] = (
                z + gradient - rate_change * weights,
                new_n,
            )
            squared_errors += error**2
            intercept -= 2 * error / (1 + squared_errors**0.5)

    features = np.flatnonzero(state[:, 0] < -learner.l1).astype(np.int32)
    weights = learner.weights(*state[features].T)
    return {"features": features, "weights": weights, "intercept": np.array(intercept)}
