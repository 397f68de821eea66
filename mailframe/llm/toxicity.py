"""A fastText-style toxicity classifier on averaged subword embeddings (Joulin et al., EACL 2017).

Every word and each of its character n-grams is hashed to an embedding. A text is represented by the
mean of these embeddings, and a linear softmax layer maps that mean to class probabilities. Both are
trained jointly, and a misspelt insult scores high because it shares n-grams with a known one.

Every subword in the sample gets an embedding. To train a million of them in little memory, the most
informative ones are optimised individually, and the rest along shared gradient directions. Each
round adds one direction, so more rounds come closer to optimising every embedding independently.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from mailframe.llm.batches import map_texts
from mailframe.llm.features import (
    Bags,
    Sparse,
    bags_to_score,
    count_features_by_class,
    build_feature_matrix,
    log_count_ratio,
    featurize_in_slices,
    top_positive_indices,
    subword_bags,
)
from mailframe.llm.training import (
    Sample,
    SampleLimits,
    dot,
    draw_sample,
    minimize,
    release_memory,
)


@dataclass(frozen=True)
class ToxicitySettings:
    gram_sizes: range = range(3, 7)
    buckets: int = 2**21
    padding: float = 300.0
    dimensions: int = 8
    moved_singly: int = 10_000
    rounds: int = 1
    least_freedom: float = 0.1
    penalty: float = 1e-4
    steps: int = 200
    sample: SampleLimits = SampleLimits()

    def bags(self, texts: pa.StringArray) -> Bags:
        return subword_bags(texts, self.gram_sizes, self.buckets, self.padding)

    def bags_to_score(self, texts: pa.StringArray) -> Bags:
        return bags_to_score(texts, self.gram_sizes, self.buckets, self.padding)


@dataclass(frozen=True)
class ToxicityModel:
    """`embeddings` has a row for each of the `buckets` seen in training; all others are zero."""

    settings: ToxicitySettings
    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is toxic (bias only if null or empty)."""
        return map_texts(self.score_texts, pa.float64(), text)

    def score_texts(self, texts: pa.StringArray) -> pa.Array:
        average = self.settings.bags_to_score(texts).average
        return pa.array(np.exp(_log_softmax(average, self._projected, self.bias)[:, 1]))

    @cached_property
    def _projected(self) -> np.ndarray:
        """Per-bucket logits. Averaging and the output layer are both linear, so they commute."""
        projected = np.zeros((2, self.settings.buckets), np.float32)
        projected[:, self.buckets] = np.einsum(
            "fd,dc->cf", self.embeddings, self.output
        )
        return projected


@dataclass(frozen=True)
class SoftmaxLoss:
    """L2-regularised cross-entropy over the flattened bias, output layer and per-feature vectors.

    A feature's embedding is its vector times its scale factor in `freedom`, so a larger scale means
    weaker regularisation.
    """

    matrix: Sparse
    freedom: np.ndarray
    sample: Sample
    settings: ToxicitySettings

    def __call__(self, params: np.ndarray) -> tuple[float, np.ndarray]:
        (embeddings, output, _), (loss, errors) = self.unpack(params), self.errors(
            params
        )
        feature_grads = np.column_stack(
            [self.matrix.transposed_times(col) for col in errors.T]
        )
        vector_grads = self.freedom[:, None] * feature_grads @ output.T
        gradient = np.concatenate(
            [errors.sum(axis=0), embeddings.T @ feature_grads, vector_grads], None
        )
        penalty = self.settings.penalty
        return loss + penalty / 2 * dot(params, params), gradient + penalty * params

    def unpack(self, params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        dim = self.settings.dimensions
        bias, output, vectors = np.split(params, [2, 2 + 2 * dim])
        return (
            self.freedom[:, None] * vectors.reshape(-1, dim),
            output.reshape(dim, 2),
            bias,
        )

    def errors(self, params: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the cross-entropy and its gradient with respect to each text's two logits."""
        embeddings, output, bias = self.unpack(params)
        log_probs = _log_softmax(self.matrix.times, (embeddings @ output).T, bias)
        weights = self.sample.balanced_weights()[:, None]
        targets = np.eye(2)[self.sample.labels]
        return -(weights * targets * log_probs).sum(), weights * (
            np.exp(log_probs) - targets
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train on documents with a `toxic` label of 0 or 1, sampled up to `settings.sample`.

    Null labels are ignored. If either class is missing, nothing can be learned and the model gives
    every text the same near-zero score.
    """
    model = train(draw_sample(docs, labels, "toxic", settings.sample), settings)
    release_memory()
    return model


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter to rows that score below the threshold, keeping all columns. Does not shuffle."""
    return docs.filter(model.score() < threshold)


def train(sample: Sample, settings: ToxicitySettings) -> ToxicityModel:
    dim = settings.dimensions
    if not set(sample.classes) <= {0, 1}:
        raise ValueError(f"Labels must be 0 or 1, not {sample.classes}.")
    if len(sample.classes) < 2:
        empty_params = np.zeros(0, int), np.zeros((0, dim)), np.zeros((dim, 2))
        return ToxicityModel(settings, *empty_params, bias=np.array([10.0, -10.0]))

    # Only a few words make a text toxic, and the thousands of others would let the model overfit.
    # So the more strongly a subword is associated with toxic texts, the less it is regularised.
    non_toxic, toxic = count_features_by_class(
        settings.bags, sample.texts, sample.labels
    )
    seen = np.flatnonzero(non_toxic + toxic)
    scales = (
        log_count_ratio(toxic[seen], non_toxic[seen], 2).clip(0) ** 4
        + settings.least_freedom
    )
    top_indices = top_positive_indices(scales, settings.moved_singly)
    matrix = build_feature_matrix(settings.bags, sample.texts, seen[top_indices])
    loss = SoftmaxLoss(matrix, scales[top_indices], sample, settings)

    params = np.zeros(2 + (2 + len(top_indices)) * dim)
    params[2 : 2 + 2 * dim] = np.random.default_rng(0).normal(size=2 * dim)
    params, scales[top_indices], directions = (
        minimize(loss, params, settings.steps),
        0,
        [],
    )
    for _ in range(min(settings.rounds, len(seen) - len(top_indices))):
        direction = (
            scales
            * _bucket_gradients(sample, settings, loss.errors(params)[1][:, 1])[seen]
        )
        for prev_direction in directions:
            direction -= dot(direction, prev_direction) * prev_direction
        directions.append(direction / (dot(direction, direction) ** 0.5 or 1))
        matrix = matrix.with_column(
            _average_embeddings(sample, settings, seen, scales * directions[-1])
        )
        loss = SoftmaxLoss(matrix, np.append(loss.freedom, 1), sample, settings)
        params = minimize(loss, np.append(params, np.zeros(dim)), settings.steps)

    vectors, output, bias = loss.unpack(params)
    embeddings = np.zeros((len(seen), dim), np.float32)
    embeddings[top_indices] = vectors[: len(top_indices)]
    for direction, vector in zip(
        directions, vectors[len(top_indices) :].astype(np.float32)
    ):
        embeddings += np.outer((scales * direction).astype(np.float32), vector)
    return ToxicityModel(settings, seen.astype(np.int32), embeddings, output, bias)


def _bucket_gradients(
    sample: Sample, settings: ToxicitySettings, errors: np.ndarray
) -> np.ndarray:
    gradients = np.zeros(settings.buckets)
    for batch_slice, bags in featurize_in_slices(settings.bags, sample.texts):
        bags.spread(errors[batch_slice], gradients)
    return gradients


def _average_embeddings(
    sample: Sample, settings: ToxicitySettings, buckets: np.ndarray, values: np.ndarray
) -> np.ndarray:
    lookup = np.bincount(buckets, values, settings.buckets)
    return np.hstack(
        [
            bags.average(lookup)
            for _, bags in featurize_in_slices(settings.bags, sample.texts)
        ]
    )


def _log_softmax(
    average: Callable, projected: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    logits = np.column_stack([average(per_class) for per_class in projected]) + bias
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
