"""Quality grading by ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector over hashed text features gives each text a latent score, and ordered
thresholds divide that scale into grades: P(grade >= g) = sigmoid(score - threshold of g). Because
the weights are shared, the cumulative probabilities are always monotonic in the grade.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mailframe.llm.batches import map_texts, struct_array, with_struct_fields
from mailframe.llm.distributions import sigmoid
from mailframe.llm.features import (
    Bags,
    Sparse,
    hash_to_bucket,
    count_features_by_class,
    build_feature_matrix,
    log_count_ratio,
    normalize_words,
)
from mailframe.llm.training import Sample, SampleLimits, dot, draw_sample, minimize
from mailframe.llm.words import (
    Ragged,
    hash_strings,
    splitmix64,
    flag_repeated_words,
    split_words,
)

_GRADES = pa.struct({"expected_grade": pa.float64(), "tail_probability": pa.float64()})


@dataclass(frozen=True)
class GradingSettings:
    buckets: int = 2**20
    padding: float = 30.0
    penalty: float = 1e-7
    steps: int = 300
    sample: SampleLimits = SampleLimits()

    def bags(self, texts: pa.StringArray) -> Bags:
        """Extract features per word: normalized form, shape (`Aa,`) and a repeated-phrase flag."""
        vocabulary, words = split_words(texts)
        shapes = vocabulary
        for pattern, replacement in (
            (r"[\p{Ll}\p{Lo}\pM]+", "a"),
            (r"\p{Lu}+", "A"),
            (r"\pN+", "9"),
        ):
            shapes = pc.replace_substring_regex(shapes, pattern, replacement)
        hashes = np.concatenate(
            [
                hash_strings(normalize_words(vocabulary)),
                splitmix64(hash_strings(shapes)),
            ]
        )

        # Each word has a second entry for repeated occurrences, whose only feature is bucket 0.
        vocab_size = len(vocabulary)
        row_indices = np.concatenate([np.arange(vocab_size), np.arange(2 * vocab_size)])
        features = np.concatenate(
            [hash_to_bucket(hashes, self.buckets), np.zeros(vocab_size, np.int64)]
        )
        entries = Ragged(
            words.values + vocab_size * flag_repeated_words(words, 3), words.offsets
        )
        word_features = Sparse(
            row_indices, features, 1.0, (2 * vocab_size, self.buckets)
        )
        return Bags.of(entries, word_features, self.padding)


@dataclass(frozen=True)
class GradingModel:
    """A fitted ordinal model. `grades` is ascending, with a threshold for all but the lowest."""

    settings: GradingSettings
    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def grade_texts(self, texts: pa.StringArray, min_grade: float) -> pa.StructArray:
        scores = self.settings.bags(texts).average(self.weights)
        tail_probs = sigmoid(scores[:, None] - _pad_with_infinities(self.thresholds))
        expected_grades = -np.diff(tail_probs, axis=1) @ self.grades
        return struct_array(
            _GRADES,
            expected_grades,
            tail_probs[:, np.searchsorted(self.grades, min_grade)],
        )


@dataclass(frozen=True)
class OrdinalLoss:
    """L2-regularized log loss over one parameter per threshold, followed by one per feature.

    A feature's weight is its parameter times `freedom`, so higher values weaken regularization.
    """

    matrix: Sparse
    freedom: np.ndarray
    sample: Sample
    penalty: float

    def __call__(self, params: np.ndarray) -> tuple[float, np.ndarray]:
        labels = self.sample.labels
        sample_weights = self.sample.natural_weights()
        thresholds, weights = self.unpack(params)
        scores = self.matrix.times(weights)
        edges = _pad_with_infinities(thresholds)
        lower, upper = edges[labels], edges[labels + 1]
        gap_factor = -np.expm1(lower - upper)
        log_losses = (
            np.logaddexp(0, lower - scores)
            + np.logaddexp(0, scores - upper)
            - np.log(gap_factor)
        )

        p_below = sigmoid(lower - scores)
        p_above = sigmoid(scores - upper)
        gap_term = 1 / gap_factor - 1
        lower_grad = np.bincount(labels, sample_weights * (p_below + gap_term))[1:]
        neg_upper_grad = np.bincount(labels, sample_weights * (p_above + gap_term))[:-1]
        gap_grad = np.cumsum((lower_grad - neg_upper_grad)[::-1])[::-1] * [
            1,
            *np.diff(thresholds),
        ]
        feature_grad = self.freedom * self.matrix.transposed_times(
            sample_weights * (p_above - p_below)
        )
        loss = sample_weights @ log_losses + self.penalty / 2 * dot(params, params)
        return loss, np.concatenate([gap_grad, feature_grad]) + self.penalty * params

    def unpack(self, params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return thresholds and weights. Gaps are stored as logs to keep thresholds ordered."""
        first_threshold, log_gaps, raw_weights = np.split(
            params, [1, len(self.sample.classes) - 1]
        )
        return (
            np.cumsum([*first_threshold, *np.exp(log_gaps.clip(-20, 20))]),
            self.freedom * raw_weights,
        )


def fit_grades(
    docs: DataFrame, ratings: DataFrame, settings: GradingSettings = GradingSettings()
) -> GradingModel:
    """Fit a model on documents with a `grade` in `ratings`, sampled up to `settings.sample`.

    Grades are numeric on any scale, and higher is better. Null grades are ignored, and a document
    with several distinct grades counts once for each. If only one grade occurs, the model always
    predicts that grade; if there are none, it predicts 0.
    """
    return train(draw_sample(docs, ratings, "grade", settings.sample), settings)


def grade_documents(
    docs: DataFrame, model: GradingModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Add `expected_grade`, `tail_probability` (of a grade >= `min_grade`) and `kept` columns.

    `kept` is true if the tail probability is at least `min_probability`. Null and empty texts
    have a latent score of 0 and are graded by the thresholds alone. Requires no shuffle.
    """
    grades = map_texts(partial(model.grade_texts, min_grade=min_grade), _GRADES, "text")
    graded = with_struct_fields(docs, grades, _GRADES)
    return graded.withColumn("kept", col("tail_probability") >= min_probability)


def train(sample: Sample, settings: GradingSettings) -> GradingModel:
    grades = np.array(sample.classes or [0], float)
    labels = sample.labels
    n_thresholds = len(grades) - 1
    weights = np.zeros(settings.buckets, np.float32)
    if not n_thresholds:
        return GradingModel(settings, grades, np.zeros(0), weights)

    # Fit a weight for every observed feature, with less regularization the better it discriminates
    # at some threshold. Otherwise the model could overfit the sample using rare words alone.
    feature_counts = count_features_by_class(settings.bags, sample.texts, labels)
    active_features = np.flatnonzero(feature_counts.any(axis=0))
    cum_counts = feature_counts[:, active_features].cumsum(axis=0)
    feature_scales = np.max(
        [
            log_count_ratio(cum_counts[-1] - below, below) ** 2
            for below in cum_counts[:-1]
        ],
        axis=0,
    )

    matrix = build_feature_matrix(settings.bags, sample.texts, active_features)
    loss = OrdinalLoss(matrix, feature_scales, sample, settings.penalty)
    params = minimize(
        loss, np.zeros(n_thresholds + len(active_features)), settings.steps
    )
    thresholds, weights[active_features] = loss.unpack(params)
    return GradingModel(settings, grades, thresholds, weights)


def _pad_with_infinities(thresholds: np.ndarray) -> np.ndarray:
    return np.concatenate([[-np.inf], thresholds, [np.inf]])
