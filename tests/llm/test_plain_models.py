"""Test the classifiers against per-word reference scorers and numerical gradients, and on large texts."""

import base64
import math
import random
import string
import tracemalloc
from collections import Counter
from functools import partial

import numpy as np
import pytest
import regex
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from mailframe.llm import grading, languages, toxicity
from mailframe.llm.features import bags_to_score, build_feature_matrix
from mailframe.llm.training import Sample
from tests.llm.corpus import prose, to_string_array, split_words

TEXTS = [
    "",
    "a",
    "  Grüße, (naïve) 日本語 😀!\n",
    "--- x1 X1 x1 y x1 X1 x1",
    prose(1),
    prose(2),
]


def reference_mix_hash(value: int) -> int:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        value = (value ^ value >> shift) * factor % 2**64
    return value


def hash_to_bucket(hash_value: int, num_buckets: int) -> int:
    return (hash_value >> 32) * num_buckets >> 32


def normalize_word(word: str) -> str:
    return word.lower().strip(string.punctuation)


def reference_subwords(text: str, ngram_sizes: range, num_buckets: int) -> list[int]:
    hashes = []
    for word in (f"<{normalize_word(word)}>" for word in split_words(text)):
        hashes.append(xxhash.xxh3_64_intdigest(word))
        for ngram in (
            word[i : i + n] for n in ngram_sizes for i in range(len(word) - n + 1)
        ):
            hashes.append(0)
            for character in ngram:
                hashes[-1] = reference_mix_hash((hashes[-1] + ord(character)) % 2**64)
    return [hash_to_bucket(hash_value, num_buckets) for hash_value in hashes]


def make_sample(classes: list) -> Sample:
    """Build a training sample in which each class has a unique synthetic word."""
    labels = np.arange(30) % len(classes)
    texts = [
        prose(n, 20) + f" Zork{'xyz'[label] * 3}!" * 2 for n, label in enumerate(labels)
    ]
    return Sample(
        to_string_array(texts), labels, classes, np.arange(1, len(classes) + 1)
    )


@pytest.fixture(scope="module")
def toxicity_model():
    return toxicity.train(
        make_sample([0, 1]), toxicity.ToxicitySettings(moved_singly=5)
    )


@pytest.fixture(scope="module")
def language_model():
    return languages.train(make_sample(["da", "nb"]), languages.LanguageSettings())


def test_toxicity_score_is_softmax_of_mean_subword_embedding(toxicity_model):
    model, expected = toxicity_model, []
    embedding_by_bucket = dict(zip(model.buckets.tolist(), model.embeddings))
    for text in TEXTS:
        subwords = reference_subwords(
            text, model.settings.gram_sizes, model.settings.buckets
        )
        total = sum(
            (embedding_by_bucket.get(bucket, 0) for bucket in subwords),
            np.zeros(len(model.output)),
        )
        exp_logits = np.exp(
            total / (len(subwords) + model.settings.padding) @ model.output + model.bias
        )
        expected.append(exp_logits[1] / exp_logits.sum())
    assert model.score_texts(to_string_array(TEXTS)).to_pylist() == pytest.approx(
        expected, rel=1e-4
    )


def test_every_training_subword_has_an_embedding(toxicity_model):
    config = toxicity_model.settings
    training_text = " ".join(make_sample([0, 1]).texts.to_pylist())
    subwords = reference_subwords(training_text, config.gram_sizes, config.buckets)
    assert set(toxicity_model.buckets) == set(subwords)
    assert toxicity_model.embeddings.any(axis=1).all()


def test_training_rounds_converge_to_unconstrained_model():
    def train_and_score(**options) -> np.ndarray:
        model = toxicity.train(
            sample, toxicity.ToxicitySettings(buckets=2**14, **options)
        )
        return model.score_texts(sample.texts).to_numpy()

    sample = make_sample([0, 1])
    unconstrained_scores = train_and_score(moved_singly=2**14)
    initial_error, final_error = (
        abs(train_and_score(moved_singly=1, rounds=n) - unconstrained_scores).max()
        for n in (0, 4)
    )
    assert final_error < initial_error / 10


def test_language_score_is_sigmoid_of_mean_subword_margin(language_model):
    config = language_model.settings
    [weights] = language_model.languages["germanic"].machines.values()
    for text, prediction in zip(
        TEXTS[1:], language_model.predict_texts(to_string_array(TEXTS[1:])).to_pylist()
    ):
        subwords = reference_subwords(text, config.gram_sizes, config.buckets)
        margin = (
            weights[subwords].sum() / (len(subwords) + config.padding) + weights[-1]
        )
        assert prediction["lang_pred"] == ("da" if margin > 0 else "nb")
        assert prediction["score"] == pytest.approx(
            1 / (1 + math.exp(-3 * abs(margin))), rel=1e-4
        )


def test_grade_uses_mean_weight_of_word_shape_and_repetition_features():
    sample = make_sample([1, 2, 4])
    model = grading.train(sample, config := grading.GradingSettings())

    def extract_features(text: str) -> list[int]:
        words, hashes = split_words(text), []
        trigrams = list(zip(words, words[1:], words[2:]))
        repeated_positions = {
            i + n
            for i, trigram in enumerate(trigrams)
            if trigrams.count(trigram) > 1
            for n in range(3)
        }
        for word in (
            word for i, word in enumerate(words) if i not in repeated_positions
        ):
            shape = regex.sub(
                r"\p{Lu}+", "A", regex.sub(r"[\p{Ll}\p{Lo}\pM]+", "a", word)
            )
            hashes.append(
                reference_mix_hash(
                    xxhash.xxh3_64_intdigest(regex.sub(r"\pN+", "9", shape))
                )
            )
            hashes.append(xxhash.xxh3_64_intdigest(normalize_word(word)))
        return [hash_to_bucket(hash_value, config.buckets) for hash_value in hashes] + [
            0
        ] * len(repeated_positions)

    for text, prediction in zip(
        TEXTS, model.grade_texts(to_string_array(TEXTS), 4).to_pylist()
    ):
        latent_score = model.weights[extract_features(text)].sum() / (
            len(extract_features(text)) + config.padding
        )
        p_at_least_two, p_at_least_four = 1 / (
            1 + np.exp(model.thresholds - latent_score)
        )
        expected = 1 + p_at_least_two + 2 * p_at_least_four, p_at_least_four
        assert tuple(prediction.values()) == pytest.approx(expected, rel=1e-3)
    assert all(
        model.weights[extract_features(text)].all() for text in sample.texts.to_pylist()
    )


@pytest.mark.parametrize("name", ["softmax", "ordinal", "hinge"])
def test_gradients_match_finite_differences(name):
    rng = np.random.default_rng(0)
    config = toxicity.ToxicitySettings(buckets=12, dimensions=3)
    sample = make_sample([0, 1] if name == "softmax" else [0, 1, 2])
    matrix = build_feature_matrix(config.bags, sample.texts, np.arange(12))
    feature_scales = rng.uniform(1, 9, 12)
    signed_labels = sample.labels - 1
    loss, num_params = {
        "softmax": (
            toxicity.SoftmaxLoss(matrix, feature_scales, sample, config),
            2 + 14 * 3,
        ),
        "ordinal": (grading.OrdinalLoss(matrix, feature_scales, sample, 0.01), 2 + 12),
        "hinge": (
            partial(
                languages.squared_hinge_loss,
                matrix,
                signed_labels,
                rng.random(30),
                0.01,
            ),
            13,
        ),
    }[name]
    params = rng.normal(size=num_params)
    steps = 1e-6 * np.eye(num_params)
    numerical_gradient = [
        (loss(params + step)[0] - loss(params - step)[0]) / 2e-6 for step in steps
    ]
    assert loss(params)[1] == pytest.approx(numerical_gradient, abs=1e-6)


@settings(deadline=None)
@given(st.text("aBé😀.- \n\x1c", max_size=60), st.integers(1, 9))
def test_windowing_preserves_subword_counts(text, window_size):
    expected = Counter(reference_subwords(text, range(2, 5), 7))
    bags = bags_to_score(to_string_array([text]), range(2, 5), 7, 1.0, window_size)
    counts = [bags.average(one_hot) * (expected.total() + 1) for one_hot in np.eye(7)]
    assert np.ravel(counts) == pytest.approx([expected[bucket] for bucket in range(7)])


@pytest.mark.parametrize("encode", [base64.b64encode, base64.encodebytes])
def test_scores_16_mb_text_with_bounded_memory(toxicity_model, language_model, encode):
    texts = to_string_array([encode(random.Random(0).randbytes(12 * 2**20)).decode()])
    tracemalloc.start()
    results = toxicity_model.score_texts(texts), language_model.predict_texts(texts)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert all(result[0].is_valid for result in results) and peak_bytes < 250 * 2**20
