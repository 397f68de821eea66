"""Two-stage language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed character n-grams.
Each SVM is trained on only two classes, so it can focus on the features that distinguish closely
related languages, and pairs of languages from different families need no SVM of their own.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from mailframe.llm.batches import map_texts, struct_array, with_struct_fields
from mailframe.llm.distributions import sigmoid
from mailframe.llm.features import (
    Bags,
    Sparse,
    bags_to_score,
    build_feature_matrix,
    subword_bags,
)
from mailframe.llm.training import Sample, SampleLimits, dot, draw_sample, minimize

UNDETERMINED = "und"

# ISO 639-1 codes of languages that are close enough to be mistaken for each other.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "finnic": "et fi",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indo-aryan": "as bn gu hi mr ne pa ur",
    "iranian": "fa ku ps tg",
    "malayo-polynesian": "id jv ms su tl",
    "romance": "ca es fr gl it oc pt ro",
    "semitic": "am ar he mt ti",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt uz",
}
FAMILY_BY_LANGUAGE = {
    code: family for family, codes in FAMILIES.items() for code in codes.split()
}

_PREDICTION = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "lang_family": pa.string()}
)
# Chosen so that a text exactly on an SVM's margin gets a confidence of 0.95.
_CONFIDENCE_SLOPE = 3.0


@dataclass(frozen=True)
class LanguageSettings:
    """Feature and training settings. A language missing from `family_of` is its own family."""

    family_of: Mapping[str, str] = field(default_factory=FAMILY_BY_LANGUAGE.copy)
    gram_sizes: range = range(1, 4)
    buckets: int = 2**16
    padding: float = 10.0
    penalty: float = 1e-5
    steps: int = 60
    sample: SampleLimits = SampleLimits(documents=3_000, text_bytes=6 * 2**20)

    def bags(self, texts: pa.StringArray) -> Bags:
        return subword_bags(texts, self.gram_sizes, self.buckets, self.padding)

    def bags_to_score(self, texts: pa.StringArray) -> Bags:
        return bags_to_score(texts, self.gram_sizes, self.buckets, self.padding)


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One binary SVM per pair of classes in `names`, stored as feature weights and then a bias."""

    names: np.ndarray
    machines: dict[tuple[int, int], np.ndarray]

    def decide(self, bags: Bags) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most-voted class and a confidence based on its smallest margin.

        Ties are broken by highest confidence, then by order in `names`.
        """
        votes = np.zeros((len(self.names), len(bags.sizes)))
        min_margins = np.full_like(votes, np.inf)
        for (positive_class, negative_class), params in self.machines.items():
            margin = bags.average(params[:-1]) + params[-1]
            for class_index, class_margin in (
                (positive_class, margin),
                (negative_class, -margin),
            ):
                votes[class_index] += class_margin > 0
                min_margins[class_index] = np.minimum(
                    min_margins[class_index], class_margin
                )
        confidence = sigmoid(_CONFIDENCE_SLOPE * min_margins)
        predictions = np.argmax(2 * votes + confidence, axis=0)
        return (
            self.names[predictions],
            confidence[predictions, np.arange(len(predictions))],
        )


@dataclass(frozen=True)
class LanguageModel:
    settings: LanguageSettings
    families: OneVsOneClassifier
    languages: dict[str, OneVsOneClassifier]

    def predict_texts(self, texts: pa.StringArray) -> pa.StructArray:
        language, family = np.full((2, len(texts)), UNDETERMINED, object)
        score = np.zeros(len(texts))
        if self.languages:
            bags = self.settings.bags_to_score(texts)
            has_letter = _has_letter(texts)
            best_family, family_confidence = self.families.decide(bags)
            for family_name in set(best_family[has_letter]):
                mask = has_letter & (best_family == family_name)
                best_language, language_confidence = self.languages[family_name].decide(
                    bags
                )
                language[mask], family[mask] = best_language[mask], family_name
                score[mask] = (family_confidence * language_confidence)[mask]
        return struct_array(_PREDICTION, language, score, family)


def fit_languages(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit on documents with a `lang` and at least one letter, sampled up to `settings.sample`."""
    return train(draw_sample(docs, docs, "lang", settings.sample), settings)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `lang_family` and a `score` from 0 to 1, using only the full text.

    Texts that are null or contain no letters get `und` with score 0, as do all texts if the model
    had no training data. Requires no shuffle.
    """
    return with_struct_fields(
        docs, map_texts(model.predict_texts, _PREDICTION, "text"), _PREDICTION
    )


def train(sample: Sample, settings: LanguageSettings) -> LanguageModel:
    has_letter = _has_letter(sample.texts)
    if not has_letter.any():
        return LanguageModel(settings, OneVsOneClassifier(np.zeros(0), {}), {})
    languages = np.array(sample.classes, object)[sample.labels[has_letter]]
    families = np.array(
        [settings.family_of.get(code, code) for code in languages], object
    )
    matrix = build_feature_matrix(
        settings.bags, sample.texts.filter(has_letter), np.arange(settings.buckets)
    )

    def fit_one_vs_one(labels: np.ndarray, classes: np.ndarray) -> OneVsOneClassifier:
        class_pairs = combinations(range(len(classes)), 2)
        targets = {
            (i, j): 1.0 * (labels == classes[i]) - (labels == classes[j])
            for i, j in class_pairs
        }
        return OneVsOneClassifier(
            classes,
            {
                pair: _fit_binary_svm(matrix, targets[pair], settings)
                for pair in targets
            },
        )

    family_names = np.unique(families)
    classifiers = {
        name: fit_one_vs_one(languages, np.unique(languages[families == name]))
        for name in family_names
    }
    return LanguageModel(settings, fit_one_vs_one(families, family_names), classifiers)


def _fit_binary_svm(
    matrix: Sparse, side: np.ndarray, settings: LanguageSettings
) -> np.ndarray:
    """Fit a class-balanced squared hinge SVM on `side` labels 1 and -1, ignoring label 0."""
    weights = 0.5 * ((side > 0) / (side > 0).sum() + (side < 0) / (side < 0).sum())
    in_pair = side[matrix.rows] != 0
    is_active = np.bincount(matrix.columns, in_pair) > 0
    features = np.flatnonzero(is_active)
    columns = (np.cumsum(is_active) - 1)[matrix.columns[in_pair]]
    matrix = Sparse(
        matrix.rows[in_pair],
        columns,
        matrix.values[in_pair],
        (len(side), len(features)),
    )
    objective = partial(squared_hinge_loss, matrix, side, weights, settings.penalty)
    params = np.zeros(settings.buckets + 1, np.float32)
    params[[*features, -1]] = minimize(
        objective, np.zeros(len(features) + 1), settings.steps
    )
    return params


def squared_hinge_loss(
    matrix: Sparse,
    side: np.ndarray,
    weights: np.ndarray,
    penalty: float,
    machine: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the L2-regularized squared hinge loss and gradient for SVM parameters `machine`."""
    slack = np.maximum(0, 1 - side * (matrix.times(machine[:-1]) + machine[-1]))
    score_grad = -2 * weights * side * slack
    loss = weights @ slack**2 + penalty / 2 * dot(machine, machine)
    gradient = np.append(matrix.transposed_times(score_grad), score_grad.sum())
    return loss, gradient + penalty * machine


def _has_letter(texts: pa.StringArray) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
