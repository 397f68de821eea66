import math
import zlib

import numpy as np
import pytest

from mailframe.llm.batches import bounded_ranges
from mailframe.llm.distributions import chi_squared_critical_value, chi_squared_tail
from mailframe.llm.features import build_feature_matrix, subword_bags
from mailframe.llm.training import SampleLimits, draw_sample, in_fold, minimize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document,
    prose,
    to_string_array,
    create_documents_df,
)


@pytest.fixture(scope="module")
def lopsided(spark):
    rows = (
        document(n, prose(n, 20), "rare" if n < 10 else "common") for n in range(1000)
    )
    return create_documents_df(spark, rows)


def test_sample_respects_document_limit_and_keeps_all_minority_rows(lopsided):
    sample = draw_sample(lopsided, lopsided, "lang", SampleLimits(documents=60))
    assert sample.classes == ["common", "rare"]
    assert np.bincount(sample.labels).tolist() == [50, 10]
    assert np.bincount(sample.labels, sample.natural_weights()) == pytest.approx(
        [0.99, 0.01]
    )
    assert np.bincount(sample.labels, sample.balanced_weights()) == pytest.approx(
        [0.5, 0.5]
    )


def test_sample_respects_byte_limit_and_is_independent_of_partitioning(lopsided):
    limits = SampleLimits(text_bytes=5_000)
    repartitioned_df = lopsided.repartition(7)
    texts = draw_sample(lopsided, lopsided, "lang", limits).texts
    assert 4_500 < sum(map(len, texts.to_pylist())) <= 5_000
    assert (
        draw_sample(repartitioned_df, repartitioned_df, "lang", limits).texts == texts
    )


def test_sample_rejects_too_many_classes(lopsided):
    with pytest.raises(ValueError, match="more than 5"):
        draw_sample(lopsided, lopsided, "text", SampleLimits(classes=5))


def test_folds_are_assigned_by_crc32_of_doc_id(spark):
    rows = spark.range(-20, 20).toDF("doc_id").select("doc_id", in_fold(5, 2)).collect()
    assert all(row[1] == (zlib.crc32(str(row[0]).encode()) % 5 == 2) for row in rows)


def test_feature_matrix_matches_scoring_averages():
    def featurize(texts):
        return subword_bags(texts, range(2, 5), buckets=500, padding=3)

    texts = to_string_array([*EDGE_CASE_TEXTS, prose(1)])
    weights = np.random.default_rng(0).normal(size=500)
    feature_ids = np.arange(499, 0, -3)
    expected = featurize(texts).average(weights * np.isin(np.arange(500), feature_ids))
    matrix = build_feature_matrix(featurize, texts, feature_ids)
    assert matrix.times(weights[feature_ids]) == pytest.approx(expected)


def test_minimize_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        gradient = [2 * (x - 1) - 400 * x * (y - x * x), 200 * (y - x * x)]
        return (x - 1) ** 2 + 100 * (y - x * x) ** 2, np.array(gradient)

    assert minimize(rosenbrock, np.zeros(2), 200) == pytest.approx([1, 1], abs=1e-3)


@pytest.mark.parametrize(
    ("degrees", "value"), [(1, 3.841), (2, 5.991), (7, 14.067), (60, 79.082)]
)
def test_chi_squared_matches_reference_values(degrees, value):
    assert math.isclose(chi_squared_tail(value, degrees), 0.05, abs_tol=1e-4)
    assert math.isclose(chi_squared_critical_value(0.05, degrees), value, abs_tol=1e-3)


def test_bounded_ranges_cover_input_and_isolate_oversized_items():
    ranges = bounded_ranges(np.array([3, 3, 50, 0, 4, 4, 4]), 8)
    assert [(batch.start, batch.stop) for batch in ranges] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]
