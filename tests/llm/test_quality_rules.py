import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from mailframe.llm import queries
from mailframe.llm.covariance import compute_robust_estimates
from mailframe.llm.definitions import BASE_STATISTICS_SQL
from mailframe.llm.quality_rules import (
    MIN_FEATURE_SCALES,
    OutlierSettings,
    drop_low_quality,
    fit_profiles,
    judge_quality,
    with_verdict,
)
from mailframe.llm.text_statistics import BASE_COUNTS, count_texts, with_text_statistics
from mailframe.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document,
    documents,
    collect_in_id_order,
    prose,
    run_sql,
    to_string_array,
    create_documents_df,
    split_words,
)
from tests.support.rows import to_multiset


def plain_counts(text: str | None) -> list[int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return [
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def make_pipe_separated_text(seed: int) -> str:
    return prose(seed).replace(" ", " | ")


def create_vectors_df(spark, **groups):
    rows = [(name, row) for name, points in groups.items() for row in points.tolist()]
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), ["group", "vector"])
    ).coalesce(3)


@settings(deadline=None)
@given(st.lists(st.text("ab é#\n\r\x1c", max_size=40), max_size=6))
def test_counts_match_reference_implementation(texts):
    actual = count_texts(to_string_array(texts + EDGE_CASE_TEXTS)).to_pylist()
    expected = list(map(plain_counts, texts + EDGE_CASE_TEXTS))
    assert [[row[name] for name in BASE_COUNTS] for row in actual] == expected


def test_base_rules_at_boundary_values(spark):
    def make_distinct_words(count, prefix):
        return " ".join(f"{prefix}{n}" for n in range(count))

    repeated_text = f"{make_distinct_words(25, 'a')} {make_distinct_words(25, 'a')} "
    texts = [
        make_distinct_words(49, "a"),
        make_distinct_words(50, "a"),
        *(repeated_text + make_distinct_words(n, "b") for n in (50, 49)),
    ]
    stats_df = with_text_statistics(documents(spark, texts))
    assert collect_in_id_order(stats_df, "base_failed") == [True, False, False, True]


def test_estimates_ignore_contamination_and_match_exhaustive_search(spark):
    rng = np.random.default_rng(1)
    true_covariance = np.array([[1.0, 0.8], [0.8, 1.0]])
    clean = rng.multivariate_normal([3, -2], true_covariance, 20_000)
    contaminated = np.vstack([clean[:6_000], rng.normal([9, -9], 0.3, (3_000, 2))])
    small_sample = np.vstack([rng.normal(0, 0.1, (6, 2)), rng.normal(0, 30, (5, 2))])
    vectors_df = create_vectors_df(
        spark, clean=clean, dirty=contaminated, few=small_sample, tied=np.ones((5, 2))
    )
    estimates = {
        row.group: row
        for row in compute_robust_estimates(vectors_df, [0.001, 0.001]).collect()
    }

    assert estimates["clean"].scatter == pytest.approx(true_covariance.ravel(), abs=0.1)
    assert estimates["dirty"].center == pytest.approx([3, -2], abs=0.15)
    best_subset = min(
        combinations(small_sample, 6),
        key=lambda subset: np.linalg.det(np.cov(np.transpose(subset))),
    )
    assert estimates["few"].center == pytest.approx(np.mean(best_subset, axis=0))
    assert estimates["tied"].scatter == pytest.approx([1e-6, 0, 0, 1e-6], abs=1e-12)
    assert {name: row.size for name, row in estimates.items()} == dict(
        clean=20_000, dirty=9_000, few=11, tied=5
    )


def test_detects_outliers_per_language_and_source(spark):
    accepted = [(prose(seed, 60 + seed), "en", "web") for seed in range(900)]
    accepted += [
        (make_pipe_separated_text(seed), "en", "tables") for seed in range(600)
    ]
    accepted += [
        (prose(1, 20_000), "en", "web"),
        (prose(2), "en", "tiny"),
        (prose(3), None, None),
    ]
    rejected = [(make_pipe_separated_text(seed), "en", "web") for seed in range(100)]
    rejected += [(prose(4).upper(), "en", "web"), (prose(5), "en", "tables")]
    rejected += [
        (make_pipe_separated_text(6), "en", "lone"),
        (None, "en", "web"),
        ("too short", "zz", "web"),
    ]
    docs = create_documents_df(
        spark, [document(n, *row) for n, row in enumerate(accepted + rejected)]
    )

    assert collect_in_id_order(judge_quality(docs), "kept") == [True] * len(
        accepted
    ) + [False] * len(rejected)
    assert to_multiset(
        drop_low_quality(docs), ["text", "lang", "source"]
    ) == to_multiset(accepted)


def make_punctuated_text(seed: int, capitals: float, stops: float) -> str:
    """Generate 400 words, with the given fractions capitalized and ending in a full stop."""
    words = prose(seed, 400).replace(".", "").split()
    rng = random.Random(seed)
    for fraction, transform in ((capitals, str.title), (stops, "{}.".format)):
        for index in rng.sample(range(400), round(400 * fraction)):
            words[index] = transform(words[index])
    return " ".join(words)


def test_rejects_multivariate_outlier_with_typical_individual_features(spark):
    """Sentence length varies widely here, but capital and full stop rates are strongly correlated."""
    rng = random.Random(0)
    fractions = [rng.uniform(0.04, 0.2) for _ in range(500)]
    texts = [
        make_punctuated_text(n, fraction, fraction + rng.gauss(0, 0.005))
        for n, fraction in enumerate(fractions)
    ]
    texts.append(make_punctuated_text(0, capitals=0.16, stops=0.07))
    stats_df = materialize(with_text_statistics(documents(spark, texts)).drop("text"))
    profiles_df = fit_profiles(stats_df, OutlierSettings())

    result_df = with_verdict(stats_df, profiles_df, OutlierSettings())
    assert collect_in_id_order(result_df, "kept") == [True] * 500 + [False]

    [(_, center, precision)] = profiles_df.collect()
    precision = np.reshape(precision, (len(center), -1))
    points = np.array(
        sorted(stats_df.selectExpr("doc_id", *MIN_FEATURE_SCALES).collect())
    )[:, 1:]
    mahalanobis_distances = [
        ((point - center) @ precision @ (point - center)) ** 0.5 for point in points
    ]
    assert collect_in_id_order(result_df, "distance") == pytest.approx(
        mahalanobis_distances
    )

    diagonal_precision = (
        np.diag(1 / np.linalg.inv(precision).diagonal()).ravel().tolist()
    )
    uncorrelated_profiles_df = profiles_df.withColumn(
        "precision", lit(diagonal_precision)
    )
    assert all(
        collect_in_id_order(
            with_verdict(stats_df, uncorrelated_profiles_df, OutlierSettings()), "kept"
        )
    )


def test_base_statistics_and_accuracy_on_generated_tables(spark, data_dirs):
    rows = queries.quality_verdicts(spark, data_dirs["medium"]).collect()
    expected = run_sql(BASE_STATISTICS_SQL, data_dirs["medium"])
    assert to_multiset(rows, ["doc_id", *BASE_COUNTS, "base_failed"]) == to_multiset(
        expected
    )

    true_labels = dict(
        run_sql("SELECT doc_id, quality FROM labels", data_dirs["medium"])
    )
    eval_rows = [
        row for row in rows if row.doc_id in true_labels and not row.base_failed
    ]
    assert np.mean([true_labels[row.doc_id] == row.kept for row in eval_rows]) > 0.99
