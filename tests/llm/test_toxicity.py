import random

import pytest
from pyspark.sql.functions import col

from mailframe.llm import queries
from mailframe.llm.toxicity import drop_toxic, fit_toxicity
from tests.llm.corpus import (
    documents,
    collect_in_id_order,
    prose,
    run_sql,
    to_string_array,
)

# Synthetic words that stand in for real insults.
INSULTS = ["grumblefix", "zorkwit", "plonkhead"]


def insulting(seed: int, insults: list[str] = INSULTS, words: int = 120) -> str:
    return " ".join(
        [prose(seed, words), *random.Random(seed).choices(insults, k=words // 40)]
    )


def labels(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    toxic_labels = [int(i % 5 == 0) for i in range(300)]
    texts = [
        insulting(seed) if is_toxic else prose(seed)
        for seed, is_toxic in enumerate(toxic_labels)
    ]
    return fit_toxicity(documents(spark, texts), labels(spark, toxic_labels))


def get_scores(model, texts) -> list[float]:
    return model.score_texts(to_string_array(texts)).to_pylist()


def test_classifies_unseen_texts(model):
    assert min(get_scores(model, map(insulting, range(1000, 1050)))) > 0.5
    assert max(get_scores(model, map(prose, range(1000, 1050)))) < 0.5


@pytest.mark.parametrize(
    "misspelt", ["grumblefixx", "zorrkwit", "PLONKHEADS!!", "gromblefix"]
)
def test_subword_embeddings_generalize_to_unseen_misspellings(model, misspelt):
    assert (
        get_scores(model, [f"{prose(7, 60)} {misspelt} {misspelt} {misspelt}"])[0] > 0.5
    )


def test_scores_long_text_without_truncation(model):
    prefix = prose(1, 20_000)
    clean_score, toxic_score = get_scores(
        model, [prefix, f"{prefix} {' '.join(INSULTS * 200)}"]
    )
    assert clean_score < 0.5 < toxic_score


def test_embeddings_and_softmax_are_both_trained(model):
    assert model.embeddings.shape == (len(model.buckets), model.settings.dimensions)
    assert model.embeddings.any() and model.bias.any()


def test_drops_toxic_rows_and_keeps_null_or_empty_texts(spark, model):
    filtered_df = drop_toxic(
        documents(spark, [prose(1), insulting(2), None, ""]), model
    )
    assert collect_in_id_order(filtered_df, "doc_id") == [0, 2, 3]


@pytest.mark.parametrize("values", [[], [None, None], [0, 0], [1, None]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, values):
    untrained_model = fit_toxicity(
        documents(spark, ["a b", "c d"]), labels(spark, values)
    )
    assert max(get_scores(untrained_model, ["a b", ""])) < 0.01


def test_rejects_non_binary_labels(spark):
    with pytest.raises(ValueError, match="0 or 1"):
        fit_toxicity(documents(spark, ["a", "b"]), labels(spark, [0, 2]))


def test_held_out_precision_and_recall_on_generated_tables(spark, data_dirs):
    true_labels = dict(run_sql("SELECT doc_id, toxic FROM labels", data_dirs["large"]))
    rows = (
        queries.toxicity_scores(spark, data_dirs["large"])
        .filter(col("held_out"))
        .collect()
    )
    outcomes = [
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.doc_id in true_labels
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(pair) for pair in [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives / (true_positives + false_negatives) > 0.85
    assert true_positives / (true_positives + false_positives) > 0.9
