import pytest

from mailframe.llm import queries
from mailframe.llm.languages import fit_languages, identify_languages
from tests.llm.corpus import (
    document,
    documents,
    collect_in_id_order,
    prose,
    run_sql,
    to_string_array,
    create_documents_df,
)

# Languages in the same family share all but one syllable; "xx" is in no known family.
SYLLABLES = {
    "da": "sk ø je ne ld vi øj".split(),
    "nb": "sk ø je ne ld vi øy".split(),
    "es": "ra mo qu te la do ción".split(),
    "pt": "ra mo qu te la do ção".split(),
    "xx": "ка ми ло ту ре".split(),
}


def generate_text(lang: str, seed: int, num_words: int = 40) -> str:
    return prose(seed, num_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    langs = [*SYLLABLES] * 30
    rows = [document(n, generate_text(lang, n), lang) for n, lang in enumerate(langs)]
    invalid_rows = [
        document(900, None, "fr"),
        document(901, "123", "it"),
        document(902, "ab", None),
    ]
    return fit_languages(create_documents_df(spark, rows + invalid_rows))


def test_trains_classifiers_across_families_and_within_each_family(model):
    assert model.families.names.tolist() == ["germanic", "romance", "xx"]
    assert len(model.families.machines) == 3
    assert [len(classifier.machines) for classifier in model.languages.values()] == [
        1,
        1,
        0,
    ]


@pytest.mark.parametrize("lang", SYLLABLES)
def test_distinguishes_related_languages_on_unseen_texts(model, lang):
    predictions = model.predict_texts(
        to_string_array(generate_text(lang, seed) for seed in range(500, 540))
    )
    assert set(predictions.field("lang_pred").to_pylist()) == {lang}
    assert all(0.5 < score <= 1 for score in predictions.field("score").to_pylist())


def test_mixed_related_languages_get_correct_family_and_low_score(model):
    texts = [
        generate_text("es", 1, 400),
        f"{generate_text('es', 1, 200)} {generate_text('pt', 1, 200)}",
    ]
    monolingual, mixed = model.predict_texts(to_string_array(texts)).to_pylist()
    assert mixed["lang_family"] == "romance"
    assert mixed["score"] < 0.8 < monolingual["score"]


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    texts = [
        None,
        "",
        "12 !? 😀",
        f"{generate_text('da', 1, 500)} {generate_text('pt', 2, 20_000)}",
    ]
    result_df = identify_languages(documents(spark, texts), model)
    assert collect_in_id_order(result_df, "lang_pred") == ["und", "und", "und", "pt"]


@pytest.mark.parametrize(("lang", "expected"), [(None, "und"), ("de", "de")])
def test_fits_with_zero_or_one_language(spark, lang, expected):
    trivial_model = fit_languages(
        create_documents_df(spark, [document(1, "ein Wort", lang)])
    )
    assert trivial_model.predict_texts(to_string_array(["word"])).field(
        "lang_pred"
    ).to_pylist() == [expected]


def test_held_out_accuracy_on_generated_tables(spark, data_dirs):
    true_labels = dict(
        run_sql("SELECT doc_id, lang FROM documents", data_dirs["medium"])
    )
    rows = (
        queries.language_predictions(spark, data_dirs["medium"])
        .filter("held_out")
        .collect()
    )
    assert (
        sum(true_labels[row.doc_id] == row.lang_pred for row in rows) / len(rows) > 0.98
    )
