"""Tests for language identification, using synthetic languages that differ by a few syllables."""

import pytest

from spokework.llm import language_id
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_random_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

SYLLABLES = {
    "es": ("la", "de", "ro", "ción", "ña"),
    "pt": ("la", "de", "ro", "ção", "nha"),
    "gl": ("la", "de", "ro", "xe", "iño"),
    "de": ("sch", "ung", "ei", "ä", "ten"),
    "ja": ("の", "は", "です", "自転", "車"),
}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (lang, generate_random_text(n, 40, syllables))
        for lang, syllables in SYLLABLES.items()
        for n in range(40)
    ]
    edge_cases = [(None, "unlabelled"), ("xx", None), ("xx", "123"), rows[0]]
    return with_conflicting_columns(
        table(spark, "lang string, text string", rows + edge_cases)
    )


@pytest.fixture(scope="module")
def model(labelled):
    return language_id.fit_language_model(labelled, texts_per_language=30)


def test_fits_family_classifier_and_pairwise_classifiers_within_families(model):
    assert model.between.labels == ["germanic", "ja", "romance"]
    assert {
        family: len(classifier.pairs) for family, classifier in model.within.items()
    } == {
        "germanic": 0,
        "ja": 0,
        "romance": 3,
    }


def test_model_is_independent_of_row_order(labelled, model):
    refit_model = language_id.fit_language_model(
        labelled.repartition(3), texts_per_language=30
    )
    assert (refit_model.between.weights == model.between.weights).all()


def test_predicts_language_of_unseen_texts(spark, model):
    cases = [
        (lang, generate_random_text(n, 12, syllables))
        for lang, syllables in SYLLABLES.items()
        for n in range(100, 120)
    ]
    cases.append(
        (
            "pt",
            generate_random_text(0, 300, SYLLABLES["de"])
            + generate_random_text(0, 100_000, SYLLABLES["pt"]),
        )
    )
    predictions = collect_by_id(
        language_id.identify_languages(documents(spark, (t for _, t in cases)), model)
    )
    assert [predictions[n].lang_pred for n in range(len(cases))] == [
        lang for lang, _ in cases
    ]
    assert all(0.5 < row.score <= 1 for row in predictions.values())


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    german = generate_random_text(500, 9, SYLLABLES["de"])
    spanish = generate_random_text(500, 9, SYLLABLES["es"])
    docs_df = documents(
        spark, [None, "", "12 ½ ?!", german, german, spanish], [0, 1, 2, 3, 3, None]
    )
    predictions = collect_sorted_rows(language_id.identify_languages(docs_df, model))
    assert predictions[:3] == [(n, "und", 0.0, None) for n in range(3)]
    assert [row[:2] for row in predictions[3:]] == [(3, "de"), (3, "de"), (None, "es")]

    filtered_df = language_id.filter_by_language(docs_df, model)
    assert filtered_df.columns == docs_df.columns and collect_sorted_rows(
        filtered_df, "doc_id"
    ) == [(3,), (3,), (None,)]
    assert language_id.filter_by_language(docs_df, model, languages=["es"]).count() == 1
    assert language_id.filter_by_language(
        documents(spark, ["жизнь"]), model, min_score=0.9
    ).isEmpty()


def test_unseen_letters_lower_score_proportionally(spark, model):
    unseen_script_texts = [
        generate_random_text(n, 1 + n, script)
        for script in ("жизньрад", "αβγδελμο")
        for n in range(50)
    ]
    german = "schung eiten " * 30
    docs_df = documents(spark, [german, german + "жизнь " * 10, *unseen_script_texts])
    predictions = collect_by_id(language_id.identify_languages(docs_df, model))
    assert predictions[1].score == pytest.approx(
        predictions[0].score * 330 / 380, abs=0.05
    )
    assert {predictions[n + 2].score for n in range(len(unseen_script_texts))} == {0}
    assert collect_sorted_rows(
        language_id.filter_by_language(docs_df, model), "doc_id"
    ) == [(0,), (1,)]


def test_handles_empty_inputs(spark, labelled, model):
    assert language_id.identify_languages(documents(spark, []), model).count() == 0
    untrained_model = language_id.fit_language_model(labelled.limit(0))
    predictions_df = language_id.identify_languages(
        documents(spark, ["words"]), untrained_model
    )
    assert collect_sorted_rows(predictions_df) == [(0, "und", 0.0, None)]
