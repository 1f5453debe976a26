"""Tests for language identification on held-out texts and for outlier rejection."""

from __future__ import annotations

import pytest

from branchwise.llm.documents import read_table
from branchwise.llm.language_id import LanguageSettings, fit_language_identifier
from branchwise.llm.queries import document_languages
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

# Syllable sets for synthetic languages. The first language is written in two scripts.
LATIN = "ka lo mi nu pe ra"
CYRILLIC = "ка ло ми ну пе ра"
OTHER = "zh ûr sch tz ew yv"


def predict_languages(spark, model, texts):
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.identify("text")
    )
    return [row[1] for row in sorted(predictions_df.collect())]


@pytest.fixture(scope="module")
def model(spark):
    language_specs = [
        ("aa", LATIN),
        ("aa", LATIN),
        ("aa", CYRILLIC),
        ("bb", OTHER),
    ] * 40
    rows = [
        (n, generate_text(n, 5 + n, syllables), lang)
        for n, (lang, syllables) in enumerate(language_specs)
    ]
    rows += [
        (None, "123", "digits"),
        (1, None, "nothing"),
        (2, generate_text(1, 9), None),
        *rows[:3],
    ]
    return fit_language_identifier(
        documents(spark, rows), LanguageSettings(sample_texts=30)
    )


def test_identifies_and_accepts_held_out_sample_documents(spark, sample_dir):
    labels_df = read_table(spark, sample_dir).select("doc_id", "lang")
    predictions = (
        document_languages(spark, sample_dir).join(labels_df, "doc_id").toPandas()
    )
    held_out = predictions[predictions["held_out"]]
    assert len(predictions) == 1000 and 200 < len(held_out) < 300
    assert (held_out["lang_pred"] == held_out["lang"]).mean() > 0.97
    assert (
        predictions["score"].between(0, 1).all()
        and predictions["rejected"].mean() < 0.02
    )


def test_fits_separate_centroid_per_script(spark, model):
    texts = [
        generate_text(999, 150, syllables)
        for syllables in (LATIN, CYRILLIC, OTHER, LATIN.upper())
    ]
    predictions = predict_languages(spark, model, texts)
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        (language, False) for language in ("aa", "aa", "bb", "aa")
    ]
    assert (
        min(row.score for row in predictions) > 0.9 and predictions[0] == predictions[3]
    )


def test_unknown_language_gets_nearest_label_but_is_rejected(spark, model):
    texts = [generate_text(7, 100, "αβ γδ εζ ηθ"), generate_text(7, 100, "qx jb dg fq")]
    assert all(
        r.lang_pred in ("aa", "bb") and r.rejected
        for r in predict_languages(spark, model, texts)
    )


@pytest.mark.parametrize(("copies", "variants"), [(1, 1), (60, 1), (600, 1), (1, 60)])
def test_rejects_labelled_outliers_regardless_of_duplicate_count(
    spark, copies, variants
):
    # The outliers are synthetic gibberish. The variants differ only in whitespace.
    outlier, unseen_outlier = (
        generate_text(seed, 70, "qx jb dg fq ka") for seed in (1, 2)
    )
    clean_texts = [generate_text(n, 70, LATIN) for n in range(200)]
    texts = clean_texts + [outlier + " " * n for n in range(variants)] * copies
    docs = documents(spark, [(n, text, "aa") for n, text in enumerate(texts)])
    fitted_model = fit_language_identifier(docs, LanguageSettings(centroids=1))
    predictions = predict_languages(
        spark, fitted_model, [outlier, unseen_outlier, *clean_texts]
    )
    assert [row.rejected for row in predictions] == [True, True] + [False] * len(
        clean_texts
    )


def test_alphanumeric_codes_do_not_affect_short_text_predictions(spark, model):
    # The checksum is synthetic test data.
    checksum = "3fd9bc04ce7ab15ffe62dacb8"
    latin = generate_text(5, 6, LATIN)
    cyrillic = generate_text(5, 6, CYRILLIC)
    texts = [
        latin,
        f"{checksum} {latin} x{checksum}",
        cyrillic,
        cyrillic.replace(" ", "7"),
        checksum,
    ]
    predictions = predict_languages(spark, model, texts)
    assert (
        predictions[0] == predictions[1]
        and predictions[2] == predictions[3]
        and not predictions[1].rejected
    )
    assert predictions[4].lang_pred in ("aa", "bb")


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "12 + 3 = 15 🙂",
        "." * 3_000_000 + generate_text(1, 50, OTHER),
    ]
    predictions = predict_languages(spark, model, texts)
    for row in (*predictions[:3], predictions[-2]):
        assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
    assert {row.lang_pred for row in predictions[3:-2]} <= {"aa", "bb"}
    assert (predictions[-1].lang_pred, predictions[-1].rejected) == ("bb", False)


def test_predicts_undetermined_without_labels_and_enforces_max_languages(spark):
    (prediction,) = predict_languages(
        spark, fit_language_identifier(documents(spark, [])), ["some words"]
    )
    assert (prediction.lang_pred, prediction.rejected) == ("und", True)
    two_language_docs = documents(spark, [(1, "a", "aa"), (2, "b", "bb")])
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_identifier(two_language_docs, LanguageSettings(max_languages=1))
