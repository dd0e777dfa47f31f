"""Tests for language identification: cross-parsing against a substring search, and accuracy on unseen texts."""

from random import Random

import pyarrow as pa
import pytest

from cartloom.llm.languages import (
    CHUNK_LENGTH,
    LanguageModel,
    fit_languages,
    identify_languages,
)
from tests.llm.corpus import SYLLABLES, column, make_documents_df, generate_text
from tests.support.rows import make_df


def count_phrases(text, reference):
    n_phrases, phrase = 0, ""
    for position, char in enumerate(text):
        if position % CHUNK_LENGTH == 0 or phrase + char not in reference:
            n_phrases, phrase = n_phrases + 1, ""
        phrase += char
    return n_phrases


def test_cross_parsing_uses_longest_matches_in_reference_text():
    reference = generate_text("known", 800)
    texts = [
        reference[:200].strip(),
        "ka",
        generate_text(1, 900),
        generate_text(2, 50, "bb"),
        generate_text(3, 9, "cc"),
    ]
    *_, lengths = LanguageModel.of_texts({"aa": reference}).identify(pa.array(texts))
    assert lengths == pytest.approx(
        [
            (len(text) + 2) / count_phrases(f" {text} ", f" {reference} ")
            for text in texts
        ]
    )


def test_identifies_unseen_texts_despite_class_imbalance(spark):
    train_languages = ["aa"] * 400 + ["bb"] * 30 + ["cc"] * 3 + [None] * 9
    rows = [
        (doc_id, generate_text(doc_id, 80, language or "cc"), language)
        for doc_id, language in enumerate(train_languages)
    ]
    model = fit_languages(
        make_df(spark, rows, "doc_id bigint, text string, lang string"),
        bytes_per_language=20_000,
    )
    test_languages = Random(0).choices(list(SYLLABLES), k=200)
    texts = [
        f"{generate_text(-i, 2 + i % 30, language).title()}, 17!"
        for i, language in enumerate(test_languages, 1)
    ]
    predictions_df = identify_languages(make_documents_df(spark, texts), model)
    assert column(predictions_df, "lang_pred") == test_languages
    assert all(0.9 < score <= 1 for score in column(predictions_df, "score"))


def test_handles_ties_unseen_scripts_and_texts_without_letters():
    model = LanguageModel.of_texts(
        {"second": generate_text(0), "first": generate_text(0)}
    )
    predicted, scores, lengths = model.identify(
        pa.array([generate_text(1), "αβγδεζηθ", "12 + ½ 🌿", ""])
    )
    assert predicted.tolist() == ["first", "first", "und", "und"]
    assert scores.tolist() == [0.5, 0.5, 0, 0]
    assert lengths.tolist()[1:] == [1, 0, 0]
    assert LanguageModel.of_texts({}).identify(pa.array([generate_text(1)]))[
        0
    ].tolist() == ["und"]


def test_prediction_uses_full_text():
    model = LanguageModel.of_texts(
        {language: generate_text(0, 500, language) for language in SYLLABLES}
    )
    assert model.identify(
        pa.array([f"{generate_text(1, 3000)} {generate_text(2, 9000, 'bb')}"])
    )[0].tolist() == ["bb"]
