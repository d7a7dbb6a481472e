"""Tests for language identification on held-out texts."""

import random

import pytest

from tests.llm.corpora import (
    SYLLABLES,
    generate_text,
    create_texts_df,
    with_clashing_columns,
)
from textscore.llm.language import LanguageConfig, fit_language_model, identify_language
from textscore.operators.frames import create_small_df

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (lang, generate_text(rng, rng.randint(5, 200), lang))
        for lang in SYLLABLES
        for _ in range(80)
    ]
    rows += [(None, "ξένη γλώσσα"), ("xx", None), ("xx", "123"), *rows[:5]]
    docs = with_clashing_columns(create_small_df(spark, rows, LABELLED_SCHEMA))
    return fit_language_model(docs, LanguageConfig(rows_per_language=60))


def test_each_language_has_multiple_centroids(model):
    assert set(model.languages) == set(SYLLABLES) and all(
        model.languages.count(lang) > 1 for lang in SYLLABLES
    )


def test_identifies_unseen_texts_regardless_of_length_and_case(spark, model):
    rng = random.Random(1)
    rows = [
        (lang, generate_text(rng, n, lang))
        for lang in SYLLABLES
        for n in (4, 10, 100, 1000)
        for _ in range(5)
    ]
    rows += [
        ("en", generate_text(rng, 50).upper()),
        ("de", generate_text(rng, 20) + " " + generate_text(rng, 200_000, "de")),
    ]
    for row in identify_language(
        create_small_df(spark, rows, LABELLED_SCHEMA).coalesce(2), model
    ).collect():
        assert (row.lang_pred, row.rejected) == (row.lang, False) and 0 < row.score <= 1


def test_rejects_unknown_languages_and_marks_texts_without_letters_undetermined(
    spark, model
):
    unknown_lang_texts = [
        "Αυτό είναι ένα κείμενο σε άλλη γλώσσα",
        "这是另一种语言的文字",
        "Jyväskylä sijaitsee Suomessa, kyllä vaan",
    ]
    non_alpha_texts = [None, "", "12 ... 34", "😀", None]
    docs = with_clashing_columns(
        create_texts_df(
            spark, [(None, text) for text in unknown_lang_texts + non_alpha_texts]
        )
    )
    rows = identify_language(docs, model).collect()
    assert all(row.rejected and row["a.b"] == "extra" for row in rows)
    assert all(row.lang_pred in SYLLABLES for row in rows[:3])
    assert [(row.lang_pred, row.score) for row in rows[3:]] == [("und", 0.0)] * 5


def test_handles_empty_input(spark, model):
    empty_df = create_small_df(spark, [], LABELLED_SCHEMA)
    assert identify_language(empty_df, model).collect() == []
    assert fit_language_model(empty_df).judge("some text") == ("und", 0.0, True)
