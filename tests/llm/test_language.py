"""Tests for language identification and filtering on held-out texts in synthetic languages."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ridelake.llm.language import (
    LanguageFilters,
    identify_languages,
    filter_by_language,
    train_language_filters,
)
from ridelake.llm.text import folding_table
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import collect_sorted_rows

LABELLED_SCHEMA = "lang string, text string"
LANGUAGES = [f"l{i:02}" for i in range(11)]


def generate_text(language, seed, n_words=40):
    """Generate text from language-specific syllables. All languages share the same alphabet."""
    syllable_rng = random.Random(language)
    rng = random.Random(seed)
    syllables = [
        "".join(
            syllable_rng.choices("aeioubdgklmnprstñß", k=syllable_rng.randint(2, 3))
        )
        for _ in range(25)
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (language, generate_text(language, seed))
        for language in LANGUAGES
        for seed in range(60)
    ]
    rows += [
        (None, "no label"),
        ("l00", None),
        ("l00", ""),
        ("l01", generate_text("l02", 0)),
    ]
    return train_language_filters(
        documents(spark, rows, LABELLED_SCHEMA), texts_per_language=40
    )


def test_classifies_held_out_texts_in_more_than_eight_languages(spark, filters):
    expected = dict(enumerate(LANGUAGES * 10))
    docs_df = documents(
        spark,
        [
            (doc_id, generate_text(language, 1000 + doc_id, 8).title())
            for doc_id, language in expected.items()
        ],
    )
    predictions = identify_languages(docs_df, filters).collect()
    assert {row.doc_id: row.lang_pred for row in predictions} == expected
    assert all(0.5 < row.score <= 1 for row in predictions)


def test_prediction_uses_full_text(filters):
    text = f"{generate_text('l01', 0, 30_000)} {generate_text('l02', 0, 60_000)}"
    assert filters.predict(pa.array([text]))[0]["lang_pred"].as_py() == "l02"


def test_scores_correct_for_false_positives_in_saturated_filter():
    random_bits = (np.random.default_rng(0).random((1, 1 << 20)) < 0.8).astype(np.uint8)
    saturated_filters = LanguageFilters(
        ["noise"], random_bits, (4,), folding_table("LM")
    )
    text = "".join(random.Random(0).choices("abcdefghijklmnop", k=50_000))
    assert saturated_filters.false_positive_rates[0] == pytest.approx(0.512, abs=0.01)
    assert saturated_filters.shares(pa.array([text]))[0, 0] == pytest.approx(
        0, abs=0.03
    )


def test_only_texts_without_letters_are_undetermined(spark, filters):
    predictions_df = identify_languages(
        documents(spark, [*EDGE_CASE_ROWS, (1, "12 + 3 = 15 😀"), (2, "a")]), filters
    )
    assert predictions_df.count() == len(EDGE_CASE_ROWS) + 2
    undetermined = collect_sorted_rows(
        predictions_df.filter("lang_pred = 'und'"), "doc_id", "score"
    )
    assert undetermined == [(1, 0), (9001, 0), (9002, 0), (9003, 0), (None, 0)]


def test_filters_out_unknown_and_unselected_languages(spark, filters):
    docs_df = documents(
        spark,
        [
            (1, generate_text("l01", 99)),
            (2, generate_text("l02", 99)),
            (3, "совсем другой язык"),
            (4, None),
        ],
    )
    assert collect_sorted_rows(
        filter_by_language(docs_df, filters)
    ) == collect_sorted_rows(docs_df.filter("doc_id < 3"))
    assert collect_sorted_rows(
        filter_by_language(docs_df, filters, languages=["l02"]), "doc_id"
    ) == [(2,)]


def test_tie_break_prefers_language_with_more_training_rows(spark):
    model = train_language_filters(
        documents(spark, [("a", "same"), ("b", "same"), ("b", "same")], LABELLED_SCHEMA)
    )
    assert model.predict(pa.array(["same"])).to_pylist() == [
        {"lang_pred": "b", "score": 1.0}
    ]


def test_handles_empty_training_and_input_data(spark):
    empty_model = train_language_filters(documents(spark, [], LABELLED_SCHEMA))
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, "words")]), empty_model)
    ) == [(1, "und", 0)]
    assert identify_languages(documents(spark, []), empty_model).collect() == []


def test_scores_match_exact_ngram_reference(spark):
    def extract_ngrams(text):
        return [
            f" {text} "[start : start + n]
            for n in (3, 4)
            for start in range(len(text) + 3 - n)
        ]

    rows = [
        (language, generate_text(language, seed))
        for language in LANGUAGES[:3]
        for seed in range(9)
    ]
    counts_by_lang = {
        label: Counter(
            ngram
            for lang, text in rows
            if lang == label
            for ngram in extract_ngrams(text)
        )
        for label in LANGUAGES[:3]
    }

    def is_in_language_profile(ngram, language):
        frequencies = {
            label: counts[ngram] / counts.total()
            for label, counts in counts_by_lang.items()
        }
        return frequencies[language] > 0 and frequencies[language] >= 0.3 * max(
            frequencies.values()
        )

    model = train_language_filters(documents(spark, rows, LABELLED_SCHEMA))
    texts = [generate_text(language, 99) for language in LANGUAGES[:5]]
    expected = [
        [
            np.mean(
                [is_in_language_profile(ngram, label) for ngram in extract_ngrams(text)]
            )
            for label in counts_by_lang
        ]
        for text in texts
    ]
    assert model.shares(pa.array(texts))[:, :3] == pytest.approx(
        np.array(expected), abs=1e-4
    )


def test_retains_out_of_sample_texts_for_language_with_large_character_set(spark):
    rng = random.Random(1)
    characters = [chr(0x4E00 + i) for i in range(5000)]
    rows = [("han", "".join(rng.choices(characters, k=600))) for _ in range(600)]
    rows += [("l00", generate_text("l00", seed)) for seed in range(600)]
    docs_df = documents(spark, [*rows, (None, "совсем другой язык")], LABELLED_SCHEMA)
    model = train_language_filters(docs_df, texts_per_language=300)
    assert model.planes.shape[1] > 1 << 20 and model.false_positive_rates.max() < 0.02
    assert dict(
        filter_by_language(docs_df, model).groupBy("lang").count().collect()
    ) == {"han": 600, "l00": 600}
