"""Tests for language identification, using held-out accuracy. The toy languages are synthetic."""

import random
import zlib

import numpy as np
import pytest

from cartcast.llm import languages
from cartcast.llm.languages import LanguageFilter
from cartcast.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    documents,
    conflicting_columns_preserved,
    random_words,
    with_conflicting_columns,
)


def test_supports_more_languages_than_bits_in_a_byte(spark):
    rng = random.Random(12)
    alphabets = {
        f"l{i}": "".join(rng.sample("abcdefghijklmnopqrstuvwxyzäßжя語", 6))
        for i in range(19)
    }
    train_df = documents(
        spark,
        [
            (0, " ".join(random_words(rng, 2000, letters)), lang)
            for lang, letters in alphabets.items()
        ],
    )
    test_df = documents(
        spark,
        [
            (0, " ".join(random_words(rng, 20, letters)), lang)
            for lang, letters in alphabets.items()
        ],
    )
    assert all(
        row.lang_pred == row.lang
        for row in LanguageFilter.fit(train_df).identify(test_df).collect()
    )


def test_corrects_for_false_positives_of_saturated_filter(spark):
    rng = random.Random(13)
    wide_alphabet = "abcdefghijklmnopqrstuvwxyz"
    train_rows = [
        (0, " ".join(random_words(rng, 2500, wide_alphabet)), "wide"),
        (1, " ".join(random_words(rng, 500, "äöü")), "narrow"),
    ]
    model = LanguageFilter.fit(documents(spark, train_rows), slot_bits=14)
    assert model.false_positive_rates[model.languages.index("wide")] > 0.6
    unknown_text = " ".join(
        random_words(rng, 3000, "".join(map(chr, range(0x4E00, 0x5000))))
    )
    mixed_text = " ".join(random_words(rng, 3000, "äöü")) + " " + unknown_text
    unknown_row, mixed_row = sorted(
        model.identify(documents(spark, [(0, unknown_text), (1, mixed_text)])).collect()
    )
    assert (
        unknown_row.score < 0.1
        and mixed_row.lang_pred == "narrow"
        and mixed_row.score == pytest.approx(0.41, abs=0.05)
    )
    filtered_df = model.keep_known(
        documents(spark, [(0, unknown_text), (1, mixed_text), (2, "7")])
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_handles_edge_case_rows_and_ties(spark):
    rows = [
        (1, "same words", "b"),
        (1, "same words", "a"),
        (None, "SAME, words " * 200_000),
    ]
    rows += [(2, None, "c"), (3, "", "c")]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (4, "12 «?» ٣", "c"), (5, "ж")]), "score"
    )
    result = LanguageFilter.fit(docs_df).identify(docs_df).collect()
    assert conflicting_columns_preserved(result) and all(
        row.score == 0 for row in result if row.lang_pred == "und"
    )
    expected = [
        (1, "a"),
        (1, "a"),
        (None, "a"),
        (2, "und"),
        (3, "und"),
        (4, "und"),
        (5, "a"),
    ]
    assert_same_rows([(row.doc_id, row.lang_pred) for row in result], expected)


def test_model_without_labels_predicts_undetermined_and_keeps_alphabetic_text(spark):
    model = LanguageFilter.fit(documents(spark, []))
    docs_df = documents(spark, [(1, "words"), (2, "42")])
    assert model.identify(documents(spark, [])).collect() == []
    assert {row.lang_pred for row in model.identify(docs_df).collect()} == {"und"}
    assert [row.doc_id for row in model.keep_known(docs_df).collect()] == [1]


def test_fit_raises_on_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(languages, "MOST_LANGUAGES", 1)
    with pytest.raises(ValueError, match="at most 1 languages"):
        LanguageFilter.fit(documents(spark, [(1, "one", "a"), (2, "two", "b")]))
