"""Tests for language identification: handcrafted cases, edge cases and held-out accuracy."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from shelfcast.llm import queries
from shelfcast.llm.language_id import LanguageIdentifier
from tests.helpers import assert_same_rows, read_pandas, collect_sorted_rows
from tests.llm import corpora

# Two synthetic languages. "kotka" has the n-grams of "hard" but is in the vocabulary of "soft".
TRAINING_ROWS = [
    (1, "Mama lama, MANA nala! kotka both both both", "soft"),
    (2, "lana mala", "soft"),
    (3, "kotik tokot kitka kotko otkat köttik both", "hard"),
    (4, "zzz zzz", None),
    (5, None, "soft"),
]


@pytest.fixture(scope="module")
def identifier(spark):
    training_df = corpora.make_df(
        spark, TRAINING_ROWS, "doc_id long, text string, lang string"
    )
    return LanguageIdentifier.fit(corpora.with_conflicting_columns(training_df))


def test_backs_off_from_words_to_shorter_ngrams(spark, identifier):
    cases = {
        "kotka": "soft",
        "kotkat": "hard",
        "LAMANA": "soft",
        "qöq": "hard",
        "7kotik-tokot": "hard",
        "both": "soft",
    }
    rows = collect_sorted_rows(
        identifier.predict(corpora.make_documents_df(spark, list(cases))).drop(
            "familiarity"
        )
    )
    assert [language for _, language, _ in rows] == list(cases.values())
    soft_prob = 3 / 10 + 0.5 / 10
    hard_prob = 1 / 7 + 0.5 / 10
    assert math.isclose(rows[-1][2], soft_prob / (soft_prob + hard_prob))


def test_predict_handles_edge_case_rows(spark, identifier):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 -- \u0301"),
        (4, "zzz 漢字"),
        (None, "kotik"),
        *[(5, "mama " * 100_000)] * 2,
    ]
    documents_df = corpora.with_conflicting_columns(
        corpora.make_df(spark, rows, "doc_id long, text string")
    )
    result = collect_sorted_rows(identifier.predict(documents_df).drop("familiarity"))
    assert result[0][:2] == (None, "hard")
    assert result[1:] == [
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        (4, "soft", 0),
        (5, "soft", 1),
        (5, "soft", 1),
    ]


def test_reloaded_identifier_gives_same_scores_with_join_lookup(
    spark, identifier, tmp_path
):
    documents_df = corpora.make_documents_df(
        spark, [text for _, text, language in TRAINING_ROWS if language]
    )
    identifier.save_in(spark, str(tmp_path))
    predictions_df = LanguageIdentifier.load_from(spark, str(tmp_path)).predict(
        documents_df, broadcast_scores=2
    )
    assert_same_rows(
        predictions_df.collect(), identifier.predict(documents_df).collect()
    )


def reference_prediction(text):
    def extract_features(source_text, ngram_size):
        words = [
            f" {word} " if ngram_size > 1 else word
            for word in re.findall(r"[^\W\d_]+", source_text.lower())
        ]
        return (
            [
                word[n : n + ngram_size]
                for word in words
                for n in range(len(word) - ngram_size + 1)
            ]
            if ngram_size
            else words
        )

    languages = ["soft", "hard"]
    log_likelihoods = np.zeros(2)
    n_scored = 0
    n_familiar = 0
    language_texts = [
        " ".join(
            sample or "" for _, sample, label in TRAINING_ROWS if label == language
        )
        for language in languages
    ]
    for word in (words := extract_features(text, 0)):
        for ngram_size in (0, 4, 3, 2, 1):
            counters = [
                Counter(extract_features(language_text, ngram_size))
                for language_text in language_texts
            ]
            if known := [
                feature
                for feature in extract_features(word, ngram_size)
                if any(feature in counts for counts in counters)
            ]:
                smoothing = 0.5 / max(counts.total() for counts in counters)
                log_likelihoods += np.log(
                    [
                        [
                            counts[feature] / counts.total() + smoothing
                            for counts in counters
                        ]
                        for feature in known
                    ]
                ).mean(axis=0)
                n_scored = n_scored + 1
                n_familiar = n_familiar + (ngram_size in (0, 4)) * len(known) / len(
                    extract_features(word, ngram_size)
                )
                break
    odds = np.exp(log_likelihoods / math.sqrt(len(words)))
    return (
        languages[odds.argmax()],
        odds.max() / odds.sum() * n_scored / len(words),
        n_familiar / len(words),
    )


@pytest.mark.parametrize("broadcast_scores", [2, 30, 2**20])
def test_scores_match_reference_for_any_broadcast_limit(
    spark, identifier, broadcast_scores
):
    texts = [
        "kotkat lamana",
        "Mama ötti zzz",
        "tokotik tokotik nalama both",
        "qöq xa",
        "mmmm ktkt 漢字 lana",
    ]
    predictions_df = identifier.predict(
        corpora.make_documents_df(spark, texts), broadcast_scores
    )
    assert_same_rows(
        predictions_df.collect(),
        [(n, *reference_prediction(text)) for n, text in enumerate(texts)],
    )


def test_predicts_undetermined_without_training_labels(spark):
    untrained = LanguageIdentifier.fit(corpora.make_documents_df(spark, []))
    assert collect_sorted_rows(
        untrained.predict(corpora.make_documents_df(spark, ["some words"]))
    ) == [(0, "und", 0, 0)]


def test_held_out_accuracy(spark, medium_dir):
    result = (
        queries.document_languages(spark, medium_dir)
        .toPandas()
        .merge(read_pandas(medium_dir, "documents"))
    )
    held_out = result[result.held_out]
    assert 0.15 < len(held_out) / len(result) < 0.25
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98
    assert result.score.between(0, 1).all()
