"""Tests for the language model: exact counts, normalized probabilities and held-out likelihood."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import language_model, maxent, queries
from shelfcast.llm.language_model import LanguageModel, TrainingConfig
from shelfcast.llm.maxent import N_SLOTS, tokenize
from tests.helpers import assert_same_rows, read_pandas, collect_sorted_rows
from tests.llm import corpora

SMALL_TRAINING_CONFIG = TrainingConfig(
    table_bits=12, n_steps=2, shard_tokens=10_000, broadcast_words=30
)


def reference_tokens(text):
    return [*corpora.split_lowercase_words(text), None]


def reference_unigram_scores(training_texts, documents):
    counts = Counter(
        token for text in training_texts for token in reference_tokens(text)
    )
    smoothed_total = counts.total() + len(counts) + 1
    for doc_id, text in documents:
        tokens = reference_tokens(text)
        base_score = sum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        yield doc_id, len(tokens), sum(token in counts for token in tokens), base_score


def chain(rng, n_words=100):
    """Generate words from a Markov chain in which each word has two possible successors."""
    states = [rng.randrange(40)]
    while len(states) < n_words:
        states.append((7 * states[-1] + rng.randrange(2)) % 40)
    return [f"s{state}" for state in states]


@pytest.fixture(scope="module")
def training_texts():
    rng = random.Random(0)
    return [*corpora.EDGE_CASE_TEXTS, *(" ".join(chain(rng)) for _ in range(500))]


@pytest.fixture(scope="module")
def model(spark, training_texts):
    return LanguageModel.fit(
        corpora.with_conflicting_columns(
            corpora.make_documents_df(spark, training_texts)
        ),
        SMALL_TRAINING_CONFIG,
    )


def test_counts_are_exact_for_broadcast_and_joined_words(spark, model, training_texts):
    rows = [
        *enumerate(corpora.EDGE_CASE_TEXTS),
        (None, "s1 unseen ONE"),
        (3, "one"),
        (3, "s2 " * 100_000),
    ]
    documents_df = corpora.with_conflicting_columns(
        corpora.make_df(spark, rows, "doc_id long, text string")
    )
    assert (
        0
        < len(model.frequent)
        <= SMALL_TRAINING_CONFIG.broadcast_words
        < model.vocabulary.count()
    )
    assert_same_rows(
        model.score(documents_df).drop("score").collect(),
        reference_unigram_scores(training_texts, rows),
    )


def test_learns_word_order(spark, model):
    rng = random.Random(1)
    words = chain(rng, 500)
    texts = [
        " ".join(words),
        " ".join(rng.sample(words, len(words))),
        " ".join(corpora.prose(rng, 500)),
    ]
    (
        (_, _, _, base_score, ordered_score),
        (*_, shuffled_score),
        (*_, out_of_domain_score),
    ) = collect_sorted_rows(model.score(corpora.make_documents_df(spark, texts)))
    assert (
        0
        > ordered_score
        > 0.75 * base_score
        > base_score
        > shuffled_score
        > out_of_domain_score
    )


def test_slot_probabilities_sum_to_one(model):
    tokens = tokenize(pa.array(["s1 s7 s9"] * N_SLOTS))
    slots = model.softmax.slots(tokens)
    slots[3::4] = np.arange(N_SLOTS)
    assert (
        10 ** model.softmax.log10_factors(tokens, slots, model.weights)[0][3::4]
    ).sum() == pytest.approx(1)


# All words that begin with "intern" share a slot.
SHARED_PREFIX_TEXTS = ["red internal", "blue internet"] * 1000 + [
    f"green intern{n}" for n in range(300)
]


@pytest.fixture(scope="module")
def stem_model(spark):
    return LanguageModel.fit(
        corpora.make_documents_df(spark, SHARED_PREFIX_TEXTS), SMALL_TRAINING_CONFIG
    )


def test_context_disambiguates_words_in_same_slot(spark, stem_model):
    texts = ["blue internet", "red internet", "red internal", "blue internal"]
    scores = [
        score
        for _, score in collect_sorted_rows(
            stem_model.score(corpora.make_documents_df(spark, texts)), "doc_id", "score"
        )
    ]
    assert min(scores[::2]) > max(scores[1::2]) + 1


def reference_score(model, text):
    """Score the text by traversing the hierarchical softmax per token, with priors counted from the training texts."""
    counts = Counter(
        token
        for training_text in SHARED_PREFIX_TEXTS
        for token in reference_tokens(training_text)
    )

    def get_tree_path(word):
        tokens = tokenize(pa.array([word or ""]))
        slot = int(model.softmax.slots(tokens)[0])
        word_hash = int(tokens.hashes[0])
        return f"{slot:02x}{word_hash % 4096:03x}"

    paths = {word: get_tree_path(word) for word in counts}
    tokens = tokenize(pa.array([text]))
    log_prob = 0.0

    def get_smoothed_count(prefix):
        subtree_words = [
            word for word, path in paths.items() if path.startswith(prefix)
        ]
        return sum(counts[word] for word in subtree_words) + (
            len(subtree_words) if len(prefix) > 2 else 16 ** (2 - len(prefix))
        )

    for word, features in zip(
        reference_tokens(text),
        maxent._hash_context_features(tokens, model.softmax.slots(tokens)).T.tolist(),
    ):
        path = get_tree_path(word)
        for depth in range(5 if word in counts else 2):
            node = (16**depth - 1) // 15 + int(path[:depth] or "0", 16)
            weight_rows = [
                (feature + node) % len(model.weights)
                for feature in features[: 4 if depth < 2 else 1]
            ]
            odds = np.exp(model.weights[weight_rows].sum(axis=0)) * [
                get_smoothed_count(f"{path[:depth]}{n:x}") for n in range(16)
            ]
            log_prob += math.log10(odds[int(path[depth], 16)] / odds.sum())
        in_vocab_count = sum(get_smoothed_count(f"{path[:2]}{n:x}") for n in range(16))
        log_prob += math.log10(
            (
                in_vocab_count * (counts[word] + 1) / get_smoothed_count(path)
                if word in counts
                else 1
            )
            / (in_vocab_count + 1)
        )
    return log_prob


def test_scores_match_reference_for_any_broadcast_limit(spark, stem_model):
    texts = ["green intern7 blue internet", "red intern250 internship unseen", ""]
    small_broadcast_model = LanguageModel.fit(
        corpora.make_documents_df(spark, SHARED_PREFIX_TEXTS),
        replace(SMALL_TRAINING_CONFIG, broadcast_words=1),
    )
    for model in (stem_model, small_broadcast_model):
        scores = collect_sorted_rows(
            model.score(corpora.make_documents_df(spark, texts)), "doc_id", "score"
        )
        assert_same_rows(
            scores,
            [(n, reference_score(stem_model, text)) for n, text in enumerate(texts)],
            1e-5,
        )


def test_training_step_follows_log_likelihood_gradient(stem_model):
    softmax = stem_model.softmax
    tokens = tokenize(pa.array(["intern7"]))
    updated_weights = np.zeros_like(stem_model.weights)
    softmax.learn(tokens, updated_weights, np.zeros(len(updated_weights)))

    def log_likelihood(row, column, value):
        weights = np.zeros_like(updated_weights)
        weights[row, column] = value
        return np.sum(
            softmax.log10_factors(tokens, softmax.slots(tokens), weights)
        ) * math.log(10)

    assert (
        len(updated_rows := np.flatnonzero(np.abs(updated_weights).max(axis=1) > 0.05))
        > 4
    )
    for row in updated_rows:
        gradient = (
            np.array(
                [
                    log_likelihood(row, n, 0.01) - log_likelihood(row, n, -0.01)
                    for n in range(16)
                ]
            )
            / 0.02
        )
        assert updated_weights[row] @ gradient == pytest.approx(
            np.linalg.norm(updated_weights[row]) * np.linalg.norm(gradient), rel=1e-3
        )


def test_weights_are_independent_of_partitioning_and_averaging_fan_in(
    spark, model, training_texts, monkeypatch
):
    documents_df = corpora.make_documents_df(spark, training_texts).repartition(5)
    assert np.array_equal(
        LanguageModel.fit(documents_df, SMALL_TRAINING_CONFIG).weights, model.weights
    )
    monkeypatch.setattr(language_model, "SHARDS_PER_AVERAGE", 2)
    assert np.allclose(
        LanguageModel.fit(documents_df, SMALL_TRAINING_CONFIG).weights,
        model.weights,
        atol=0.01,
    )


def test_fit_and_score_handle_empty_input(spark):
    empty_df = corpora.make_documents_df(spark, [])
    untrained = LanguageModel.fit(empty_df, SMALL_TRAINING_CONFIG)
    assert untrained.score(empty_df).collect() == []
    scored = untrained.score(corpora.make_documents_df(spark, ["a b"])).collect()
    assert_same_rows(scored, [(0, 3, 0, 0.0, -3 * math.log10(N_SLOTS))], tolerance=1e-6)


def test_job_fits_only_training_folds_and_beats_unigram_baseline_on_held_out_fold(
    spark, medium_dir
):
    documents = list(
        read_pandas(medium_dir, "documents")[["doc_id", "text"]].itertuples(index=False)
    )
    train_texts = [
        text for doc_id, text in documents if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    result = queries.document_likelihoods(spark, medium_dir).toPandas()
    unigram_scores = result[["doc_id", "n_tokens", "n_known", "base_score"]].itertuples(
        index=False
    )
    assert_same_rows(unigram_scores, reference_unigram_scores(train_texts, documents))
    assert set(result.train_tokens) == {result.n_tokens[~result.held_out].sum()}
    held_out = result[result.held_out]
    assert (held_out.score > held_out.base_score).mean() > 0.9
