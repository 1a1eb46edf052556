"""Per-batch NumPy routines for a hashed maximum-entropy language model with a class-factored softmax.

    P(word | context) = P(class | context) * P(slot | class, context) * P(word | slot, context)

Words are range-partitioned into slots by spelling. The most frequent words get their own slot, words with the same
stem or script share one, and out-of-vocabulary words also map to a slot. Each class is a contiguous range of slots.
Within a slot, the digits of a word's hash define a path to one of a million leaves. Each tree node is a softmax over
the weights of the context features, which are hashed into the rows of one table (Mikolov et al., 2011). Words that
collide on a leaf split its probability by smoothed count, and each slot reserves one count for all unseen words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import GOLDEN_GAMMA, mix64, concat_ranges
from shelfcast.llm.text import Words, read_leading_bytes

FAN_OUT = 16
N_SLOTS = FAN_OUT**2

WORD_DIGITS = 3
LEAVES_PER_SLOT = FAN_OUT**WORD_DIGITS

# Spellings are compared on a prefix of this many bytes, which a double can represent exactly.
SPELLING_BYTES = 6

# Each feature is a token attribute and the lags at which it is read. In order: bigram, trigram, skip-gram
# that skips the previous word, and class 4-gram. Nodes within a slot use only the bigram.
FEATURES = (("word", (1,)), ("word", (1, 2)), ("word", (2,)), ("class", (1, 2, 3)))

MINIBATCH_SIZE_TOKENS = 4096

# A row's step size is the inverse of its estimated curvature, summed over a prior, each past example, and each example
# in the minibatch. The last is an upper bound, counted once per feature since an example's features update together.
PRIOR_CURVATURE = 4.0
PAST_CURVATURE = 1 / FAN_OUT
BATCH_CURVATURE = 1 / 4


class Tokens(NamedTuple):
    """A tokenized batch of texts. Each text is followed by an end token whose hash and spelling are 0."""

    hashes: np.ndarray
    spellings: np.ndarray
    counts: np.ndarray


def tokenize(texts: pa.Array | pa.ChunkedArray) -> Tokens:
    """Lowercase ASCII letters and split on ASCII whitespace. Null text is treated as empty."""
    words = Words.of(pc.ascii_lower(texts))
    spellings = read_leading_bytes(
        words.data, words.starts, words.lengths
    ).byteswap() >> 8 * (8 - SPELLING_BYTES)
    ends = words.offsets[1:]
    return Tokens(
        np.insert(words.hashes(), ends, 0),
        np.insert(spellings.view(np.int64), ends, 0),
        words.counts + 1,
    )


@dataclass(frozen=True)
class FactoredSoftmax:
    """A hierarchical softmax. With all-zero weights, each node predicts its branches' training token frequencies.

    `shares` holds the branch priors, with one row per within-slot node in level order. `is_open` flags the nodes
    that have words on more than one branch.
    """

    boundaries: np.ndarray
    slot_counts: np.ndarray
    shares: np.ndarray
    is_open: np.ndarray

    @classmethod
    def of(
        cls, boundaries: np.ndarray, leaf_tokens: np.ndarray, leaf_words: np.ndarray
    ) -> Self:
        """Build the tree from the slot split points and each leaf's training token and distinct word counts."""
        smoothed_counts = leaf_tokens + leaf_words
        levels = [
            smoothed_counts.reshape(N_SLOTS * FAN_OUT**level, FAN_OUT, -1).sum(axis=2)
            for level in range(WORD_DIGITS)
        ]
        branch_counts = np.vstack(levels)
        priors = (
            branch_counts / np.maximum(branch_counts.sum(axis=1, keepdims=True), 1)
        ).astype(np.float32)
        return cls(
            boundaries,
            leaf_tokens.reshape(N_SLOTS, -1).sum(axis=1),
            priors,
            (branch_counts > 0).sum(axis=1) > 1,
        )

    def slots(self, tokens: Tokens) -> np.ndarray:
        """Return the slot index of each token."""
        return np.searchsorted(self.boundaries, tokens.spellings, "right")

    def log10_factors(
        self, tokens: Tokens, slots: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's log10 slot probability and, for a known word, its log10 lift over the in-slot prior."""
        features, leaves, (slot_log_probs, lift) = (
            _hash_context_features(tokens, slots),
            _leaf_indices(tokens, slots),
            np.zeros((2, len(slots))),
        )
        for start in range(0, len(slots), MINIBATCH_SIZE_TOKENS):
            batch = slice(start, start + MINIBATCH_SIZE_TOKENS)
            for _, probabilities, target in self._factors(
                features[:, batch], slots[batch], weights
            ):
                slot_log_probs[batch] += np.log10(probabilities.take(target))
            for token_indices, rows, priors, target in self._word_choices(
                features[0, batch], leaves[batch], len(weights)
            ):
                odds = np.exp(weights.take(rows, axis=0))
                lift[start + token_indices] += np.log10(
                    odds.take(target) / np.einsum("ij,ij->i", odds, priors)
                )
        return slot_log_probs, lift

    def learn(self, tokens: Tokens, weights: np.ndarray, n_seen: np.ndarray) -> None:
        """Run one pass of gradient ascent on the likelihood, in place. `n_seen` counts examples per weight row."""
        slots = self.slots(tokens)
        order = np.random.default_rng(0).permutation(len(slots))
        features = _hash_context_features(tokens, slots).take(order, 1)
        leaves = _leaf_indices(tokens, slots)[order]
        slots = slots[order]
        for start in range(0, len(slots), MINIBATCH_SIZE_TOKENS):
            batch = slice(start, start + MINIBATCH_SIZE_TOKENS)
            for rows, probabilities, target in self._factors(
                features[:, batch], slots[batch], weights
            ):
                _gradient_step(weights, n_seen, rows, probabilities, target)
            for _, rows, odds, target in self._word_choices(
                features[0, batch], leaves[batch], len(weights)
            ):
                odds *= np.exp(weights.take(rows, axis=0))
                odds /= np.einsum("ij->i", odds)[:, None]
                _gradient_step(weights, n_seen, rows[None], odds, target)

    def _word_choices(
        self, bigrams: np.ndarray, leaves: np.ndarray, n_rows: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield, per hash digit, the tokens at branching nodes, their weight rows, priors and flat target indices."""
        level_offset = 0
        for level in range(WORD_DIGITS):
            path = leaves // FAN_OUT ** (WORD_DIGITS - 1 - level)
            token_indices = np.flatnonzero(
                self.is_open.take(level_offset + path // FAN_OUT)
            )
            node = level_offset + path[token_indices] // FAN_OUT
            digit = path[token_indices] & FAN_OUT - 1
            rows = (bigrams[token_indices] + 1 + FAN_OUT + node) & (n_rows - 1)
            priors = self.shares.view(np.float32).take(node, axis=0)
            yield token_indices, rows, priors, np.arange(
                0, priors.size, FAN_OUT
            ) + digit
            level_offset += N_SLOTS * FAN_OUT**level

    def _factors(
        self, features: np.ndarray, slots: np.ndarray, weights: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the weight rows, softmax probabilities and flat target indices for the class, then for the slot."""
        counts = (self.slot_counts + 1.0).reshape(FAN_OUT, FAN_OUT)
        priors = np.vstack([counts.sum(axis=1), counts])
        biases = np.log(priors / priors.sum(axis=1, keepdims=True)).astype(np.float32)
        classes, slot_offsets = np.divmod(slots, FAN_OUT)
        for node, target in (
            (np.zeros_like(classes), classes),
            (1 + classes, slot_offsets),
        ):
            rows = (features + node) & (len(weights) - 1)
            odds = biases.take(node, axis=0)
            for feature_rows in rows:
                odds += weights.take(feature_rows, axis=0)
            np.exp(odds, out=odds)
            odds /= np.einsum("ij->i", odds)[:, None]
            yield rows, odds, np.arange(0, odds.size, FAN_OUT) + target


def _leaf_indices(tokens: Tokens, slots: np.ndarray) -> np.ndarray:
    return slots * LEAVES_PER_SLOT + (
        tokens.hashes.view(np.int64) & LEAVES_PER_SLOT - 1
    )


def _gradient_step(
    weights: np.ndarray,
    n_seen: np.ndarray,
    rows: np.ndarray,
    probabilities: np.ndarray,
    target: np.ndarray,
) -> None:
    """Update the feature weight rows of one softmax in place to raise the probability of the targets."""
    past_counts = n_seen.take(rows)
    np.add.at(n_seen, rows.ravel(), 1.0)
    batch_counts = (n_seen.take(rows) - past_counts).astype(np.float32)
    curvature = (
        PRIOR_CURVATURE
        + PAST_CURVATURE * past_counts.astype(np.float32)
        + BATCH_CURVATURE * len(rows) * batch_counts
    )
    probabilities.ravel()[target] -= 1
    _scatter_add_updates(weights, rows, -1 / curvature, probabilities)


def _scatter_add_updates(
    weights: np.ndarray, rows: np.ndarray, step_sizes: np.ndarray, errors: np.ndarray
) -> None:
    """For each feature and token, add the token's errors times the step size to the feature's weight row.

    Output pairs are updated as one complex number. Processing one feature at a time keeps its rows in the CPU cache.
    """
    error_pairs = np.ascontiguousarray(errors.view(np.complex64).T).view(np.float32)
    for feature_rows, feature_step_sizes in zip(
        rows, np.stack([step_sizes, step_sizes], axis=2)
    ):
        updates = (error_pairs * feature_step_sizes.ravel()).view(np.complex64)
        for column, update in zip(weights.view(np.complex64).T, updates):
            np.add.at(column, feature_rows, update)


def _hash_context_features(tokens: Tokens, slots: np.ndarray) -> np.ndarray:
    """Hash each context feature of each token. Positions before the start of a text are zero-padded."""
    attributes = {
        "word": tokens.hashes,
        "class": (1 + slots // FAN_OUT).astype(np.uint64),
    }
    position = concat_ranges(0, tokens.counts)
    features = np.empty((len(FEATURES), len(slots)), np.int64)
    for feature_index, (attribute, lags) in enumerate(FEATURES):
        combined = np.full(len(slots), feature_index + 1, np.uint64)
        for lag in lags:
            combined = combined * GOLDEN_GAMMA + np.roll(attributes[attribute], lag) * (
                position >= lag
            )
        features[feature_index] = mix64(combined) >> 2
    return features
