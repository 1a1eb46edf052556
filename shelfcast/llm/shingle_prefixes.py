"""Shingle sets and k-wise signatures for prefix filtering (Wang et al., SIGMOD 2016).

The tokens (shingles) of a set are sorted by ascending document frequency and bucketed into frequency classes.
Class k is indexed by k-token combinations: single tokens for rare classes, pairs and triples for common ones.
Each class is hash-partitioned, and tokens combine only within a partition to limit the number of combinations.

Up to `slack` of a set's tokens may be missing from a similar set. If the set has n tokens in a partition, at least
n - k + 1 must be missing for no k-combination to match. The prefix is therefore extended until these counts sum to
slack + 1, which guarantees that any two similar sets share a signature.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    mark_run_starts,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
    find_runs,
    to_binary_array,
    to_list_array,
)
from shelfcast.llm.text import Words, hash_ngrams

SIGNED_SET_SCHEMA = (
    "doc_id long, n_shingles long, n_shared long, digest binary, centrality float, shingles array<long>, "
    "signatures array<long>"
)


class ShingleSets(NamedTuple):
    """A block's sorted shingle vocabulary, with each text's set stored as sorted indices into it."""

    vocabulary: np.ndarray
    members: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class PrefixScheme:
    """Generates prefix signatures. `class_limits[k - 1]` is the maximum document frequency of class k."""

    shingle_words: int
    percent: int
    class_limits: tuple[int, ...]

    def document_frequencies(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return a block's distinct shingles and their document frequencies within the block."""
        sets = self._sets(block["text"])
        return sets.vocabulary, np.bincount(
            sets.members, minlength=len(sets.vocabulary)
        )

    def sign(self, block: pa.Table, corpus_frequencies: np.ndarray) -> pa.Table:
        """Return one row per document. Sets with too few shared shingles to match get no shingles or signatures."""
        vocabulary, members, sizes = self._sets(block["text"])
        tokens = vocabulary[members]
        frequencies = corpus_frequencies[members]
        offsets = lengths_to_offsets(sizes)
        digests = np.stack(
            [row_sums(tokens, offsets), row_sums(mix64(tokens), offsets)], axis=1
        )

        n_shared = row_sums(frequencies > 1, offsets)
        is_candidate = n_shared >= self._least_overlap(sizes)
        candidate_sizes = sizes * is_candidate
        token_mask = np.repeat(is_candidate, sizes)
        doc_idx = lengths_to_row_indices(candidate_sizes)
        order = np.argsort(doc_idx << 16 | frequencies[token_mask], kind="stable")
        tokens = tokens[token_mask][order]
        frequencies = frequencies[token_mask][order]
        signature_doc_idx, signatures = self._signatures(
            tokens, frequencies, candidate_sizes
        )
        centrality = np.bincount(doc_idx, np.log(frequencies), len(sizes)) / np.maximum(
            sizes, 1
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_shingles": sizes,
                "n_shared": n_shared,
                "digest": to_binary_array(
                    digests.ravel(), 2 * np.arange(len(sizes) + 1)
                ),
                "centrality": centrality.astype(np.float32),
                "shingles": to_list_array(
                    tokens.view(np.int64), lengths_to_offsets(candidate_sizes)
                ),
                "signatures": to_list_array(
                    signatures[np.argsort(signature_doc_idx, kind="stable")].view(
                        np.int64
                    ),
                    lengths_to_offsets(
                        np.bincount(signature_doc_idx, minlength=len(sizes))
                    ),
                ),
            }
        )

    def _least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.percent // 100)

    def _usable_limits(self) -> tuple[int, ...]:
        """Drop classes at low thresholds, since a class-k partition may hold k - 1 tokens that add no coverage."""
        limits = self.class_limits
        while sum(range(len(limits) + 1)) * (100 - self.percent) > self.percent:
            limits = limits[:-1]
        return limits

    def _sets(self, texts: pa.ChunkedArray) -> ShingleSets:
        words = Words.of(pc.ascii_lower(texts))
        # Pad non-empty texts shorter than one shingle with zeros, the placeholder for a missing word.
        padding = np.where(
            words.counts > 0, np.maximum(self.shingle_words - words.counts, 0), 0
        )
        hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
        lengths = words.counts + padding
        n_shingles = np.maximum(lengths - self.shingle_words + 1, 0)
        shingles = hash_ngrams(hashes, self.shingle_words)[
            concat_ranges(lengths_to_offsets(lengths)[:-1], n_shingles)
        ]
        vocabulary, vocab_idx = np.unique(shingles, return_inverse=True)
        packed_keys = np.sort(lengths_to_row_indices(n_shingles) << 32 | vocab_idx)
        packed_keys = packed_keys[mark_run_starts(packed_keys)]
        return ShingleSets(
            vocabulary,
            packed_keys & 0xFFFFFFFF,
            np.bincount(packed_keys >> 32, minlength=len(lengths)),
        )

    def _signatures(
        self, tokens: np.ndarray, frequencies: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the set index and value of each signature.

        Larger sets need more partitions, and similar sets must be partitioned identically. A pair uses the
        power-of-two size band of its smaller set, so each set is replicated to every band that could hold such a match.
        """
        min_exponent = np.frexp(self._least_overlap(sizes))[1]
        max_exponent = np.frexp(sizes)[1]
        n_bands = np.where(sizes > 0, max_exponent - min_exponent + 1, 0)
        set_idx = lengths_to_row_indices(n_bands)
        band = 1 << (concat_ranges(min_exponent, n_bands) - 1)
        limits = self._usable_limits()
        partition_overhead = max(sum(range(len(limits) + 1)), 1)
        n_partitions = np.minimum(
            band - self._least_overlap(band) + 1,
            (self._least_overlap(band) - 1) // partition_overhead,
        )

        replica_idx = lengths_to_row_indices(sizes[set_idx])
        token_idx = concat_ranges(lengths_to_offsets(sizes)[set_idx], sizes[set_idx])
        tokens = tokens[token_idx]
        arity = np.where(
            n_partitions[replica_idx] > 0,
            1 + np.searchsorted(limits, frequencies[token_idx]),
            1,
        )
        partition = (mix64(tokens) >> 33).astype(np.int64) % np.maximum(
            n_partitions, 1
        )[replica_idx]
        group_key = (
            (lengths_to_offsets(n_partitions + 1)[replica_idx] + partition)
            * (len(limits) + 1)
            + arity
            - 1
        )

        order = np.argsort(group_key, kind="stable")
        n_preceding = np.empty(len(order), np.int64)
        n_preceding[order] = concat_ranges(
            0, find_runs(mark_run_starts(group_key[order]))[1]
        )
        coverage = lengths_to_offsets(n_preceding >= arity - 1)
        coverage = (
            coverage[:-1] - coverage[lengths_to_offsets(sizes[set_idx])[replica_idx]]
        )
        prefix = order[
            (coverage <= (sizes - self._least_overlap(sizes))[set_idx][replica_idx])[
                order
            ]
        ]

        last_idx, sums = _token_combinations(
            tokens[prefix], arity[prefix], n_preceding[prefix]
        )
        return (
            set_idx[replica_idx[prefix[last_idx]]],
            sums + band[replica_idx[prefix[last_idx]]].astype(np.uint64) * GOLDEN_GAMMA,
        )


def _token_combinations(
    tokens: np.ndarray, arity: np.ndarray, n_preceding: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Combine each token with every subset of size `arity` - 1 of the `n_preceding` tokens directly before it.

    Return the index of each combination's last token and the sum of its tokens.
    """
    last_idx = first_idx = np.arange(len(tokens))
    sums = tokens
    for n_chosen in range(1, int(arity.max(initial=1))):
        is_complete = arity[last_idx] <= n_chosen
        n_choices = np.where(is_complete, 1, n_preceding[first_idx])
        parent_idx = lengths_to_row_indices(n_choices)
        first_idx = concat_ranges(
            np.where(is_complete, first_idx, first_idx - n_choices), n_choices
        )
        last_idx = last_idx[parent_idx]
        sums = sums[parent_idx] + tokens[first_idx] * ~is_complete[parent_idx]
    return last_idx, sums
