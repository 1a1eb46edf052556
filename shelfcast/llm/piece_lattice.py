"""Segment text into pieces: build a lattice of all piece occurrences with a suffix array, then run Viterbi search.

For a unigram model, an edge's weight is its piece's score. A BPE model has no additive scores, but its output is the
unique path on which every adjacent pair of pieces is compatible, meaning the two stay separate when BPE is run on
that pair alone. An edge therefore has weight 0 if it is compatible with the piece ending at its start, and negative
infinity otherwise, so the same edge relaxation reproduces the BPE merge procedure exactly.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfcast.llm.arrays import (
    intervals_to_mask,
    mark_run_starts,
    concat_ranges,
    find_runs,
)
from shelfcast.llm.piece_model import SEPARATOR, PieceModel

# Size of the cache of piece-pair compatibility results; a prime number.
CACHE_SLOTS = 1_048_573


class Lattice:
    """Segments one batch of text."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._unknown = model.processor.unk_id()
        self._memo = np.full(CACHE_SLOTS, -1)

    def best_path(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and id of each piece on the best path. Unmatched symbols get the unknown id."""
        model, sentinel = self._model, len(symbols) + 1
        starts, pieces = self._edges(symbols)
        ends = starts + model.lengths[pieces]

        # Positions that no edge spans are cut points on every path, so the segments between them relax in parallel.
        positions = np.arange(sentinel, dtype=np.int32)
        is_cut_point = ~intervals_to_mask(starts + 1, ends, sentinel)
        end_offsets = ends - np.maximum.accumulate(positions * is_cut_point)[starts]
        order = np.argsort(
            end_offsets.astype(np.min_scalar_type(end_offsets.max())), kind="stable"
        )
        origins, ends, pieces = (
            np.where(is_cut_point, sentinel, positions)[starts[order]],
            ends[order],
            pieces[order],
        )

        best_scores = np.full(sentinel + 1, -np.inf)
        best_pieces = np.full(sentinel + 1, self._unknown)
        best_scores[sentinel] = 0
        for run_start, n_edges in zip(*find_runs(mark_run_starts(end_offsets[order]))):
            origin, end, piece = (
                column[run_start : run_start + n_edges]
                for column in (origins, ends, pieces)
            )
            score = best_scores[origin] + self._worth(best_pieces[origin], piece)
            np.maximum.at(best_scores, end, score)
            is_best = score == best_scores[end]
            best_pieces[end[is_best]] = piece[is_best]

        is_end = is_cut_point.copy()
        frontier = np.flatnonzero(is_cut_point)[1:]
        while len(frontier):
            is_end[frontier] = True
            frontier = frontier - model.lengths[best_pieces[frontier]]
            frontier = frontier[~is_cut_point[frontier]]
        boundaries = np.flatnonzero(is_end)
        return boundaries[:-1], best_pieces[boundaries[1:]].astype(np.int32)

    def _edges(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and id of every piece occurrence, shorter pieces first.

        Suffixes are sorted on a prefix as long as the longest piece. Those that start with a given piece lie
        between that piece padded with the minimum symbol and that piece padded with the maximum symbol.
        """
        model = self._model
        width = self._model.spellings.shape[1]
        suffixes = _to_sort_keys(
            sliding_window_view(np.pad(symbols, (0, width - 1)), width)
        )
        suffix_array = np.argsort(suffixes)
        sorted_suffixes = suffixes[suffix_array]
        match_starts = np.searchsorted(sorted_suffixes, _to_sort_keys(model.spellings))
        upper_bounds = np.where(
            model.spellings == SEPARATOR, np.iinfo(np.uint16).max, model.spellings
        )
        counts = (
            np.searchsorted(sorted_suffixes, _to_sort_keys(upper_bounds), "right")
            - match_starts
        )
        starts = suffix_array[concat_ranges(match_starts, counts)]
        pieces = np.repeat(model.matchable, counts)

        is_unknown = np.ones(len(symbols), bool)
        is_unknown[starts[: counts[model.lengths[model.matchable] == 1].sum()]] = False
        unknown_starts = np.flatnonzero(is_unknown)
        return np.append(unknown_starts, starts), np.append(
            np.full(len(unknown_starts), self._unknown), pieces
        )

    def _worth(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        if not self._model.is_bpe:
            return self._model.scores[pieces]
        pair_keys = prev_pieces * len(self._model.scores) + pieces
        entries = self._memo[pair_keys % CACHE_SLOTS]
        if (is_cache_miss := entries >> 1 != pair_keys).any():
            missing_keys, inverse = np.unique(
                pair_keys[is_cache_miss], return_inverse=True
            )
            new_entries = missing_keys << 1 | self._stay_apart(
                *np.divmod(missing_keys, len(self._model.scores))
            )
            self._memo[missing_keys % CACHE_SLOTS], entries[is_cache_miss] = (
                new_entries,
                new_entries[inverse],
            )
        return np.array([-np.inf, 0.0])[entries & 1]

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay the merges of each pair of pieces, returning True if no merge across their boundary takes priority.

        Score ties go to the leftmost merge.
        """
        model = self._model
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        n_left = np.zeros_like(left)
        n_right = np.zeros_like(right)
        while len(pair_indices):
            left_score = model.merge_scores[left, n_left]
            right_score = model.merge_scores[right, n_right]
            boundary_key = (
                model.tails[left, n_left].astype(np.int64) * len(model.scores)
                + model.heads[right, n_right]
            )
            merge_index = np.searchsorted(model.joins, boundary_key)
            boundary_score = np.where(
                model.joins[merge_index] == boundary_key,
                model.join_scores[merge_index],
                -np.inf,
            )
            is_compatible[pair_indices] = (boundary_score <= left_score) | (
                boundary_score < right_score
            )
            is_active, is_left = (
                is_compatible[pair_indices]
                & (np.maximum(left_score, right_score) > -np.inf),
                left_score >= right_score,
            )
            state = pair_indices, left, right, n_left + is_left, n_right + ~is_left
            pair_indices, left, right, n_left, n_right = (
                column[is_active] for column in state
            )
        return is_compatible


def _to_sort_keys(rows: np.ndarray) -> np.ndarray:
    """Encode rows of symbols as byte strings that preserve their sort order."""
    return np.ascontiguousarray(rows, ">u2").view(f"S{2 * rows.shape[1]}").ravel()
