"""Window collision counting on sorted projections, for the vectors within a single task.

Sets of vectors are stored as bitmaps. On a sorted projection, the vectors inside a window are the difference of two
prefix sets. The windows of all projections are summed with bit-sliced addition, so each word covers 64 pairs at once.
"""

from collections import defaultdict
from collections.abc import Iterable

import numpy as np

WORD_DTYPE = np.dtype("<u8")
WORD_BITS = 64


def build_collision_bitmaps(
    projection: np.ndarray, radius: float, n_queries: int, first_target: int
) -> np.ndarray:
    """For each of the first `n_queries` points, return a bitmap of the points from `first_target` on within `radius`."""
    order = np.argsort(projection)
    sorted_values = projection[order]
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    word, bit = np.divmod(np.arange(len(order) - first_target), WORD_BITS)
    prefixes = np.zeros((len(order) + 1, -(-len(word) // WORD_BITS)), WORD_DTYPE)
    prefixes[rank[first_target:] + 1, word] = 1 << bit.astype(WORD_DTYPE)
    np.bitwise_or.accumulate(prefixes, out=prefixes)
    low = sorted_values.searchsorted(sorted_values - radius)
    high = sorted_values.searchsorted(sorted_values + radius, "right")
    return prefixes.take(high[rank[:n_queries]], axis=0) ^ prefixes.take(
        low[rank[:n_queries]], axis=0
    )


def threshold_bitmaps(min_count: int, bitmaps: Iterable[np.ndarray]) -> np.ndarray:
    """Return the bits that are set in at least `min_count` of the bitmaps. `bitmaps` must not be empty.

    Uses a carry-save adder that keeps up to two bitmaps for each binary digit of the counts.
    """
    bit_planes = defaultdict(list)

    def add(bits: np.ndarray, position: int) -> None:
        while len(bit_planes[position]) == 2:
            first, second = bit_planes[position]
            partial_sum = first ^ second
            bit_planes[position] = [partial_sum ^ bits]
            bits = first & second | partial_sum & bits
            position = position + 1
        bit_planes[position].append(bits)

    for bitmap in bitmaps:
        add(bitmap, 0)
    zeros = np.zeros_like(bit_planes[0][0])
    meets_threshold = ~zeros
    for position in range(max(len(bit_planes) + 1, min_count.bit_length())):
        while len(bit_planes[position]) != 1:
            add(zeros, position)
        meets_threshold = (
            bit_planes[position][0] & meets_threshold
            if min_count >> position & 1
            else bit_planes[position][0] | meets_threshold
        )
    return meets_threshold


def find_set_bits(bitmap: np.ndarray, n_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and position of every set bit in each row's first `n_bits`. Only nonzero words are unpacked."""
    rows, words = np.nonzero(bitmap)
    nonzero_idx, bit = np.divmod(
        np.flatnonzero(
            np.unpackbits(bitmap[rows, words].view("u1"), bitorder="little")
        ),
        WORD_BITS,
    )
    positions = words[nonzero_idx] * WORD_BITS + bit
    return rows[nonzero_idx[positions < n_bits]], positions[positions < n_bits]
