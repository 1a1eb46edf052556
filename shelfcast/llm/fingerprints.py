"""Fingerprint documents with content-defined chunking (normalised gear hashing, as in FastCDC, Xia et al., 2016).

Chunk boundaries depend only on the immediately preceding bytes, so an edit changes the chunks it touches while the
others still match, however far they have shifted. A fingerprint is the sorted set of a text's chunks, each packed into
one integer: a 48-bit digest in the high bits and a 16-bit length in the low bits. All operations are row-wise and
require no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    arrow_udf,
    coalesce,
    lit,
    lower,
    lpad,
    size,
    transform,
    try_divide,
)

from shelfcast.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary_array,
    mix64,
    lengths_to_offsets,
    mark_run_starts,
    to_list_array,
)
from shelfcast.llm.text import hash_spans, iter_slices

LENGTH_BITS = 16

# The gear hash is 16 bits wide and shifts by one bit per byte, so it depends only on the last 16 bytes.
GEAR_BITS = 16


@dataclass(frozen=True)
class Chunker:
    """Splits UTF-8 text into chunks of `min_bytes` to `max_bytes`, typically slightly larger than `normal_bytes`.

    A boundary is 2 ** `normalisation` times less likely below the normal size, and as many times more likely above it.
    """

    min_bytes: int = 16
    normal_bytes: int = 32
    max_bytes: int = 256
    normalisation: int = 1

    def __post_init__(self) -> None:
        if (
            not GEAR_BITS
            <= self.min_bytes
            <= self.normal_bytes
            <= self.max_bytes
            < 2**LENGTH_BITS
        ):
            raise ValueError(
                f"Chunk sizes must ascend from at least {GEAR_BITS} to under {2**LENGTH_BITS} bytes"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the fingerprint of the full text, of any length, as `array<long>`.

        The result depends only on the text, so identical texts and repeated rows get identical fingerprints. Null or
        empty text gives an empty array.
        """

        @arrow_udf("array<long>")
        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._fingerprints(batch) for batch in iter_slices(texts, texts)]
            )

        return compute_fingerprints(text)

    def boundaries(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the chunk offsets for a buffer of concatenated texts. No chunk spans two texts."""
        gear_hashes = _compute_gear_hashes(data)
        base_threshold = 2**GEAR_BITS / self.normal_bytes
        strict_hits = (
            gear_hashes < round(base_threshold / 2**self.normalisation)
        ).tobytes()
        loose_hits = (
            gear_hashes < round(base_threshold * 2**self.normalisation)
        ).tobytes()
        cut_points = [start := 0]
        for end in offsets[1:].tolist():
            while start < end:
                max_end = min(start + self.max_bytes, end)
                normal_end = min(start + self.normal_bytes, max_end)
                # `find` returns -1 on a miss, so `find(...) + 1` is 0 only then and falls through to the next option.
                start = (
                    strict_hits.find(1, start + self.min_bytes - 1, normal_end) + 1
                    or loose_hits.find(1, normal_end, max_end) + 1
                    or max_end
                )
                cut_points.append(start)
        return np.array(cut_points)

    def _fingerprints(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = from_binary_array(texts)
        cut_points = self.boundaries(data, offsets)
        starts = cut_points[:-1]
        lengths = np.diff(cut_points)
        chunks = (hash_spans(data, starts, lengths) << LENGTH_BITS).view(
            np.int64
        ) | lengths
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        chunks = chunks[np.lexsort([chunks, text_indices])]
        is_first = mark_run_starts(text_indices, chunks)
        return to_list_array(
            chunks[is_first],
            lengths_to_offsets(
                np.bincount(text_indices[is_first], minlength=len(texts))
            ),
        )


def _compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash `hash = (hash << 1) + table[byte]` at every byte, doubling the window on each pass."""
    hashes = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_GAMMA).astype(np.uint16)[
        data
    ]
    window_size = 1
    while window_size < GEAR_BITS:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def fingerprint_weight(fingerprint: Column | str) -> Column:
    """Return the total size in bytes of a fingerprint's distinct chunks."""
    return aggregate(
        fingerprint,
        lit(0).cast("long"),
        lambda acc, chunk: acc + chunk.bitwiseAND(2**LENGTH_BITS - 1),
    )


def containment(fingerprint: Column | str, other: Column | str) -> Column:
    """Return the fraction of a fingerprint's weight that is shared with `other`.

    An empty fingerprint is contained only in another empty fingerprint.
    """
    ratio = try_divide(
        fingerprint_weight(array_intersect(fingerprint, other)),
        fingerprint_weight(fingerprint),
    )
    return coalesce(ratio, (size(other) == 0).cast("double"))


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Encode a fingerprint as a hexadecimal string with 16 digits per chunk."""
    return lower(
        array_join(
            transform(fingerprint, lambda chunk: lpad(F.hex(chunk), 16, "0")), ""
        )
    )
