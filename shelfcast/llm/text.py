"""Executor-side text utilities: size-bounded batch slicing, and word tokenization over UTF-8 byte spans."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType

from shelfcast.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    to_binary_array,
)
from shelfcast.operators.columns import quoted

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Intermediate arrays use about 30 times as much memory as the input text.
MAX_SLICE_BYTES = 2**21

Rows = TypeVar("Rows", pa.RecordBatch, pa.Table, pa.Array)


def sanitize_text(column: str) -> Column:
    """Make a text column safe to decode by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def iter_slices(
    rows: Rows, texts: pa.Array | pa.ChunkedArray, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[Rows]:
    """Yield consecutive slices of `rows` with at most `max_bytes` of text. An oversized text gets its own slice.

    `texts` may also contain token lists, in which case each token counts as one byte.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_list(texts.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(texts).fill_null(0).to_numpy() + 1)
    start = 0
    while start < len(rows):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield rows.slice(start, end - start)
        start = end


def map_text_batches(
    df: DataFrame,
    inputs: Sequence[Column | str],
    func: Callable[..., Sequence[pa.Array | np.ndarray]],
    schema: str,
    keep: Sequence[str] = (),
    max_bytes: int = MAX_SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each slice of `inputs`, and return the `keep` columns followed by the `schema` columns.

    The first input is the text column that determines slice sizes. An output column replaces a passthrough column
    with the same name. If there are no passthrough columns, `func` may return any number of rows.
    """
    output_schema = StructType.fromDDL(schema)
    passthrough_fields = [
        df.schema[name] for name in keep if name.lower() not in output_schema.names
    ]
    names = [field.name for field in passthrough_fields] + output_schema.names
    n_passthrough = len(passthrough_fields)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch, batch.column(n_passthrough), max_bytes):
                yield pa.record_batch(
                    [
                        *chunk.columns[:n_passthrough],
                        *func(*chunk.columns[n_passthrough:]),
                    ],
                    names=names,
                )
        pa.default_memory_pool().release_unused()

    projected = df.select(
        *(quoted(field.name) for field in passthrough_fields), *inputs
    )
    return projected.toDF(*(f"c{n}" for n in range(len(projected.columns)))).mapInArrow(
        process_batches, StructType(passthrough_fields + output_schema.fields)
    )


def read_leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to the first eight bytes of each span as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    strided_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    masks = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
    return strided_view[starts] & masks[np.minimum(lengths, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, processing eight bytes at a time."""
    hashes = (
        mix64(read_leading_bytes(data, starts, lengths))
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_span_idx = np.flatnonzero(lengths > 8)
    n_lanes = (lengths[long_span_idx] - 1) // 8
    span_idx = np.repeat(long_span_idx, n_lanes)
    lane_offsets = 8 * concat_ranges(1, n_lanes)
    lanes = read_leading_bytes(
        data, starts[span_idx] + lane_offsets, lengths[span_idx] - lane_offsets
    )
    hashes[long_span_idx] += row_sums(
        mix64(lanes + mix64(lane_offsets.astype(np.uint64))),
        lengths_to_offsets(n_lanes),
    )
    return mix64(hashes)


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each n-gram of `length` consecutive token hashes."""
    n_ngrams = max(len(hashes) - length + 1, 0)
    combined = hashes[:n_ngrams].copy()
    for shift in range(1, length):
        combined *= GOLDEN_GAMMA
        combined += hashes[shift : shift + n_ngrams]
    return mix64(combined)


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts. `edges` interleaves the start and end byte offsets of each word in `data`."""

    data: np.ndarray
    text_offsets: np.ndarray
    edges: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> Self:
        """Split texts on ASCII whitespace. A null text has no words."""
        data, text_offsets = from_binary_array(texts)
        is_word_byte = np.zeros(len(data) + 2, bool)
        is_word_byte[1:-1] = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
        edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        # Texts are stored contiguously, so add edges where one ends with a word and the next starts with one.
        boundary_edges = np.repeat(
            np.unique(
                text_offsets[
                    is_word_byte[text_offsets] & is_word_byte[text_offsets + 1]
                ]
            ),
            2,
        )
        edges = np.insert(edges, np.searchsorted(edges, boundary_edges), boundary_edges)
        return cls(
            data,
            text_offsets,
            edges,
            np.searchsorted(edges, text_offsets, "right") // 2,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def starts(self) -> np.ndarray:
        """The starting byte offset of each word."""
        return self.edges[::2]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each word in bytes."""
        return self.edges[1::2] - self.edges[::2]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.lengths)

    def strings(self, indices: np.ndarray) -> pa.StringArray:
        """Return the words at the given indices as strings."""
        words_and_separators = to_binary_array(
            self.data, np.append(self.edges, len(self.data))
        )
        return words_and_separators.take(2 * indices).view(pa.string())
