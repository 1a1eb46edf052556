"""SentencePiece encoding and decoding of a text column, matching the output of the SentencePiece library.

Encoding uses the library only for normalisation. Pieces never cross a word boundary, so the words in each batch are
deduplicated, concatenated and segmented together (`piece_lattice`). No shuffle is required.
"""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from shelfcast.llm.arrays import (
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
    mark_run_starts,
    lengths_to_row_indices,
    to_binary_array,
    to_list_array,
)
from shelfcast.llm.piece_lattice import Lattice
from shelfcast.llm.piece_model import (
    SEPARATOR,
    SPACE_MARK,
    PieceModel,
    code_points_to_symbols,
)
from shelfcast.llm.text import map_text_batches, iter_slices, sanitize_text

BATCH_BYTES = 2**24
LATTICE_BYTES = 2**18


class PieceCodec:
    """Encodes and decodes text with a SentencePiece model, which is loaded once and broadcast.

    Both operations are row-wise and accept texts of any length. Duplicate rows are preserved, and empty input
    yields empty output. Other columns pass through, but output columns overwrite any with the same name.
    """

    def __init__(self, spark: SparkSession, model_file: Path | str) -> None:
        model = PieceModel.read(model_file)
        self._model = spark.sparkContext.broadcast(tuple(model))
        self._surfaces = spark.sparkContext.broadcast(_surfaces(model.processor))

    def encode(self, documents: DataFrame) -> DataFrame:
        """Replace `text` with `piece_ids`, `n_pieces` and `round_trip` (whether the ids decode to the input text).

        Null text is treated as empty and yields no pieces. No BOS or EOS token is added. The round trip fails when
        the model is lossy: U+2581 decodes to a space, and unknown characters are lost without byte fallback.
        """
        model, surfaces = self._model, self._surfaces

        def encode_batch(texts: pa.Array) -> list[pa.Array]:
            ids = _encode(PieceModel(*model.value), texts)
            decoded = pa.concat_arrays(
                [_decode(surfaces.value, chunk) for chunk in iter_slices(ids, texts)]
            )
            return [ids, ids.value_lengths().cast(pa.int64()), pc.equal(decoded, texts)]

        schema = "piece_ids array<int>, n_pieces long, round_trip boolean"
        passthrough_cols = documents.drop("text").columns
        return map_text_batches(
            documents,
            [sanitize_text("text")],
            encode_batch,
            schema,
            passthrough_cols,
            BATCH_BYTES,
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Replace `piece_ids` with the decoded `text`.

        A null list is treated as empty. Control pieces, null ids and out-of-range ids produce no output, and each
        invalid UTF-8 byte is replaced with U+FFFD.
        """
        surfaces = self._surfaces

        @arrow_udf("string")
        def decode_batch(ids: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [_decode(surfaces.value, chunk) for chunk in iter_slices(ids, ids)]
            )

        return encoded.withColumn("text", decode_batch("piece_ids")).drop("piece_ids")


def _encode(model: PieceModel, texts: pa.Array) -> pa.ListArray:
    unit_chunks, unit_offsets = zip(
        *(_split_into_units(model, chunk) for chunk in iter_slices(texts, texts))
    )
    units = pa.concat_arrays(unit_chunks).dictionary_encode()
    chunk_offsets = lengths_to_offsets(np.array([len(chunk) for chunk in unit_chunks]))
    del unit_chunks
    lattice = Lattice(model)
    distinct_units = units.dictionary
    segmented = [
        _segment(model, lattice, chunk)
        for chunk in iter_slices(distinct_units, distinct_units, LATTICE_BYTES)
    ]
    ids_by_unit = (
        pa.chunked_array(segmented, pa.list_(pa.int32()))
        .combine_chunks()
        .take(units.indices)
    )
    offsets = np.concatenate(
        [
            [0],
            *(base + offsets[1:] for base, offsets in zip(chunk_offsets, unit_offsets)),
        ]
    )
    return to_list_array(ids_by_unit.values, ids_by_unit.offsets.to_numpy()[offsets])


def _split_into_units(
    model: PieceModel, texts: pa.Array
) -> tuple[pa.StringArray, np.ndarray]:
    """Normalise texts and split before each run of spaces if the model allows. Return units and per-text offsets."""
    normalised = [
        text.replace(SPACE_MARK, " ")
        for text in model.processor.normalize(texts.to_pylist())
    ]
    data, offsets = from_binary_array(pa.array(normalised, pa.string()))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        model.splits_at_spaces & (data[1:] == 0x20) & (data[:-1] != 0x20)
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


def _segment(
    model: PieceModel, lattice: Lattice, units: pa.StringArray
) -> pa.ListArray:
    text = from_binary_array(units)[0].tobytes().decode().replace(" ", SPACE_MARK)
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(units).to_numpy()
    symbols = np.insert(
        code_points_to_symbols(code_points, model.alphabet),
        lengths_to_offsets(lengths)[1:],
        SEPARATOR,
    )
    starts, pieces = lattice.best_path(symbols)
    starts, pieces = (
        starts[symbols[starts] != SEPARATOR],
        pieces[symbols[starts] != SEPARATOR],
    )
    unit_idx, is_unknown = (
        lengths_to_row_indices(lengths + 1)[starts],
        pieces == model.processor.unk_id(),
    )

    # Use byte fallback for unknown characters. If the model lacks it, collapse each run into one unknown piece.
    if model.processor.is_byte(int(model.byte_ids[0])):
        unknown_chars = [
            text[pos].encode() for pos in (starts - unit_idx)[is_unknown].tolist()
        ]
        piece_counts = np.ones(len(pieces), np.int64)
        piece_counts[is_unknown] = [len(char) for char in unknown_chars]
        unit_idx, pieces = np.repeat(unit_idx, piece_counts), np.repeat(
            pieces, piece_counts
        )
        pieces[np.repeat(is_unknown, piece_counts)] = model.byte_ids[
            np.frombuffer(b"".join(unknown_chars), np.uint8)
        ]
    else:
        keep_mask = ~is_unknown | mark_run_starts(unit_idx, is_unknown)
        unit_idx, pieces = unit_idx[keep_mask], pieces[keep_mask]
    return to_list_array(
        pieces, lengths_to_offsets(np.bincount(unit_idx, minlength=len(units)))
    )


def _surfaces(processor: sentencepiece.SentencePieceProcessor) -> pa.BinaryArray:
    """Build the decode lookup table: each piece's mid-text bytes, its start-of-text bytes, then an empty sentinel."""

    def decode_piece(piece_id: int, is_first: bool) -> bytes:
        piece = processor.id_to_piece(piece_id)
        if processor.is_byte(piece_id):
            return bytes([int(piece[1:-1], 16)])
        if is_first or processor.is_control(piece_id) or processor.is_unknown(piece_id):
            return processor.decode([piece_id]).encode()
        return piece.replace(SPACE_MARK, " ").encode()

    return pa.array(
        [
            *(
                decode_piece(i, is_first)
                for is_first in (False, True)
                for i in range(len(processor))
            ),
            b"",
        ]
    )


def _decode(surfaces: pa.BinaryArray, id_lists: pa.ListArray) -> pa.StringArray:
    ids, lengths = from_list_array(id_lists)
    ids = ids.fill_null(-1).to_numpy()
    offsets = lengths_to_offsets(lengths)
    vocab_size = len(surfaces) // 2
    ids = np.where((0 <= ids) & (ids < vocab_size), ids, 2 * vocab_size)
    has_output = pc.binary_length(surfaces).to_numpy()[ids] > 0
    ids[
        np.flatnonzero(has_output)[
            mark_run_starts(lengths_to_row_indices(lengths)[has_output])
        ]
    ] += vocab_size
    data, byte_offsets = from_binary_array(surfaces.take(ids))
    # Split at control pieces so that the bytes on either side cannot combine into one character.
    boundaries = np.union1d(offsets, np.flatnonzero(~has_output))
    data, byte_offsets = from_binary_array(
        _repair_utf8(to_binary_array(data, byte_offsets[boundaries]))
    )
    return to_binary_array(
        data, byte_offsets[np.searchsorted(boundaries, offsets)]
    ).view(pa.string())


def _repair_utf8(texts: pa.BinaryArray) -> pa.StringArray:
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (text.decode(errors="surrogateescape") for text in texts.to_pylist())
        return pa.array(
            [re.sub(r"[\udc80-\udcff]", "\ufffd", text) for text in escaped]
        )
