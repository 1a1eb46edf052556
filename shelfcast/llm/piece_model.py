"""Load a SentencePiece model file into the arrays used by the lattice search."""

from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import sentencepiece

# Protobuf field numbers and enum values of the SentencePiece model format.
PIECES_FIELD = 1
TRAINER_FIELD = 2
PIECE_TYPE_FIELD = 3
MODEL_TYPE_FIELD = 3
NORMAL, USER_DEFINED, UNUSED = 1, 4, 5
UNIGRAM, BPE = 1, 2

SPACE_MARK = "▁"

# Reserved symbols that appear in no piece: the end of a text unit, and a character outside the alphabet.
SEPARATOR, FOREIGN = 0, 1


class PieceModel(NamedTuple):
    """Lookup arrays indexed by piece id, except `spellings`: the symbols of the `matchable` pieces, shortest first.

    For a BPE model, `merge_scores[piece]` lists the scores of the merges that build the piece from its characters,
    and `heads` and `tails` list its first and last part before each merge. `joins` holds each pair of ids that
    merges into a piece, encoded as `left * len(scores) + right` in ascending order. Unigram models use none of these.
    """

    processor: sentencepiece.SentencePieceProcessor
    is_bpe: bool
    splits_at_spaces: bool
    alphabet: np.ndarray
    matchable: np.ndarray
    spellings: np.ndarray
    lengths: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray
    merge_scores: np.ndarray
    heads: np.ndarray
    tails: np.ndarray
    joins: np.ndarray
    join_scores: np.ndarray

    @classmethod
    def read(cls, path: Path | str) -> Self:
        """Read a unigram or BPE model that has no user-defined or unused pieces."""
        content = Path(path).read_bytes()
        fields = list(_parse_protobuf_fields(content))
        model_type = dict(
            _parse_protobuf_fields(dict(fields).get(TRAINER_FIELD, b""))
        ).get(MODEL_TYPE_FIELD, UNIGRAM)
        types = [
            dict(_parse_protobuf_fields(value)).get(PIECE_TYPE_FIELD, NORMAL)
            for key, value in fields
            if key == PIECES_FIELD
        ]
        if model_type not in (UNIGRAM, BPE) or USER_DEFINED in types or UNUSED in types:
            raise ValueError(
                f"{path} is no unigram or BPE model, or has user-defined or unused pieces"
            )

        processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        ids = {
            processor.id_to_piece(piece_id): piece_id
            for piece_id, piece_type in enumerate(types)
            if piece_type == NORMAL
        }
        scores = processor.get_score(list(range(len(types))))
        width = max(map(len, ids))
        # SentencePiece scores an unknown character 10 below the lowest-scoring piece.
        scores[processor.unk_id()] = (
            min(scores[piece_id] for piece_id in ids.values()) - 10
        )
        merge_scores = np.full((len(types), width), -np.inf, np.float32)
        heads, tails = np.full((2, len(types), width), processor.unk_id(), np.int32)
        reachable = dict(ids)
        pair_scores = {len(types) ** 2: -np.inf}
        for piece, piece_id in ids.items() if model_type == BPE else ():
            splits = (
                split
                for split in range(1, len(piece))
                if piece[:split] in ids and piece[split:] in ids
            )
            pair_scores.update(
                {
                    ids[piece[:split]] * len(types)
                    + ids[piece[split:]]: scores[piece_id]
                    for split in splits
                }
            )
            if history := _trace_merges(piece, ids, scores):
                (
                    merge_scores[piece_id, : len(piece)],
                    heads[piece_id, : len(piece)],
                    tails[piece_id, : len(piece)],
                ) = zip(*history)
            else:
                del reachable[piece]

        alphabet = np.array(
            sorted({ord(character) for piece in reachable for character in piece}),
            np.uint32,
        )
        pieces = sorted(reachable, key=len)
        code_points = np.array(pieces, f"U{width}").view(np.uint32).reshape(-1, width)
        matchable = np.array([ids[piece] for piece in pieces], np.int32)
        lengths = np.ones(len(types), np.int32)
        lengths[matchable] = [len(piece) for piece in pieces]
        return cls(
            processor=processor,
            is_bpe=model_type == BPE,
            splits_at_spaces=all(
                SPACE_MARK not in piece.lstrip(SPACE_MARK) for piece in ids
            ),
            alphabet=alphabet,
            matchable=matchable,
            spellings=np.where(
                np.arange(width) < lengths[matchable, None],
                code_points_to_symbols(code_points, alphabet),
                SEPARATOR,
            ),
            lengths=lengths,
            scores=np.array(scores),
            byte_ids=np.array(
                processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)]),
                np.int32,
            ),
            merge_scores=merge_scores,
            heads=heads,
            tails=tails,
            joins=np.array(sorted(pair_scores)),
            join_scores=np.array(
                [pair_scores[pair] for pair in sorted(pair_scores)], np.float32
            ),
        )


def code_points_to_symbols(code_points: np.ndarray, alphabet: np.ndarray) -> np.ndarray:
    """Map Unicode code points to 16-bit symbols."""
    lookup = np.full(int(alphabet[-1]) + 2, FOREIGN, np.uint16)
    lookup[alphabet] = FOREIGN + 1 + np.arange(len(alphabet))
    return lookup.take(code_points, mode="clip")


def _trace_merges(
    piece: str, ids: dict[str, int], scores: list[float]
) -> list[tuple[float, int, int]] | None:
    """Return (score, first part, last part) before each merge and after the last; None if the piece is unreachable."""
    parts, history = list(piece), []
    while len(parts) > 1:
        pairs = (left + right for left, right in zip(parts, parts[1:]))
        candidates = [
            (scores[ids[pair]], -index)
            for index, pair in enumerate(pairs)
            if pair in ids
        ]
        if not candidates or parts[0] not in ids or parts[-1] not in ids:
            return None
        score, neg_index = max(candidates)
        history.append((score, ids[parts[0]], ids[parts[-1]]))
        parts[-neg_index : 2 - neg_index] = [parts[-neg_index] + parts[1 - neg_index]]
    return [*history, (-np.inf, ids[piece], ids[piece])]


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each field of a serialized protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        fixed_size = {1: 8, 5: 4}.get(tag & 7)
        value, offset = (
            (fixed_size, offset) if fixed_size else _read_varint(message, offset)
        )
        if tag & 7:
            value, offset = message[offset : offset + value], offset + value
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
