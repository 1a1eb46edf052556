"""Test lattice encoding and decoding against the SentencePiece library."""

import random
import struct
from itertools import product

import pytest
import sentencepiece

from shelfcast.llm.sentence_pieces import PieceCodec
from shelfcast.llm.tokenizer_files import PIECE_MODEL_FILE, resolve_tokenizer_path
from tests.helpers import physical_plan, read_pandas, collect_sorted_rows
from tests.llm import corpora


@pytest.fixture(scope="module")
def codec(spark):
    return PieceCodec(spark, resolve_tokenizer_path(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_MODEL_FILE))
    )


def assert_matches_library(spark, codec, library, texts):
    encoded_df = codec.encode(
        corpora.with_conflicting_columns(corpora.make_documents_df(spark, texts))
    )
    reference_ids = library.encode([text or "" for text in texts])
    expected = [
        (n, ids, len(ids), library.decode(ids) == (texts[n] or ""))
        for n, ids in enumerate(reference_ids)
    ]
    assert (
        collect_sorted_rows(encoded_df, "doc_id", "piece_ids", "n_pieces", "round_trip")
        == expected
    )
    assert collect_sorted_rows(codec.decode(encoded_df), "doc_id", "text") == [
        (n, library.decode(ids)) for n, ids in enumerate(reference_ids)
    ]
    assert "Exchange" not in physical_plan(encoded_df)


def test_bpe_model(spark, small_dir, codec, library):
    rng = random.Random(0)
    pieces = [
        library.id_to_piece(n).replace("▁", " ") for n in range(259, len(library))
    ]
    concatenated = ["".join(rng.choices(pieces, k=40)) for _ in range(1000)]
    char_runs = [
        "".join(c * rng.randrange(40) for c in rng.choices(" =-.a*\n▁𠀀", k=8))
        for _ in range(300)
    ]
    corpus_texts = list(read_pandas(small_dir, "documents").text)
    texts = [
        *corpora.EDGE_CASE_TEXTS * 2,
        "<s> <unk> <0x41>",
        *concatenated,
        concatenated[0].replace(" ", ""),
        *char_runs,
        *corpus_texts,
    ]
    assert_matches_library(spark, codec, library, [*texts, "\n".join(corpus_texts * 5)])


def test_unigram_model_without_byte_fallback(spark, tmp_path):
    def serialize_piece(text, score, piece_type):
        payload = b"\x0a%c%b\x15%b\x18%c" % (
            len(text.encode()),
            text.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(payload), payload)

    # Build a synthetic model with integer scores so that ties are frequent and exact.
    rng = random.Random(0)
    candidates = [
        prefix + "".join(suffix)
        for prefix in "▁abc"
        for n in range(4)
        for suffix in product("abc", repeat=n)
    ]
    vocabulary = [
        piece for piece in candidates if len(piece) == 1 or rng.random() < 0.5
    ]
    path = tmp_path / "made_up.model"
    path.write_bytes(
        serialize_piece("<unk>", 0, 2)
        + b"".join(
            serialize_piece(text, -rng.randrange(2, 9), 1) for text in vocabulary
        )
    )
    texts = ["".join(rng.choices("aaabbbccc  xé", k=50)) for _ in range(300)]
    assert_matches_library(
        spark,
        PieceCodec(spark, path),
        sentencepiece.SentencePieceProcessor(str(path)),
        texts,
    )


def test_decodes_arbitrary_ids(spark, codec, library):
    rng = random.Random(0)
    id_lists = [
        [rng.randrange(rng.choice([3, 300, len(library)])) for _ in range(6)]
        for _ in range(300)
    ]
    rows = [*enumerate(id_lists), (300, None), (301, [None, -1, 264, 10**6])]
    decoded_df = codec.decode(
        corpora.make_df(spark, rows, "doc_id long, piece_ids array<int>")
    )
    assert collect_sorted_rows(decoded_df) == [
        *enumerate(library.decode(id_lists)),
        (300, ""),
        (301, "a"),
    ]


@pytest.mark.parametrize("texts", [[], [None]])
def test_encodes_empty_and_null_input(spark, codec, library, texts):
    assert_matches_library(spark, codec, library, texts)
