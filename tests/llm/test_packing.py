"""Test sequence packing against reference token IDs, the bin count lower bound and a brute-force swap search."""

import itertools
import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm import packing, queries, token_ids
from shelfcast.llm.bin_search import SWAP_SIZES, swap_until_converged
from shelfcast.llm.packing import SequencePacker
from shelfcast.llm.token_ids import IdEncoder
from shelfcast.llm.tokenizer_files import WORD_TOKENIZER_FILE, resolve_tokenizer_path
from tests.helpers import read_pandas, collect_sorted_rows
from tests.llm import corpora

EDGE_CASE_FRAGMENTS = [
    "a",
    "J",
    "s",
    "É",
    "İ",
    "Σ",
    "漢",
    "\u030c",
    "\u00a0",
    "\x1c",
    *" \n\x0b.,'7",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(resolve_tokenizer_path(WORD_TOKENIZER_FILE)))


@pytest.fixture(scope="module")
def encoder():
    return IdEncoder(
        resolve_tokenizer_path(WORD_TOKENIZER_FILE).read_text(encoding="utf-8")
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
        | st.text(),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(library, encoder, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        encoder.by_word
        and encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected
    )


def test_encoding_is_unchanged_when_word_cache_is_full(library, monkeypatch):
    monkeypatch.setattr(token_ids, "MEMORY_BYTES", 40 * token_ids.ENTRY_BYTES)
    encoder = IdEncoder(library.to_str())
    rng = random.Random(0)
    for text in ("".join(rng.choices(EDGE_CASE_FRAGMENTS, k=60)) for _ in range(50)):
        assert encoder.encode(pa.array([text])).to_pylist() == [
            library.encode(text, add_special_tokens=False).ids
        ]
    assert encoder.by_word and 0 < len(encoder._known) <= 40


def test_whitespace_preserving_tokenizer_uses_full_text_encoding():
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    text = "two  words.\n"
    ids = IdEncoder(path.read_text(encoding="utf-8")).encode(pa.array([text]))
    assert ids.to_pylist() == [Tokenizer.from_file(str(path)).encode(text).ids]


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=25))
def test_local_search_preserves_items_and_leaves_no_improving_swap(lengths):
    def total_length(items):
        return sum(lengths[item] for item in items)

    bins = swap_until_converged([[item] for item in range(len(lengths))], lengths, 30)
    assert sorted(itertools.chain(*bins)) == list(range(len(lengths))) and all(
        0 < total_length(items) <= 30 for items in bins
    )
    for (target_bin, source_bin), (n_removed, n_added) in itertools.product(
        itertools.permutations(bins, 2), SWAP_SIZES
    ):
        swaps = itertools.product(
            itertools.combinations(target_bin, n_removed),
            itertools.combinations(source_bin, n_added),
        )
        assert total_length(target_bin) <= total_length(source_bin) or not any(
            0 < total_length(b) - total_length(a) <= 30 - total_length(target_bin)
            for a, b in swaps
        )


def assert_gapless(packed_df, capacity):
    for _, pieces in itertools.groupby(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length"),
        lambda row: row[0],
    ):
        _, offsets, lengths = zip(*pieces)
        assert (
            list(offsets) == [0, *itertools.accumulate(lengths[:-1])]
            and sum(lengths) <= capacity
        )


def best_fit_decreasing(lengths):
    free_space_per_bin = []
    for length in sorted(lengths, reverse=True):
        free_space = min(
            (space for space in free_space_per_bin if space >= length), default=2048
        )
        if free_space < 2048:
            free_space_per_bin.remove(free_space)
        free_space_per_bin.append(free_space - length)
    return len(free_space_per_bin)


def test_swaps_and_extra_passes_improve_on_best_fit_decreasing(spark):
    lengths = random.Random(0).choices(range(300, 700), k=3000)
    pieces_df = corpora.with_conflicting_columns(
        spark.createDataFrame([(n, 0) for n in lengths], "length int, item int")
    )
    n_sequences = []
    for max_passes in (1, 8):
        packed_df = SequencePacker(group_pieces=300, max_passes=max_passes).pack(
            pieces_df
        )
        assert_gapless(packed_df, 2048)
        assert collect_sorted_rows(
            packed_df.drop("sequence_id", "offset")
        ) == collect_sorted_rows(pieces_df)
        n_sequences.append(packed_df.where("offset = 0").count())
    assert best_fit_decreasing(lengths) > n_sequences[0] > n_sequences[1]
    assert n_sequences[1] < 1.02 * sum(lengths) / 2048


def test_complementary_lengths_are_assigned_to_same_group(spark):
    rng = random.Random(0)
    lengths = [
        length
        for long_length in rng.sample(range(1025, 1800), 100)
        for length in (long_length, 2048 - long_length)
    ] * 8
    pieces_df = spark.createDataFrame(
        [(n,) for n in rng.sample(lengths, len(lengths))], "length int"
    )
    assert (
        SequencePacker(group_pieces=200, max_passes=1)
        .pack(pieces_df)
        .where("offset = 0")
        .count()
        == 800
    )


def test_round_robin_groups_are_balanced_despite_length_skew(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUPS_PER_DECK", 4)
    pieces_df = spark.range(12_000).selectExpr(
        "id AS item", "if(id % 2 = 0, 700, 1 + id % 2048) AS length"
    )
    group_sizes = collect_sorted_rows(
        pieces_df.withColumn("group", packing._round_robin_group(12))
        .groupBy("group")
        .count(),
        "count",
    )
    assert len(group_sizes) == 12 and all(900 < size < 1100 for (size,) in group_sizes)


def test_documents_can_be_reconstructed_from_sequences(spark, library):
    texts = [
        *corpora.EDGE_CASE_TEXTS,
        "a " * 15,
        "a " * 16,
        "a " * 31,
        "word " * 30_000,
    ]
    rows = [
        (n, text, "en", "web", 0)
        for n, text in [*enumerate(texts), (3, texts[3]), (None, "no id")]
    ]
    packer = SequencePacker(capacity=16, end_id=9)
    documents_df = corpora.make_df(spark, rows)
    packed_df = packer.pack(
        packer.cut(
            corpora.with_conflicting_columns(documents_df),
            resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        )
    )
    assert_gapless(packed_df, 16)
    sequences = {
        row.sequence_id: row.token_ids for row in packer.sequences(packed_df).collect()
    }
    actual = [
        (p.doc_id, p.piece, p.start, sequences[p.sequence_id][p.offset :][: p.length])
        for p in packed_df.collect()
    ]
    encoded_docs = [
        (n, [*library.encode(text or "", add_special_tokens=False).ids, 9])
        for n, text, *_ in rows
    ]
    expected = [
        (n, start // 16, start, ids[start : start + 16])
        for n, ids in encoded_docs
        for start in range(0, len(ids), 16)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_pack_handles_empty_input_and_rejects_oversized_pieces(spark):
    packer = SequencePacker()
    assert (
        packer.pack(
            packer.cut(
                corpora.make_documents_df(spark, []),
                resolve_tokenizer_path(WORD_TOKENIZER_FILE),
            )
        ).collect()
        == []
    )
    with pytest.raises(Exception, match="must be from 1 to 2048"):
        packer.pack(spark.createDataFrame([(2049,)], "length int"))


def test_missing_tokenizer_error_names_environment_variable(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(FileNotFoundError, match="TOKENIZER_DIR"):
        resolve_tokenizer_path(WORD_TOKENIZER_FILE)


def test_job_matches_checksums_and_is_within_one_sequence_of_lower_bound(
    spark, medium_dir, library
):
    packed_df, expected = queries.packed_pieces(spark, medium_dir), []
    for document in read_pandas(medium_dir, "documents").itertuples():
        ids = np.array(
            [*library.encode(document.text, add_special_tokens=False).ids, 0], "<u4"
        )
        pieces = np.split(ids, range(2048, len(ids), 2048))
        expected += [
            (document.doc_id, n, 2048 * n, len(piece), zlib.crc32(piece))
            for n, piece in enumerate(pieces)
        ]
    assert collect_sorted_rows(packed_df.drop("sequence_id", "offset")) == sorted(
        expected
    )
    assert_gapless(packed_df, 2048)
    assert (
        packed_df.where("offset = 0").count()
        <= math.ceil(sum(row[3] for row in expected) / 2048) + 1
    )
