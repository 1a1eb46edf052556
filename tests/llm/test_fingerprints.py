"""Test content-defined chunking against a byte-by-byte reference chunker and check its shift resistance."""

import random

import numpy as np
import pytest

from shelfcast.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets
from shelfcast.llm.fingerprints import (
    Chunker,
    fingerprint_to_hex,
    containment,
    fingerprint_weight,
)
from tests.helpers import physical_plan
from tests.llm import corpora

GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_GAMMA).tolist()


def reference_chunks(text, chunker=Chunker()):
    chunks, rolling_hash = [b""], 0
    for byte in (text or "").encode():
        chunks[-1] += bytes([byte])
        rolling_hash = (2 * rolling_hash + GEAR_TABLE[byte]) % 2**16
        size = len(chunks[-1])
        threshold_scale = 2 ** (
            chunker.normalisation
            if size > chunker.normal_bytes
            else -chunker.normalisation
        )
        if (
            size == chunker.max_bytes
            or size >= chunker.min_bytes
            and rolling_hash < threshold_scale * 2**16 / chunker.normal_bytes
        ):
            chunks.append(b"")
            rolling_hash = 0
    return [chunk for chunk in chunks if chunk]


def compare_fingerprints(spark, pairs):
    pairs_df = corpora.with_conflicting_columns(
        corpora.make_df(spark, pairs, "one string, other string")
    )
    fingerprints_df = pairs_df.select(
        [Chunker().fingerprint(name).alias(name) for name in ("one", "other")]
    )
    return fingerprints_df.select(
        containment("one", "other"),
        fingerprint_weight("one"),
        fingerprint_to_hex("one"),
        fingerprint_to_hex("other"),
    )


@pytest.mark.parametrize("chunker", [Chunker(), Chunker(64, 256, 512, normalisation=2)])
def test_boundaries_match_reference_rolling_hash(chunker):
    texts = [
        text or ""
        for text in corpora.make_texts_with_duplicates(0, n_groups=8).values()
    ]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    boundaries = chunker.boundaries(
        data, lengths_to_offsets(np.array([len(text.encode()) for text in texts]))
    )
    assert np.diff(boundaries).tolist() == [
        len(chunk) for text in texts for chunk in reference_chunks(text, chunker)
    ]


def test_containment_matches_brute_force(spark):
    rng = random.Random(0)
    words = corpora.prose(rng, 300)
    texts = [
        *corpora.EDGE_CASE_TEXTS,
        *(" ".join(corpora.apply_random_edits(rng, words, 9)) for _ in range(4)),
    ]
    pairs = [(left, right) for left in texts for right in texts]
    chunks = {text: set(reference_chunks(text)) for text in texts}
    for (left, right), (score, n_bytes, left_hex, right_hex) in zip(
        pairs, compare_fingerprints(spark, pairs).collect(), strict=True
    ):
        assert n_bytes == sum(map(len, chunks[left]))
        assert score == (
            sum(map(len, chunks[left] & chunks[right])) / n_bytes
            if left
            else float(not right)
        )
        assert (left_hex == right_hex) == (chunks[left] == chunks[right])


def test_containment_detects_shifted_excerpt_of_long_text(spark):
    rng = random.Random(1)
    book, unrelated_book = (" ".join(corpora.prose(rng, 400_000)) for _ in range(2))
    result_df = compare_fingerprints(
        spark, [(book[-5003:], book), (book, book[-5003:]), (book, unrelated_book)]
    )
    excerpt_in_book, book_in_excerpt, book_in_unrelated = (
        row[0] for row in result_df.collect()
    )
    assert (
        excerpt_in_book > 0.95 and book_in_excerpt < 0.01 and book_in_unrelated < 0.001
    )
    assert "Exchange" not in physical_plan(result_df)


def test_empty_input_returns_no_rows(spark):
    assert compare_fingerprints(spark, []).collect() == []
