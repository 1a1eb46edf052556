"""Test the packed shuffle of feature counts, both direct and multi-stage, against a reference count of synthetic words."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm.corpus_counts import (
    BLOCK_BYTES,
    BLOCKS_PER_BUCKET,
    FAN_OUT,
    MAX_COUNT,
    ShuffleStage,
    map_with_corpus_counts,
)
from shelfcast.llm.text import Words


@pytest.mark.parametrize(
    "fan_out", [FAN_OUT, 8, 4], ids=["direct", "one relay", "two relays"]
)
def test_every_block_receives_corpus_totals(spark, fan_out):
    rng = random.Random(0)
    texts = [
        " ".join([*(f"w{rng.randrange(2000)}" for _ in range(20)), *"a" * 330])
        for _ in range(200)
    ]
    documents_df = spark.createDataFrame(
        list(enumerate([*texts, None, ""])), "doc_id long, text string"
    )

    def count_words(block):
        return np.unique(Words.of(block["text"]).hashes(), return_counts=True)

    def attach_totals(block, totals):
        words = Words.of(block["text"])
        first_indices = np.unique(words.hashes(), return_index=True)[1]
        return pa.table(
            {"word": words.strings(first_indices), "total": totals.astype(np.int64)}
        )

    totals_df = map_with_corpus_counts(
        documents_df,
        count_words,
        attach_totals,
        "word string, total long",
        2000,
        fan_out,
    )
    expected = Counter(word for text in texts for word in text.split())
    assert expected["a"] > MAX_COUNT
    assert set(map(tuple, totals_df.collect())) == {
        (word, min(n, MAX_COUNT)) for word, n in expected.items()
    }


@pytest.mark.parametrize(
    ("n_bytes", "n_relays"),
    [(1, 0), (30 * 10**9, 0), (10**12, 1), (10**14, 1), (10**15, 2)],
)
def test_shuffle_stage_respects_fan_out_limit(n_bytes, n_relays):
    n_buckets = -(-n_bytes // (BLOCK_BYTES * BLOCKS_PER_BUCKET))
    stage = ShuffleStage.towards(n_buckets)
    assert (
        stage.n_further == n_relays
        and stage.width <= FAN_OUT
        and stage.width ** (n_relays + 1) >= n_buckets
    )
