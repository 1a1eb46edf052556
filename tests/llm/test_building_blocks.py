"""Tests for tokenization, corpus counts and connected components."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.components import find_connected_components
from shelfcast.llm.corpus_counts import map_with_corpus_counts
from shelfcast.llm.text import Words, iter_slices
from shelfcast.llm.vocabulary import select_most_frequent
from shelfcast.sources.workspace import scratch_tables
from tests.helpers import physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    make_documents_df,
    reference_connected_components,
    make_texts_with_duplicates,
    split_words,
)


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab\x00é😀 \n\x1c", max_size=40)))
def test_words_match_reference_and_hash_uniquely(texts):
    words = Words.of(pa.array(["before", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert words.strings(np.arange(len(expected))).to_pylist() == expected
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


def test_iter_slices_does_not_split_long_texts():
    texts = pa.array(["aa", None, "b" * 50, "c", "dd"])
    assert [batch.to_pylist() for batch in iter_slices(texts, texts, 6)] == [
        ["aa", None],
        ["b" * 50],
        ["c", "dd"],
    ]


def test_every_block_receives_corpus_counts_with_single_text_shuffle(spark):
    texts = make_texts_with_duplicates(0, n_groups=10)

    def count_words(block):
        return np.unique(Words.of(block["text"]).hashes(), return_counts=True)

    def attach_totals(block, totals):
        words = Words.of(block["text"])
        first_indices = np.unique(words.hashes(), return_index=True)[1]
        return pa.table(
            {"word": words.strings(first_indices), "n": totals.astype(np.int64)}
        )

    counts_df = map_with_corpus_counts(
        make_documents_df(spark, texts),
        count_words,
        attach_totals,
        "word string, n long",
        block_bytes=4000,
    )
    assert set(collect_sorted_rows(counts_df)) == set(
        Counter(word for text in texts.values() for word in split_words(text)).items()
    )
    assert "ReusedExchange" in physical_plan(counts_df)


def test_connected_components_of_chain_and_star_spanning_multiple_tasks(spark):
    chain = random.Random(0).sample(range(-150, 150), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1200)),
        (500, 501),
        (501, 500),
        (7, 7),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with scratch_tables(spark) as store:
        roots_df = find_connected_components(
            spark.createDataFrame(edges, "a long, b long"), store, edges_per_task=200
        )
        assert collect_sorted_rows(roots_df) == sorted(
            (node, root) for node, root in expected.items() if node != root
        )


def test_select_most_frequent_never_exceeds_limit(spark):
    df = spark.createDataFrame([(n,) for n in (1, 1, 1, 5, 5, 90)], "n long")
    assert [
        sorted(select_most_frequent(df, "n", limit)["n"].to_pylist())
        for limit in (0, 2, 5)
    ] == [[], [90], [5, 5, 90]]
