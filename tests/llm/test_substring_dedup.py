"""Test substring deduplication against a brute-force sliding-window reference."""

import numpy as np
import pytest

from shelfcast.llm import queries, suffix_trees
from shelfcast.llm.substring_dedup import SubstringDedup
from shelfcast.llm.suffix_trees import find_deepest_nodes
from shelfcast.plans import get_expected_sql
from tests.helpers import assert_matches_sql, collect_sorted_rows
from tests.llm import corpora


def reference_retained_words(texts, window):
    seen_ngrams, retained_words = set(), {}
    for doc_id in sorted(texts):
        words, removed_positions = corpora.split_words(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen_ngrams:
                removed_positions.update(range(start, start + window))
            seen_ngrams.add(ngram)
        retained_words[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return retained_words


def test_only_identical_paths_share_a_deepest_node():
    leaves, nodes = find_deepest_nodes(
        np.array(
            [[1, 2, 3], [1, 2, 4], [5, 2, 3], [1, 2, 3], [5, 2, 3], [6, 6, 6]],
            np.uint16,
        )
    )
    assert sorted(leaves[nodes == node].tolist() for node in set(nodes)) == [
        [0, 3],
        [2, 4],
    ]


@pytest.mark.parametrize(
    "window, group_suffixes, n_listed",
    [(20, 2**18, 100), (5, 60, 100), (3, 60, 0), (1, 200, 100)],
)
def test_deduplication_matches_brute_force(
    spark, monkeypatch, window, group_suffixes, n_listed
):
    monkeypatch.setattr(suffix_trees, "LISTED_PREFIXES", n_listed)
    texts = corpora.make_texts_with_duplicates(window)
    texts |= {10_000: "a " * 700, 10_001: "b c d " * 30, 10_002: "e " * 21}
    texts |= {
        20_000 + n: f"u{n} v{n} a phrase in ever new surroundings x{n} y{n}"
        for n in range(40)
    }
    dedup = SubstringDedup(window, group_suffixes, block_bytes=20_000)
    documents_df = corpora.with_conflicting_columns(
        corpora.make_documents_df(spark, texts)
    )
    rows = dedup.remove_repeats(documents_df).collect()
    expected = reference_retained_words(texts, window)
    assert {row.doc_id: corpora.split_words(row.text) for row in rows} == expected
    for row in rows:
        assert (
            row.n_words
            == len(corpora.split_words(texts[row.doc_id]))
            == row.n_removed + len(expected[row.doc_id])
        )
        assert row.n_removed or row.text == texts[row.doc_id]
        assert row.spans == row.place == row["a.b"] == "extra"


def test_spans_are_maximal_and_other_whitespace_is_preserved(spark):
    long_text = " ".join(f"w{n}" for n in range(100_000))
    rows = [
        (1, "a b c d e"),
        (2, " x\ta  b c d e\ny c d e "),
        (2, " less"),
        (None, "x a b"),
        (1, "a b c d e"),
    ]
    documents_df = corpora.make_df(
        spark, [*rows, (3, f"{long_text} end {long_text}")], "doc_id long, text string"
    )
    dedup = SubstringDedup(window=3)
    assert collect_sorted_rows(dedup.repeated_spans(documents_df)) == [
        (2, 1, 6),
        (2, 7, 10),
        (3, 100_001, 200_001),
    ]
    expected = [(1, "a b c d e"), (2, " x\ty "), (3, f"{long_text} end ")]
    assert (
        collect_sorted_rows(dedup.remove_repeats(documents_df), "doc_id", "text")
        == expected
    )


def test_job_matches_reference_sql(spark, small_dir):
    query = queries.repeated_passages
    assert_matches_sql(query(spark, small_dir), small_dir, get_expected_sql(query))
