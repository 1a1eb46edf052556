"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import queries
from shelfcast.llm.jaccard_join import JaccardJoin
from shelfcast.llm.shingle_prefixes import PrefixScheme
from shelfcast.plans import get_expected_sql
from tests.helpers import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.llm import corpora


def build_shingle_sets(texts, shingle_size):
    words_by_doc = {
        doc_id: corpora.split_lowercase_words(text) for doc_id, text in texts.items()
    }
    return {
        doc_id: frozenset(
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size + 1, bool(words)))
        )
        for doc_id, words in words_by_doc.items()
    }


def brute_force_similar_pairs(shingle_sets, threshold_percent):
    return {
        (left_id, right_id): len(a & b) / len(a | b)
        for (left_id, a), (right_id, b) in combinations(sorted(shingle_sets.items()), 2)
        if not a.isdisjoint(b) and 100 * len(a & b) >= threshold_percent * len(a | b)
    }


def compute_signature_sets(scheme, texts):
    block = pa.table({"doc_id": list(texts), "text": list(texts.values())})
    signature_table = scheme.sign(
        block, scheme.document_frequencies(block)[1].astype(np.uint16)
    )
    return dict(zip(texts, map(set, signature_table["signatures"].to_pylist())))


@pytest.mark.parametrize(
    "length, percent", [(1, 30), (2, 50), (3, 90), (5, 80), (3, 100)]
)
def test_similar_sets_share_a_signature(length, percent):
    texts = corpora.make_texts_with_duplicates(percent)
    similar_pairs = brute_force_similar_pairs(
        build_shingle_sets(texts, length), percent
    )
    for class_limits in [(), (1,), (2, 5), (1, 1), (1, 2, 3), (32, 1024)]:
        signatures = compute_signature_sets(
            PrefixScheme(length, percent, class_limits), texts
        )
        assert similar_pairs and all(
            signatures[left_id] & signatures[right_id]
            for left_id, right_id in similar_pairs
        )


def test_token_combinations_reduce_candidates_when_all_tokens_are_frequent():
    rng = random.Random(0)
    texts = {
        doc_id: " ".join(corpora.prose(rng, 100, vocabulary=2000))
        for doc_id in range(1000)
    }

    def count_candidates(class_limits):
        signature_sets = compute_signature_sets(
            PrefixScheme(1, 90, class_limits), texts
        ).values()
        return sum(
            n * (n - 1)
            for n in Counter(
                signature for signatures in signature_sets for signature in signatures
            ).values()
        )

    assert 3 * count_candidates((2, 8)) < count_candidates(())


def test_components_and_links_match_brute_force_across_blocks_and_tiles(spark):
    texts = corpora.make_texts_with_duplicates(1)
    shingle_sets = build_shingle_sets(texts, 5)
    similar_pairs = brute_force_similar_pairs(shingle_sets, 80)
    join = JaccardJoin(class_limits=(3, 20), tile_documents=6, block_bytes=20_000)
    documents_df = corpora.with_conflicting_columns(
        corpora.make_documents_df(spark, texts)
    )

    roots = corpora.reference_connected_components(texts, similar_pairs)
    assert collect_sorted_rows(join.components(documents_df)) == [
        (n, len(shingle_sets[n]), roots[n]) for n in texts
    ]

    membership_df, links_df = join.links(documents_df)
    canonical_ids = {
        n: (
            min(
                other_id
                for other_id in texts
                if shingle_sets[other_id] == shingle_sets[n]
            )
            if shingle_sets[n]
            else n
        )
        for n in texts
    }
    assert collect_sorted_rows(membership_df) == [
        (n, len(shingle_sets[n]), canonical_ids[n]) for n in texts
    ]
    expected_links = [
        (*pair, similarity)
        for pair, similarity in similar_pairs.items()
        if all(canonical_ids[n] == n for n in pair)
    ]
    assert_same_rows(links_df.collect(), expected_links)


def test_handles_threshold_ties_long_texts_and_null_or_duplicate_ids(spark):
    long_doc_words = [f"w{n}" for n in range(100_000)]
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "a b c d e f g h i"),
        (3, "c d e f g h i j"),
        (3, "a"),
        (3, None),
    ]
    rows += [
        (None, "a b c d e f g h i j"),
        (4, " ".join(long_doc_words)),
        (5, " ".join(long_doc_words[10_000:])),
        (1, rows[0][1]),
    ]
    documents_df = corpora.make_df(spark, rows, "doc_id long, text string")
    expected = [(1, 10, 1), (2, 9, 1), (3, 8, 3), (4, 100_000, 4), (5, 90_000, 4)]
    assert (
        collect_sorted_rows(
            JaccardJoin(shingle_words=1, percent=90).components(documents_df)
        )
        == expected
    )


def test_skips_pairwise_verification_for_group_just_below_threshold(spark):
    rng = random.Random(0)
    base_words = [f"w{n}" for n in range(200)]
    original_verify = JaccardJoin._verify
    edit_positions = [set(rng.sample(range(200), 12)) for _ in range(500)]
    texts = [
        " ".join(
            f"d{doc_id}p{n}" if n in positions else word
            for n, word in enumerate(base_words)
        )
        for doc_id, positions in enumerate(edit_positions)
    ]
    n_compared = spark.sparkContext.accumulator(0)

    class CountingJoin(JaccardJoin):
        def _verify(self, tiles):
            n_compared.add(
                sum(tiles["is_left"].to_pylist()) * sum(tiles["is_right"].to_pylist())
            )
            return original_verify(self, tiles)

    components_df = CountingJoin(
        shingle_words=1, percent=90, tile_documents=50
    ).components(corpora.make_documents_df(spark, texts))
    assert (
        components_df.filter("doc_id <> component_id").isEmpty()
        and n_compared.value == 0
    )
    _, links_df = CountingJoin(shingle_words=1, percent=75).links(
        corpora.make_documents_df(spark, texts[:20])
    )
    assert links_df.count() == 190 <= n_compared.value


def test_query_matches_expected_sql(spark, small_dir):
    query = queries.near_duplicate_documents
    assert_matches_sql(query(spark, small_dir), small_dir, get_expected_sql(query))
