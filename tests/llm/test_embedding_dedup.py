"""Test collision-counting embedding deduplication against the full cosine similarity matrix."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import queries
from shelfcast.llm.collisions import (
    find_set_bits,
    threshold_bitmaps,
    build_collision_bitmaps,
)
from shelfcast.llm.embedding_dedup import EmbeddingDedup
from shelfcast.plans import get_expected_sql
from tests.helpers import assert_matches_sql, collect_sorted_rows
from tests.llm import corpora

SCHEMA = "vec_id long, embedding array<double>"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.standard_normal(vectors.shape)
    orthogonal = unit(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def components(spark, vectors, dedup):
    return collect_sorted_rows(
        dedup.components(
            corpora.make_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
        )
    )


@settings(deadline=None, max_examples=300)
@given(st.data(), st.integers(1, 20), st.integers(1, 140))
def test_bitmap_collision_counts_match_brute_force(data, n_projections, n_points):
    projections = (
        np.random.default_rng(n_points)
        .integers(0, 8, (n_projections, n_points))
        .astype(float)
    )
    n_queries, first_target, threshold = (
        data.draw(st.integers(0, max_value))
        for max_value in (n_points, n_points, n_projections + 1)
    )
    collisions = (
        abs(projections[:, :n_queries, None] - projections[:, None, first_target:]) <= 3
    ).sum(axis=0)
    candidate_bitmaps = threshold_bitmaps(
        threshold,
        (
            build_collision_bitmaps(projection, 3, n_queries, first_target)
            for projection in projections
        ),
    )
    actual = find_set_bits(candidate_bitmaps, n_points - first_target)
    assert np.array_equal(actual, np.nonzero(collisions >= threshold))


def test_meets_recall_at_threshold_without_false_positives(spark):
    rng = np.random.default_rng(0)
    near, far = unit(rng.standard_normal((2, 600, 64)))
    vectors = np.vstack(
        [
            near,
            make_vectors_at_cosine(rng, near, 0.9001),
            far,
            make_vectors_at_cosine(rng, far, 0.8999),
        ]
    )
    n_links = [
        row[1]
        for row in components(
            spark, vectors, EmbeddingDedup(recall=0.98, tile_vectors=512)
        )
    ]
    assert (
        max(n_links) == 1
        and np.mean(n_links[:1200]) >= 0.97
        and not any(n_links[1200:])
    )


def test_dense_cluster_split_across_tiles_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    base_vectors = unit(rng.standard_normal((300, 32)))
    cluster = make_vectors_at_cosine(
        rng, np.repeat(base_vectors[:1], 150, axis=0), 0.95
    )
    chain = [base_vectors[1:2]]
    for _ in range(20):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.93))
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                cluster,
                *chain,
                np.repeat(cluster[:2], 30, axis=0),
                5 * base_vectors[2:9],
            ]
        )
    )
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = corpora.reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    ]
    assert (
        components(spark, vectors, EmbeddingDedup(recall=1 - 1e-7, tile_vectors=100))
        == expected
    )


def test_link_counts_for_uncentered_float32_vectors_are_independent_of_wave_size(spark):
    rng = np.random.default_rng(2)
    cluster = make_vectors_at_cosine(
        rng, np.repeat(unit(rng.standard_normal((1, 24))), 250, axis=0), 0.85
    )
    vectors = (
        np.vstack([cluster, make_vectors_at_cosine(rng, cluster[:60], 0.92)])
        .astype(np.float32)
        .astype(np.float64)
    )
    embeddings_df = corpora.make_df(
        spark, list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>"
    )
    n_links = (unit(vectors) @ unit(vectors).T >= 0.9).sum(axis=1) - 1
    for wave_layouts in (5, 1000):
        dedup = EmbeddingDedup(
            recall=1 - 1e-6, tile_vectors=200, wave_layouts=wave_layouts
        )
        assert collect_sorted_rows(
            dedup.components(embeddings_df), "vec_id", "n_links"
        ) == list(enumerate(n_links))


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
    ]
    rows += [(23, [1.0, 1.0, 0.0]), (24, [-1.0, -1.0]), (None, [1.0, 1.0])]
    embeddings_df = corpora.with_conflicting_columns(
        corpora.make_df(spark, rows, SCHEMA)
    )
    expected = [(n, 0, n, True) for n in (*range(12), 23, 24)] + [
        (n, 2, 20, n == 20) for n in (20, 21, 22)
    ]
    assert collect_sorted_rows(EmbeddingDedup().components(embeddings_df)) == sorted(
        expected
    )
    assert EmbeddingDedup().components(embeddings_df.limit(0)).collect() == []


def test_query_matches_expected_sql(spark, small_dir):
    query = queries.near_duplicate_embeddings
    assert_matches_sql(query(spark, small_dir), small_dir, get_expected_sql(query))
