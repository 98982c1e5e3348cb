"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np

from shelfline.llm.vectors.dedup import (
    drop_near_duplicate_vectors,
    find_near_duplicate_vectors,
)
from tests.llm.support import documents, smallest_linked
from tests.support import assert_same_rows, rows_of

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_rows(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(rng, vectors, cosines):
    """Rotate unit vectors in random directions so each has the given cosine similarity to its original."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def brute_force_adjacency_matrix(vectors):
    return (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(1)
    originals = normalize_rows(rng.standard_normal((2000, 64)))
    vectors = np.vstack(
        [
            originals,
            rotate_vectors(
                rng, originals, np.where(np.arange(2000) % 4, 0.9001, 0.8999)
            ),
        ]
    )
    result_df = find_near_duplicate_vectors(
        documents(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    )
    n_links = np.array(sorted(rows_of(result_df, "vec_id", "n_links")))[:, 1]
    expected = brute_force_adjacency_matrix(vectors).sum(axis=1)
    assert (n_links <= expected).all() and n_links.sum() >= 0.97 * expected.sum()


def test_handles_dense_clusters_loose_clusters_and_edge_case_rows(spark):
    rng = np.random.default_rng(2)
    centres = normalize_rows(rng.standard_normal((300, 16)))
    dense, loose = (
        np.repeat(centres[[index]], size, axis=0) for index, size in ((0, 400), (1, 60))
    )
    dense_cosines = np.concatenate(
        [np.ones(100), rng.uniform(0.995, 1, 280), rng.uniform(0.85, 0.97, 20)]
    )
    vectors = rng.permutation(
        np.vstack(
            [
                centres,
                rotate_vectors(rng, dense, dense_cosines),
                rotate_vectors(rng, loose, np.full(60, 0.95)),
            ]
        )
    )
    adjacency = brute_force_adjacency_matrix(vectors)
    components = smallest_linked(range(len(vectors)), np.argwhere(adjacency).tolist())
    expected = [
        (vec_id, int(adjacency[vec_id].sum()), component, vec_id == component)
        for vec_id, component in components.items()
    ]

    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        [0.0] * 16,
        *(
            [invalid_value] + [1.0] * 15
            for invalid_value in (None, math.nan, -math.inf) * 2
        ),
    ]
    other_dimension_rows = [
        (-1, [1e300, 1e300]),
        (-2, [1e-300, 1e-300]),
        (-3, [1.0, 1.0, 0.0]),
    ]
    rows = [
        *enumerate(vectors.tolist() + invalid_vectors),
        *other_dimension_rows,
        other_dimension_rows[0],
        (-1, None),
        (None, [1.0, 1.0]),
    ]
    expected += [
        (vec_id, 0, vec_id, True)
        for vec_id in (
            *range(len(vectors), len(vectors) + len(invalid_vectors)),
            -3,
            None,
        )
    ]
    expected += [(-1, 1, -2, False), (-2, 1, -2, True)]
    result_df = find_near_duplicate_vectors(
        documents(spark, rows, VECTOR_SCHEMA), recall=1.0, max_block_rows=40
    )
    assert_same_rows(rows_of(result_df), expected)


def test_keeps_one_representative_per_cluster_and_preserves_columns(spark):
    vectors_df = documents(
        spark, [(3, [1.0, 0.1]), (2, [2.0, 0.0]), (1, [0.0, 1.0])], VECTOR_SCHEMA
    )
    assert sorted(
        rows_of(drop_near_duplicate_vectors(vectors_df), "vec_id", "kept")
    ) == [(1, "extra"), (2, "extra")]


def test_handles_empty_input(spark):
    assert find_near_duplicate_vectors(documents(spark, [], VECTOR_SCHEMA)).isEmpty()
