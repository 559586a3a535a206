"""Tests for cross-polytope LSH near-duplicate detection against exact cosine similarity."""

from __future__ import annotations

import numpy as np
import pytest

from skipcast.llm.buckets import BucketCollisions
from skipcast.llm.embedding_cliques import find_cliques
from skipcast.llm.embedding_dedup import CrossPolytopeLSH, embedding_components
from tests.llm.support import (
    to_sorted_tuples,
    components,
    table,
    with_conflicting_columns,
)
from tests.support import force_large_data_strategies

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def random_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, return a random unit vector with exactly the given cosine similarity."""
    noise = rng.normal(size=vectors.shape)
    noise -= (noise * vectors).sum(axis=1, keepdims=True) * vectors
    return cosine * vectors + np.sqrt(1 - cosine**2) * normalize_vectors(noise)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("dimensions", [10, 64, 300])
def test_collision_rate_is_high_for_similar_and_low_for_orthogonal_pairs(dimensions):
    rng = np.random.default_rng(5)
    lsh = CrossPolytopeLSH()
    vectors = normalize_vectors(rng.normal(size=(1000, dimensions)))
    base_buckets = lsh.buckets(vectors)[:, :, None]

    def compute_collision_rate(cosine: float) -> float:
        other_buckets = lsh.buckets(random_vectors_at_cosine(vectors, cosine, rng))[
            :, None, :
        ]
        return (base_buckets == other_buckets).any(axis=(1, 2)).mean()

    assert compute_collision_rate(0.98) >= 0.998
    assert compute_collision_rate(0.0) <= 0.002


@pytest.mark.parametrize("piece_rows", [1024, 8])
def test_degrees_and_components_match_brute_force(spark, piece_rows):
    rng = np.random.default_rng(6)
    base = normalize_vectors(rng.normal(size=(40, 48)))
    cluster = random_vectors_at_cosine(np.repeat(base[:1], 50, axis=0), 0.99, rng)
    above_threshold = random_vectors_at_cosine(base, 0.981, rng)
    below_threshold = random_vectors_at_cosine(base, 0.979, rng)
    vectors = np.concatenate(
        [
            base,
            cluster,
            above_threshold,
            below_threshold,
            base[:5],
            3 * base[:5],
            cluster[:4],
        ]
    )
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98
    ) & np.equal.outer(labels, labels)
    roots = components(range(len(vectors)), np.argwhere(adjacency).tolist())

    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True)
    result_df = embedding_components(
        table(spark, rows, SCHEMA), within="label", piece_rows=piece_rows
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (node, adjacency[node].sum() - 1, root, root == node)
        for node, root in roots.items()
    ]


def test_dense_clusters_and_border_points_match_brute_force(spark):
    rng = np.random.default_rng(7)
    first_centre = normalize_vectors(rng.normal(size=(1, 32)))
    centres = np.concatenate(
        [first_centre, random_vectors_at_cosine(first_centre, 0.982, rng)]
    )
    counts_and_cosines = [(40, 0.999), (10, 0.9951), (10, 0.9949), (10, 0.985)]
    vectors = np.concatenate(
        [
            random_vectors_at_cosine(centres.repeat(n, axis=0), c, rng)
            for n, c in counts_and_cosines
        ]
    )
    vectors = np.concatenate([vectors, vectors[::9]])
    adjacency = vectors @ vectors.T >= 0.98
    roots = components(range(len(vectors)), np.argwhere(adjacency).tolist())

    scaled = vectors * rng.choice([1e-300, 1.0, 1.0, 1e300], size=(len(vectors), 1))
    rows = [(node, vector, 0) for node, vector in enumerate(scaled.tolist())]
    with force_large_data_strategies(spark):
        actual = embedding_components(
            table(spark, rows, SCHEMA), piece_rows=16
        ).collect()
    assert sorted(map(tuple, actual)) == [
        (node, adjacency[node].sum() - 1, root, root == node)
        for node, root in roots.items()
    ]


def test_clique_contains_only_vectors_near_its_centre(spark):
    rng = np.random.default_rng(8)
    centre = normalize_vectors(rng.normal(size=(1, 32))).repeat(30, axis=0)
    cluster = random_vectors_at_cosine(centre, 0.999, rng)
    border_points = random_vectors_at_cosine(centre[:3], 0.99, rng)
    # Node 0 is not in the largest bucket, and two different vectors share node ID 29.
    rows = [
        (node, 0, vector, 2, [1, 2][not node :])
        for node, vector in enumerate(cluster.tolist())
    ]
    rows += [
        (node, 0, vector, 1, [1])
        for node, vector in enumerate(border_points.tolist(), 29)
    ]
    schema = "node bigint, space int, vector array<double>, copies bigint, buckets array<bigint>"
    vectors_df = table(spark, rows, schema)
    cliques_df = find_cliques(
        BucketCollisions.among(vectors_df, piece_rows=8), vectors_df, threshold=0.98
    )
    assert sorted(map(tuple, cliques_df.collect())) == [
        (node, 0, 2 * 28) for node in range(29)
    ]


def test_invalid_vectors_have_no_matches(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, inf],
        [-inf, 1.0],
    ]
    unmatched_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(2 * invalid_vectors)
    ]
    unmatched_rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
    ]
    unmatched_rows += [(None, [1.0, 2.0], 1)]
    duplicate_rows = [
        (30, [1e300, 2e300], 1),
        (31, [1e-300, 2e-300], 1),
        *2 * [(32, [1.0, 2.0], 1)],
    ]
    vectors_df = with_conflicting_columns(
        table(spark, unmatched_rows + duplicate_rows, SCHEMA)
    )
    assert to_sorted_tuples(
        embedding_components(vectors_df, within="label").collect()
    ) == to_sorted_tuples(
        [(row[0], 0, row[0], True) for row in unmatched_rows]
        + [(row[0], 3, 30, row[0] == 30) for row in duplicate_rows]
    )
