"""Near-duplicate detection for embeddings using cross-polytope LSH.

Three rounds of random sign flips and a fast Hadamard transform approximate a random rotation. Each
rotated vector is hashed to its nearest signed axis. Multiprobe also assigns it to the next closest
buckets. See Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skipcast.llm.arrays import to_list_array, odd_multipliers, intersection_sizes
from skipcast.llm.buckets import (
    BUCKET,
    BUCKETS,
    COPIES,
    PARTNERS,
    BLOCK_ROWS,
    BucketCollisions,
)
from skipcast.llm.components import NODE, ROOT, connected_components
from skipcast.llm.embedding_cliques import find_cliques
from skipcast.operators.lookup import lookup
from skipcast.runtime.storage import materialize, stage

_ROTATION_ROUNDS = 3
# Pad shorter vectors to this dimension so that a hash still has many possible values.
_MIN_AXES = 64
# Maximum number of rotated vector components that a task holds in memory at once.
_COMPONENTS_PER_BATCH = 500_000
_DIGEST = ("digest_a", "digest_b")


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """An LSH family with ``tables`` tables, ``hashes`` hashes per key and ``probes`` per table.

    The defaults miss fewer than 0.1% of pairs at cosine similarity 0.98. Each additional hash makes
    buckets over 100 times smaller; lower thresholds need more tables or probes.
    """

    tables: int = 6
    hashes: int = 3
    probes: int = 4
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.tables, self.hashes) < 1 or not 1 <= self.probes <= 2**self.hashes:
            raise ValueError(
                "Need tables >= 1, hashes >= 1 and 1 <= probes <= 2 ** hashes"
            )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return ``tables * probes`` bucket keys for each row of a matrix of unit vectors."""
        padded_dim = max(1 << (vectors.shape[1] - 1).bit_length(), _MIN_AXES)
        shape = (_ROTATION_ROUNDS, padded_dim, self.tables * self.hashes, 1)
        signs = np.random.RandomState(self.seed).choice(np.float32([-1, 1]), shape)
        batch_size = max(_COMPONENTS_PER_BATCH // signs[0].size, 1)
        batches = [
            vectors[start : start + batch_size]
            for start in range(0, len(vectors), batch_size)
        ]
        return np.concatenate([self._probe(_rotate(batch, signs)) for batch in batches])

    def _probe(self, rotated: np.ndarray) -> np.ndarray:
        """Return keys for the lowest-cost combinations of nearest and second-nearest axes."""
        rotated = rotated.reshape(len(rotated), self.tables, self.hashes, -1)
        nearest_axes = np.argpartition(-np.abs(rotated), (0, 1))[..., :2]
        values = np.take_along_axis(rotated, nearest_axes, axis=-1)
        vertices = (2 * nearest_axes + (values < 0) + 1).astype(np.uint64)
        combinations = np.array(list(product((0, 1), repeat=self.hashes)))
        squared_gaps = (np.abs(values[..., 0]) - np.abs(values[..., 1])) ** 2
        costs = (squared_gaps[..., None, :] * combinations).sum(axis=-1)
        multipliers = odd_multipliers(self.tables * self.hashes, self.seed).reshape(
            self.tables, 1, -1
        )
        keys = (vertices[:, :, np.arange(self.hashes), combinations] * multipliers).sum(
            axis=-1
        )
        best_probes = np.argsort(costs, kind="stable")[..., : self.probes]
        return (
            np.take_along_axis(keys, best_probes, axis=-1)
            .reshape(len(rotated), -1)
            .view(np.int64)
        )


def embedding_components(
    vectors: DataFrame,
    *,
    threshold: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    within: str | None = None,
    family: CrossPolytopeLSH | None = None,
    piece_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster near-duplicates, returning each row's id, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if they share a bucket and their cosine similarity, in double precision, is
    at least ``threshold``. If ``within`` is set, that column must also be equal and non-null.
    ``n_links`` is the row's degree, ``component_id`` is the smallest id in its connected component,
    and ``kept`` is true for rows with that id.

    A row has no links if its id is null, or if its vector is null, empty, zero or contains a null
    or non-finite element. Vectors of different dimensions are never linked. Duplicate rows are
    linked to each other, and distinct vectors with the same id share their links. Identical vectors
    are deduplicated before hashing and comparison, and dense clusters of near-duplicates are
    verified against their centroid.
    """
    family = family or CrossPolytopeLSH()
    vector_id = F.col(id_column).cast("bigint")
    vector = F.col(vector_column)
    group_key = F.col(within) if within else F.lit(0)
    is_valid = vector_id.isNotNull() & group_key.isNotNull() & _is_valid_vector(vector)
    hashed_vectors = vectors.select(
        vector_id.alias("id"),
        vector.alias("vector"),
        F.when(is_valid, F.xxhash64(group_key, F.array_size(vector))).alias("space"),
    ).withColumns(
        {name: F.xxhash64(F.lit(name), "space", "vector") for name in _DIGEST}
    )

    distinct_vectors = (
        hashed_vectors.filter(F.isnotnull("space"))
        .groupBy(*_DIGEST, "space", "vector")
        .agg(F.min("id").alias(NODE), F.count("*").alias(COPIES))
    )
    distinct_vectors = stage(
        distinct_vectors.withColumn(BUCKETS, _lsh_buckets(family)), "distinct-vectors"
    )
    collisions = BucketCollisions.among(distinct_vectors, piece_rows)
    cliques, candidates = None, distinct_vectors.withColumn("clique", F.col(NODE))
    if collisions.is_crowded:
        cliques = materialize(find_cliques(collisions, distinct_vectors, threshold))
        candidates = distinct_vectors.join(cliques.drop(PARTNERS), NODE, "left")
        candidates = candidates.withColumn("clique", F.coalesce(ROOT, NODE)).drop(ROOT)

    def fetch_vectors(tiles: DataFrame) -> DataFrame:
        earlier_buckets = F.filter(BUCKETS, lambda key: key < F.col(BUCKET))
        joined = tiles.join(candidates.drop(*_DIGEST), NODE)
        return joined.filter(F.array_contains(BUCKETS, F.col(BUCKET))).withColumn(
            BUCKETS, earlier_buckets
        )

    verify_pairs = partial(_verify_candidate_pairs, threshold=threshold)
    links = materialize(collisions.links(fetch_vectors, verify_pairs, cliques))
    if cliques is not None:
        links = links.union(cliques)
    degrees = links.groupBy(NODE).agg(F.sum(PARTNERS).alias(PARTNERS))
    linked_nodes = degrees.join(connected_components(links.select(NODE, ROOT)), NODE)
    assignments = distinct_vectors.join(linked_nodes, NODE, "left").select(
        *_DIGEST,
        (F.zeroifnull(PARTNERS) + F.col(COPIES) - 1).alias("n_links"),
        F.coalesce(ROOT, NODE).alias(ROOT),
    )
    digests = materialize(hashed_vectors.select("id", *_DIGEST))
    assignments = assignments.filter(F.col("n_links") > 0)
    result = lookup(digests, assignments, _DIGEST, match_nulls=False, row_id=["id"])
    component_id = F.coalesce(ROOT, "id")
    return result.select(
        F.col("id").alias(id_column),
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _is_valid_vector(vector: Column) -> Column:
    # Spark orders NaN above infinity, so checking the maximum also rejects NaN.
    min_value = F.array_min(vector)
    max_value = F.array_max(vector)
    is_finite = (min_value > float("-inf")) & (max_value < float("inf"))
    return (
        is_finite & ((min_value != 0) | (max_value != 0)) & ~F.exists(vector, F.isnull)
    )


def _lsh_buckets(family: CrossPolytopeLSH) -> Column:
    @F.arrow_udf("array<bigint>")
    def cross_polytope_buckets(vectors: pa.Array, spaces: pa.Array) -> pa.Array:
        keys = np.empty((len(vectors), family.tables * family.probes), np.int64)
        lengths = vectors.value_lengths().to_numpy()
        for length in np.unique(lengths):
            mask = lengths == length
            keys[mask] = family.buckets(_normalize_rows(vectors.filter(mask)))
        keys ^= spaces.to_numpy()[:, None]
        return to_list_array(keys.ravel(), np.full(len(keys), keys.shape[1]))

    return cross_polytope_buckets("vector", "space")


def _normalize_rows(vectors: pa.ListArray) -> np.ndarray:
    matrix = _scale_rows(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _scale_rows(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to float64, scaled exactly so that squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Apply all pseudo-random rotations, returning an array indexed by (vector, rotation, axis)."""
    _, padded_dim, num_rotations, _ = signs.shape
    values = np.zeros((padded_dim, num_rotations, len(vectors)), np.float32)
    values[: vectors.shape[1]] = vectors.T[:, None, :]
    for sign_flips in signs:
        values *= sign_flips
        for level in range(padded_dim.bit_length() - 1):
            halves = values.reshape(1 << level, 2, -1)
            halves[:, 0], halves[:, 1] = (
                halves[:, 0] + halves[:, 1],
                halves[:, 0] - halves[:, 1],
            )
    return values.transpose(2, 1, 0)


def _verify_candidate_pairs(
    left: pa.RecordBatch, right: pa.RecordBatch, threshold: float
) -> np.ndarray:
    """Return a boolean matrix of the pairs with cosine similarity of at least ``threshold``.

    Pairs in the same clique or sharing an earlier bucket are excluded to avoid double counting.
    """
    left_matrix = _scale_rows(left["vector"])
    right_matrix = _scale_rows(right["vector"])
    norms = np.sqrt(
        np.outer(
            (left_matrix * left_matrix).sum(axis=1),
            (right_matrix * right_matrix).sum(axis=1),
        )
    )
    is_linked = left_matrix @ right_matrix.T / norms >= threshold
    is_linked &= np.equal.outer(left["space"].to_numpy(), right["space"].to_numpy())
    is_linked &= np.not_equal.outer(
        left["clique"].to_numpy(), right["clique"].to_numpy()
    )
    if is_linked.any():
        is_linked &= intersection_sizes(left[BUCKETS], right[BUCKETS]) == 0
    return is_linked
