"""Linear-time clique detection for dense clusters of near-duplicate vectors.

Angular distance satisfies the triangle inequality. Vectors within half the threshold angle of a
centroid are therefore within the threshold angle of each other and need no pairwise comparison.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skipcast.llm.buckets import BUCKET, COPIES, PARTNERS, BucketCollisions
from skipcast.llm.components import NODE, ROOT
from skipcast.llm.documents import ROW_COUNT, salted_join_groups
from skipcast.llm.expressions import let
from skipcast.operators.lookup import lookup
from skipcast.runtime.storage import materialize

# Well above the rounding error of a cosine, so a clique never includes a pair below the threshold.
_COSINE_MARGIN = 1e-9


def find_cliques(
    collisions: BucketCollisions, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Find disjoint cliques in oversized buckets, with pairwise cosine similarity >= ``threshold``.

    ``vectors`` must have ``node``, ``space``, ``vector`` and ``copies``. Returns one row per member
    with its ``node``, the clique's smallest node as ``root``, and the other members' total copies
    as ``partners``. Nodes that map to several distinct vectors are excluded.
    """
    ambiguous_nodes = vectors.groupBy(NODE).count().filter(F.col("count") > 1)
    candidates = _candidate_clusters(collisions.crowded()).join(
        ambiguous_nodes, NODE, "left_anti"
    )
    candidates = candidates.join(vectors, NODE)
    candidates = materialize(
        candidates.select(
            NODE, COPIES, "home", "space", _l2_normalize(F.col("vector")).alias("unit")
        )
    )
    cos_half_angle = math.sqrt(max(1 + threshold, 0) / 2) + _COSINE_MARGIN
    unit_vector = F.col("unit")
    centroid = F.col("centre")
    members = materialize(
        lookup(
            candidates,
            _compute_centroids(candidates),
            ["home", "space"],
            match_nulls=False,
            row_id=[NODE],
        )
        .filter(
            _dot(unit_vector, centroid)
            > cos_half_angle * F.sqrt(_dot(centroid, centroid))
        )
        .groupBy(NODE, COPIES)
        .agg(F.max(F.struct("offers", "home", "space")).alias("best"))
        .select(NODE, COPIES, "best.home", "best.space")
    )
    clique_stats = members.groupBy("home", "space").agg(
        F.min(NODE).alias(ROOT),
        F.sum(COPIES).alias("total"),
        F.count("*").alias(ROW_COUNT),
    )
    return lookup(
        members,
        clique_stats,
        ["home", "space"],
        match_nulls=False,
        row_id=[NODE],
        key_rows=ROW_COUNT,
    ).select(NODE, ROOT, (F.col("total") - F.col(COPIES)).alias(PARTNERS))


def _candidate_clusters(bucket_members: DataFrame) -> DataFrame:
    """Pair each ``node`` with its candidate clusters (``home``), at most one per bucket it is in.

    A node's initial cluster is its largest bucket. Each bucket's most common cluster becomes a
    candidate for all its members, which also covers the few nodes that the largest bucket missed.
    """
    initial_clusters = bucket_members.groupBy(NODE).agg(
        F.max(F.struct("nodes", BUCKET))[BUCKET].alias("home")
    )
    dominant_clusters = (
        bucket_members.join(initial_clusters, NODE)
        .groupBy(BUCKET, "home")
        .count()
        .groupBy(BUCKET)
        .agg(
            F.max(F.struct("count", "home"))["home"].alias("home"),
            F.sum("count").alias(ROW_COUNT),
        )
    )
    return (
        salted_join_groups(bucket_members, dominant_clusters, BUCKET, [NODE])
        .select(NODE, "home")
        .distinct()
    )


def _compute_centroids(candidates: DataFrame) -> DataFrame:
    """Return the sum (``centre``) and count (``offers``) of each cluster's candidate unit vectors."""
    return (
        candidates.select("home", "space", F.posexplode("unit").alias("axis", "value"))
        .groupBy("home", "space", "axis")
        .agg(F.sum("value").alias("value"), F.count("*").alias("offers"))
        .groupBy("home", "space", "offers")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "value")))["value"].alias(
                "centre"
            )
        )
    )


def _l2_normalize(vector: Column) -> Column:
    """Normalize a vector to unit length, rescaling it first so that squaring cannot overflow."""

    def divide(values: Column, divisor: Column) -> Column:
        return let(
            divisor, lambda scale: F.transform(values, lambda value: value / scale)
        )

    doubles = vector.cast("array<double>")
    scaled = divide(doubles, F.greatest(F.array_max(doubles), -F.array_min(doubles)))
    return let(scaled, lambda values: divide(values, F.sqrt(_dot(values, values))))


def _dot(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
