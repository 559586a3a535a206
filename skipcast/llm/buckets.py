"""Skew-tolerant verification of candidate pairs that hash to the same bucket.

Candidates are found using ids only; vectors or shingles are then fetched for the colliding nodes.
An oversized bucket is split into blocks, and a task compares one block with itself or with one
other block. Such a pair of blocks is a *tile*. Pairs are never shuffled: each task emits one row
per linked node, which is enough to find connected components and count edges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skipcast.llm.components import NODE, ROOT, local_components, merge_roots
from skipcast.operators.lookup import lookup
from skipcast.runtime.storage import materialize, materialize_with_metrics

BUCKET = "bucket"
BUCKETS = "buckets"
COPIES = "copies"
PARTNERS = "partners"

BLOCK_ROWS = 1024

# Returns a boolean matrix marking the near-duplicate row pairs of two batches.
SimilarityFn = Callable[[pa.RecordBatch, pa.RecordBatch], np.ndarray]
# Adds the columns needed for comparison to a DataFrame with a ``node`` column.
FetchFn = Callable[[DataFrame], DataFrame]

_TILE_KEY = (BUCKET, "left_piece", "right_piece")
_BOTH, _LEFT, _RIGHT = range(3)
_MAX_BUFFERED_PAIRS = 250_000


@dataclass(frozen=True)
class BucketCollisions:
    """The ``members`` of all buckets that contain more than one node.

    Each row has a ``bucket``, a ``node``, and the bucket's node count (``nodes``) and block count
    (``pieces``).
    """

    members: DataFrame
    is_crowded: bool

    @classmethod
    def among(
        cls,
        nodes: DataFrame,
        piece_rows: int = BLOCK_ROWS,
        weight: Column | None = None,
    ) -> BucketCollisions:
        """Find collisions by joining ``nodes`` on their exploded ``buckets`` arrays.

        Buckets with identical members are deduplicated, keeping the smallest key. A large node can
        count as ``weight`` rows towards the block size, ``piece_rows``.
        """
        weight = F.lit(1) if weight is None else weight
        entries = nodes.select(
            NODE, weight.alias("weight"), F.explode(BUCKETS).alias(BUCKET)
        )
        candidate_buckets = (
            entries.groupBy(BUCKET)
            .agg(
                F.count("*").alias("nodes"),
                F.ceil(F.sum("weight") / piece_rows).alias("pieces"),
                F.bit_xor(F.xxhash64(NODE)).alias("membership"),
            )
            .filter(F.col("nodes") > 1)
            .groupBy("membership", "nodes", "pieces")
            .agg(F.min(BUCKET).alias(BUCKET))
            .select(BUCKET, "nodes", "pieces")
        )
        members = lookup(
            entries.drop("weight"),
            candidate_buckets,
            [BUCKET],
            how="inner",
            match_nulls=False,
            row_id=[NODE],
        )
        materialized, metrics = materialize_with_metrics(
            members, pieces=F.zeroifnull(F.max("pieces"))
        )
        return cls(materialized, metrics["pieces"] > 1)

    def crowded(self) -> DataFrame:
        """Return the members of oversized buckets, which span more than one block."""
        return self.members.filter(F.col("pieces") > 1)

    def links(
        self, fetch: FetchFn, similar: SimilarityFn, cliques: DataFrame | None = None
    ) -> DataFrame:
        """Compare all pairs of members within each bucket.

        Returns rows of ``node``, a reachable ``root``, and a neighbour count, ``partners``. Summing
        the counts per node gives its degree, with neighbours weighted by ``copies`` if fetched.

        ``cliques`` optionally assigns a shared ``root`` to nodes whose mutual edges are already
        known; ``similar`` must reject those pairs. The largest clique in an oversized bucket is
        compared only with the remaining members.
        """
        own_block = F.col("own")
        other_block = F.col("other")
        assignments = self.members.select(
            NODE, BUCKET, _block_id("pieces").alias("own"), "pieces"
        )
        if cliques is not None:
            assignments = assignments.filter(F.col("pieces") == 1).union(
                self._outsiders_first(cliques)
            )
        tiles = assignments.withColumn("other", _explode_block_ids("pieces")).select(
            *_tile_columns(
                F.least(own_block, other_block), F.greatest(own_block, other_block)
            ),
            F.when(own_block == other_block, _BOTH)
            .when(own_block < other_block, _LEFT)
            .otherwise(_RIGHT)
            .alias("side"),
        )
        return _compare_tiles(fetch(tiles), similar)

    def components(self, fetch: FetchFn, similar: SimilarityFn) -> DataFrame:
        """Label each linked ``node`` with the smallest node reachable by verified edges (``root``).

        The result equals an all-pairs comparison within each bucket, but a large cluster of
        near-duplicates takes linear time. Each bucket splits the cluster differently, so
        within-block comparisons already connect it, and only the members outside it need to be
        compared with the rest.
        """
        own_block = _block_id("pieces")
        diagonal_tiles = self.members.select(
            *_tile_columns(own_block, own_block), F.lit(_BOTH).alias("side")
        )
        roots = merge_roots(_compare_tiles(fetch(diagonal_tiles), similar))
        if not self.is_crowded:
            return roots
        roots = materialize(roots)
        additional_roots = _compare_tiles(fetch(self._outsider_tiles(roots)), similar)
        return merge_roots(roots.union(additional_roots.select(NODE, ROOT)))

    def _outsiders_first(self, cliques: DataFrame) -> DataFrame:
        """Assign members of oversized buckets to blocks, placing the largest clique last.

        ``own`` is the member's block and ``pieces`` is the number of leading blocks to compare it
        with, so the blocks of the largest clique are never compared with each other.
        """
        is_outside = F.col("is_outside")
        outside_blocks = F.col("outside")
        own_block = F.when(is_outside, _block_id("outside")).otherwise(
            outside_blocks + _block_id("inside")
        )
        blocks_to_compare = F.when(
            is_outside, outside_blocks + F.col("inside")
        ).otherwise(outside_blocks)
        members = self._divided(cliques)
        return members.select(
            NODE, BUCKET, own_block.alias("own"), blocks_to_compare.alias("pieces")
        )

    def _outsider_tiles(self, roots: DataFrame) -> DataFrame:
        """Pair the members outside an oversized bucket's largest component with all its members."""
        members = self._divided(roots)
        outside_members = members.filter("is_outside").select(
            *_tile_columns(_block_id("outside"), _explode_block_ids("pieces")),
            F.lit(_LEFT).alias("side"),
        )
        all_members = members.select(
            *_tile_columns(_explode_block_ids("outside"), _block_id("pieces")),
            F.lit(_RIGHT),
        )
        return outside_members.union(all_members)

    def _divided(self, groups: DataFrame) -> DataFrame:
        """Return the members of oversized buckets that span more than one ``root`` in ``groups``.

        Adds ``is_outside``, which flags members outside the bucket's largest group, and the block
        counts for the members ``outside`` and ``inside`` that group.
        """
        oversized = self.crowded().join(groups.select(NODE, ROOT), NODE, "left")
        oversized = materialize(oversized.withColumn(ROOT, F.coalesce(ROOT, NODE)))
        inside_fraction = F.max("count") / F.sum("count")
        mixed_buckets = (
            oversized.groupBy(BUCKET, "pieces", ROOT)
            .count()
            .groupBy(BUCKET)
            .agg(
                F.max_by(ROOT, "count").alias("largest"),
                F.ceil(F.max("pieces") * (1 - inside_fraction)).alias("outside"),
                F.ceil(F.max("pieces") * inside_fraction).alias("inside"),
            )
            .filter(F.col("outside") > 0)
        )
        members = lookup(
            oversized,
            mixed_buckets,
            [BUCKET],
            how="inner",
            match_nulls=False,
            row_id=[NODE],
        )
        return members.withColumn("is_outside", F.col(ROOT) != F.col("largest"))


def _block_id(count_col: str) -> Column:
    return F.pmod(F.xxhash64(BUCKET, NODE), F.col(count_col))


def _explode_block_ids(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count_col) - 1))


def _tile_columns(left: Column, right: Column) -> list[Column]:
    return [
        F.col(NODE),
        F.col(BUCKET),
        left.alias(_TILE_KEY[1]),
        right.alias(_TILE_KEY[2]),
    ]


def _compare_tiles(tiles: DataFrame, similar: SimilarityFn) -> DataFrame:
    if COPIES not in tiles.columns:
        tiles = tiles.withColumn(COPIES, F.lit(1))
    sorted_tiles = tiles.repartition(*_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "side"
    )
    schema = f"{NODE} bigint, {ROOT} bigint, {PARTNERS} bigint"
    return sorted_tiles.mapInArrow(partial(_link_tiles, similar=similar), schema)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_fragments() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = np.column_stack([batch[name].to_numpy() for name in _TILE_KEY])
            boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, stop in pairwise([0, *boundaries.tolist(), len(keys)]):
                yield keys[start].tolist(), batch.slice(start, stop - start)

    for _, group in groupby(iter_fragments(), key=lambda fragment: fragment[0]):
        parts = [rows for _, rows in group]
        yield parts[0] if len(parts) == 1 else pa.concat_batches(parts)


def _find_similar_pairs(tile: pa.RecordBatch, similar: SimilarityFn) -> np.ndarray:
    """Return similar pairs as a 4 x N array: left nodes, right nodes, left copies, right copies."""
    sides = tile["side"].to_numpy()
    if sides[0] == _BOTH:
        left = right = tile
    else:
        right_start = int(np.searchsorted(sides, _RIGHT))
        left = tile.slice(0, right_start)
        right = tile.slice(right_start)
    if not len(left) or not len(right):
        return np.empty((4, 0), np.int64)
    left_nodes = left[NODE].to_numpy()
    right_nodes = right[NODE].to_numpy()
    pair_mask = (np.less if left is right else np.not_equal).outer(
        left_nodes, right_nodes
    )
    left_idx, right_idx = np.nonzero(similar(left, right) & pair_mask)
    copies = left[COPIES].to_numpy()[left_idx], right[COPIES].to_numpy()[right_idx]
    return np.stack([left_nodes[left_idx], right_nodes[right_idx], *copies])


def _link_tiles(
    batches: Iterator[pa.RecordBatch], similar: SimilarityFn
) -> Iterator[pa.RecordBatch]:
    def aggregate_pairs(pairs: list[np.ndarray]) -> pa.RecordBatch:
        left, right, left_copies, right_copies = np.concatenate(pairs, axis=1)
        nodes, roots = local_components(left, right)
        degrees = np.zeros(len(nodes), np.int64)
        np.add.at(degrees, np.searchsorted(nodes, left), right_copies)
        np.add.at(degrees, np.searchsorted(nodes, right), left_copies)
        return pa.record_batch([nodes, roots, degrees], names=[NODE, ROOT, PARTNERS])

    buffer, num_pairs = [], 0
    for tile in _rebatch_by_tile(batches):
        pairs = _find_similar_pairs(tile, similar)
        if pairs.size:
            buffer.append(pairs)
            num_pairs += pairs.shape[1]
        if num_pairs > _MAX_BUFFERED_PAIRS:
            yield aggregate_pairs(buffer)
            buffer, num_pairs = [], 0
    if buffer:
        yield aggregate_pairs(buffer)
