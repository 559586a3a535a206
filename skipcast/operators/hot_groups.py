"""Skew detection: find the hot groups that are too large for a single task.

A small, deterministic sample identifies the hot groups and their segment boundaries. The sample
only affects partitioning; every row is still processed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skipcast.functions.keys import seeded_uniform
from skipcast.runtime import limits
from skipcast.runtime.storage import materialize

NUM_SEGMENTS = "_pieces"
BOUNDARIES = "_cuts"

# Segments are smaller than the group size limit, so a task that gets several is not a straggler.
_SEGMENTS_PER_LIMIT = 8
_SAMPLES_PER_SEGMENT = 16
# Distinct from all split seeds, so sampling an existing sample or fold is still uniform.
_SEED = -1
# Twice the segment count of a table whose rows all belong to hot groups.
_MAX_SEGMENTS = 2 * _SEGMENTS_PER_LIMIT * limits.MAX_HOT_GROUPS


@dataclass(frozen=True)
class HotGroups:
    """One row per hot group, plus the sum and maximum of their ``NUM_SEGMENTS``.

    ``covers`` is a predicate matching every row of a hot group. It compares key hashes, so it runs
    at scan time without a join. On a hash collision it also matches all rows of a regular group.
    """

    rows: DataFrame
    covers: Column
    all_pieces: int
    most_pieces: int

    @classmethod
    def among(cls, groups: DataFrame, keys: Sequence[str]) -> HotGroups | None:
        """Return the groups whose segment count exceeds the limit, or None if there are none.

        The limit scales with the table, so at most about ``MAX_HOT_GROUPS`` rows are collected.
        """
        hot_df = materialize(groups.filter(F.col(NUM_SEGMENTS) > _SEGMENTS_PER_LIMIT))
        key_hash = F.xxhash64(*keys)
        collected = hot_df.select(key_hash, NUM_SEGMENTS).collect()
        if not collected:
            return None
        hashes, segment_counts = zip(*collected, strict=True)
        return cls(
            hot_df, key_hash.isin(*hashes), sum(segment_counts), max(segment_counts)
        )

    @classmethod
    def counted(
        cls,
        groups: DataFrame,
        keys: Sequence[str],
        size_col: str,
        table_rows: int | None = None,
    ) -> HotGroups | None:
        """Find hot groups from the precomputed row counts in ``size_col``. See ``among``."""
        if table_rows is None:
            table_rows = groups.agg(F.zeroifnull(F.sum(size_col))).first()[0]
        sampling = Sampling.of(groups, keys, table_rows)
        if sampling is None:
            return None
        num_segments = F.ceil(F.col(size_col) / sampling.piece_rows).alias(NUM_SEGMENTS)
        return cls.among(groups.select(*keys, num_segments), keys)

    def for_join(self, segment_df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a table with at most one entry per segment.

        Segments grow in size rather than in number, so the bound checked here holds at any scale.
        """
        return (
            F.broadcast(segment_df) if self.all_pieces <= _MAX_SEGMENTS else segment_df
        )


@dataclass(frozen=True)
class Sampling:
    """Sampling plan for a table: ``per_piece`` samples represent a segment of ``piece_rows``."""

    is_sampled: Column
    per_piece: int
    piece_rows: int

    @classmethod
    def of(
        cls, rows: DataFrame, row_id: Sequence[str], table_rows: int | None = None
    ) -> Sampling | None:
        """Sample by the hash of ``row_id``; return None if the table is too small for hot groups.

        Triggers a count unless ``table_rows`` is provided.
        """
        table_rows = rows.count() if table_rows is None else table_rows
        limit = limits.group_rows(rows.sparkSession, table_rows)
        if table_rows <= limit:
            return None
        segment_rows = max(limit // _SEGMENTS_PER_LIMIT, 1)
        samples = min(_SAMPLES_PER_SEGMENT, segment_rows)
        return cls(
            seeded_uniform(_SEED, *row_id) < samples / segment_rows,
            samples,
            segment_rows,
        )

    def hot_keys(self, rows: DataFrame, keys: Sequence[str]) -> HotGroups | None:
        """Return the hot groups with the number of segments to split each one into."""
        num_segments = F.ceil(F.count("*") / self.per_piece).alias(NUM_SEGMENTS)
        return HotGroups.among(
            rows.filter(self.is_sampled).groupBy(*keys).agg(num_segments), keys
        )

    def hot_ranges(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> HotGroups | None:
        """Return the hot groups with their segment ``BOUNDARIES`` as ascending sort keys."""
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        ranges = (
            rows.filter(self.is_sampled)
            .withColumn("_place", row_number)
            .filter(F.col("_place") % self.per_piece == 0)
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_list(F.struct(*order))).alias(BOUNDARIES))
            .withColumn(NUM_SEGMENTS, F.size(BOUNDARIES) + 1)
        )
        return HotGroups.among(ranges, keys)
