"""Skew-aware window functions over groups of any size.

A standard window sends an entire group to one task, which fails when one account holds a third of
the log. ``OrderedGroups`` isolates these hot groups, splits them into contiguous segments and
runs the window on each. State needed from other segments (a running total, the last value, ...)
is aggregated into one *carry* row per segment and joined back, so the results match those of a
standard window. All other groups just use a standard window.

A task buffers its rows once per sort order, so the partition count scales with the table instead
of being fixed at the session's number of shuffle partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skipcast.operators.hot_groups import BOUNDARIES, NUM_SEGMENTS, HotGroups, Sampling
from skipcast.operators.lookup import join_on
from skipcast.operators.scans import SEGMENT, Scan, SegmentedScan, Step
from skipcast.runtime import limits
from skipcast.runtime.storage import materialize, materialize_with_metrics, stage

_SORT_KEY = "_sort_key"
_GLOBAL_KEY = "_whole_table"


@dataclass(frozen=True)
class _GroupSubset:
    """The rows of a subset of groups, along with any hot groups in that subset.

    ``moving_rows`` is the estimated number of rows that regrouping has to reshuffle.
    """

    rows: DataFrame
    hot: HotGroups | None = None
    moving_rows: int = 0


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``, which must have no ties."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    parts: Sequence[_GroupSubset]
    sampling: Sampling | None = None
    table_rows: int = 0

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_id: Sequence[str] | None = None,
        table_rows: int | None = None,
        sizes: DataFrame | None = None,
    ) -> OrderedGroups:
        """Detect hot groups and compute their segment boundaries.

        ``row_id`` may name columns that identify a row more cheaply than ``order`` does.
        ``table_rows`` is the row count, if known. If ``sizes`` also provides per-group counts in a
        ``rows`` column, hot groups are staged in one pass, so later steps need not scan the rest.
        """
        table_rows = rows.count() if table_rows is None else table_rows
        sampling = Sampling.of(rows, row_id or [*keys, *order], table_rows)
        regular_rows, hot_parts = rows, []
        if sampling and sizes is not None:
            if oversized := HotGroups.counted(sizes, keys, "rows", table_rows):
                staged = stage(rows.filter(oversized.covers), "hot-groups")
                hot = sampling.hot_ranges(staged, keys, order)
                regular_rows = rows.filter(~oversized.covers)
                hot_parts = [
                    _GroupSubset(
                        staged, hot, oversized.all_pieces * sampling.piece_rows
                    )
                ]
        elif sampling and (hot := sampling.hot_ranges(rows, keys, order)):
            regular_rows = rows.filter(~hot.covers)
            hot_parts = [
                _GroupSubset(
                    rows.filter(hot.covers), hot, hot.all_pieces * sampling.piece_rows
                )
            ]
        parts = [
            _GroupSubset(_repartition_by_keys(regular_rows, keys, table_rows)),
            *hot_parts,
        ]
        return cls(tuple(keys), tuple(order), parts, sampling, table_rows)

    @property
    def rows(self) -> DataFrame:
        """All rows, with the columns added so far."""
        return reduce(DataFrame.unionByName, (part.rows for part in self.parts))

    def with_columns(self, *steps: Step) -> OrderedGroups:
        """Add each step's columns using one shuffle. Steps can reference earlier steps' columns."""
        parts = [replace(part, rows=self._scan(part, steps)) for part in self.parts]
        return replace(self, parts=parts)

    def gathered(self) -> OrderedGroups:
        """Repartition regular groups by key up front, so several regroupings share one shuffle."""
        if limits.num_sort_partitions(self.parts[0].rows.sparkSession, self.table_rows):
            return self
        parts = [
            p if p.hot else _GroupSubset(p.rows.repartition(*self.keys))
            for p in self.parts
        ]
        return replace(self, parts=parts)

    def regroup(
        self, keys: Sequence[str], order: Sequence[str], max_rows: int | None = None
    ) -> OrderedGroups:
        """Subdivide or reorder the original groups; only hot groups are reshuffled.

        ``max_rows`` is a known upper bound on the new group size, which can avoid skew detection.
        """
        spark = self.parts[0].rows.sparkSession
        may_be_hot = max_rows is None or max_rows > limits.group_rows(spark)
        parts = []
        for part in self.parts:
            check_skew = part.hot and may_be_hot
            hot = (
                self.sampling.hot_ranges(part.rows, keys, order) if check_skew else None
            )
            rows = (
                part.rows
                if hot
                else _repartition_by_keys(part.rows, keys, part.moving_rows)
            )
            parts.append(replace(part, rows=rows, hot=hot))
        return replace(self, keys=tuple(keys), order=tuple(order), parts=parts)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        """Apply a within-group transformation, which can reuse the existing partitioning."""
        return replace(
            self, parts=[replace(part, rows=func(part.rows)) for part in self.parts]
        )

    def _scan(self, part: _GroupSubset, steps: Sequence[Step]) -> DataFrame:
        rows, hot = part.rows, part.hot
        if hot is None or not steps:
            for step in steps:
                rows = rows.withColumns(step(Scan(self.keys, self.order)))
            return rows

        rows = self._segmented(rows, hot)
        for step_index, step in enumerate(steps):
            scan = SegmentedScan(self.keys, self.order)
            columns = step(scan)
            carries = materialize(scan.carries(rows.filter(hot.covers)))
            if step_index == 0:
                rows = _repartition_by_keys(
                    rows, [SEGMENT, *self.keys], part.moving_rows
                )
            rows = scan.evaluate(rows, hot.for_join(carries), columns)
        return rows.drop(SEGMENT)

    def _segmented(self, rows: DataFrame, hot: HotGroups) -> DataFrame:
        """Assign each row a segment by binary search over its group's boundaries; 0 if none."""
        rows = join_on(
            rows, hot.for_join(hot.rows.drop(NUM_SEGMENTS)), self.keys, "left"
        )
        rows = rows.withColumns({SEGMENT: F.lit(0), _SORT_KEY: F.struct(*self.order)})
        segment = F.col(SEGMENT)
        for bit in reversed(range(hot.most_pieces.bit_length())):
            reaches_bound = F.try_element_at(BOUNDARIES, segment + 2**bit) <= F.col(
                _SORT_KEY
            )
            rows = rows.withColumn(
                SEGMENT, segment + F.when(reaches_bound, 2**bit).otherwise(0)
            )
        return rows.drop(BOUNDARIES, _SORT_KEY)


def _repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], table_rows: int
) -> DataFrame:
    """Repartition a large table by ``keys`` into small partitions that later windows reuse."""
    num_partitions = limits.num_sort_partitions(rows.sparkSession, table_rows)
    return rows.repartition(num_partitions, *keys) if num_partitions else rows


def scan_table(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *steps: Step
) -> DataFrame:
    """Materialize an expensive DataFrame, such as an aggregate, once and run window steps on it.

    With no ``keys`` the whole table is one group, which gives global ranks and running totals.
    """
    df = df if keys else df.withColumn(_GLOBAL_KEY, F.lit(0))
    materialized, metrics = materialize_with_metrics(df, table_rows=F.count("*"))
    groups = OrderedGroups.of(materialized, keys or [_GLOBAL_KEY], order, **metrics)
    return groups.with_columns(*steps).rows.drop(_GLOBAL_KEY)
