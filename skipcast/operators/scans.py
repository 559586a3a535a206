"""Window function primitives for building features, over whole groups or over segments."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skipcast.operators.lookup import join_on

SEGMENT = "_segment"


class Scan:
    """Window functions partitioned by ``keys`` and ordered by ``order``."""

    def __init__(self, keys: Sequence[str], order: Sequence[str]):
        self._ordered = Window.partitionBy(*keys).orderBy(*order)
        self._before = self._ordered.rowsBetween(Window.unboundedPreceding, -1)
        self._all = self._ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def position(self) -> Column:
        """Return the 1-based row number within the group."""
        return F.row_number().over(self._ordered).cast("bigint")

    def previous(self, value: Column) -> Column:
        """Return the previous row's value, or null on the first row."""
        return F.lag(value).over(self._ordered)

    def following(self, value: Column) -> Column:
        """Return the next row's value, or null on the last row."""
        return F.lead(value).over(self._ordered)

    def next_known(self, value_sql: str) -> Column:
        """Return the next non-null value. Takes SQL because only SQL ``lead`` can ignore nulls."""
        return F.expr(f"lead({value_sql}) IGNORE NULLS").over(self._ordered)

    def sum_before(self, value: Column) -> Column:
        """Return the sum over all preceding rows, or 0 if there are no non-null values."""
        return F.coalesce(F.sum(value).over(self._before), F.lit(0))

    def total(self, value: Column) -> Column:
        """Return the sum over the whole group."""
        return F.sum(value).over(self._all)

    def max_before(self, value: Column) -> Column:
        """Return the maximum over all preceding rows."""
        return F.max(value).over(self._before)

    def sum_of_previous(self, value: Column, n_rows: int) -> Column:
        """Return the rolling sum of up to ``n_rows`` preceding rows; 0 if none has a value."""
        return F.coalesce(
            F.sum(value).over(self._ordered.rowsBetween(-n_rows, -1)), F.lit(0)
        )


Columns = dict[str, Column]
Step = Callable[[Scan], Columns]


class SegmentedScan(Scan):
    """A scan that combines a local window over each ``SEGMENT`` with a carry from other segments.

    Each window method registers how to compute both parts and returns an expression over them.
    """

    def __init__(self, keys: Sequence[str], order: Sequence[str]):
        self._segment_key = [SEGMENT, *keys]
        super().__init__(self._segment_key, order)
        self._sort_key = F.struct(*order)
        self._segments = Scan(keys, [SEGMENT])
        self._locals: Columns = {}
        self._inputs: Columns = {}
        self._summaries: list[Column] = []
        self._carries: Columns = {}

    def carries(self, hot_rows: DataFrame) -> DataFrame:
        """Compute all registered carry values, returning one row per segment."""
        by_segment = hot_rows.withColumns(self._inputs).groupBy(*self._segment_key)
        return by_segment.agg(*self._summaries).withColumns(self._carries)

    def evaluate(
        self, df: DataFrame, carries: DataFrame, columns: Columns
    ) -> DataFrame:
        """Join in ``carries`` and add ``columns``, which are built from this scan's expressions."""
        joined = join_on(
            df.withColumns(self._locals), carries, self._segment_key, "left"
        )
        return joined.withColumns(columns).drop(*self._locals, *self._carries)

    def position(self) -> Column:
        offset = self._carry(F.lit(1), F.sum, self._segments.sum_before)
        return self._local(super().position()) + F.zeroifnull(offset)

    def previous(self, value: Column) -> Column:
        # Wrap in a struct to distinguish a null previous value from a missing previous row.
        boxed = F.struct(value.alias("value"))
        last = self._carry(
            boxed, lambda v: F.max_by(v, self._sort_key), self._segments.previous
        )
        return F.coalesce(self._local(super().previous(boxed)), last)["value"]

    def following(self, value: Column) -> Column:
        boxed = F.struct(value.alias("value"))
        first = self._carry(
            boxed, lambda v: F.min_by(v, self._sort_key), self._segments.following
        )
        return F.coalesce(self._local(super().following(boxed)), first)["value"]

    def next_known(self, value_sql: str) -> Column:
        def first_non_null(name: str) -> Column:
            return F.min_by(name, F.when(F.isnotnull(name), self._sort_key))

        next_value = self._carry(
            F.expr(value_sql), first_non_null, self._segments.next_known
        )
        return F.coalesce(self._local(super().next_known(value_sql)), next_value)

    def sum_before(self, value: Column) -> Column:
        preceding_sum = self._carry(value, F.sum, self._segments.sum_before)
        return self._local(super().sum_before(value)) + F.zeroifnull(preceding_sum)

    def total(self, value: Column) -> Column:
        group_total = self._carry(value, F.sum, self._segments.total)
        return F.coalesce(group_total, self._local(super().total(value)))

    def max_before(self, value: Column) -> Column:
        preceding_max = self._carry(value, F.max, self._segments.max_before)
        return F.greatest(self._local(super().max_before(value)), preceding_max)

    def sum_of_previous(self, value: Column, n_rows: int) -> Column:
        def compute_suffix_sums(tail: str) -> Column:
            """Return the sums of the last 1, 2, ..., ``n_rows`` values preceding a segment."""
            window = self._segments._ordered.rowsBetween(-n_rows, -1)
            latest = F.sort_array(
                F.flatten(F.collect_list(tail).over(window)), asc=False
            )["value"]
            return F.array(
                *accumulate(F.zeroifnull(F.get(latest, i)) for i in range(n_rows))
            )

        is_segment_tail = F.lead(SEGMENT, n_rows).over(self._ordered).isNull()
        entry = F.struct(self._sort_key.alias("sort_key"), value.alias("value"))
        sums = self._carry(
            F.when(is_segment_tail, entry), F.collect_list, compute_suffix_sums
        )
        carry_sum = F.get(
            sums, n_rows - self._local(F.row_number().over(self._ordered))
        )
        return self._local(super().sum_of_previous(value, n_rows)) + F.zeroifnull(
            carry_sum
        )

    def _local(self, window_expr: Column) -> Column:
        name = f"_local_{len(self._locals)}"
        self._locals[name] = window_expr
        return F.col(name)

    def _carry(
        self,
        value: Column,
        aggregate_segment: Callable[[str], Column],
        combine_segments: Callable[[str], Column],
    ) -> Column:
        """Register a per-segment aggregate of ``value`` and a window over those aggregates."""
        name = f"_carry_{len(self._carries)}"
        self._inputs[name] = value
        self._summaries.append(aggregate_segment(name).alias(name))
        self._carries[name] = combine_segments(name)
        return F.col(name)
