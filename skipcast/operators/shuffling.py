"""Split a randomly ordered table at exact sizes without a global sort.

Ordering rows by a seeded hash gives a random permutation. Splitting it after exactly *n* rows
only requires the *n*-th hash. A few histogram passes over the key column find that hash, after
which each row is assigned to a split by a simple comparison, with no shuffle or join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each pass divides a range into at most 2 ** 12 buckets, or collects its hashes if it is small.
_BUCKET_BITS = 12
_LISTED_ROWS = 8192
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class SplitPoint:
    """A boundary in hash order: the last hash (if any) and the cumulative weight before it."""

    last_hash: int | None
    weight: int


@dataclass(frozen=True)
class _HashRange:
    """An inclusive hash range from ``low`` to ``high``, with the total weight of its rows."""

    low: int
    high: int
    weight: int
    weight_before: int = 0


def find_split_points(
    df: DataFrame,
    hash_col: Column,
    targets_fn: Callable[[int], Sequence[int]],
    weight: Column | None = None,
    table_rows: int | None = None,
) -> list[SplitPoint]:
    """Find where the cumulative weight first reaches each target in ``targets_fn(total_weight)``.

    ``weight`` defaults to 1 per row. For unit weights, passing the row count as ``table_rows``
    saves a pass or two, because the boundaries can be estimated from the uniform hash.
    """
    weight = F.lit(1) if weight is None else weight
    hashes_df = df.select(hash_col.alias("hash"), weight.alias("weight"))
    if table_rows:
        estimated_ranges = [
            _estimate_hash_range(target, table_rows)
            for target in targets_fn(table_rows)
        ]
        buckets = _build_histogram(hashes_df, estimated_ranges, with_rest=True)
    else:
        buckets = _build_histogram(
            hashes_df, [_HashRange(_LOWEST, _HIGHEST, weight=_HIGHEST)]
        )
    total_weight = sum(bucket.weight for bucket in buckets)
    targets = targets_fn(total_weight)
    full_range = _HashRange(_LOWEST, _HIGHEST, total_weight)
    ranges = {
        target: _find_target_bucket(full_range, buckets, target)
        for target in targets
        if target > 0
    }

    while unresolved := {
        target: hash_range
        for target, hash_range in ranges.items()
        if hash_range.low < hash_range.high
        and hash_range.weight_before + hash_range.weight > target
    }:
        buckets = _build_histogram(hashes_df, list(unresolved.values()))
        ranges |= {
            target: _find_target_bucket(r, buckets, target)
            for target, r in unresolved.items()
        }

    split_points = {
        target: SplitPoint(r.high, r.weight_before + r.weight)
        for target, r in ranges.items()
    }
    return [split_points.get(target, SplitPoint(None, 0)) for target in targets]


def split_index(hash_col: Column, split_points: Sequence[SplitPoint]) -> Column:
    """Return each row's split index: the number of split points that precede it."""
    offset = sum(p.last_hash is None for p in split_points)
    indicators = (
        (hash_col > p.last_hash).cast("int")
        for p in split_points
        if p.last_hash is not None
    )
    return sum(indicators, F.lit(offset))


def _estimate_hash_range(target: int, row_count: int) -> _HashRange:
    """Bound the ``target``-th of ``row_count`` uniform hashes to five standard deviations."""
    margin = math.ceil(2.5 * math.sqrt(row_count))
    low, high = (
        _LOWEST + 2**64 * rank // row_count
        for rank in (target - margin, target + margin)
    )
    return _HashRange(max(low, _LOWEST), min(high, _HIGHEST), 2 * margin)


def _build_histogram(
    df: DataFrame, ranges: Sequence[_HashRange], with_rest: bool = False
) -> list[_HashRange]:
    """Build fine-grained buckets within ``ranges``, plus one per gap if ``with_rest`` is set."""
    hash_col = F.col("hash")
    segment, bucket_exprs = F.lit(0), []
    for hash_range in ranges:
        bits = (
            0
            if hash_range.weight <= _LISTED_ROWS
            else (hash_range.high - hash_range.low).bit_length()
        )
        bucket = F.shiftright(hash_col, max(bits - _BUCKET_BITS, 0))
        bucket_exprs.append(
            F.when(hash_col.between(hash_range.low, hash_range.high), bucket)
        )
        segment += (hash_col >= hash_range.low).cast("int") + (
            hash_col > hash_range.high
        ).cast("int")
    bucketed_df = df.select(
        "*", segment.alias("stretch"), F.coalesce(*bucket_exprs).alias("bucket")
    )
    bucketed_df = (
        bucketed_df if with_rest else bucketed_df.filter(F.isnotnull("bucket"))
    )
    histogram_df = bucketed_df.groupBy("stretch", "bucket").agg(
        F.min(hash_col), F.max(hash_col), F.sum("weight")
    )
    return [
        _HashRange(*bucket)
        for bucket in sorted(row[2:] for row in histogram_df.collect())
    ]


def _find_target_bucket(
    hash_range: _HashRange, buckets: Sequence[_HashRange], target: int
) -> _HashRange:
    """Return the bucket in ``hash_range`` where the cumulative weight reaches ``target``."""
    cumulative_weight = hash_range.weight_before
    for bucket in buckets:
        if hash_range.low <= bucket.low <= hash_range.high:
            if cumulative_weight + bucket.weight >= target:
                return _HashRange(
                    bucket.low, bucket.high, bucket.weight, cumulative_weight
                )
            cumulative_weight += bucket.weight
    raise ValueError(f"The rows weigh less than {target}")
