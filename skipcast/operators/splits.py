"""Sampling, holdout splits and cross-validation folds.

Every split is deterministic regardless of input order or partitioning. Splits apply to labelled
plays and are null for unlabelled ones. Only the temporal holdout shuffles the plays; the others
fit a small assignment rule from aggregates and apply it to each row within its partition.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from skipcast.functions.keys import seeded_hash, seeded_uniform
from skipcast.operators.history import earlier_labelled, scan_histories
from skipcast.operators.labels import is_labelled
from skipcast.operators.lookup import lookup
from skipcast.operators.scans import Scan
from skipcast.operators.shuffling import find_split_points, split_index
from skipcast.runtime.session import create_small_table
from skipcast.runtime.storage import materialize
from skipcast.schema import FOLD, NUM_FOLDS, ID, TARGET, USER

SEED = 42
SAMPLE_SEED = 1234
SAMPLE_FRACTION = 0.2
HOLDOUT_FRACTION = 0.2
IS_VALIDATION = "is_validation"

# Number of groups, or hash buckets of groups, assigned individually per fold. This bounds the
# rows that fold assignment collects and broadcasts.
_PLACED_PER_FOLD = 256


def sample_rows(
    rows: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample exactly ``round(fraction * n)`` of the ``n`` rows of one log, without replacement."""
    return rows.filter(_is_sampled(rows, seeded_hash(seed, ID), fraction))


def sample_rows_stably(
    rows: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample each row by id with probability ``fraction``; selection is stable as data grows."""
    _check_fraction(fraction)
    return rows.filter(seeded_uniform(seed, ID) < fraction)


def flag_latest_plays(
    scan: Scan, fraction: float = HOLDOUT_FRACTION
) -> dict[str, Column]:
    """Number a user's labelled plays and flag those at or after the ``1 - fraction`` quantile."""
    _check_fraction(fraction)
    train_fraction = 1 - Fraction(fraction).limit_denominator(1_000_000)
    num_preceding = earlier_labelled(scan)
    num_labelled = scan.total(is_labelled().cast("int"))
    is_holdout = (
        num_preceding * train_fraction.denominator
        >= (num_labelled - 1) * train_fraction.numerator
    )
    return {
        "play_no": F.when(is_labelled(), num_preceding + 1),
        IS_VALIDATION: F.when(is_labelled(), is_holdout.cast("int")),
    }


def temporal_holdout(plays: DataFrame, fraction: float = HOLDOUT_FRACTION) -> DataFrame:
    """Hold out the latest ``fraction`` of each user's labelled plays, at least one per user."""
    return scan_histories(plays, lambda scan: flag_latest_plays(scan, fraction))


def group_holdout(
    plays: DataFrame,
    name: str = IS_VALIDATION,
    group: str = USER,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Hold out all plays of exactly ``round(fraction * g)`` of the ``g`` labelled groups."""
    groups_df = materialize(plays.filter(is_labelled()).select(group).distinct())
    is_holdout = _is_sampled(groups_df, seeded_hash(seed, group), fraction)
    return _with_split(plays, name, is_holdout.cast("int"))


def kfold(
    plays: DataFrame, name: str = FOLD, folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Randomly assign plays to folds whose sizes differ by at most one."""
    return plays.withColumn(name, kfold_rule(plays, folds, seed))


def kfold_rule(
    plays: DataFrame,
    folds: int = NUM_FOLDS,
    seed: int = SEED,
    labelled: int | None = None,
) -> Column:
    """Return the fold expression used by ``kfold``, valid for any DataFrame of the same plays.

    ``labelled`` is the number of labelled plays, if known.
    """
    return F.when(
        is_labelled(),
        _assign_equal_folds(plays.filter(is_labelled()), folds, seed, labelled),
    )


def stratified_kfold(
    plays: DataFrame, name: str = FOLD, folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Randomly assign plays to folds, distributing both skips and non-skips evenly."""
    is_skip = F.col(TARGET) == 1
    skip_folds = _assign_equal_folds(plays.filter(is_skip), folds, seed)
    non_skip_folds = _assign_equal_folds(plays.filter(~is_skip), folds, seed)
    return _with_split(
        plays, name, F.when(is_skip, skip_folds).otherwise(non_skip_folds)
    )


def group_kfold(
    plays: DataFrame,
    name: str = FOLD,
    group: str = USER,
    folds: int = NUM_FOLDS,
    allow_empty_folds: bool = False,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Assign whole groups to folds whose sizes differ by at most the largest group's size.

    The largest groups are assigned greedily to the smallest fold. The many small groups are
    split into hash ranges that balance the folds. A range can overshoot by one small group, so
    one large group per fold is reserved and assigned last, which restores the bound. ``counts``
    can supply each group's number of ``labelled`` plays, which saves a pass.
    """
    _check_folds(folds)
    group_hash = seeded_hash(0, group)
    group_key, size = F.col("unit"), F.col("count")
    if counts is None:
        counts = plays.filter(is_labelled()).withColumn("labelled", F.lit(1))
    by_group = counts.filter(F.col("labelled") > 0).groupBy(group_hash.alias("unit"))
    sizes_df = materialize(by_group.agg(F.sum("labelled").alias("count")))
    largest_groups = sizes_df.orderBy(size.desc(), group_key).take(
        folds * _PLACED_PER_FOLD
    )
    if not allow_empty_folds:
        _check_groups(len(largest_groups), group, folds)

    fold_sizes = [0] * folds
    assignments = _assign_to_smallest_folds(largest_groups[:-folds], fold_sizes)
    small_group_fold = F.lit(None)
    if len(largest_groups) == folds * _PLACED_PER_FOLD:
        last_key, last_size = largest_groups[-1]
        small_groups_df = sizes_df.filter(
            (size < last_size) | ((size == last_size) & (group_key > last_key))
        )
        split_points = find_split_points(
            small_groups_df,
            group_key,
            lambda total: list(accumulate(_balance_fold_sizes(fold_sizes, total))),
            size,
        )
        small_group_fold = split_index(group_hash, split_points[:-1])
        for fold, point in enumerate(split_points):
            fold_sizes[fold] += point.weight - (
                split_points[fold - 1].weight if fold else 0
            )
    assignments += _assign_to_smallest_folds(largest_groups[-folds:], fold_sizes)
    return _with_assigned_folds(plays, name, group_hash, assignments, small_group_fold)


def stratified_group_kfold(
    plays: DataFrame,
    name: str = FOLD,
    group: str = USER,
    folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Assign whole groups to random folds, distributing both classes approximately evenly.

    Groups are hashed into a fixed number of buckets. In roughly descending order of size, each
    bucket is assigned to the fold where it adds the least class imbalance.
    """
    _check_folds(folds)
    bucket_col, buckets = _bucket_groups(
        plays.filter(is_labelled()), group, folds, seed
    )
    rng = random.Random(seed)
    buckets.sort(key=lambda b: -(b.skips + b.others) * rng.uniform(0.5, 1.5))
    candidate_folds = rng.sample(range(folds), folds)
    total_pos = sum(b.skips for b in buckets) or 1
    total_neg = sum(b.others for b in buckets) or 1

    pos_shares = [0.0] * folds
    neg_shares = [0.0] * folds
    assignments = []
    for bucket_id, num_pos, num_neg, _ in buckets:
        pos_share, neg_share = num_pos / total_pos, num_neg / total_neg
        imbalance_costs = [
            (fold_pos * pos_share + fold_neg * neg_share, fold_pos + fold_neg)
            for fold_pos, fold_neg in zip(pos_shares, neg_shares, strict=True)
        ]
        fold = min(candidate_folds, key=imbalance_costs.__getitem__)
        pos_shares[fold] += pos_share
        neg_shares[fold] += neg_share
        assignments.append((bucket_id, fold))
    return _with_assigned_folds(plays, name, bucket_col, assignments, F.lit(None))


def first_id_folds(
    plays: DataFrame, name: str = FOLD, group: str = USER, folds: int = NUM_FOLDS
) -> DataFrame:
    """Assign folds by each group's minimum labelled id: unbalanced, but stable as the log grows."""
    by_group = plays.filter(is_labelled()).groupBy(group)
    assignments_df = by_group.agg(
        F.pmod(F.min(ID), F.lit(folds)).cast("int").alias(name)
    )
    return _with_split(lookup(plays, assignments_df, [group]), name, F.col(name))


def describe_folds(plays: DataFrame, fold: str = FOLD, group: str = USER) -> DataFrame:
    """Return one row per fold with its group, play and skip counts and its skip rate."""
    return (
        plays.filter(is_labelled())
        .groupBy(fold)
        .agg(
            F.count_distinct(F.struct(group)).alias("users"),
            F.count("*").alias("plays"),
            F.sum(TARGET).alias("skips"),
            F.avg(TARGET).alias("skip_rate"),
        )
    )


def _with_split(plays: DataFrame, name: str, side: Column) -> DataFrame:
    return plays.withColumn(name, F.when(is_labelled(), side))


def _is_sampled(population_df: DataFrame, hash_col: Column, fraction: float) -> Column:
    _check_fraction(fraction)
    split_points = find_split_points(
        population_df, hash_col, lambda size: [round(fraction * size)]
    )
    return split_index(hash_col, split_points) == 0


def _assign_equal_folds(
    rows: DataFrame, folds: int, seed: int, table_rows: int | None = None
) -> Column:
    def get_boundaries(row_count: int) -> list[int]:
        return [row_count * fold // folds for fold in range(1, folds)]

    _check_folds(folds)
    hash_col = seeded_hash(seed, ID)
    return split_index(
        hash_col,
        find_split_points(rows, hash_col, get_boundaries, table_rows=table_rows),
    )


def _assign_to_smallest_folds(
    groups: Sequence[Row], fold_sizes: list[int]
) -> list[tuple[int, int]]:
    """Assign each ``(group_key, size)`` to the smallest fold, updating ``fold_sizes`` in place."""
    assignments = []
    for group_key, size in groups:
        fold = fold_sizes.index(min(fold_sizes))
        fold_sizes[fold] += size
        assignments.append((group_key, fold))
    return assignments


def _balance_fold_sizes(fold_sizes: Sequence[int], extra_rows: int) -> list[int]:
    """Return each fold's share of ``extra_rows``, filling the smallest folds to an equal size."""
    candidates = sorted(range(len(fold_sizes)), key=fold_sizes.__getitem__)
    while True:
        target_size, remainder = divmod(
            sum(fold_sizes[fold] for fold in candidates) + extra_rows, len(candidates)
        )
        if target_size >= fold_sizes[candidates[-1]]:
            break
        candidates.pop()
    allocations = {
        fold: target_size - fold_sizes[fold] + (i < remainder)
        for i, fold in enumerate(candidates)
    }
    return [allocations.get(fold, 0) for fold in range(len(fold_sizes))]


def _bucket_groups(
    labelled: DataFrame, group: str, folds: int, seed: int
) -> tuple[Column, list[Row]]:
    """Hash groups into buckets and count classes, rehashing if collisions leave too few buckets."""
    group_hash = seeded_hash(seed, group)
    for attempt in count():
        bucket_col = F.pmod(
            seeded_hash(attempt, group_hash), F.lit(folds * _PLACED_PER_FOLD)
        )
        counts_df = labelled.groupBy(bucket_col.alias("unit")).agg(
            F.sum(TARGET).alias("skips"),
            F.sum(1 - F.col(TARGET)).alias("others"),
            (F.min(group_hash) < F.max(group_hash)).alias("is_shared"),
        )
        buckets = sorted(counts_df.collect())
        if len(buckets) >= folds or not any(b.is_shared for b in buckets):
            break
    _check_groups(len(buckets), group, folds)
    return bucket_col, buckets


def _with_assigned_folds(
    plays: DataFrame,
    name: str,
    join_key: Column,
    assignments: Sequence[tuple[int, int]],
    default_fold: Column,
) -> DataFrame:
    lookup_df = create_small_table(
        plays.sparkSession, assignments, "_unit bigint, _placed_fold int"
    )
    joined_df = plays.join(F.broadcast(lookup_df), join_key == F.col("_unit"), "left")
    return _with_split(joined_df, name, F.coalesce("_placed_fold", default_fold)).drop(
        *lookup_df.columns
    )


def _check_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must be from 0 to 1, not {fraction}")


def _check_folds(folds: int) -> None:
    if folds < 2:
        raise ValueError(f"At least 2 folds are needed, not {folds}")


def _check_groups(num_groups: int, group: str, folds: int) -> None:
    if num_groups < folds:
        raise ValueError(
            f"Cannot make {folds} folds from {num_groups} distinct values of {group}: "
            "there are fewer groups than folds"
        )
