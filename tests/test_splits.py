"""Tests for sampling, holdout splits and cross-validation folds."""

import random

import pytest
from pyspark.sql import functions as F

from skipcast.functions.keys import seeded_hash
from skipcast.operators import splits
from skipcast.operators.shuffling import find_split_points
from skipcast.queries import splits as split_queries
from skipcast.queries import dataset
from skipcast.runtime.session import create_small_table
from tests.support import assert_same_table, column, get_physical_plan

SEEDED_QUERIES = [
    splits.sample_rows,
    splits.sample_rows_stably,
    splits.group_holdout,
    splits.kfold,
    splits.stratified_kfold,
    splits.stratified_group_kfold,
]


@pytest.fixture(scope="module")
def plays(spark, sample_folder):
    return dataset.load_training_plays(spark, sample_folder).select(
        "obs_id", "username", "target"
    )


def make_plays_per_listener(spark, play_counts):
    """Build a DataFrame with the given play count per user. The first username is null."""
    users = [
        user or None for user, count in enumerate(play_counts) for _ in range(count)
    ]
    rows = [(i, user and f"u{user}", int(i % 4 == 0)) for i, user in enumerate(users)]
    return create_small_table(spark, rows, "obs_id bigint, username string, target int")


def fold_size_range(folds):
    sizes = folds.value_counts().reindex(range(5), fill_value=0)
    assert sizes.sum() == len(folds)
    return sizes.max() - sizes.min()


@pytest.mark.parametrize("split", SEEDED_QUERIES)
def test_split_depends_on_seed_but_not_row_order_or_partitioning(plays, split):
    baseline_df = split(plays, seed=1)
    assert_same_table(
        split(plays.orderBy(F.desc("username")).repartition(7), seed=1), baseline_df
    )
    assert set(split(plays, seed=2).collect()) != set(baseline_df.collect())


@pytest.mark.parametrize("split", [*SEEDED_QUERIES, splits.group_kfold])
def test_split_plan_has_no_hash_shuffle(plays, split):
    assert "Exchange hashpartitioning" not in get_physical_plan(split(plays))


@pytest.mark.parametrize(
    "hashed", [lambda: seeded_hash(1, "id"), lambda: F.col("id") - 100]
)
def test_split_points_match_exact_ranks(spark, hashed):
    df = spark.range(30_000)
    hashes = sorted(df.select(hashed()).toPandas().iloc[:, 0])
    points = find_split_points(df, hashed(), lambda total: [0, 1, 12_345, total])
    assert [point.last_hash for point in points] == [
        None,
        hashes[0],
        hashes[12_344],
        hashes[-1],
    ]
    assert [point.weight for point in points] == [0, 1, 12_345, 30_000]


@pytest.mark.parametrize(("rows", "kept"), [(0, 0), (2, 0), (3, 1), (1_003, 201)])
def test_sample_size_is_exact(spark, rows, kept):
    assert splits.sample_rows(spark.range(rows).toDF("obs_id")).count() == kept


def test_user_order_is_consecutive_after_sampling(spark, awkward_folder):
    sampled_df = split_queries.sample_training_plays(spark, awkward_folder)
    sampled_df = sampled_df.join(
        dataset.plays(spark, awkward_folder), ["obs_id", "is_test"]
    )
    pdf = sampled_df.select("is_test", "username", "user_order").toPandas()
    assert pdf.is_test.value_counts().to_dict() == {0: 60, 1: 90}
    for _, orders in pdf.groupby("username", dropna=False).user_order:
        assert sorted(orders) == list(range(1, len(orders) + 1))


def test_stable_sample_selects_rows_independently(spark, plays, sample_folder):
    sampled_df = split_queries.approx_sample_plays(spark, sample_folder)
    assert abs(sampled_df.count() - 2_000) <= 201
    is_skip = F.col("target") == 1
    assert_same_table(
        splits.sample_rows_stably(plays.where(is_skip)), sampled_df.where(is_skip)
    )


def test_temporal_holdout_selects_latest_plays_per_user(ten_plays):
    validation_flags = column(splits.temporal_holdout(ten_plays), "is_validation")
    assert validation_flags == [0, 0, 0, 1, None, None, 1, 0, None, 1]


def test_user_holdout_selects_exactly_20_percent_of_users(spark, sample_folder):
    pdf = split_queries.user_holdout(spark, sample_folder).toPandas()
    user_flags = pdf.groupby("username", dropna=False).is_validation.agg(["min", "max"])
    assert (user_flags["min"] == user_flags["max"]).all()
    assert user_flags["max"].sum() == round(0.2 * len(user_flags))


def test_row_folds_are_balanced_and_randomized(spark, sample_folder):
    folds = (
        split_queries.row_folds(spark, sample_folder)
        .toPandas()
        .sort_values("obs_id")
        .fold
    )
    assert fold_size_range(folds) <= 1
    assert (folds == folds.shift()).mean() == pytest.approx(0.2, abs=0.02)


@pytest.mark.parametrize("rows", [1, 4, 7, 1_003])
def test_stratified_folds_are_balanced_per_class(spark, rows):
    pdf = splits.stratified_kfold(make_plays_per_listener(spark, [rows])).toPandas()
    assert all(fold_size_range(folds) <= 1 for _, folds in pdf.groupby("target").fold)


@pytest.mark.parametrize(
    "sizes",
    [
        [1] * 5,
        [1] * 1_280,
        [2] * 3_001,
        random.Random(3).choices([2, 3], k=4_000),
        [3_000, *random.Random(4).choices([1, 2, 3], k=3_000)],
    ],
    ids=["five", "all placed singly", "equal", "nearly equal", "one with a third"],
)
def test_group_kfold_imbalance_is_bounded_by_largest_group(spark, sizes):
    pdf = splits.group_kfold(make_plays_per_listener(spark, sizes)).toPandas()
    assert pdf.groupby("username", dropna=False).fold.nunique().max() == 1
    assert pdf.fold.nunique() == 5
    assert fold_size_range(pdf.fold) <= max(sizes)


def test_group_kfold_balances_skewed_groups(spark):
    pdf = splits.group_kfold(
        make_plays_per_listener(spark, [1_500, *[1] * 8_500])
    ).toPandas()
    assert fold_size_range(pdf.fold) == 0


def test_stratified_user_folds_are_balanced_per_class(spark, sample_folder):
    pdf = split_queries.stratified_user_folds(spark, sample_folder).toPandas()
    assert pdf.groupby("username", dropna=False).fold.nunique().max() == 1
    assert (
        pdf.groupby("target")
        .fold.value_counts(normalize=True)
        .between(0.19, 0.21)
        .all()
    )


def test_five_users_fill_five_folds_despite_bucket_collisions(spark, monkeypatch):
    monkeypatch.setattr(splits, "_PLACED_PER_FOLD", 2)
    plays = make_plays_per_listener(spark, [9, 1, 1, 1, 1])
    for seed in range(3):
        assert (
            splits.stratified_group_kfold(plays, seed=seed).toPandas().fold.nunique()
            == 5
        )


@pytest.mark.parametrize("split", [splits.group_kfold, splits.stratified_group_kfold])
def test_rejects_fewer_groups_than_folds(spark, split):
    with pytest.raises(ValueError, match="fewer groups than folds"):
        split(make_plays_per_listener(spark, [5, 5, 5, 5]))


def test_unlabelled_plays_have_null_fold(ten_plays):
    for split in (splits.kfold, splits.group_kfold, splits.first_id_folds):
        pdf = split(ten_plays, folds=2).toPandas()
        assert list(pdf.fold.isna()) == list(pdf.target.isna())


def test_fold_report_counts_all_plays_and_users(spark, awkward_folder):
    report = split_queries.fold_balance_report(spark, awkward_folder).toPandas()
    num_users = (
        dataset.load_training_log(spark, awkward_folder)
        .select("username")
        .distinct()
        .count()
    )
    totals = report.groupby("scheme")[["plays", "users"]].sum()
    assert list(totals.plays) == [300] * 4
    assert totals.users["users"] == totals.users["stratified_users"] == num_users
