"""Samples, holdout splits and cross-validation folds of the training log."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skipcast.operators import splits
from skipcast.operators.reports import union_with_key
from skipcast.operators.splits import IS_VALIDATION
from skipcast.plans.baseline_job import sample_plays
from skipcast.plans.job_io import publish_report
from skipcast.queries import dataset
from skipcast.runtime.session import run_concurrently
from skipcast.runtime.storage import new_scratch_folder
from skipcast.schema import FOLD, ID, PLAY_KEY, TARGET, USER


def sample_training_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Return an exact 20% sample of training plays plus all test plays, numbered per user."""
    return sample_plays(*dataset.get_job_inputs(folder).logs(spark)).select(
        *PLAY_KEY, "user_order"
    )


def approx_sample_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Sample about 20% of the training plays, keeping the selection stable as the log grows."""
    return splits.sample_rows_stably(dataset.load_training_plays(spark, folder)).select(
        ID, USER, TARGET
    )


def temporal_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Split the plays with a known outcome, holding out the latest 20% for each user."""
    plays = splits.temporal_holdout(dataset.load_plays_with_outcome(spark, folder))
    return plays.select(ID, USER, "play_no", IS_VALIDATION)


def user_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Split the plays with a known outcome, holding out all plays of a random 20% of users."""
    plays = splits.group_holdout(dataset.load_plays_with_outcome(spark, folder))
    return plays.select(ID, USER, IS_VALIDATION)


def row_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign plays to five random folds of equal size."""
    return splits.kfold(dataset.load_training_plays(spark, folder)).select(ID, FOLD)


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign plays to five random folds, stratified by target."""
    return splits.stratified_kfold(dataset.load_training_plays(spark, folder)).select(
        ID, TARGET, FOLD
    )


def user_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign plays to five folds of similar size, keeping each user in one fold."""
    return splits.group_kfold(dataset.load_training_plays(spark, folder)).select(
        ID, USER, FOLD
    )


def stratified_user_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign plays to five random folds with similar skip rates, keeping each user in one fold."""
    plays = splits.stratified_group_kfold(dataset.load_training_plays(spark, folder))
    publish_report(
        "folds", splits.describe_folds(plays), new_scratch_folder(spark, "folds")
    )
    return plays.select(ID, USER, TARGET, FOLD)


def fold_balance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the k-fold strategies by user count, play count and skip rate per fold."""
    plays = dataset.load_training_plays(spark, folder)
    splitters = {
        "rows": splits.kfold,
        "stratified_rows": splits.stratified_kfold,
        "users": splits.group_kfold,
        "stratified_users": splits.stratified_group_kfold,
    }
    assignments = run_concurrently(
        spark, [partial(splitter, plays) for splitter in splitters.values()]
    )
    return union_with_key(
        "scheme",
        dict(zip(splitters, map(splits.describe_folds, assignments), strict=True)),
    )
