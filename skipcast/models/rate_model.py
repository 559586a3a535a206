"""Baselines that need no training run: a category's skip rate, cross-validated or held out.

Plays of one category on one side of a split share their score. So the models are fitted and
scored on one row of counts for each such pair, and can be evaluated without reading a play again.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skipcast.operators.category_stats import SMOOTHING, smoothed_rate
from skipcast.operators.labels import count_skips, is_labelled
from skipcast.operators.lookup import lookup
from skipcast.operators.splits import IS_VALIDATION
from skipcast.runtime.storage import materialize_with_metrics
from skipcast.schema import FOLD, NUM_FOLDS, SCORE


def cross_val_rates(
    plays: DataFrame,
    column: str,
    num_folds: int = NUM_FOLDS,
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Add each play's out-of-fold score from ``fold_rates``."""
    scores = fold_rates(plays, column, num_folds, smoothing).select(column, FOLD, SCORE)
    return lookup(plays, scores, [column, FOLD])


def fold_rates(
    plays: DataFrame,
    column: str,
    num_folds: int = NUM_FOLDS,
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Count ``plays`` and ``skips`` per category and fold, and add the out-of-fold score.

    Plays without a fold get the mean score of all fold models. Unlike in target encoding, each
    model has its own prior, so a fold's labels never leak into its score.
    """
    fold = F.col(FOLD)
    train_filters = [fold != held_out for held_out in range(num_folds)]
    priors = F.array(*map(_overall_rate, train_filters))
    counts, metrics = materialize_with_metrics(
        count_skips(plays, column, FOLD), priors=priors
    )
    scores = [
        _category_rate(column, train_filter, prior, smoothing)
        for train_filter, prior in zip(train_filters, metrics["priors"], strict=True)
    ]
    out_of_fold_score = F.get(F.array(*scores), fold)
    mean_score = reduce(add, scores) / num_folds
    return counts.withColumn(SCORE, F.coalesce(out_of_fold_score, mean_score))


def holdout_rates(
    plays: DataFrame, column: str, split_col: str = IS_VALIDATION
) -> DataFrame:
    """Count ``plays`` and ``skips`` per category and split, scored by the training skip rate."""
    is_fitting = F.col(split_col) == 0
    counts = count_skips(plays.filter(is_labelled()), column, split_col)
    counts, metrics = materialize_with_metrics(counts, prior=_overall_rate(is_fitting))
    return counts.withColumn(
        SCORE, _category_rate(column, is_fitting, metrics["prior"], 0.0)
    )


def _training_counts(is_fitting: Column) -> list[Column]:
    return [F.sum(F.when(is_fitting, F.col(name))) for name in ("skips", "plays")]


def _overall_rate(is_fitting: Column) -> Column:
    return F.zeroifnull(F.try_divide(*_training_counts(is_fitting)))


def _category_rate(
    column: str, is_fitting: Column, prior: float, smoothing: float
) -> Column:
    """Return the category's training skip rate, or the prior for a null or unseen category.

    The window runs over pre-aggregated counts, so each partition has only a few rows.
    """
    skips, plays = (
        total.over(Window.partitionBy(column)) for total in _training_counts(is_fitting)
    )
    rate = F.when(F.isnotnull(column), smoothed_rate(skips, plays, prior, smoothing))
    return F.coalesce(rate, F.lit(prior))
