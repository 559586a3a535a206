"""End-to-end modelling jobs.

By default each job trains its full number of trees, which is slow. Use ``overrides`` to change any
model setting, for example ``{"rounds": 50}``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skipcast.models.settings import HOLDOUT_BOOSTING, override_settings
from skipcast.plans import cross_validated_job as recipes
from skipcast.plans import experiments
from skipcast.plans.baseline_job import run_baseline
from skipcast.plans.cross_validated_job import (
    Recipe,
    fold_group_key,
    run_cross_validated,
    train,
)
from skipcast.plans.holdout_features import holdout_features
from skipcast.plans.holdout_job import fit_holdout_model, rank_features, run_holdout
from skipcast.plans.job_io import JobResult
from skipcast.plans.resumable import ResumableCrossValidation
from skipcast.plans.retraining import run_retraining
from skipcast.plans.saved_model import run_scoring, run_training
from skipcast.queries import dataset
from skipcast.runtime.storage import new_scratch_folder
from skipcast.schema import FOLD, ID, IS_TEST, PLAY_KEY, SCORE, TARGET, USER

Overrides = Mapping[str, Any] | None


def skip_forest_baseline(
    spark: SparkSession, folder: str, overrides: Overrides = None
) -> DataFrame:
    """Predict test skip probabilities with a random forest fitted on 20% of the training log."""
    scores = _run_baseline_job(spark, folder, overrides).scores
    return scores.filter(F.col(IS_TEST) == 1).select(ID, SCORE)


def baseline_feature_importance(
    spark: SparkSession, folder: str, overrides: Overrides = None
) -> DataFrame:
    """Rank the baseline random forest's four features by normalized split gain."""
    return _run_baseline_job(spark, folder, overrides).reports["importances"]


def skip_holdout_boosting(
    spark: SparkSession, folder: str, overrides: Overrides = None
) -> DataFrame:
    """Return each play's split and boosted-tree score for the temporal and user holdouts."""
    output_dir = new_scratch_folder(spark, "holdout-boosting")
    return run_holdout(
        spark, dataset.get_job_inputs(folder), output_dir, overrides, kind="boosting"
    ).scores


def skip_holdout_forest(
    spark: SparkSession, folder: str, overrides: Overrides = None
) -> DataFrame:
    """Return each play's split and random forest score for the temporal and user holdouts."""
    output_dir = new_scratch_folder(spark, "holdout-forest")
    return run_holdout(
        spark, dataset.get_job_inputs(folder), output_dir, overrides, kind="forest"
    ).scores


def holdout_feature_importance(
    spark: SparkSession, folder: str, overrides: Overrides = None
) -> DataFrame:
    """Rank the boosted temporal-holdout model's features by normalized split gain."""
    features_df = holdout_features(
        dataset.load_plays_labelled_by_outcome(spark, folder)
    )
    model = fit_holdout_model(
        features_df, override_settings(HOLDOUT_BOOSTING, overrides)
    )
    return rank_features(spark, model).select("feature", "importance", "place")


def skip_grouped_cv(
    spark: SparkSession, folder: str, overrides: Overrides = None
) -> DataFrame:
    """Return cross-validated scores using the 32 gap, change and rate features."""
    return _run_cv_job(spark, folder, recipes.GROUPED_CV, overrides)


def skip_session_model(
    spark: SparkSession, folder: str, overrides: Overrides = None
) -> DataFrame:
    """Return cross-validated scores using the 38 session features."""
    return _run_cv_job(spark, folder, recipes.SESSION, overrides)


def skip_compact_model(
    spark: SparkSession, folder: str, overrides: Overrides = None
) -> DataFrame:
    """Return cross-validated scores using the 27 compact features."""
    return _run_cv_job(spark, folder, recipes.COMPACT, overrides)


def skip_enriched_model(
    spark: SparkSession, folder: str, overrides: Overrides = None
) -> DataFrame:
    """Return cross-validated scores using session features plus track and artist attributes."""
    return _run_cv_job(spark, folder, recipes.ENRICHED, overrides)


def skip_recency_model(
    spark: SparkSession, folder: str, overrides: Overrides = None
) -> DataFrame:
    """Return cross-validated scores using session features plus recency and audio attributes."""
    return _run_cv_job(spark, folder, recipes.RECENCY, overrides)


def skip_model_without_users(
    spark: SparkSession, folder: str, overrides: Overrides = None
) -> DataFrame:
    """Run the user-grouped job without usernames, treating each play as its own group."""
    plays = dataset.plays(spark, folder).drop(USER)
    training = train(plays, recipes.GROUPED_CV.tuned(overrides))
    scores = training.publish(new_scratch_folder(spark, "model-without-users")).scores
    return scores.select(
        *PLAY_KEY, TARGET, fold_group_key(plays).alias("group_key"), FOLD, SCORE
    )


def retrain_from_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the deliveries, retrain all 700 trees and return each play's score."""
    deliveries_path = dataset.path(folder, dataset.LINES)
    output_dir = new_scratch_folder(spark, "retraining")
    return run_retraining(
        spark, dataset.get_job_inputs(folder), deliveries_path, output_dir
    ).scores


def mean_gain_importance(
    spark: SparkSession, folder: str, overrides: Overrides = None
) -> DataFrame:
    """Return the top 20 features by split gain across the user-grouped job's fold models."""
    recipe = recipes.GROUPED_CV.tuned(overrides)
    return train(dataset.plays(spark, folder), recipe).importances()


def early_stopping_curve(
    spark: SparkSession, folder: str, overrides: Overrides = None
) -> DataFrame:
    """Return one compact model's training and validation AUC per iteration until early stopping.

    The saved model scores with the trees up to the best iteration.
    """
    recipe = recipes.COMPACT.tuned(overrides)
    curve, model = experiments.learning_curve(dataset.plays(spark, folder), recipe)
    model.save(spark, new_scratch_folder(spark, "early-stopped-model"))
    return curve


def seed_bagged_scores(
    spark: SparkSession,
    folder: str,
    overrides: Overrides = None,
    seeds: Sequence[int] = (42, 43),
) -> DataFrame:
    """The compact model's cross-validated scores under each seed, and their mean."""
    training = train(
        dataset.plays(spark, folder), recipes.COMPACT.tuned(overrides), seeds=seeds
    )
    training.publish(new_scratch_folder(spark, "seed-bagging"))
    return training.seed_scores


def compare_feature_sets(
    spark: SparkSession, folder: str, overrides: Overrides = None
) -> DataFrame:
    """Compare the AUC of the five feature sets on the same folds to see which additions help."""
    inputs = dataset.get_job_inputs(folder)
    recipe = recipes.SESSION.tuned(overrides)
    return experiments.compare_feature_sets(
        inputs.plays(spark), inputs.sides(spark), recipe
    )


def compare_boosting_settings(
    spark: SparkSession, folder: str, overrides: Overrides = None
) -> DataFrame:
    """Compare the AUC of the three boosting presets on the same folds and flag the best."""
    recipe = recipes.COMPACT.tuned(overrides)
    return experiments.compare_settings(dataset.plays(spark, folder), recipe)


def backtest_auc(
    spark: SparkSession, folder: str, overrides: Overrides = None
) -> DataFrame:
    """Return the compact model's out-of-fold AUC and its AUC on later plays with masked labels."""
    return experiments.backtest(
        dataset.plays(spark, folder), recipes.COMPACT.tuned(overrides)
    )


def score_with_saved_model(
    spark: SparkSession, folder: str, overrides: Overrides = None
) -> DataFrame:
    """Return test scores from a saved and reloaded model alongside those from the training run."""
    inputs = dataset.get_job_inputs(folder)
    work_dir = new_scratch_folder(spark, "saved-model")
    direct_scores = run_training(spark, inputs, f"{work_dir}/model", overrides).filter(
        F.col(IS_TEST) == 1
    )
    reloaded_scores = run_scoring(
        spark, inputs, f"{work_dir}/model", f"{work_dir}/output"
    ).scores
    direct_scores = direct_scores.select(*PLAY_KEY, F.col(SCORE).alias("direct_proba"))
    return reloaded_scores.join(direct_scores, list(PLAY_KEY)).select(
        ID, SCORE, "direct_proba"
    )


def resume_cross_validation(
    spark: SparkSession, folder: str, overrides: Overrides = None
) -> DataFrame:
    """Stop cross-validation after two folds, resume it and return the out-of-fold scores."""
    work_dir = new_scratch_folder(spark, "cross-validation")
    recipe = recipes.COMPACT.tuned(overrides)
    ResumableCrossValidation(
        spark, dataset.get_job_inputs(folder), work_dir, recipe
    ).run(max_folds=2)
    resumed_cv = ResumableCrossValidation(
        spark, dataset.get_job_inputs(folder), work_dir, recipe
    )
    resumed_cv.run()
    return resumed_cv.out_of_fold_scores().drop(IS_TEST)


def _run_baseline_job(
    spark: SparkSession, folder: str, overrides: Overrides
) -> JobResult:
    return run_baseline(
        spark,
        dataset.get_job_inputs(folder),
        new_scratch_folder(spark, "baseline"),
        overrides,
    )


def _run_cv_job(
    spark: SparkSession, folder: str, recipe: Recipe, overrides: Overrides
) -> DataFrame:
    output_dir = new_scratch_folder(spark, f"{recipe.features.name}-model")
    result = run_cross_validated(
        spark, dataset.get_job_inputs(folder), output_dir, overrides, recipe=recipe
    )
    return result.scores
