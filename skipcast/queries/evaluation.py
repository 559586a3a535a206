"""Evaluation of single features and a skip-rate baseline, plus estimates for job sizing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skipcast.models.rate_model import cross_val_rates, fold_rates, holdout_rates
from skipcast.operators import metrics, monitoring, sketches
from skipcast.operators.history import (
    add_history,
    scan_histories,
    seconds_since_previous,
)
from skipcast.operators.labels import count_skips, is_labelled
from skipcast.operators.reports import fill_missing_keys
from skipcast.operators.splits import IS_VALIDATION, first_id_folds, temporal_holdout
from skipcast.plans.feature_sets import COMPACT
from skipcast.plans.feature_tables import build_features
from skipcast.plans.holdout_features import GAP
from skipcast.queries import dataset
from skipcast.runtime.session import run_concurrently
from skipcast.runtime.storage import stage
from skipcast.schema import (
    ARTIST_NAME,
    CATEGORY_COLUMNS,
    FOLD,
    PLAY_KEY,
    SCORE,
    TARGET,
    TRACK,
    USER,
)

RANKED_HISTORY_FEATURES = (
    "user_dt_prev",
    "user_dt_next",
    "pos_in_session",
    "user_skip_cummean",
    "user_skip_roll5",
)
RANKED_FREQUENCY = "track_freq_all"
RANKED_FEATURES = (*RANKED_HISTORY_FEATURES, RANKED_FREQUENCY)
GAP_PERCENTAGES = (10, 25, 50, 75, 90, 99)

# Round scores so that mathematically equal rates tie despite floating-point error.
SCORE_DECIMALS = 9


def feature_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC of six features, using each on its own as the score."""
    return _compute_feature_aucs(dataset.plays(spark, folder), metrics.roc_auc)


def approx_feature_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate ``feature_auc`` from sketches to avoid shuffling the scores."""
    return _compute_feature_aucs(dataset.plays(spark, folder), metrics.approx_roc_auc)


def holdout_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the artist skip rate's training and validation AUC; the gap measures overfitting."""
    split = temporal_holdout(dataset.load_plays_with_outcome(spark, folder))
    aucs = metrics.roc_auc(holdout_rates(split, ARTIST_NAME), [IS_VALIDATION])
    return aucs.select(IS_VALIDATION, "plays", "skips", "auc")


def rate_model_cv_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return cross-validated scores from the baseline that uses only smoothed artist skip rates."""
    return _artist_rate_scores(dataset.plays(spark, folder)).select(
        *PLAY_KEY, TARGET, FOLD, SCORE
    )


def cv_auc_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report the baseline's per-fold AUCs, their mean and standard deviation, and pooled AUC."""
    return metrics.cv_summary(_out_of_fold_counts(spark, folder))


def auc_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the baseline's AUC for each user."""
    scored = _artist_rate_scores(dataset.load_training_plays(spark, folder))
    aucs = metrics.roc_auc(_round_scores(scored), [USER])
    return aucs.select(USER, "plays", "skips", "mean_score", "auc")


def score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the baseline's out-of-fold scores with the observed skip rate per score bin."""
    return monitoring.calibration(_out_of_fold_counts(spark, folder))


def feature_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each compact feature's distribution drift between the training and test logs."""
    table = build_features(dataset.plays(spark, folder), COMPACT)
    return monitoring.feature_drift(table.rows, table.features)


def approx_gap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of the gaps between plays, to choose a fill value or session timeout."""
    plays = dataset.load_plays_labelled_by_outcome(spark, folder)
    gaps = scan_histories(plays, lambda scan: {GAP: seconds_since_previous(scan)})
    quantiles = sketches.approx_quantiles(
        gaps.filter(is_labelled()), GAP, GAP_PERCENTAGES
    )
    return quantiles.toDF("pct", "gaps", "gap_seconds")


def approx_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cardinality of each categorical column in the training log."""
    training_log = dataset.load_training_log(spark, folder)
    return sketches.approx_vocabulary_sizes(training_log, (USER, *CATEGORY_COLUMNS))


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate heavy hitters: users, tracks and artists with at least 0.2% of training plays."""
    training_log = dataset.load_training_log(spark, folder)
    return sketches.approx_frequent_categories(training_log, (USER, TRACK, ARTIST_NAME))


def _compute_feature_aucs(
    plays: DataFrame, auc_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Return one AUC row per feature, even if there are no training plays."""

    def compute_history_aucs() -> DataFrame:
        features = add_history(plays, RANKED_HISTORY_FEATURES)
        return auc_fn(
            metrics.unpivot_feature_scores(features, RANKED_HISTORY_FEATURES),
            ["feature"],
        )

    def compute_frequency_auc() -> DataFrame:
        """Compute AUC from per-track counts alone, since all plays of a track share one score."""
        frequency = F.when(F.isnotnull(TRACK), F.col("plays")).otherwise(0)
        track_counts = count_skips(plays, TRACK).withColumn(SCORE, frequency)
        return metrics.roc_auc(track_counts).withColumn(
            "feature", F.lit(RANKED_FREQUENCY)
        )

    history_aucs, frequency_auc = run_concurrently(
        plays.sparkSession, [compute_history_aucs, compute_frequency_auc]
    )
    aucs = history_aucs.unionByName(frequency_auc, allowMissingColumns=True)
    all_feature_aucs = fill_missing_keys(aucs, "feature", RANKED_FEATURES)
    return all_feature_aucs.select("feature", "skips", "non_skips", "auc")


def _artist_rate_scores(plays: DataFrame) -> DataFrame:
    plays_with_folds = first_id_folds(plays).select(
        *PLAY_KEY, TARGET, FOLD, USER, ARTIST_NAME
    )
    return cross_val_rates(stage(plays_with_folds, "folded-plays"), ARTIST_NAME)


def _out_of_fold_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _round_scores(
        fold_rates(
            first_id_folds(dataset.load_training_plays(spark, folder)), ARTIST_NAME
        )
    )


def _round_scores(scored: DataFrame) -> DataFrame:
    return scored.withColumn(SCORE, F.round(SCORE, SCORE_DECIMALS))
