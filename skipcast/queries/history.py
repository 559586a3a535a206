"""Queries for features derived from each user's listening history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skipcast.operators import history
from skipcast.operators.columns import (
    CALENDAR_FEATURES,
    calendar_features,
    flags_to_int,
)
from skipcast.operators.moving_average import label_ema
from skipcast.plans.history_store import STORED_FEATURES, HistoryStore
from skipcast.plans.holdout_features import GAP, median_training_gap
from skipcast.queries import dataset
from skipcast.runtime.storage import new_scratch_folder, stage
from skipcast.schema import FLAG_COLUMNS, IS_TEST, PLAY_KEY, TARGET, USER


def session_skip_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each play's session position and the user's skip history before that play."""
    features = ["user_order", *history.SESSION_FEATURES, *history.SKIP_FEATURES]
    return _select_history_features(spark, folder, features, keep=[USER])


def play_order_and_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Number each user's plays and compute the seconds to the previous and next play."""
    return _select_history_features(spark, folder, history.ORDER_FEATURES, keep=[USER])


def capped_previous_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute whole seconds since the previous play, capped at 48 hours.

    Missing gaps are imputed with the training median.
    """
    gaps = history.scan_histories(
        dataset.load_plays_labelled_by_outcome(spark, folder),
        lambda scan: {GAP: history.seconds_since_previous(scan)},
    )
    gaps = stage(gaps.select(*PLAY_KEY, TARGET, GAP), "gaps")
    median = median_training_gap(gaps)
    capped_gap = history.gap_prev_capped(F.col(GAP), median)
    return gaps.select(
        *PLAY_KEY, capped_gap.alias("dt_prev"), F.lit(median).alias("median_gap")
    )


def calendar_and_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return each play's UTC hour, day of week, weekend flag and 0/1 playback flags."""
    plays = flags_to_int(calendar_features(dataset.plays(spark, folder)))
    return plays.select(*PLAY_KEY, *CALENDAR_FEATURES, *FLAG_COLUMNS)


def change_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag artist changes, track changes and track changes across a session boundary."""
    return _select_history_features(spark, folder, history.CHANGE_FEATURES)


def play_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize plays at gaps over 30 minutes, returning session ID, position and length."""
    return _select_history_features(
        spark, folder, ["new_session", *history.SESSION_FEATURES], keep=[USER]
    )


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per session with its time range and play, skip and distinct track counts."""
    return history.summarize_sessions(dataset.plays(spark, folder))


def running_skip_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's cumulative skip rate over training plays before the current row."""
    return _select_history_features(
        spark, folder, ["earlier_labelled", "user_skip_cummean"]
    )


def recent_skips(spark: SparkSession, folder: str) -> DataFrame:
    """Return the previous play's label and the rolling skip rate over the five preceding plays."""
    return _select_history_features(spark, folder, ["prev_target", "user_skip_roll5"])


def artist_track_recency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the log-scaled time since the user last played the same artist and the same track."""
    return _select_history_features(spark, folder, list(history.RECENCY_FEATURES))


def skip_moving_average(
    spark: SparkSession, folder: str, alpha: float = 0.1
) -> DataFrame:
    """Compute an exponential moving average of each user's previous skip labels."""
    return label_ema(dataset.plays(spark, folder), alpha).select(
        *PLAY_KEY, "user_skip_ema"
    )


def history_in_id_order(spark: SparkSession, folder: str) -> DataFrame:
    """Compute history features in arrival (ID) order; only session starts use event-time order."""
    features = [
        "new_session",
        "artist_change",
        "track_changed",
        *history.SESSION_FEATURES,
        *history.SKIP_FEATURES,
        *history.RECENCY_FEATURES,
    ]
    return _select_history_features(spark, folder, features, order="id")


def incremental_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Store features for training plays, add test plays incrementally and return the table."""
    plays = dataset.plays(spark, folder)
    store = HistoryStore(spark, new_scratch_folder(spark, "history"))
    store.add(plays.filter(F.col(IS_TEST) == 0))
    store.add(plays.filter(F.col(IS_TEST) == 1))
    return store.read().select(*PLAY_KEY, *STORED_FEATURES)


def _select_history_features(
    spark: SparkSession,
    folder: str,
    features: Sequence[str],
    keep: Sequence[str] = (),
    order: str = "time",
) -> DataFrame:
    plays = history.add_history(dataset.plays(spark, folder), features, order=order)
    return plays.select(*PLAY_KEY, *keep, *features)
