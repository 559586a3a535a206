"""Queries that write each job's feature table and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skipcast.operators.columns import calendar_features, flags_to_int
from skipcast.operators.encoding import assemble_features
from skipcast.operators.history import add_history
from skipcast.plans import feature_sets
from skipcast.plans.feature_tables import build_features
from skipcast.plans.holdout_features import holdout_features
from skipcast.queries import dataset
from skipcast.runtime.storage import new_scratch_folder
from skipcast.schema import PLAY_KEY, TARGET
from skipcast.sources.outputs import write_table

# Mimics a feature list that has grown over time: includes IDs, a duplicate and a missing column.
DEFAULT_REQUESTED_FEATURES = (
    "obs_id",
    "platform",
    "target",
    "user_order",
    "username",
    "hour",
    "conn_country",
    "device_age",
    "hour",
    "user_dt_prev",
    "is_test",
    "ip_addr",
    "shuffle",
)


def holdout_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the 10 features for the holdout jobs, with artist stats from the temporal split."""
    features = holdout_features(dataset.load_plays_labelled_by_outcome(spark, folder))
    return write_table(features, new_scratch_folder(spark, "holdout-features"))


def grouped_cv_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build 32 features: gaps, change flags, frequencies, skip rates and codes (including user)."""
    return _write_feature_table(spark, folder, feature_sets.GROUPED_CV)


def session_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build 38 features: history, sessions, out-of-fold rates and ordinal codes."""
    return _write_feature_table(spark, folder, feature_sets.SESSION)


def compact_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build 27 features in 32-bit types: the session features without name and URI codes."""
    return _write_feature_table(spark, folder, feature_sets.COMPACT)


def enriched_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build 62 features: the session features plus 24 from the track and artist tables."""
    return _write_feature_table(spark, folder, feature_sets.ENRICHED)


def recency_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build 52 features: session features, artist and track recency, and 12 audio attributes."""
    return _write_feature_table(spark, folder, feature_sets.RECENCY)


def assemble_feature_matrix(
    spark: SparkSession,
    folder: str,
    wishes: tuple[str, ...] = DEFAULT_REQUESTED_FEATURES,
) -> DataFrame:
    """Assemble requested features into a numeric array per play, with names in column metadata."""
    plays = add_history(dataset.plays(spark, folder), ["user_order", "user_dt_prev"])
    matrix, feature_names = assemble_features(
        flags_to_int(calendar_features(plays)), wishes
    )
    return matrix.select(*PLAY_KEY, TARGET, "features").withMetadata(
        "features", {"names": feature_names}
    )


def _write_feature_table(
    spark: SparkSession, folder: str, feature_set: feature_sets.FeatureSet
) -> DataFrame:
    inputs = dataset.get_job_inputs(folder)
    table = build_features(inputs.plays(spark), feature_set, inputs.sides(spark))
    return write_table(
        table.rows, new_scratch_folder(spark, f"{feature_set.name}-features")
    )
