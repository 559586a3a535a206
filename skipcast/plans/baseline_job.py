"""Quick baseline: a random forest trained on four features and 20% of the training log."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from skipcast.models.forest import fit_random_forest
from skipcast.models.importance import feature_importance
from skipcast.models.matrix import FeatureMatrix
from skipcast.models.settings import BASELINE_FOREST, override_settings
from skipcast.operators.columns import flags_to_int, parse_times
from skipcast.operators.history import add_history
from skipcast.operators.labels import (
    count_by_label_status,
    flag_unlabelled,
    union_train_test,
)
from skipcast.operators.metrics import top_features
from skipcast.operators.splits import SAMPLE_FRACTION, sample_rows
from skipcast.operators.validation import require_log_columns
from skipcast.plans.job_io import Inputs, JobResult, publish
from skipcast.runtime.storage import materialize
from skipcast.schema import FLAG_COLUMNS, PLAY_KEY, SCORE, TARGET

BASELINE_FEATURES = ("user_order", *FLAG_COLUMNS)
REPORTED_FEATURES = 20


def sample_plays(
    train_df: DataFrame, test_df: DataFrame, fraction: float = SAMPLE_FRACTION
) -> DataFrame:
    """Union a training sample with all test plays and compute ``user_order`` on the result."""
    plays = parse_times(union_train_test(sample_rows(train_df, fraction), test_df))
    return add_history(flag_unlabelled(plays), ["user_order"])


def run_baseline(
    spark: SparkSession,
    inputs: Inputs,
    output: str,
    overrides: Mapping[str, Any] | None = None,
    *,
    fraction: float = SAMPLE_FRACTION,
    single_file: bool = False,
) -> JobResult:
    """Score unlabelled plays left after sampling, and report ``row_counts`` and ``importances``."""
    settings = override_settings(BASELINE_FOREST, overrides)
    train_df, test_df = inputs.logs(spark)
    require_log_columns(train_df, test_df)
    matrix = FeatureMatrix.of(
        flags_to_int(sample_plays(train_df, test_df, fraction)), BASELINE_FEATURES
    )
    model = fit_random_forest(matrix, settings)
    scores_df = materialize(
        model.predict_proba(matrix.unlabelled).select(*PLAY_KEY, TARGET, SCORE)
    )
    importances_df = feature_importance(spark, [model]).drop("model")
    reports = {
        "row_counts": count_by_label_status(matrix.all_rows),
        "importances": top_features(importances_df, REPORTED_FEATURES),
    }
    return publish(scores_df, reports, output, single_file)
