"""End-to-end job tests that check accuracy on held-out plays and the written outputs."""

from dataclasses import replace

import pandas as pd
import pytest
from skipcast.operators.splits import temporal_holdout
from skipcast.plans.baseline_job import run_baseline
from skipcast.queries import dataset, jobs
from skipcast.sources.outputs import write_table
from tests.support import (
    FAST_FOREST_PARAMS,
    shuffle_raises_scores,
)

# Minimal model for tests that exercise job logic rather than accuracy.
SMALL_MODEL_PARAMS = {"rounds": 2, "max_depth": 2}


def read_predictions(output_dir):
    return pd.concat(
        map(pd.read_csv, sorted((output_dir / "predictions").glob("part-*")))
    )


def test_baseline(spark, sample_folder, tmp_path):
    result = run_baseline(
        spark, dataset.get_job_inputs(sample_folder), str(tmp_path), FAST_FOREST_PARAMS
    )
    predictions = read_predictions(tmp_path)
    counts = result.reports["row_counts"].first()
    assert counts.labelled + counts.unlabelled == 2_000 + 2_500
    assert len(predictions) == counts.unlabelled > 2_500
    assert predictions.obs_id.is_monotonic_increasing
    assert predictions.pred_proba.between(0, 1).all()
    assert shuffle_raises_scores(predictions, sample_folder)
    assert result.reports["importances"].count() == 4


@pytest.mark.parametrize("job", [run_baseline])
def test_strict_jobs_require_all_log_columns(spark, tiny_folder, tmp_path, job):
    inputs = dataset.get_job_inputs(tiny_folder)
    with pytest.raises(ValueError, match="Neither log has the columns reason_end"):
        job(spark, replace(inputs, train=inputs.test), str(tmp_path))


def test_seed_bagging_uses_different_folds_and_averages_scores(spark, awkward_folder):
    scores = jobs.seed_bagged_scores(
        spark, awkward_folder, SMALL_MODEL_PARAMS
    ).toPandas()
    by_seed = scores.pivot(index=["obs_id", "is_test"], columns="seed")
    assert len(scores) == 2 * 390
    assert not by_seed.fold[42].equals(by_seed.fold[43])
    assert list(by_seed.pred_proba[43]) == pytest.approx(
        list(by_seed.seed_proba.mean(axis=1))
    )


def test_learning_curve_ends_at_early_stopping_round(spark, tiny_folder):
    params = {"rounds": 12, "patience": 2, "max_depth": 3, "learning_rate": 0.8}
    curve = jobs.early_stopping_curve(spark, tiny_folder, params).toPandas()
    best_round = curve.valid_auc.idxmax()
    assert list(curve.round_no) == list(range(best_round + 3))
    assert list(curve.is_best) == [
        int(round_no == best_round) for round_no in curve.round_no
    ]
    assert curve.train_auc.iloc[-1] > curve.train_auc.iloc[0]


def test_feature_sets_are_compared_on_the_same_folds(spark, tiny_folder):
    results = jobs.compare_feature_sets(
        spark, tiny_folder, SMALL_MODEL_PARAMS
    ).toPandas()
    by_set = results.groupby("feature_set")
    expected_counts = {
        "grouped_cv": 32,
        "session": 38,
        "compact": 27,
        "enriched": 62,
        "recency": 52,
    }
    assert by_set.feature_count.first().to_dict() == expected_counts
    assert set(by_set.plays.sum()) == {1_000}
    assert set(results.groupby("fold").plays.nunique()) == {1}
    assert list(results.mean_auc) == pytest.approx(list(by_set.auc.transform("mean")))


def test_selects_hyperparameters_with_best_mean_auc(spark, tiny_folder):
    results = jobs.compare_boosting_settings(
        spark, tiny_folder, {"rounds": 1}
    ).toPandas()
    assert len(results) == 15
    best_setting = results.groupby("setting").auc.mean().idxmax()
    assert set(results[results.is_chosen == 1].setting) == {best_setting}


def test_saved_model_reproduces_training_run_scores(spark, awkward_folder):
    scores = jobs.score_with_saved_model(
        spark, awkward_folder, {"rounds": 2}
    ).toPandas()
    assert len(scores) == 90
    assert scores.pred_proba.nunique() > 10
    assert list(scores.pred_proba) == pytest.approx(
        list(scores.direct_proba), abs=1e-12
    )
