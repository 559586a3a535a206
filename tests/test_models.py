"""Test models, early stopping and cross-validation on synthetic plays with a known signal."""

import math
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from skipcast.models.boosting import fit_boosted_trees
from skipcast.models.matrix import FeatureMatrix
from skipcast.models.settings import SESSION_BOOSTING, override_settings
from skipcast.runtime.session import create_small_table
from tests import brute_force
from tests.support import column

FEATURES = ("signal", "gappy", "noise", "constant")
BOOSTING = replace(SESSION_BOOSTING, rounds=5, max_depth=3)


@pytest.fixture(scope="module")
def table(spark):
    """Plays that are more likely to be skipped when ``signal`` is high or ``gappy`` is missing."""
    rng = random.Random(6)
    rows = []
    for obs_id in range(3_000):
        signal = rng.random()
        nullable_value = rng.choice([None, math.nan, math.inf, -4.0, 1.0, 2.0])
        is_missing = nullable_value is None or not math.isfinite(nullable_value)
        target = int(rng.random() < 0.5 * signal**2 + 0.3 * is_missing)
        label_fields = (1, None, None) if obs_id >= 2_700 else (0, target, obs_id % 3)
        rows.append((obs_id, *label_fields, signal, nullable_value, rng.random(), 1.0))
    feature_schema = ", ".join(f"{name} double" for name in FEATURES)
    return create_small_table(
        spark,
        rows,
        f"obs_id bigint, is_test int, target int, fold int, {feature_schema}",
    )


@pytest.fixture(scope="module")
def matrix(table):
    return FeatureMatrix.of(table, FEATURES, keep=["fold"])


@pytest.fixture(scope="module")
def boosted(matrix):
    return fit_boosted_trees(matrix, BOOSTING, F.col("fold") != 0)


def compute_auc(scored_df):
    pdf = scored_df.select("target", "pred_proba").toPandas()
    return brute_force.auc(pdf.target, pdf.pred_proba)


def test_scores_match_mllib(matrix, boosted):
    mllib_df = boosted.ensemble.transform(matrix.unlabelled)
    expected = column(
        mllib_df.withColumn("skip", vector_to_array("probability")[1]), "skip"
    )
    scores = column(boosted.predict_proba(matrix.unlabelled), "pred_proba")
    assert scores == pytest.approx(expected, abs=1e-12)


def test_truncated_ensemble_matches_shorter_fit_on_repartitioned_data(
    table, matrix, boosted
):
    repartitioned = FeatureMatrix.of(table.repartition(7), FEATURES, keep=["fold"])
    two_round_model = fit_boosted_trees(
        repartitioned, replace(BOOSTING, rounds=2), F.col("fold") != 0
    )
    expected = column(two_round_model.predict_proba(matrix.unlabelled), "pred_proba")
    scores = column(boosted.first(2).predict_proba(matrix.unlabelled), "pred_proba")
    assert scores == pytest.approx(expected, abs=1e-9)


def test_large_fit_is_independent_of_core_count(spark, monkeypatch):
    signal, noise = (
        F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1_000)) for seed in (1, 2)
    )
    plays = spark.range(200_000).select(
        F.col("id").alias("obs_id"),
        F.lit(0).alias("is_test"),
        (signal > noise).cast("int").alias("target"),
        signal.alias("signal"),
    )
    scores = []
    for cores in (2, 16):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        large_matrix = FeatureMatrix.of(plays.repartition(cores), ["signal"])
        model = fit_boosted_trees(large_matrix, replace(BOOSTING, rounds=2))
        scores += [
            column(
                model.predict_proba(large_matrix.labelled.where("obs_id < 300")),
                "pred_proba",
            )
        ]
    assert scores[0] == pytest.approx(scores[1], abs=1e-9)


def test_class_weights_increase_minority_class_scores(matrix, boosted):
    unweighted = fit_boosted_trees(
        matrix, replace(BOOSTING, skip_weight=1.0), F.col("fold") != 0
    )
    weighted_mean, unweighted_mean = (
        np.mean(column(model.predict_proba(matrix.unlabelled), "pred_proba"))
        for model in (boosted, unweighted)
    )
    assert weighted_mean > unweighted_mean + 0.05


def test_rejects_unknown_settings_and_missing_labels(table):
    with pytest.raises(ValueError, match="Unknown settings: reg_alpha"):
        override_settings(BOOSTING, {"reg_alpha": 0.5})
    with pytest.raises(ValueError, match="no labelled plays"):
        FeatureMatrix.of(table.where("is_test = 1"), FEATURES)
