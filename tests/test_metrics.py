"""Check exact metrics against brute force and approximate metrics against their error bounds."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skipcast.operators import metrics, sketches
from skipcast.queries import evaluation, evaluation_sql
from skipcast.queries.common_sql import PLAYS, build_history_sql
from skipcast.runtime.session import create_small_table
from tests import brute_force
from tests.support import column, run_sql

SCORED_SCHEMA = "fold int, target int, pred_proba double"


@pytest.fixture(scope="module")
def scored_rows():
    """Folds with continuous, tied, long-tailed and constant scores, plus a single-class fold."""
    rng = random.Random(5)
    samplers = [
        lambda target: rng.gauss(target, 1),
        lambda target: float(rng.random() < 0.1 + 0.3 * target),
        lambda target: rng.paretovariate(0.2 + target),
        lambda target: 0.5,
    ]
    targets = rng.choices([0, 0, 0, 1], k=6_000)
    rows = [
        (fold, t, sampler(t)) for fold, sampler in enumerate(samplers) for t in targets
    ]
    return [*rows, (4, 1, 0.3), (4, 1, 0.4), (4, None, 0.1)]


@pytest.mark.parametrize(
    ("measure", "error"), [(metrics.roc_auc, 1e-12), (metrics.approx_roc_auc, 2e-3)]
)
def test_auc_matches_pairwise_brute_force(spark, scored_rows, measure, error):
    auc_df = measure(create_small_table(spark, scored_rows, SCORED_SCHEMA), ["fold"])
    expected = [
        brute_force.auc(
            *zip(*(row[1:] for row in scored_rows if row[0] == fold), strict=True)
        )
        for fold in range(5)
    ]
    assert column(auc_df, "auc", order="fold") == pytest.approx(expected, abs=error)


def test_cv_summary_uses_population_stddev_of_non_null_aucs(spark):
    tied_rows = [(0, 0, 0.1), (0, 0, 0.5), (0, 1, 0.5), (0, 1, 0.9)]
    rows = [*tied_rows, (1, 0, 0.2), (1, 1, 0.3), (2, 0, 0.0), (None, None, 0.7)]
    summary = metrics.cv_summary(
        create_small_table(spark, rows, SCORED_SCHEMA)
    ).collect()
    assert [row.auc for row in summary] == [0.875, 1.0, None]
    assert summary[0][4:] == pytest.approx((0.9375, 0.0625, 10.5 / 12))


def test_importances_are_averaged_and_ranked_with_ties_broken_by_name(spark):
    gains = {"b": [0.5, 0.0], "a": [0.0, 0.5], "c": [0.5, 0.5], "unused": [0.0, 0.0]}
    rows = [
        (model, name, gain)
        for name, values in gains.items()
        for model, gain in enumerate(values)
    ]
    df = create_small_table(
        spark, rows[::-1], "model int, feature string, importance double"
    )
    assert metrics.top_features(metrics.mean_importance(df), 3).collect() == [
        (1, "c", [0.5, 0.5], 0.5),
        (2, "a", [0.0, 0.5], 0.25),
        (3, "b", [0.5, 0.0], 0.25),
    ]


def test_approx_feature_auc_is_within_tolerance(spark, sample_folder):
    exact = (
        run_sql(evaluation_sql.FEATURE_AUC_SQL, sample_folder)
        .sort_by("feature")
        .to_pylist()
    )
    estimated = sorted(evaluation.approx_feature_auc(spark, sample_folder).collect())
    for row, expected in zip(estimated, exact, strict=True):
        assert row.asDict() == pytest.approx(expected, abs=0.002)


def test_approx_gap_quantiles_are_within_rank_error_bound(spark, sample_folder):
    sql = f"WITH {PLAYS} SELECT gap FROM ({build_history_sql('plays')}) WHERE reason_end IS NOT NULL"
    gaps = np.sort(run_sql(sql, sample_folder)["gap"].drop_null())
    quantiles = evaluation.approx_gap_quantiles(spark, sample_folder).collect()
    assert [row.pct for row in quantiles] == [10, 25, 50, 75, 90, 99]
    for pct, count, value in quantiles:
        ranks = np.flatnonzero(gaps == value) + 1
        assert count == len(gaps)
        assert np.abs(ranks - count * pct / 100).min() <= 0.001 * count + 1


def test_quantiles_are_null_for_empty_input(spark, empty_folder):
    quantiles = evaluation.approx_gap_quantiles(spark, empty_folder).collect()
    assert [row[1:] for row in quantiles] == [(0, None)] * 6


def test_approx_vocabulary_sizes_are_within_tolerance(spark):
    row_id = F.col("id")
    df = spark.range(400_000).select(
        (row_id % 200_000).cast("string").alias("many"),
        F.when(row_id % 2 == 0, "").alias("empty_text"),
        F.lit(None).cast("string").alias("nothing"),
    )
    high_cardinality, *others = sketches.approx_vocabulary_sizes(
        df, df.columns
    ).collect()
    assert high_cardinality == ("many", 400_000, pytest.approx(200_000, rel=0.02))
    assert others == [("empty_text", 200_000, 1), ("nothing", 0, 0)]


def test_finds_frequent_categories_in_high_cardinality_column(spark):
    num_rows, row_id = 300_000, F.col("id")
    key = (
        F.when(row_id % 500 == 0, "just heavy")
        .when(row_id % 1_500 == 1, "too light")
        .when(row_id % 10 == 3, "")
        .when(row_id % 10 != 5, row_id.cast("string"))
    )
    frequent_df = sketches.approx_frequent_categories(
        spark.range(num_rows).select(key.alias("key")), ["key"]
    )
    counts = {row.category: row.plays for row in frequent_df.collect()}
    assert counts == pytest.approx(
        {"just heavy": 600, "": 30_000}, abs=0.001 * num_rows
    )
