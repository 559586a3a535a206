"""Check the schema, key uniqueness and accuracy of the built-in modelling queries."""

import inspect

import pandas as pd
import pytest

from skipcast.queries import dataset, evaluation, jobs, splits, streams
from tests import brute_force
from tests.support import (
    FAST_BOOSTING_PARAMS,
    FAST_FOREST_PARAMS,
    shuffle_raises_scores,
)

# The minimum AUC thresholds hold even for models this small.
SMALL_BOOSTING_PARAMS = {"rounds": 3, "max_depth": 5}
SMALL_FOREST_PARAMS = {"trees": 10, "max_depth": 6}

PLAY_SCHEMA = "obs_id bigint, is_test int"
PLAY_KEY = ["obs_id", "is_test"]


def collect_and_validate(df, expected_schema, unique_key):
    assert ", ".join(map(" ".join, df.dtypes)) == expected_schema
    pdf = df.toPandas()
    assert not pdf.duplicated(unique_key).any()
    assert "pred_proba" not in pdf or pdf.pred_proba.between(0, 1).all()
    return pdf


@pytest.mark.parametrize(
    "query",
    [
        jobs.skip_grouped_cv,
        jobs.skip_session_model,
        jobs.skip_compact_model,
        jobs.skip_enriched_model,
        jobs.skip_recency_model,
    ],
)
def test_cross_validated_models(spark, sample_folder, query):
    schema = f"{PLAY_SCHEMA}, target int, fold int, pred_proba double"
    pdf = collect_and_validate(
        query(spark, sample_folder, SMALL_BOOSTING_PARAMS), schema, PLAY_KEY
    )
    assert len(pdf) == 12_500 and pdf.fold.isna().equals(pdf.is_test == 1)
    assert brute_force.auc(pdf.target, pdf.pred_proba) > 0.7


def test_group_key_falls_back_to_obs_id_without_usernames(spark, sample_folder):
    schema = f"{PLAY_SCHEMA}, target int, group_key string, fold int, pred_proba double"
    result = jobs.skip_model_without_users(spark, sample_folder, FAST_BOOSTING_PARAMS)
    pdf = collect_and_validate(result, schema, PLAY_KEY)
    assert list(pdf.group_key) == list(map(str, pdf.obs_id))
    assert pdf.fold.value_counts().to_dict() == dict.fromkeys(range(5), 2_000)
    assert brute_force.auc(pdf.target, pdf.pred_proba) > 0.62


@pytest.mark.parametrize(
    ("query", "budget"),
    [
        (jobs.skip_holdout_boosting, SMALL_BOOSTING_PARAMS),
        (jobs.skip_holdout_forest, SMALL_FOREST_PARAMS),
    ],
)
def test_holdout_models(spark, sample_folder, query, budget):
    schema = (
        f"{PLAY_SCHEMA}, target int, temporal_validation int, user_validation int, pred_proba double, "
        "user_model_proba double"
    )
    pdf = collect_and_validate(query(spark, sample_folder, budget), schema, PLAY_KEY)
    temporal_holdout = pdf[pdf.temporal_validation == 1]
    user_holdout = pdf[pdf.user_validation == 1]
    assert brute_force.auc(temporal_holdout.target, temporal_holdout.pred_proba) > 0.65
    assert brute_force.auc(user_holdout.target, user_holdout.user_model_proba) > 0.65


@pytest.mark.parametrize(
    ("query", "budget"),
    [
        (jobs.skip_forest_baseline, FAST_FOREST_PARAMS),
        (streams.stream_score_plays, FAST_BOOSTING_PARAMS),
    ],
)
def test_shuffle_mode_increases_test_set_scores(spark, sample_folder, query, budget):
    schema = "obs_id bigint, pred_proba double"
    pdf = collect_and_validate(query(spark, sample_folder, budget), schema, "obs_id")
    assert len(pdf) == 2_500 and shuffle_raises_scores(pdf, sample_folder)


def test_seed_bagging(spark, sample_folder):
    schema = f"{PLAY_SCHEMA}, seed int, target int, fold int, seed_proba double, pred_proba double"
    result = jobs.seed_bagged_scores(
        spark, sample_folder, SMALL_BOOSTING_PARAMS | {"rounds": 1}
    )
    pdf = collect_and_validate(result, schema, [*PLAY_KEY, "seed"]).query("seed == 42")
    assert brute_force.auc(pdf.target, pdf.pred_proba) > 0.7


def test_resumed_cross_validation(spark, sample_folder):
    schema = "obs_id bigint, target int, fold int, fitted_in_run int, pred_proba double"
    pdf = collect_and_validate(
        jobs.resume_cross_validation(spark, sample_folder, SMALL_BOOSTING_PARAMS),
        schema,
        "obs_id",
    )
    assert (pdf.fitted_in_run == 1).equals(pdf.fold < 2)
    assert brute_force.auc(pdf.target, pdf.pred_proba) > 0.7


@pytest.mark.parametrize(
    ("query", "name", "columns"),
    [
        (
            jobs.compare_feature_sets,
            "feature_set",
            "feature_count int, plays bigint, {}",
        ),
        (
            jobs.compare_boosting_settings,
            "setting",
            "max_depth int, learning_rate double, {}, is_chosen int",
        ),
    ],
)
def test_model_comparisons(spark, sample_folder, query, name, columns):
    value_schema = columns.format("auc double, best_round int, mean_auc double")
    result = query(spark, sample_folder, SMALL_BOOSTING_PARAMS | {"rounds": 1})
    assert (
        collect_and_validate(
            result, f"{name} string, fold int, {value_schema}", [name, "fold"]
        ).mean_auc.min()
        > 0.7
    )


def test_early_stopping_best_round_meets_auc_threshold(spark, sample_folder):
    schema = "round_no int, train_auc double, valid_auc double, is_best int, budget int, patience int"
    pdf = collect_and_validate(
        jobs.early_stopping_curve(spark, sample_folder, SMALL_BOOSTING_PARAMS),
        schema,
        "round_no",
    )
    assert pdf[pdf.is_best == 1].valid_auc.item() > 0.65


def test_backtest_auc(spark, sample_folder):
    schema = "validation string, plays bigint, skips bigint, auc double"
    pdf = collect_and_validate(
        jobs.backtest_auc(spark, sample_folder, SMALL_BOOSTING_PARAMS),
        schema,
        "validation",
    )
    assert len(pdf) == 2 and pdf.plays.sum() == 10_000 and pdf.auc.min() > 0.7


@pytest.mark.parametrize(
    ("query", "budget", "places", "used"),
    [
        (jobs.baseline_feature_importance, SMALL_FOREST_PARAMS, 4, {"shuffle"}),
        (jobs.holdout_feature_importance, SMALL_BOOSTING_PARAMS, 10, {"dt_prev"}),
        (
            jobs.mean_gain_importance,
            SMALL_BOOSTING_PARAMS,
            20,
            {"user_dt_prev", "user_skip_ratio"},
        ),
    ],
)
def test_feature_importances(spark, sample_folder, query, budget, places, used):
    pdf = query(spark, sample_folder, budget).toPandas().sort_values("place")
    assert list(pdf.place) == list(range(1, places + 1)) and pdf.feature.is_unique
    assert pdf.importance.is_monotonic_decreasing
    assert used <= set(pdf[pdf.importance > 0].feature)


def test_queries_have_no_default_hyperparameter_overrides():
    for query in [
        *filter(inspect.isfunction, vars(jobs).values()),
        streams.stream_score_plays,
    ]:
        overrides = inspect.signature(query).parameters.get("overrides")
        assert overrides is None or overrides.default in (None, overrides.empty)


def test_stratified_folds(spark, tiny_folder):
    result = splits.stratified_folds(spark, tiny_folder)
    pdf = collect_and_validate(result, "obs_id bigint, target int, fold int", "obs_id")
    counts = pd.crosstab(pdf.fold, pdf.target)
    assert (
        len(pdf) == 1_000
        and len(counts) == 5
        and (counts.max() - counts.min() <= 1).all()
    )


def test_approx_distinct_counts_and_heavy_hitters(spark, sample_folder):
    train_pdf = pd.read_parquet(dataset.path(sample_folder, dataset.TRAIN))
    schema = "column_name string, filled bigint, distinct_values bigint"
    sizes = collect_and_validate(
        evaluation.approx_category_counts(spark, sample_folder), schema, "column_name"
    )
    assert len(sizes) == 15
    for name, non_null_count, distinct_count in sizes.itertuples(index=False):
        assert non_null_count == train_pdf[name].count()
        assert distinct_count == pytest.approx(
            train_pdf[name].nunique(), rel=0.05, abs=2
        )

    schema = "column_name string, category string, plays bigint, total_plays bigint"
    result = evaluation.approx_heavy_keys(spark, sample_folder)
    heavy_hitters = collect_and_validate(result, schema, ["column_name", "category"])
    assert heavy_hitters.column_name.nunique() == 3 and set(
        heavy_hitters.total_plays
    ) == {len(train_pdf)}
    for name, group in heavy_hitters.groupby("column_name"):
        counts = train_pdf[name].value_counts()
        assert (
            {*counts[counts >= 20].index}
            <= {*group.category}
            <= {*counts[counts >= 10].index}
        )
        assert list(group.plays) == pytest.approx(list(counts[group.category]), abs=10)
