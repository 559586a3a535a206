"""Frequency, target and ordinal encoding queries for categorical columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skipcast.operators import encoding, splits
from skipcast.operators.category_stats import (
    CATEGORY_KEY,
    compute_category_stats,
    smoothed_rate,
)
from skipcast.operators.encoder import Encoder, Encodings
from skipcast.operators.encoding_kinds import Ordinal
from skipcast.operators.labels import class_balance, label_prior
from skipcast.operators.validation import unseen_categories
from skipcast.plans.feature_sets import ROW_FOLD, USER_FOLD
from skipcast.plans.holdout_features import fit_artist_stats
from skipcast.queries import dataset
from skipcast.runtime.storage import new_scratch_folder, stage
from skipcast.schema import (
    IP_ADDRESS,
    ARTIST_NAME,
    CATEGORY_COLUMNS,
    FOLD,
    ID,
    PLATFORM,
    PLAY_KEY,
    TARGET,
    TRACK,
    USER,
)
from skipcast.sources.outputs import write_table

_CODES = {column: Ordinal(column) for column in CATEGORY_COLUMNS}


def label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the training skip rate and the positive-class weight that balances the labels."""
    return class_balance(dataset.load_training_plays(spark, folder))


def frequency_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each play's track and user by their training play counts."""
    plays = encoding.frequency_encode(dataset.plays(spark, folder))
    return plays.select(*PLAY_KEY, *encoding.FREQUENCY_FEATURES)


def user_mean_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each user by their skip rate over all training plays, including the current row."""
    plays = encoding.mean_encode(dataset.plays(spark, folder), USER, "user_skip_ratio")
    return plays.select(*PLAY_KEY, "user_skip_ratio")


def attach_artist_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Save and attach artist play counts and skip rates fitted on the temporal training split."""
    split = splits.temporal_holdout(dataset.load_plays_with_outcome(spark, folder))
    stats = fit_artist_stats(split)
    stats.save(new_scratch_folder(spark, "artist-stats"))
    return stats.transform(dataset.plays(spark, folder)).select(
        *PLAY_KEY, *stats.encodings
    )


def track_rate_out_of_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Compute out-of-fold track skip rates using row-level folds; test plays get the prior."""
    return _encode_track_rates(spark, folder, prior_outside_folds=True)


def track_rate_for_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rates like ``track_rate_out_of_fold``, but use all folds for test plays."""
    return _encode_track_rates(spark, folder, prior_outside_folds=False)


def target_encode_user_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute smoothed out-of-fold platform and artist skip rates using user-grouped folds."""
    plays = encoding.target_encoding_folds(dataset.plays(spark, folder), USER_FOLD)
    return _encode_out_of_fold(
        plays, USER_FOLD, encoding.build_target_encodings(fold=USER_FOLD)
    )


def target_encode_stratified(spark: SparkSession, folder: str) -> DataFrame:
    """Compute smoothed platform and artist skip rates on stratified folds not grouped by user."""
    plays = dataset.plays(spark, folder)
    plays = splits.stratified_kfold(plays, seed=encoding.TARGET_ENCODING_SEED)
    return _encode_out_of_fold(plays, FOLD, encoding.build_target_encodings(fold=FOLD))


def target_encode_given_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute smoothed skip rates for four columns on preassigned folds that a model can reuse."""
    columns = (PLATFORM, ARTIST_NAME, TRACK, IP_ADDRESS)
    plays = splits.first_id_folds(dataset.plays(spark, folder))
    plays = stage(plays.select(*PLAY_KEY, TARGET, FOLD, *columns), "folded-plays")
    encoded = encoding.oof_target_encode(plays, columns)
    return encoded.select(*PLAY_KEY, FOLD, *encoding.build_target_encodings(columns))


def fit_target_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Save and return the smoothed skip rate of every platform and artist, with the prior."""
    plays = dataset.load_training_plays(spark, folder)
    prior = label_prior(plays)
    rates = compute_category_stats(plays, encoding.TARGET_ENCODED_COLUMNS).withColumns(
        {
            "prior": F.lit(prior),
            "encoding": smoothed_rate(F.col("skips"), F.col("plays"), prior),
        }
    )
    return write_table(rates, new_scratch_folder(spark, "target-encodings"))


def ordinal_encode_train(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save vocabularies on training plays, then ordinal-encode the categorical columns."""
    plays = dataset.plays(spark, folder)
    encoder = Encoder.fit(plays, _CODES)
    encoder.save(new_scratch_folder(spark, "vocabularies"))
    return encoder.transform(plays).select(*PLAY_KEY, *CATEGORY_COLUMNS)


def ordinal_encode_all(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinal-encode the username and categorical columns, fitting on training and test plays."""
    columns = (USER, *CATEGORY_COLUMNS)
    encoded = encoding.ordinal_encode_all(dataset.plays(spark, folder), columns)
    return encoded.select(*PLAY_KEY, *columns)


def category_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the category and counts for each training code, for interpreting model splits."""
    encoder = Encoder.fit(dataset.load_training_plays(spark, folder), _CODES)
    return encoder.table.select(*CATEGORY_KEY, "code", "plays", "skips")


def user_group_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign consecutive group IDs to training users in order of first appearance."""
    plays = encoding.factorize(
        dataset.load_training_log(spark, folder), USER, "group_id"
    )
    return plays.select(ID, USER, "group_id")


def unseen_category_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count test plays with a value unseen in training, per categorical column."""
    return unseen_categories(dataset.plays(spark, folder), (USER, *CATEGORY_COLUMNS))


def _encode_track_rates(
    spark: SparkSession, folder: str, prior_outside_folds: bool
) -> DataFrame:
    plays = splits.kfold(dataset.plays(spark, folder), ROW_FOLD)
    output_col = "track_skip_ratio"
    prior = label_prior(plays)
    encoded = encoding.oof_mean_encode(
        plays,
        TRACK,
        output_col,
        ROW_FOLD,
        prior_outside_folds=prior_outside_folds,
        prior=prior,
    )
    return encoded.select(
        *PLAY_KEY, TARGET, F.lit(prior).alias("prior"), ROW_FOLD, output_col
    )


def _encode_out_of_fold(plays: DataFrame, fold: str, rates: Encodings) -> DataFrame:
    encoder = Encoder.fit(plays, rates)
    prior = F.lit(encoder.prior).alias("prior")
    return encoder.transform(plays).select(*PLAY_KEY, TARGET, prior, fold, *rates)
