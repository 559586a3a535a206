"""Common encodings, fitted and applied in one call. Use ``Encoder`` to reuse the fitted state."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skipcast.operators.category_stats import SMOOTHING
from skipcast.operators.columns import feature_array, order_features
from skipcast.operators.encoder import Encoder
from skipcast.operators.encoding_kinds import Encoding, Frequency, Ordinal, SkipRate
from skipcast.operators.labels import is_labelled
from skipcast.operators.lookup import lookup
from skipcast.operators.ordered_groups import scan_table
from skipcast.operators.splits import group_kfold, stratified_kfold
from skipcast.schema import (
    ARTIST_NAME,
    FOLD,
    NUM_FOLDS,
    ID,
    IS_TEST,
    PLATFORM,
    TRACK,
    USER,
)

FREQUENCY_FEATURES = {"track_freq_all": TRACK, "user_activity_all": USER}
TARGET_ENCODED_COLUMNS = (PLATFORM, ARTIST_NAME)
TARGET_ENCODING_SEED = 2025


def build_target_encodings(
    columns: Iterable[str] = TARGET_ENCODED_COLUMNS,
    fold: str | None = None,
    smoothing: float = SMOOTHING,
) -> dict[str, SkipRate]:
    """Build a smoothed skip-rate encoding named ``<column>_te`` for each column."""
    return {f"{column}_te": SkipRate(column, smoothing, fold) for column in columns}


def target_encoding_folds(
    plays: DataFrame,
    name: str = FOLD,
    folds: int = NUM_FOLDS,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Assign folds by user to prevent target leakage, or stratified folds without a user column."""
    if USER in plays.columns:
        return group_kfold(
            plays, name, folds=folds, allow_empty_folds=True, counts=counts
        )
    return stratified_kfold(plays, name, folds, TARGET_ENCODING_SEED)


def frequency_encode(
    plays: DataFrame, columns: Mapping[str, str] = FREQUENCY_FEATURES
) -> DataFrame:
    """For each ``name: column``, count the labelled plays with the same value; 0 if missing."""
    encodings = {name: Frequency(column) for name, column in columns.items()}
    return _encode(plays, encodings, if_absent=F.lit(0).cast("bigint"))


def mean_encode(plays: DataFrame, column: str, name: str) -> DataFrame:
    """Add each category's in-sample skip rate, which includes the play's own target."""
    return _encode(plays, {name: SkipRate(column)}, if_absent=F.lit(0.0))


def oof_mean_encode(
    plays: DataFrame,
    column: str,
    name: str,
    fold: str = FOLD,
    *,
    prior_outside_folds: bool = True,
    folds: int = NUM_FOLDS,
    prior: float | None = None,
) -> DataFrame:
    """Add each category's unsmoothed out-of-fold skip rate.

    Unlabelled plays get the prior, or the rate over all folds if ``prior_outside_folds`` is false.
    """
    encoding = SkipRate(column, fold=fold, prior_outside_folds=prior_outside_folds)
    return _encode(
        plays, {name: encoding}, if_absent=F.lit(0.0), folds=folds, prior=prior
    )


def oof_target_encode(
    plays: DataFrame,
    columns: Iterable[str] = TARGET_ENCODED_COLUMNS,
    fold: str = FOLD,
    *,
    smoothing: float = SMOOTHING,
    folds: int = NUM_FOLDS,
    prior: float | None = None,
) -> DataFrame:
    """Add the smoothed out-of-fold skip rate as ``<column>_te``. Test plays use all folds.

    The result is null for a missing column and for unlabelled training plays.
    """
    encodings = build_target_encodings(columns, fold, smoothing)
    encoded_df = _encode(
        plays, encodings, F.lit(None).cast("double"), folds=folds, prior=prior
    )
    is_eligible = is_labelled() | (F.col(IS_TEST) == 1)
    return encoded_df.withColumns(
        {name: F.when(is_eligible, F.col(name)) for name in encodings}
    )


def ordinal_encode(plays: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace string columns with codes fitted on the labelled plays; -1 for null or unseen."""
    return _encode(plays, {column: Ordinal(column) for column in columns})


def ordinal_encode_all(plays: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace string columns with codes fitted on all plays, so only null maps to -1."""
    return _encode(
        plays, {column: Ordinal(column, with_unlabelled=True) for column in columns}
    )


def factorize(plays: DataFrame, column: str, name: str) -> DataFrame:
    """Assign 0-based codes to the values of ``column``, including null, ordered by minimum id."""
    values = plays.groupBy(column).agg(F.min(ID).alias("_first"))
    indexed_df = scan_table(
        values, [], ["_first", column], lambda scan: {name: scan.position() - 1}
    )
    return lookup(plays, indexed_df.select(column, name), [column])


def assemble_features(
    plays: DataFrame, requested_features: Sequence[str], name: str = "features"
) -> tuple[DataFrame, list[str]]:
    """Assemble the usable requested features into an array: numeric first, then ordinal-encoded.

    Returns the plays and the feature names in array order.
    """
    numeric_cols, string_cols = order_features(plays, requested_features)
    features = [*numeric_cols, *string_cols]
    return (
        ordinal_encode(plays, string_cols).withColumn(name, feature_array(features)),
        features,
    )


def _encode(
    plays: DataFrame,
    encodings: Mapping[str, Encoding],
    if_absent: Column | None = None,
    **options,
) -> DataFrame:
    applicable = {name: e for name, e in encodings.items() if e.column in plays.columns}
    if applicable:
        plays = Encoder.fit(plays, applicable, **options).transform(plays)
    if if_absent is None:
        return plays
    return plays.withColumns(
        {name: if_absent for name in encodings if name not in applicable}
    )
