"""Build feature tables by fitting new lookups or applying previously fitted ones."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skipcast.models.matrix import FeatureMatrix
from skipcast.operators.census import PlayCounts
from skipcast.operators.columns import (
    calendar_features,
    flags_to_int,
    downcast_numerics,
    select_features,
)
from skipcast.operators.encoder import Encoder
from skipcast.operators.encoding import target_encoding_folds
from skipcast.operators.history import add_history
from skipcast.operators.items import COMPARED_COLUMNS, Items
from skipcast.operators.labels import is_labelled
from skipcast.operators.splits import kfold_rule
from skipcast.plans.attributes import Attributes, with_derived_features
from skipcast.plans.feature_sets import (
    FREQUENCIES,
    ROW_FOLD,
    TRACK_RATE,
    USER_FOLD,
    USER_RATE,
    FeatureSet,
)
from skipcast.runtime.session import run_concurrently
from skipcast.runtime.storage import stage
from skipcast.schema import CONTENT_COLUMNS, PLAY_KEY, TARGET, USER
from skipcast.sources.outputs import read_manifest, write_manifest
from skipcast.sources.side_tables import NO_SIDE_TABLES, SideTables

# If the source column is missing, counts and unsmoothed rates are 0. Other encodings are omitted.
_ZERO_IF_ABSENT = {
    **dict.fromkeys(FREQUENCIES, "bigint"),
    **dict.fromkeys([*USER_RATE, *TRACK_RATE], "double"),
}


@dataclass(frozen=True)
class FittedLookups:
    """The encoders and statistics fitted on a feature table's training plays."""

    prior: float
    log_encoder: Encoder | None
    attribute_encoder: Encoder | None
    median_track_age: float | None

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the lookups, overwriting any existing output."""
        encoders = {"log": self.log_encoder, "attributes": self.attribute_encoder}
        fitted_names = [name for name, encoder in encoders.items() if encoder]
        for name in fitted_names:
            encoders[name].save(f"{folder}/{name}")
        manifest = {
            "prior": self.prior,
            "encoders": fitted_names,
            "median_track_age": self.median_track_age,
        }
        write_manifest(spark, manifest, f"{folder}/manifest")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FittedLookups:
        """Load lookups written by ``save``."""
        manifest = read_manifest(spark, f"{folder}/manifest")
        encoders = {
            name: Encoder.load(spark, f"{folder}/{name}")
            for name in manifest["encoders"]
        }
        return cls(
            manifest["prior"],
            encoders.get("log"),
            encoders.get("attributes"),
            manifest["median_track_age"],
        )


@dataclass(frozen=True)
class FeatureTable:
    """A DataFrame with one row per play, its feature column names and its fitted lookups."""

    rows: DataFrame
    features: list[str]
    lookups: FittedLookups
    row_count: int | None = None

    def matrix(self, keep: Sequence[str] = ()) -> FeatureMatrix:
        """Return the feature matrix for training, passing through the columns in ``keep``."""
        return FeatureMatrix.of(self.rows, self.features, keep, self.row_count)


def build_features(
    plays: DataFrame,
    feature_set: FeatureSet,
    sides: SideTables = NO_SIDE_TABLES,
    history_order: str = "time",
    keep: Sequence[str] = (),
) -> FeatureTable:
    """Fit a feature set's lookups on the labelled plays and compute features for all plays.

    Each row also contains the play's key, target and username, the fold columns used for
    out-of-fold rates, and the columns in ``keep``.
    """
    return build_feature_tables(plays, [feature_set], sides, history_order, keep)[0]


def build_feature_tables(
    plays: DataFrame,
    feature_sets: Sequence[FeatureSet],
    sides: SideTables = NO_SIDE_TABLES,
    history_order: str = "time",
    keep: Sequence[str] = (),
) -> list[FeatureTable]:
    """Like ``build_features`` for multiple sets, sharing history features, folds and encoders."""
    spark = plays.sparkSession
    play_counts = PlayCounts.of(plays)
    plays = _with_rate_folds(plays, feature_sets, play_counts)
    log_encoders = _fit_log_encoders(plays, feature_sets, play_counts.prior)
    items = _hashed_items(plays, log_encoders, keep)

    def build_shared_history() -> DataFrame:
        names = list(dict.fromkeys(name for fs in feature_sets for name in fs.history))
        df = items.shortened(plays) if items else plays
        df = add_history(
            df, names, order=history_order, prior=play_counts.prior, census=play_counts
        )
        return stage(df, "history") if len(feature_sets) > 1 else df

    fit_tasks = [
        partial(_fit_attributes, plays, fs, sides, items) for fs in feature_sets
    ]
    history, *fit_results = run_concurrently(spark, [build_shared_history, *fit_tasks])
    tables, keep = [], [ROW_FOLD, USER_FOLD, *keep]
    for fs, encoder, (attributes, *attribute_lookups) in zip(
        feature_sets, log_encoders, fit_results, strict=True
    ):
        lookups = FittedLookups(play_counts.prior, encoder, *attribute_lookups)
        tables.append(
            _assemble_feature_table(
                plays, history, attributes, fs, lookups, keep, play_counts.rows, items
            )
        )
    return tables


def apply_features(
    plays: DataFrame,
    feature_set: FeatureSet,
    lookups: FittedLookups,
    sides: SideTables = NO_SIDE_TABLES,
    history_order: str = "time",
) -> FeatureTable:
    """Compute features for the unlabelled plays using previously fitted lookups.

    Labelled plays are used only to compute history features.
    """
    history = add_history(
        plays, feature_set.history, order=history_order, prior=lookups.prior
    )
    unlabelled_df = plays.filter(~is_labelled())
    attributes = Attributes.of(unlabelled_df, feature_set, sides)
    return _assemble_feature_table(
        unlabelled_df,
        history.filter(~is_labelled()),
        attributes,
        feature_set,
        lookups,
        [],
    )


def _with_rate_folds(
    plays: DataFrame, feature_sets: Sequence[FeatureSet], census: PlayCounts
) -> DataFrame:
    """Add the fold columns required by the feature sets' out-of-fold rates."""
    required_folds = {rate.fold for fs in feature_sets for rate in fs.rates.values()}
    build_row_fold = partial(kfold_rule, plays, labelled=census.labelled)
    add_user_fold = partial(
        target_encoding_folds, plays, USER_FOLD, counts=census.by_user
    )
    row_fold_cols, df = run_concurrently(
        plays.sparkSession,
        [
            lambda: {ROW_FOLD: build_row_fold()} if ROW_FOLD in required_folds else {},
            lambda: add_user_fold() if USER_FOLD in required_folds else plays,
        ],
    )
    return df.withColumns(row_fold_cols)


def _fit_log_encoders(
    plays: DataFrame, feature_sets: Sequence[FeatureSet], prior: float
) -> list[Encoder | None]:
    """Fit an encoder per feature set, reusing an earlier one if it covers all the encodings."""
    encoders = []
    for feature_set in feature_sets:
        required = {
            name: e
            for name, e in feature_set.encodings.items()
            if e.column in plays.columns
        }
        reusable = [
            enc for enc in encoders if enc and required.items() <= enc.encodings.items()
        ]
        if not required:
            encoders.append(None)
        elif reusable:
            encoders.append(reusable[0].only(required))
        else:
            encoders.append(Encoder.fit(plays, required, prior=prior))
    return encoders


def _hashed_items(
    plays: DataFrame, encoders: Sequence[Encoder | None], keep: Sequence[str]
) -> Items | None:
    """Hash items to reduce row size, if lookups already join by item and no item text is kept."""
    fitted_encoders = [encoder for encoder in encoders if encoder]
    if all(len(encoder.large_item_columns) < 2 for encoder in fitted_encoders):
        return None
    used_cols = set(COMPARED_COLUMNS).union(
        *(encoder.column_bytes for encoder in fitted_encoders)
    )
    item_cols = [
        name for name in CONTENT_COLUMNS if name in used_cols and name in plays.columns
    ]
    return (
        Items.of(plays, item_cols).hashed() if set(keep).isdisjoint(item_cols) else None
    )


def _fit_attributes(
    plays: DataFrame, feature_set: FeatureSet, sides: SideTables, items: Items | None
) -> tuple[Attributes | None, Encoder | None, float | None]:
    attributes = Attributes.of(plays, feature_set, sides, items)
    if attributes is None:
        return None, None, None
    fit_tasks = [attributes.fit_codes, attributes.median_track_age]
    return attributes, *run_concurrently(plays.sparkSession, fit_tasks)


def _assemble_feature_table(
    plays: DataFrame,
    history: DataFrame,
    attributes: Attributes | None,
    feature_set: FeatureSet,
    lookups: FittedLookups,
    keep: Sequence[str],
    row_count: int | None = None,
    items: Items | None = None,
) -> FeatureTable:
    df, encoder = history, lookups.log_encoder
    encoded_attributes = (
        attributes.coded(lookups.attribute_encoder) if attributes else None
    )
    if encoder:
        df = encoder.transform(
            plays, df, row_count, attributes=encoded_attributes, items=items
        )
    elif encoded_attributes:
        df = encoded_attributes.attach(plays, df)
    if encoded_attributes:
        df = with_derived_features(df, lookups.median_track_age)
    attribute_cols = df.drop(
        *history.columns, *(encoder.encodings if encoder else ())
    ).columns
    requested_cols = [*feature_set.log_features, *attribute_cols]
    df = flags_to_int(calendar_features(df))

    missing_cols = _ZERO_IF_ABSENT.keys() & set(requested_cols).difference(df.columns)
    df = df.withColumns(
        {name: F.lit(0).cast(_ZERO_IF_ABSENT[name]) for name in missing_cols}
    )
    feature_cols = select_features(df, requested_cols).columns
    leading_cols = (
        [*PLAY_KEY, TARGET] if USER in feature_cols else [*PLAY_KEY, TARGET, USER]
    )
    df = select_features(df, [*leading_cols, *keep, *feature_cols])
    if feature_set.narrow:
        # Side-table counts, such as followers, can overflow 32-bit integers, so cast to float.
        bigint_cols = [
            name
            for name, dtype in df.select(*attribute_cols).dtypes
            if dtype == "bigint"
        ]
        float_casts = {name: F.col(name).cast("float") for name in bigint_cols}
        df = downcast_numerics(df.withColumns(float_casts))
    return FeatureTable(df, feature_cols, lookups, row_count)
