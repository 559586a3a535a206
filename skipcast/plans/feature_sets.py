"""The five feature sets of the cross-validated jobs, as declarations."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from skipcast.operators import enrichment
from skipcast.operators.columns import CALENDAR_FEATURES
from skipcast.operators.encoding import FREQUENCY_FEATURES, build_target_encodings
from skipcast.operators.encoding_kinds import Encoding, Frequency, Ordinal, SkipRate
from skipcast.operators.history import (
    CHANGE_FEATURES,
    ORDER_FEATURES,
    RECENCY_FEATURES,
    SESSION_FEATURES,
    SKIP_FEATURES,
)
from skipcast.schema import CATEGORY_COLUMNS, CONTEXT_COLUMNS, FLAG_COLUMNS, TRACK, USER
from skipcast.sources.side_tables import SideTables

# Fold columns for the out-of-fold track skip rate and the smoothed target encodings.
ROW_FOLD = "row_fold"
USER_FOLD = "user_fold"

FREQUENCIES = {name: Frequency(column) for name, column in FREQUENCY_FEATURES.items()}
USER_RATE = {"user_skip_ratio": SkipRate(USER)}
TRACK_RATE = {
    "track_skip_ratio": SkipRate(TRACK, fold=ROW_FOLD, prior_outside_folds=True)
}
SMOOTHED_RATES = build_target_encodings(fold=USER_FOLD)


@dataclass(frozen=True)
class FeatureSet:
    """A model's features, in addition to the calendar, flag and frequency features in every set.

    ``attributes`` adds side-table columns to plays. ``narrow`` downcasts numerics to 32 bits.
    """

    name: str
    history: tuple[str, ...]
    rates: Mapping[str, SkipRate]
    codes: Mapping[str, Ordinal]
    attributes: Callable[[DataFrame, SideTables], DataFrame] | None = None
    narrow: bool = False

    @property
    def encodings(self) -> dict[str, Encoding]:
        """All categorical encodings, keyed by feature name."""
        return {**FREQUENCIES, **self.rates, **self.codes}

    @property
    def log_features(self) -> list[str]:
        """The features derived only from the event logs, in feature table column order."""
        leading = [name for name in self.history if name in ORDER_FEATURES]
        trailing = [name for name in self.history if name in RECENCY_FEATURES]
        middle = [name for name in self.history if name not in leading + trailing]
        per_play = [*CALENDAR_FEATURES, *FLAG_COLUMNS]
        return [
            *leading,
            *per_play,
            *FREQUENCIES,
            *middle,
            *self.rates,
            *self.codes,
            *trailing,
        ]


def _track_and_artist_attributes(plays: DataFrame, sides: SideTables) -> DataFrame:
    plays = enrichment.enrich_tracks(plays, sides.tracks)
    plays = enrichment.enrich_by_available_key(plays, sides.artists)
    return enrichment.derive_track_features(plays)


def _audio_attributes(plays: DataFrame, sides: SideTables) -> DataFrame:
    return enrichment.enrich_audio(plays, sides.audio)


GROUPED_CV = FeatureSet(
    name="grouped_cv",
    history=(*ORDER_FEATURES, *CHANGE_FEATURES),
    rates={**USER_RATE, **TRACK_RATE},
    codes={
        column: Ordinal(column, with_unlabelled=True)
        for column in (USER, *CATEGORY_COLUMNS)
    },
)
SESSION = FeatureSet(
    name="session",
    history=(*ORDER_FEATURES, *CHANGE_FEATURES, *SESSION_FEATURES, *SKIP_FEATURES),
    rates={**TRACK_RATE, **SMOOTHED_RATES},
    codes={column: Ordinal(column) for column in CATEGORY_COLUMNS},
)
COMPACT = replace(
    SESSION,
    name="compact",
    codes={column: Ordinal(column) for column in CONTEXT_COLUMNS},
    narrow=True,
)
ENRICHED = replace(
    SESSION, name="enriched", attributes=_track_and_artist_attributes, narrow=True
)
RECENCY = replace(
    SESSION,
    name="recency",
    history=(*SESSION.history, *RECENCY_FEATURES),
    attributes=_audio_attributes,
)

# For online scoring: no feature in this set depends on other new plays.
ON_ARRIVAL = FeatureSet(
    "on_arrival", history=(), rates={**USER_RATE, **SMOOTHED_RATES}, codes={}
)

CROSS_VALIDATED_SETS = (GROUPED_CV, SESSION, COMPACT, ENRICHED, RECENCY)
FEATURE_SETS = {
    feature_set.name: feature_set for feature_set in (*CROSS_VALIDATED_SETS, ON_ARRIVAL)
}
