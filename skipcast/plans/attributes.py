"""A feature set's side-table attributes, computed once per track instead of once per play.

Side tables are joined to the distinct (track, artist) pairs, and string columns are encoded at
that grain. The plays then need a single join, regardless of the number of tables and encodings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skipcast.operators.encoder import Encoder, ItemTable
from skipcast.operators.encoding_kinds import Ordinal
from skipcast.operators.enrichment import RELEASE_YEAR, TRACK_AGE, derive_track_features
from skipcast.operators.items import Items
from skipcast.operators.lookup import lookup
from skipcast.operators.medians import exact_median, impute_median
from skipcast.plans.feature_sets import FeatureSet
from skipcast.runtime.storage import materialize
from skipcast.schema import ARTIST_NAME, ID, TARGET, TIME, TRACK
from skipcast.sources.side_tables import NO_SIDE_TABLES, SideTables


@dataclass(frozen=True)
class Attributes:
    """One ``items`` row per distinct ``key`` in ``plays``, labelled if any of its plays is."""

    plays: DataFrame
    items: DataFrame
    key: list[str]

    @classmethod
    def of(
        cls,
        plays: DataFrame,
        feature_set: FeatureSet,
        sides: SideTables,
        played_items: Items | None = None,
    ) -> Attributes | None:
        """Join the distinct items to the side tables, or return None if that adds no columns.

        Passing ``played_items`` avoids a shuffle of the plays.
        """
        join_keys = [name for name in (TRACK, ARTIST_NAME) if name in plays.columns]
        if feature_set.attributes is None or sides == NO_SIDE_TABLES or not join_keys:
            return None
        source_df = played_items.rows if played_items else plays
        items_df = source_df.groupBy(*join_keys).agg(
            F.min(ID).alias(ID), F.max(TARGET).alias(TARGET)
        )
        enriched_df = feature_set.attributes(materialize(items_df), sides)
        return (
            None
            if enriched_df.columns == items_df.columns
            else cls(plays, materialize(enriched_df), join_keys)
        )

    def fit_codes(self) -> Encoder | None:
        """Fit an ordinal encoder on labelled items' string attributes; None if there are none."""
        string_cols = [
            name
            for name, dtype in self.items.drop(*self.key).dtypes
            if dtype == "string"
        ]
        return (
            Encoder.fit(self.items, {name: Ordinal(name) for name in string_cols})
            if string_cols
            else None
        )

    def median_track_age(self) -> float | None:
        """Return the median track age over all plays, or None if no age is known."""
        if RELEASE_YEAR not in self.items.columns or TIME not in self.plays.columns:
            return None
        years_df = self.items.select(*self.key, RELEASE_YEAR).filter(
            F.isnotnull(RELEASE_YEAR)
        )
        joined_df = lookup(self.plays, years_df, self.key, how="inner")
        return exact_median(derive_track_features(joined_df), TRACK_AGE)

    def coded(self, encoder: Encoder | None) -> ItemTable:
        """Return the attributes to join to the plays, with string columns encoded."""
        items_df = encoder.transform(self.items) if encoder else self.items
        return ItemTable(items_df.drop(ID, TARGET), self.key)


def with_derived_features(df: DataFrame, median_age: float | None) -> DataFrame:
    """Add features derived from the joined attributes and each play's timestamp."""
    df = derive_track_features(df)
    return impute_median(df, TRACK_AGE, median_age) if TRACK_AGE in df.columns else df
