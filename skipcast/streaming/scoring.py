"""Streaming feature encoding and scoring with pre-fitted lookups and a pre-trained model."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from skipcast.models.boosting import fit_boosted_trees
from skipcast.models.settings import HOLDOUT_BOOSTING, override_settings
from skipcast.operators.columns import (
    calendar_features,
    flags_to_int,
    parse_times,
    select_features,
)
from skipcast.operators.encoder import Encoder
from skipcast.operators.encoding import build_target_encodings
from skipcast.operators.encoding_kinds import Ordinal
from skipcast.operators.enrichment import TRACK_ATTRIBUTES, attribute_table
from skipcast.operators.labels import as_test_plays, as_training_plays
from skipcast.operators.lookup import SizedTable, lookup
from skipcast.plans.feature_sets import FREQUENCIES, ON_ARRIVAL, USER_RATE
from skipcast.plans.feature_tables import build_features
from skipcast.plans.saved_model import SkipModel, holds_model
from skipcast.runtime import files
from skipcast.schema import COUNTRY, ID, PLATFORM, SCORE, TRACK
from skipcast.sources.outputs import write_table
from skipcast.sources.tables import AppendTable
from skipcast.streaming.job import StreamingJob

ENCODERS = {
    **FREQUENCIES,
    **USER_RATE,
    **build_target_encodings(),
    PLATFORM: Ordinal(PLATFORM),
    COUNTRY: Ordinal(COUNTRY),
}
ATTRIBUTES = {
    name: TRACK_ATTRIBUTES[name] for name in ("energy", "tempo", "popularity")
}
ENCODED_COLUMNS = (ID, "hour", "dow", "shuffle", *ENCODERS, *ATTRIBUTES.values())


class EncodingJob(StreamingJob):
    """Appends each play with its frequency, target and ordinal encodings and track attributes."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.encoded = AppendTable(spark, f"{folder}/encoded")

    def fit_once(self, train: DataFrame, tracks: DataFrame | None = None) -> None:
        """Fit and save the lookups unless already saved, since a restart must reuse them."""
        if Encoder.is_saved(self.spark, f"{self.folder}/encoder"):
            return
        if tracks is not None and TRACK in tracks.columns:
            write_table(attribute_table(tracks, ATTRIBUTES), f"{self.folder}/tracks")
        Encoder.fit(as_training_plays(train), ENCODERS).save(f"{self.folder}/encoder")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return flags_to_int(calendar_features(parse_times(stream)))

    def process(self, batch: DataFrame, number: int) -> None:
        enriched = lookup(batch, self._tracks, [TRACK]) if self._tracks else batch
        encoded = self._encoder.transform(batch, onto=enriched)
        self.encoded.append(select_features(encoded, ENCODED_COLUMNS), number)

    def result(self) -> DataFrame:
        """Return one encoded row per play."""
        return self.encoded.read()

    @cached_property
    def _encoder(self) -> Encoder:
        return Encoder.load(self.spark, f"{self.folder}/encoder")

    @cached_property
    def _tracks(self) -> SizedTable | None:
        if not files.is_complete(self.spark, f"{self.folder}/tracks"):
            return None
        return SizedTable.of(self.spark.read.parquet(f"{self.folder}/tracks"))


class ScoringJob(StreamingJob):
    """Appends the skip probability of each incoming play. Scores match those of a batch run."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.scores = AppendTable(spark, f"{folder}/scores")

    def fit_once(
        self, train: DataFrame, overrides: Mapping[str, Any] | None = None
    ) -> None:
        """Fit and save the model unless already saved, since a restart must reuse it."""
        if holds_model(self.spark, f"{self.folder}/model"):
            return
        settings = override_settings(HOLDOUT_BOOSTING, overrides)
        features = build_features(as_training_plays(parse_times(train)), ON_ARRIVAL)
        trees = fit_boosted_trees(features.matrix(), settings)
        model = SkipModel(ON_ARRIVAL, "time", features.lookups, [trees])
        model.save(self.spark, f"{self.folder}/model")

    @cached_property
    def model(self) -> SkipModel:
        """The saved model."""
        return SkipModel.load(self.spark, f"{self.folder}/model")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return as_test_plays(parse_times(stream))

    def process(self, batch: DataFrame, number: int) -> None:
        self.scores.append(self.model.score(batch).select(ID, SCORE), number)

    def result(self) -> DataFrame:
        """Return one score per play."""
        return self.scores.read()
