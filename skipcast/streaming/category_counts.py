"""Play counts and smoothed skip rates per category, updated as labelled plays arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skipcast.operators.category_stats import (
    CATEGORY,
    CATEGORY_KEY,
    COLUMN_NAME,
    melt,
    smoothed_rate,
)
from skipcast.operators.labels import as_training_plays
from skipcast.schema import ARTIST_NAME, PLATFORM, TARGET, TRACK
from skipcast.sources.tables import KeyedTable
from skipcast.streaming.job import StreamingJob

COUNTED_COLUMNS = (TRACK, ARTIST_NAME, PLATFORM)


class CategoryCountsJob(StreamingJob):
    """A streaming aggregation that upserts changed counts into a lookup table.

    Only counts are stored. Rates are computed at read time because they depend on the global
    prior, which changes with every play. Null is counted as a category so that the prior covers
    all plays.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, columns: Sequence[str] = COUNTED_COLUMNS
    ):
        super().__init__(spark, folder)
        self.columns = columns
        self.counts = KeyedTable(spark, f"{folder}/counts", CATEGORY_KEY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            melt(as_training_plays(stream), self.columns, keep=[TARGET])
            .groupBy(*CATEGORY_KEY)
            .agg(F.count("*").alias("plays"), F.sum(TARGET).alias("skips"))
        )

    def process(self, batch: DataFrame, number: int) -> None:
        if number > self.counts.version():
            self.counts.upsert(batch, number)
        else:
            # A replayed batch must still be evaluated, or Spark will not commit its state.
            batch.write.format("noop").mode("append").save()

    def result(self) -> DataFrame:
        """Return one row per column and non-null category, with raw and smoothed skip rates."""
        counts = self.counts.read()
        plays, skips = F.col("plays"), F.col("skips")
        first_column_counts = counts.filter(F.col(COLUMN_NAME) == self.columns[0])
        prior = first_column_counts.agg(F.sum(skips) / F.sum(plays)).scalar()
        return counts.filter(F.isnotnull(CATEGORY)).withColumns(
            {"skip_rate": skips / plays, "encoding": smoothed_rate(skips, plays, prior)}
        )
