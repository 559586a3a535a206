"""Continuous ingestion of delivered log files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skipcast.operators.columns import parse_times
from skipcast.operators.labels import derive_label
from skipcast.runtime.session import run_concurrently
from skipcast.runtime.storage import materialize_with_metrics
from skipcast.schema import ID, IS_TEST, TARGET
from skipcast.sources.deliveries import FILE_NAME, LINE_KEY, Delivery, parse_headers
from skipcast.sources.tables import AppendTable, KeyedTable
from skipcast.streaming.job import StreamingJob

_FIRST_BATCH = "first_batch"


class IngestJob(StreamingJob):
    """Parses a stream of lines into a typed, labelled plays table and quarantines rejected lines.

    A file's header must arrive no later than its data lines. Lines may be redelivered at any time
    and are deduplicated against the stored tables, so no state accumulates on the executors. Only
    batches since a file first appeared are scanned, so new files need no scan.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.files = KeyedTable(spark, f"{folder}/files", [FILE_NAME])
        self.plays = AppendTable(spark, f"{folder}/plays")
        self.quarantine = AppendTable(spark, f"{folder}/quarantine")

    def process(self, batch: DataFrame, number: int) -> None:
        since = F.coalesce(F.min(_FIRST_BATCH), F.lit(number))
        metadata, metrics = materialize_with_metrics(
            self._files_of(batch, number), since=since
        )
        accepted, rejected = Delivery.of(
            batch, headers=metadata.drop(_FIRST_BATCH)
        ).split()
        plays = derive_label(parse_times(accepted))
        leading_columns = [*LINE_KEY, IS_TEST, ID, TARGET]
        plays = plays.select(*leading_columns, *plays.drop(*leading_columns).columns)
        append = partial(_append_new_lines, since=metrics["since"], number=number)
        run_concurrently(
            self.spark,
            [
                lambda: self.files.upsert(metadata, number),
                lambda: append(self.plays, plays),
                lambda: append(self.quarantine, rejected),
            ],
        )

    def result(self) -> DataFrame:
        """Return one row per accepted line."""
        return self.plays.read()

    def _files_of(self, batch: DataFrame, number: int) -> DataFrame:
        """Return the header and first-seen batch ID of each file in the batch."""
        file_names = batch.select(FILE_NAME).distinct()
        headers = parse_headers(batch)
        metadata = file_names.withColumn(_FIRST_BATCH, F.lit(number).cast("bigint"))
        metadata = metadata.unionByName(headers, allowMissingColumns=True)
        if self.files.exists():
            stored = self.files.read(
                lambda df: df.join(file_names, FILE_NAME, "left_semi")
            )
            metadata = metadata.unionByName(stored)
        aggregations = (
            F.min(name).alias(name) for name in metadata.drop(FILE_NAME).columns
        )
        return metadata.groupBy(FILE_NAME).agg(*aggregations)


def _append_new_lines(
    table: AppendTable, lines: DataFrame, since: int, number: int
) -> None:
    if since <= table.version():
        lines = lines.join(
            table.read(since).select(*LINE_KEY), list(LINE_KEY), "left_anti"
        )
    table.append(lines, number)
