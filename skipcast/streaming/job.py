"""Shared file source and exactly-once micro-batch processing for streaming jobs.

No job uses a watermark, because plays can arrive months late and none may be dropped.
"""

from __future__ import annotations

import posixpath
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skipcast.runtime import files
from skipcast.runtime.storage import discarding_staged

# Cap the batch size so that a backlog is not processed as one oversized micro-batch.
_MAX_BATCH_BYTES = 256 * 1024**3
# By default Spark ignores files over a week older than the newest, which would drop backfills.
_MAX_FILE_AGE = "36500d"


def read_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files under ``path``. One must exist to infer the schema."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    if files.is_file(spark, path):
        # A streaming source must be a folder or a glob, so build a glob matching only this file.
        folder, name = posixpath.split(path)
        path = posixpath.join(folder, "{" + name + "}")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return reader.option("maxBytesPerTrigger", _MAX_BATCH_BYTES).parquet(path)


class StreamingJob(ABC):
    """Base class for jobs that store their tables and checkpoint in one folder.

    Each micro-batch is written with its batch ID as the table version. On restart, Spark replays
    an interrupted batch with the same ID, and tables that already committed it skip the write.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, resuming from the checkpoint if there is one.

        Trigger at ``interval``, such as ``"1 minute"``. If it is omitted, process the available
        data and stop.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._process_and_tidy)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, then return the current result."""
        self.start(stream).awaitTermination()
        return self.result()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before it reaches ``foreachBatch``."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, number: int) -> None:
        """Apply the micro-batch with batch ID ``number`` to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result."""

    def _process_and_tidy(self, batch: DataFrame, number: int) -> None:
        with discarding_staged(self.spark):
            self.process(batch, number)
