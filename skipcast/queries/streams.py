"""Queries that run a streaming job until all of a table's available files are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skipcast.queries import dataset
from skipcast.queries.jobs import Overrides
from skipcast.runtime.storage import new_scratch_folder
from skipcast.streaming.category_counts import CategoryCountsJob
from skipcast.streaming.ingest import IngestJob
from skipcast.streaming.job import read_stream
from skipcast.streaming.scoring import EncodingJob, ScoringJob
from skipcast.streaming.sessions import SessionsJob
from skipcast.streaming.user_state import UserStateJob


def stream_ingest_play_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the delivered lines as typed, labelled plays with exactly-once semantics."""
    job = IngestJob(spark, new_scratch_folder(spark, "ingest"))
    return job.catch_up(_read_table_stream(spark, folder, dataset.LINES))


def stream_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize the stream of training plays."""
    job = SessionsJob(spark, new_scratch_folder(spark, "sessions"))
    return job.catch_up(_read_table_stream(spark, folder, dataset.TRAIN))


def stream_user_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's latest play and skip rates after processing the training stream."""
    job = UserStateJob(spark, new_scratch_folder(spark, "user-state"))
    return job.catch_up(_read_table_stream(spark, folder, dataset.TRAIN))


def stream_encoder_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute counts and skip rates for each track, artist and platform in the training stream."""
    job = CategoryCountsJob(spark, new_scratch_folder(spark, "category-counts"))
    return job.catch_up(_read_table_stream(spark, folder, dataset.TRAIN))


def stream_encode_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the test stream with lookup tables fitted on the training log."""
    job = EncodingJob(spark, new_scratch_folder(spark, "encoding"))
    job.fit_once(
        dataset.load_training_log(spark, folder),
        dataset.table(spark, folder, dataset.TRACKS),
    )
    return job.catch_up(_read_table_stream(spark, folder, dataset.TEST))


def stream_score_plays(
    spark: SparkSession, folder: str, overrides: Overrides = None
) -> DataFrame:
    """Predict skip probabilities for the test stream with a model fitted on the training log."""
    job = ScoringJob(spark, new_scratch_folder(spark, "scoring"))
    job.fit_once(dataset.load_training_log(spark, folder), overrides)
    return job.catch_up(_read_table_stream(spark, folder, dataset.TEST))


def _read_table_stream(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return read_stream(spark, dataset.path(folder, table_name))
