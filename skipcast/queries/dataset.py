"""Loaders for the tables in a data folder, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skipcast.operators.columns import parse_times
from skipcast.operators.labels import (
    as_training_plays,
    flag_unlabelled,
    union_train_test,
)
from skipcast.plans.job_io import Inputs
from skipcast.schema import OUTCOME
from skipcast.sources.logs import read_event_log

TRAIN = "train_plays"
TEST = "test_plays"
LINES = "play_lines"
TRACKS = "track_features"
ARTISTS = "artist_features"
AUDIO = "audio_features"
TABLES = (TRAIN, TEST, LINES, TRACKS, ARTISTS, AUDIO)


def path(folder: str, name: str) -> str:
    """Return the path to a table's Parquet data."""
    return f"{folder}/{name}.parquet"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw table from Parquet."""
    return spark.read.parquet(path(folder, name))


def get_job_inputs(folder: str) -> Inputs:
    """Return the job inputs for the logs and side tables in ``folder``."""
    return Inputs(
        *(path(folder, name) for name in (TRAIN, TEST, TRACKS, ARTISTS, AUDIO))
    )


def plays(spark: SparkSession, folder: str) -> DataFrame:
    """Load the training and test logs, labelling every training play."""
    return get_job_inputs(folder).plays(spark)


def load_plays_labelled_by_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Load the training and test logs, labelling only plays with a known outcome."""
    return flag_unlabelled(
        parse_times(union_train_test(*get_job_inputs(folder).logs(spark)))
    )


def load_training_log(spark: SparkSession, folder: str) -> DataFrame:
    """Load the training log without parsing timestamps."""
    return read_event_log(spark, path(folder, TRAIN))


def load_training_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Load the training log and label every play."""
    return as_training_plays(parse_times(load_training_log(spark, folder)))


def load_plays_with_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Load the training plays with a non-null outcome."""
    return as_training_plays(
        parse_times(load_training_log(spark, folder).filter(F.isnotnull(OUTCOME)))
    )
