"""Queries that read, validate, label and write the play logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skipcast.operators.encoder import Encoder
from skipcast.operators.encoding_kinds import SkipRate
from skipcast.operators.history import add_global_positions, order_events
from skipcast.operators.labels import UNLABELLED, count_by_label_status, split_labelled
from skipcast.operators.validation import validate_logs
from skipcast.plans.job_io import publish_report
from skipcast.plans.training_log import TrainingLog
from skipcast.queries import dataset
from skipcast.runtime.storage import new_scratch_folder
from skipcast.schema import (
    LOG_TYPES,
    OFFLINE_TIME,
    OUTCOME,
    PLAY_KEY,
    SCORE,
    TARGET,
    TIME,
    USER,
)
from skipcast.sources import outputs
from skipcast.sources.deliveries import Delivery


def read_play_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the delivered files into typed plays and quarantine malformed lines."""
    plays, _ = _load_delivery(spark, folder).write(
        new_scratch_folder(spark, "deliveries")
    )
    return plays


def rejected_play_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the malformed lines with their rejection reasons, for the sender to fix."""
    return _load_delivery(spark, folder).rejected()


def validate_play_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report each delivered file's line counts by status, missing columns and pass/fail result."""
    return _load_delivery(spark, folder).validate()


def misfit_play_values(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Return delivered ids, timestamps and flags that fail type checks, or raise if ``strict``."""
    delivery = _load_delivery(spark, folder)
    if strict:
        delivery.require_clean()
    return delivery.misfits()


def validate_play_log(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Count null and invalid values, overlapping ids and out-of-order plays in each log."""
    return validate_logs(*dataset.get_job_inputs(folder).logs(spark), strict=strict)


def parse_play_times(spark: SparkSession, folder: str) -> DataFrame:
    """Parse both timestamps of each play, returning null for invalid values."""
    return dataset.plays(spark, folder).select(*PLAY_KEY, TIME, OFFLINE_TIME)


def stack_and_label(spark: SparkSession, folder: str) -> DataFrame:
    """Write the union of both logs as a typed table, replacing the outcome with the target."""
    return outputs.write_table(
        _load_combined_log(spark, folder), new_scratch_folder(spark, "plays")
    )


def ordered_play_log(
    spark: SparkSession, folder: str, by_id: bool = False
) -> DataFrame:
    """Write both logs sorted by user and time (or ``by_id``), with row numbers for both orders."""
    plays = add_global_positions(_load_combined_log(spark, folder))
    sorted_plays = plays.orderBy("id_position") if by_id else order_events(plays)
    return outputs.write_table(sorted_plays, new_scratch_folder(spark, "ordered-plays"))


def split_by_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Flag plays as labelled (for training) or unlabelled (for scoring), ignoring source log."""
    plays = dataset.load_plays_labelled_by_outcome(spark, folder)
    publish_report(
        "row_counts", count_by_label_status(plays), new_scratch_folder(spark, "sides")
    )
    labelled, unlabelled = split_labelled(plays)
    return labelled.unionByName(unlabelled).select(*PLAY_KEY, UNLABELLED, TARGET)


def write_predictions(
    spark: SparkSession, folder: str, single_file: bool = False
) -> DataFrame:
    """Score test plays with their user's skip rate, write the predictions and read them back."""
    train, test = split_labelled(dataset.plays(spark, folder))
    scores = Encoder.fit(train, {SCORE: SkipRate(USER)}).transform(test)
    path = new_scratch_folder(spark, "predictions")
    outputs.write_predictions(scores, path, single_file)
    return outputs.read_predictions(spark, path)


def merge_play_files(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the delivered plays into the training log and return the result."""
    log = TrainingLog(spark, new_scratch_folder(spark, "training-log"))
    log.start_from(dataset.load_training_log(spark, folder))
    log.merge(dataset.table(spark, folder, dataset.LINES))
    return log.read()


def _load_combined_log(spark: SparkSession, folder: str) -> DataFrame:
    columns = dict.fromkeys(
        [*PLAY_KEY, TARGET, *(name for name in LOG_TYPES if name != OUTCOME)]
    )
    return dataset.plays(spark, folder).select(*columns)


def _load_delivery(spark: SparkSession, folder: str) -> Delivery:
    return Delivery.of(dataset.table(spark, folder, dataset.LINES))
