"""Read job inputs and publish predictions and reports."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skipcast.operators.columns import parse_times
from skipcast.operators.labels import derive_label, is_labelled, union_train_test
from skipcast.runtime.session import run_concurrently
from skipcast.sources.logs import read_event_log
from skipcast.sources.outputs import write_predictions, write_table
from skipcast.sources.side_tables import SideTables, read_optional_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Inputs:
    """Paths to the training and test logs and the optional side tables.

    ``multiline`` allows line breaks in quoted fields of tab-separated logs.
    """

    train: str
    test: str
    tracks: str | None = None
    artists: str | None = None
    audio: str | None = None
    multiline: bool = False

    def logs(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """Read the raw training and test logs."""
        read_log = partial(read_event_log, spark, multiline=self.multiline)
        train_df, test_df = run_concurrently(
            spark, [partial(read_log, self.train), partial(read_log, self.test)]
        )
        return train_df, test_df

    def plays(self, spark: SparkSession) -> DataFrame:
        """Union both logs, parse timestamps and label every training play."""
        return derive_label(parse_times(union_train_test(*self.logs(spark))))

    def sides(self, spark: SparkSession) -> SideTables:
        """Read the available side tables."""
        paths = (self.tracks, self.artists, self.audio)
        readers = [partial(read_optional_table, spark, path) for path in paths]
        return SideTables(*run_concurrently(spark, readers))


@dataclass(frozen=True)
class JobResult:
    """A job's scores and its small report tables, keyed by name."""

    scores: DataFrame
    reports: Mapping[str, DataFrame]


def publish(
    scores_df: DataFrame,
    reports: Mapping[str, DataFrame],
    output: str,
    single_file: bool = False,
) -> JobResult:
    """Write the unlabelled plays' scores to ``predictions`` and each report under ``reports``."""
    writers = [
        partial(publish_report, name, report, output)
        for name, report in reports.items()
    ]
    unlabelled_df = scores_df.where(~is_labelled())
    writers.append(
        partial(write_predictions, unlabelled_df, f"{output}/predictions", single_file)
    )
    *stored_reports, _ = run_concurrently(scores_df.sparkSession, writers)
    return JobResult(scores_df, dict(zip(reports, stored_reports, strict=True)))


def publish_report(name: str, report: DataFrame, output: str) -> DataFrame:
    """Write a small report under ``reports``, log it, and return the stored table."""
    stored_df = write_table(report, f"{output}/reports/{name}")
    log_report(name, stored_df)
    return stored_df


def log_report(name: str, report: DataFrame) -> None:
    """Log a small report sorted by its first two columns, if INFO logging is enabled."""
    if log.isEnabledFor(logging.INFO):
        pandas_df = report.toPandas().sort_values(report.columns[:2])
        log.info("%s\n%s", name, pandas_df.to_string(index=False, max_colwidth=40))
