"""Incremental sessionization that handles late-arriving plays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skipcast.functions.times import SECONDS_PER_DAY, epoch_day, seconds_between
from skipcast.operators.columns import parse_times
from skipcast.operators.history import SESSION_GAP_SECONDS
from skipcast.operators.labels import as_training_plays
from skipcast.operators.lookup import SizedTable, lookup
from skipcast.operators.ordered_groups import scan_table
from skipcast.operators.scans import Scan
from skipcast.runtime.storage import materialize_with_metrics
from skipcast.schema import TARGET, TIME, USER
from skipcast.sources.tables import DELETED, KeyedTable
from skipcast.streaming.job import StreamingJob

START = "session_start"
END = "session_end"

_END_DAY = "end_day"
_IS_STORED = "is_stored"
_MERGED_START = "merged_start"


class SessionsJob(StreamingJob):
    """Maintains one row per session. A late play can extend a session or merge two sessions.

    Each batch is pre-aggregated to one interval per user and time bucket of ``session_gap``
    seconds, since plays in one bucket always share a session. The intervals are then merged with
    nearby stored sessions. Sessions are sorted by end day on write so that Parquet can skip those
    that ended before the batch's time range.
    """

    def __init__(
        self, spark: SparkSession, folder: str, session_gap: int = SESSION_GAP_SECONDS
    ):
        super().__init__(spark, folder)
        self.session_gap = session_gap
        self.sessions = KeyedTable(
            spark, f"{folder}/sessions", [USER, START], sort_by=[_END_DAY]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        plays = as_training_plays(parse_times(stream))
        return plays.filter(F.isnotnull(TIME)).select(USER, TIME, TARGET)

    def process(self, batch: DataFrame, number: int) -> None:
        if number <= self.sessions.version():
            return
        spans = self._spans(batch)
        if self.sessions.exists():
            spans = self._with_stored_neighbours(spans)
        merged = scan_table(
            spans, [USER], [START, _IS_STORED], self._opening, _merged_session_start
        )
        changes = _build_session_changes(merged).withColumn(
            _END_DAY, epoch_day(F.col(END))
        )
        self.sessions.upsert(changes, number)

    def result(self) -> DataFrame:
        """Return one row per session with its start, end, play count and skip count."""
        return self.sessions.read().drop(_END_DAY)

    def _spans(self, plays: DataFrame) -> DataFrame:
        time_bucket = F.floor(F.unix_seconds(TIME) / self.session_gap).alias("slot")
        spans = plays.groupBy(USER, time_bucket).agg(
            F.min(TIME).alias(START),
            F.max(TIME).alias(END),
            F.count("*").alias("session_len"),
            F.sum(TARGET).alias("skips"),
        )
        return spans.drop("slot").withColumn(_IS_STORED, F.lit(False))

    def _with_stored_neighbours(self, spans: DataFrame) -> DataFrame:
        """Add stored sessions within ``session_gap`` of each user's time range in ``spans``."""
        spans, metrics = materialize_with_metrics(
            spans, start=F.zeroifnull(F.min(F.unix_seconds(START)))
        )
        is_recent = (
            F.col(_END_DAY) >= (metrics["start"] - self.session_gap) // SECONDS_PER_DAY
        )
        user_ranges = spans.groupBy(USER).agg(
            F.min(START).alias("first"), F.max(END).alias("last")
        )
        user_ranges = SizedTable.of(user_ranges)

        def filter_nearby_sessions(df: DataFrame) -> DataFrame:
            joined = lookup(
                df.filter(is_recent), user_ranges, [USER], how="inner", row_id=[START]
            )
            return joined.filter(
                ~self._is_break(END, "first") & ~self._is_break("last", START)
            )

        nearby = self.sessions.read(filter_nearby_sessions).withColumn(
            _IS_STORED, F.lit(True)
        )
        return spans.unionByName(nearby.select(spans.columns))

    def _opening(self, scan: Scan) -> dict[str, Column]:
        """Return the span's start time if it begins a new session, otherwise null."""
        previous_end = scan.max_before(F.col(END))
        is_new_session = previous_end.isNull() | self._is_break(previous_end, START)
        return {"opening": F.when(is_new_session, F.col(START))}

    def _is_break(self, earlier: Column | str, later: Column | str) -> Column:
        return seconds_between(earlier, later) > self.session_gap


def _merged_session_start(scan: Scan) -> dict[str, Column]:
    session_start = F.col("opening")
    return {_MERGED_START: F.coalesce(session_start, scan.max_before(session_start))}


def _build_session_changes(spans: DataFrame) -> DataFrame:
    """Build upserts for sessions with new plays and deletes for those whose start moved earlier."""
    is_stored = F.col(_IS_STORED)
    upserts = (
        spans.groupBy(USER, F.col(_MERGED_START).alias(START))
        .agg(
            F.max(END).alias(END),
            F.sum("session_len").alias("session_len"),
            F.sum("skips").alias("skips"),
            F.bool_and(is_stored).alias(_IS_STORED),
        )
        .filter(~is_stored)
        .drop(_IS_STORED)
        .withColumn(DELETED, F.lit(False))
    )
    superseded = spans.filter(is_stored & (F.col(START) != F.col(_MERGED_START)))
    deletes = superseded.select(USER, START, F.lit(True).alias(DELETED))
    return upserts.unionByName(deletes, allowMissingColumns=True)
