"""Per-user skip history, updated incrementally for scoring each user's next play."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skipcast.operators.columns import parse_times
from skipcast.operators.history import RECENT_PLAYS
from skipcast.operators.labels import as_training_plays
from skipcast.operators.lookup import SizedTable, join_on
from skipcast.schema import ID, TARGET, TIME, TRACK, USER
from skipcast.sources.tables import KeyedTable, build_pushdown_filter
from skipcast.streaming.job import StreamingJob


class UserStateJob(StreamingJob):
    """Maintains each user's play count, skip count and five latest plays.

    Merging states is associative and commutative, so the result does not depend on arrival order
    or batch boundaries.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.states = KeyedTable(
            spark, f"{folder}/states", [USER], sort_by=[USER], probed=[USER]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        plays = as_training_plays(parse_times(stream))
        return plays.filter(F.isnotnull(TIME)).select(USER, TIME, ID, TRACK, TARGET)

    def process(self, batch: DataFrame, number: int) -> None:
        if number <= self.states.version():
            return
        states = _merge_states(_build_partial_states(batch))
        if self.states.exists():
            batch_states = SizedTable.of(states)
            users = batch_states.for_join().select(USER)
            stored_states = self.states.read(
                lambda df: join_on(df, users, [USER], "left_semi"),
                where=build_pushdown_filter(batch_states.rows, USER),
            )
            states = _merge_states(batch_states.rows.unionByName(stored_states))
        self.states.upsert(states, number)

    def result(self) -> DataFrame:
        """Return one row per user with their latest play and overall and recent skip rates."""
        recent = F.col("recent")
        return self.states.read().select(
            USER,
            "plays",
            recent[0][TIME].alias("last_time"),
            recent[0][TRACK].alias("last_track_uri"),
            recent[0][TARGET].alias("prev_target"),
            (F.col("skips") / F.col("plays")).alias("user_skip_cummean"),
            _array_mean(recent[TARGET]).alias("user_skip_roll5"),
        )


def _build_partial_states(plays: DataFrame) -> DataFrame:
    """Return one row of counts per user, plus one row for each of their latest plays.

    Spark applies the window limit before the shuffle, so a hot key shuffles few rows per task.
    """
    counts = plays.groupBy(USER).agg(
        F.count("*").alias("plays"), F.sum(TARGET).alias("skips")
    )
    recency_rank = F.row_number().over(
        Window.partitionBy(USER).orderBy(F.desc(TIME), F.desc(ID))
    )
    latest = plays.withColumn("age", recency_rank).filter(F.col("age") <= RECENT_PLAYS)
    recent = latest.select(
        USER, F.array(F.struct(TIME, ID, TRACK, TARGET)).alias("recent")
    )
    return counts.unionByName(recent, allowMissingColumns=True)


def _merge_states(states: DataFrame) -> DataFrame:
    """Merge partial states into one row per user. Assumes few partial states per user."""
    latest_first = F.sort_array(F.flatten(F.collect_list("recent")), asc=False)
    return states.groupBy(USER).agg(
        F.sum("plays").alias("plays"),
        F.sum("skips").alias("skips"),
        F.slice(latest_first, 1, RECENT_PLAYS).alias("recent"),
    )


def _array_mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda total, number: total + number) / F.size(
        values
    )
