"""Stored order, gap and session features, updated incrementally for new and late plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skipcast.operators.history import ORDER_FEATURES, SESSION_FEATURES, add_history
from skipcast.operators.lookup import SizedTable, join_on, lookup
from skipcast.runtime.storage import stage
from skipcast.schema import ID, PLAY_KEY, TIME, USER
from skipcast.sources.tables import DELETED, KeyedTable, build_pushdown_filter

STORED_FEATURES = (*ORDER_FEATURES, *SESSION_FEATURES)

_KEY = list(PLAY_KEY)
_PLAY_COLUMNS = (*PLAY_KEY, USER, TIME)
_RESTART = "_restart"
_PREVIOUS_FEATURES = "_features_before"


class HistoryStore:
    """A history feature table that always matches a full recompute over all plays added so far.

    An update reads only the users with new plays, once, and recomputes their histories from
    the last session that starts before those plays. Only changed rows are written.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark, folder, [USER, *PLAY_KEY], sort_by=[USER], probed=[USER, ID]
        )

    def read(self) -> DataFrame:
        """Return every play with its user, timestamp and features."""
        return self.table.read()

    def add(self, plays: DataFrame) -> None:
        """Upsert plays with parsed timestamps, ignoring duplicates and applying corrections."""
        plays = plays.select(*_PLAY_COLUMNS)
        if not self.table.exists():
            self.table.upsert(add_history(plays, STORED_FEATURES))
            return
        batch = SizedTable.of(plays)
        user_time = F.struct(USER, TIME)
        existing_df = self.table.read(
            lambda df: df.join(batch.for_join(), _KEY, "left_semi"),
            where=build_pushdown_filter(batch.rows, ID),
        )
        joined_df = batch.rows.join(
            existing_df.select(*_KEY, user_time.alias("was")), _KEY, "left"
        )
        updates = SizedTable.of(joined_df.filter(~user_time.eqNullSafe(F.col("was"))))
        if not updates.count:
            return
        reassigned_df = updates.rows.filter(
            F.isnotnull("was") & ~F.equal_null(USER, f"was.{USER}")
        )
        tombstones_df = reassigned_df.select(
            *_KEY, f"was.{USER}", F.lit(True).alias(DELETED)
        )
        changed_df = _compute_changed_features(self._affected_plays(updates))
        changed_df = changed_df.withColumn(DELETED, F.lit(False))
        self.table.upsert(
            changed_df.unionByName(tombstones_df, allowMissingColumns=True)
        )

    def _affected_plays(self, updates: SizedTable) -> DataFrame:
        """Return the updates and the stored plays at or after their users' restart points."""
        old_values_df = updates.rows.filter(F.isnotnull("was")).select("was.*")
        changes_df = updates.rows.select(USER, TIME).unionByName(old_values_df)
        first_changes = SizedTable.of(
            changes_df.groupBy(USER).agg(F.min(TIME).alias("since"))
        )
        history_df = self.table.read(
            lambda df: lookup(df, first_changes, [USER], how="inner"),
            where=build_pushdown_filter(first_changes.rows, USER),
        )
        history_df = stage(history_df, "touched-histories")

        restart_points = _find_restart_points(first_changes.rows, history_df)
        restart = F.col(_RESTART)
        is_affected = restart.isNull() | (F.col("user_order") >= restart["user_order"])
        stored_df = (
            lookup(history_df, restart_points, [USER])
            .filter(is_affected)
            .join(updates.for_join().select(*_KEY), _KEY, "left_anti")
            .select(
                *_PLAY_COLUMNS,
                restart,
                F.struct(*STORED_FEATURES).alias(_PREVIOUS_FEATURES),
            )
        )
        incoming_df = lookup(
            updates.rows.select(*_PLAY_COLUMNS), restart_points, [USER]
        )
        return stage(
            stored_df.unionByName(incoming_df, allowMissingColumns=True),
            "affected-plays",
        )


def _find_restart_points(users_df: DataFrame, history_df: DataFrame) -> SizedTable:
    """Find each affected user's last session start before their earliest change."""
    is_session_start = (F.col("pos_in_session") == 0) & F.isnotnull(TIME)
    is_before_change = F.isnull("since") | (F.col(TIME) < F.col("since"))
    latest_start = F.max(F.struct("user_order", "session_id", "user_dt_prev")).alias(
        _RESTART
    )
    restarts_df = (
        history_df.filter(is_session_start & is_before_change)
        .groupBy(USER)
        .agg(latest_start)
    )
    return SizedTable.of(join_on(users_df.select(USER), restarts_df, [USER], "left"))


def _compute_changed_features(affected_df: DataFrame) -> DataFrame:
    """Recompute each history from its restart point and return only new or changed rows."""
    restart = F.col(_RESTART)
    order = F.col("user_order")
    recomputed_df = add_history(affected_df, STORED_FEATURES).withColumns(
        {
            "user_order": order + F.zeroifnull(restart["user_order"] - 1),
            "session_id": F.col("session_id") + F.zeroifnull(restart["session_id"]),
            "user_dt_prev": F.coalesce(
                F.when(order == 1, restart["user_dt_prev"]), "user_dt_prev"
            ),
        }
    )
    changed_df = recomputed_df.filter(
        ~F.struct(*STORED_FEATURES).eqNullSafe(F.col(_PREVIOUS_FEATURES))
    )
    return changed_df.select(*_PLAY_COLUMNS, *STORED_FEATURES)
