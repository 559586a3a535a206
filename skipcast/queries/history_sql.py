"""DuckDB reference SQL for the history queries."""

from skipcast.queries.common_sql import PLAYS, TIME_ORDER, build_history_sql


def _build_per_play_sql(columns: str, order: str = TIME_ORDER) -> str:
    return f"WITH {PLAYS} SELECT obs_id, is_test, {columns} FROM ({build_history_sql('plays', order)})"


_GAP_COLUMNS = "user_order, user_dt_prev, user_dt_next"
_SESSION_COLUMNS = "session_id, pos_in_session, session_len"
_SKIP_COLUMNS = "user_skip_cummean, prev_target, user_skip_roll5"
_RECENCY_COLUMNS = "user_artist_recency, user_track_recency"

SESSION_SKIP_HISTORY_SQL = _build_per_play_sql(
    f"username, user_order, {_SESSION_COLUMNS}, {_SKIP_COLUMNS}"
)
ORDER_AND_GAPS_SQL = _build_per_play_sql(f"username, {_GAP_COLUMNS}")
CHANGE_FLAGS_SQL = _build_per_play_sql(
    "artist_change, track_changed, new_session, not_skip_session_change"
)
PLAY_SESSIONS_SQL = _build_per_play_sql(f"username, new_session, {_SESSION_COLUMNS}")
RUNNING_SKIP_RATE_SQL = _build_per_play_sql("earlier_labelled, user_skip_cummean")
RECENT_SKIPS_SQL = _build_per_play_sql("prev_target, user_skip_roll5")
RECENCY_SQL = _build_per_play_sql(_RECENCY_COLUMNS)
GAPS_AND_SESSIONS_SQL = _build_per_play_sql(f"{_GAP_COLUMNS}, {_SESSION_COLUMNS}")
HISTORY_IN_ID_ORDER_SQL = _build_per_play_sql(
    f"new_session, artist_change, track_changed, {_SESSION_COLUMNS}, {_SKIP_COLUMNS}, {_RECENCY_COLUMNS}",
    order="obs_id, is_test",
)

CAPPED_GAP_SQL = f"""
WITH {PLAYS}, history AS ({build_history_sql("plays")})
SELECT obs_id, is_test, floor(least(coalesce(gap, median_gap), 172800))::INT AS dt_prev, median_gap
FROM (
    SELECT *,
           (SELECT coalesce(median(gap), 0) FROM history WHERE reason_end IS NOT NULL) AS median_gap
    FROM history
)
"""

CALENDAR_AND_FLAGS_SQL = f"""
WITH {PLAYS}
SELECT obs_id, is_test, hour(ts)::INT AS hour, (isodow(ts) - 1)::INT AS dow,
       (isodow(ts) >= 6)::INT AS is_weekend, coalesce(shuffle::INT, 0) AS shuffle,
       coalesce(offline::INT, 0) AS offline, coalesce(incognito_mode::INT, 0) AS incognito_mode
FROM plays
"""

SESSION_SUMMARY_SQL = f"""
WITH {PLAYS}
SELECT username, session_id, min(ts) AS session_start, max(ts) AS session_end,
       count(*) AS session_len, count(target) AS training_plays,
       count(*) FILTER (target = 1) AS skips, avg(target) AS skip_rate,
       count(DISTINCT track_uri) AS distinct_tracks
FROM ({build_history_sql("plays")})
GROUP BY username, session_id
"""

SKIP_MOVING_AVERAGE_SQL = f"""
WITH RECURSIVE {PLAYS},
inputs AS MATERIALIZED (
    SELECT obs_id, is_test, username, row_number() OVER in_time AS user_order,
           coalesce(lag(target) OVER in_time, avg(target) OVER (), 0) AS x
    FROM plays
    WINDOW in_time AS (PARTITION BY username ORDER BY {TIME_ORDER})
),
averaged AS (
    SELECT *, x AS user_skip_ema FROM inputs WHERE user_order = 1
    UNION ALL
    SELECT inputs.*, 0.1 * inputs.x + 0.9 * user_skip_ema
    FROM averaged JOIN inputs
      ON inputs.username IS NOT DISTINCT FROM averaged.username
     AND inputs.user_order = averaged.user_order + 1
)
SELECT obs_id, is_test, user_skip_ema FROM averaged
"""
