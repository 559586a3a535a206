"""DuckDB reference SQL for the streaming jobs' results once all input is processed."""

from skipcast.queries.common_sql import (
    ARTIST,
    PARSED_TIMES,
    PLAYS,
    PRIOR,
    TARGET,
    build_unpivot_sql,
    build_history_sql,
)
from skipcast.queries.encoding_sql import (
    FREQUENCIES_SQL,
    TRAINING_CODES_SQL,
    USER_SKIP_RATIO_SQL,
    build_oof_rate_sql,
)
from skipcast.queries.enrichment_sql import TRACK_ATTRIBUTES_SQL
from skipcast.queries.history_sql import CALENDAR_AND_FLAGS_SQL
from skipcast.queries.ingest_sql import PARSED_LINES

_TIMED_PLAYS = "timed AS (FROM plays WHERE is_test = 0 AND ts IS NOT NULL)"

INGESTED_PLAYS_SQL = f"""
WITH {PARSED_LINES}
SELECT file_name, line_no, is_test, obs_id, {TARGET} AS target,
       * EXCLUDE (file_name, line_no, is_test, obs_id, reason_end) REPLACE ({PARSED_TIMES})
FROM accepted_lines
"""

SESSION_SPANS_SQL = f"""
WITH {PLAYS}, {_TIMED_PLAYS}
SELECT username, min(ts) AS session_start, max(ts) AS session_end, count(*) AS session_len,
       sum(target)::BIGINT AS skips
FROM ({build_history_sql("timed")})
GROUP BY username, session_id
"""

USER_STATES_SQL = f"""
WITH {PLAYS}, {_TIMED_PLAYS}
SELECT username, count(*) AS plays, max(ts) AS last_time,
       max(track_uri) FILTER (age = 1) AS last_track_uri,
       max(target) FILTER (age = 1) AS prev_target,
       avg(target) AS user_skip_cummean,
       avg(target) FILTER (age <= 5) AS user_skip_roll5
FROM (
    SELECT *, row_number() OVER (PARTITION BY username ORDER BY ts DESC, obs_id DESC) AS age
    FROM timed
)
GROUP BY username
"""

CATEGORY_COUNTS_SQL = f"""
WITH {PLAYS}
SELECT column_name, category, count(*) AS plays, sum(target)::BIGINT AS skips,
       avg(target) AS skip_rate, (sum(target) + 50 * {PRIOR}) / (count(*) + 50) AS encoding
FROM ({build_unpivot_sql("plays", ("track_uri", ARTIST, "platform"))})
WHERE is_test = 0 AND category IS NOT NULL
GROUP BY column_name, category
"""

ENCODED_TEST_PLAYS_SQL = f"""
WITH {PLAYS},
rates AS (
    SELECT obs_id, is_test,
           {build_oof_rate_sql("platform", "is_test")}, {build_oof_rate_sql(ARTIST, "is_test")}
    FROM plays
)
SELECT obs_id, hour, dow, shuffle, track_freq_all, user_activity_all, user_skip_ratio, platform_te,
       {ARTIST}_te, platform, conn_country, af_energy, af_tempo, af_track_popularity
FROM rates
JOIN ({CALENDAR_AND_FLAGS_SQL}) USING (obs_id, is_test)
JOIN ({FREQUENCIES_SQL}) USING (obs_id, is_test)
JOIN ({USER_SKIP_RATIO_SQL}) USING (obs_id, is_test)
JOIN ({TRAINING_CODES_SQL}) USING (obs_id, is_test)
JOIN ({TRACK_ATTRIBUTES_SQL}) USING (obs_id, is_test)
WHERE is_test = 1
"""
