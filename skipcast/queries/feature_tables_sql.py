"""DuckDB reference SQL for the feature tables that do not use random folds."""

from skipcast.queries.common_sql import ARTIST
from skipcast.queries.encoding_sql import (
    ALL_CODES_SQL,
    ARTIST_STATS_SQL,
    TRAINING_CODES_SQL,
)
from skipcast.queries.history_sql import (
    CALENDAR_AND_FLAGS_SQL,
    CAPPED_GAP_SQL,
    ORDER_AND_GAPS_SQL,
)
from skipcast.queries.ingest_sql import LABELLED_PLAYS_SQL, LABEL_STATUS_SQL
from skipcast.queries.splits_sql import TEMPORAL_HOLDOUT_SQL

HOLDOUT_FEATURES_SQL = f"""
SELECT obs_id, is_test, target, is_validation, user_order, hour, dow, dt_prev, cnt, fwdr,
       platform, conn_country, {ARTIST}, codes.username
FROM ({LABEL_STATUS_SQL})
JOIN ({ORDER_AND_GAPS_SQL}) USING (obs_id, is_test)
JOIN ({CALENDAR_AND_FLAGS_SQL}) USING (obs_id, is_test)
JOIN ({CAPPED_GAP_SQL}) USING (obs_id, is_test)
JOIN ({ARTIST_STATS_SQL}) USING (obs_id, is_test)
JOIN ({ALL_CODES_SQL}) AS codes USING (obs_id, is_test)
LEFT JOIN (SELECT *, 0 AS is_test FROM ({TEMPORAL_HOLDOUT_SQL})) USING (obs_id, is_test)
"""

FEATURE_MATRIX_SQL = f"""
SELECT obs_id, is_test, target,
       [user_order, hour, user_dt_prev, shuffle, platform, conn_country, ip_addr]::DOUBLE[]
           AS features
FROM (SELECT obs_id, is_test, target FROM ({LABELLED_PLAYS_SQL}))
JOIN ({ORDER_AND_GAPS_SQL}) USING (obs_id, is_test)
JOIN ({CALENDAR_AND_FLAGS_SQL}) USING (obs_id, is_test)
JOIN ({TRAINING_CODES_SQL}) USING (obs_id, is_test)
"""
