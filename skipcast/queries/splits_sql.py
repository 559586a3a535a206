"""DuckDB reference SQL for the temporal holdout, the only non-random split."""

from skipcast.queries.common_sql import PLAYS, TEMPORAL_SPLIT

TEMPORAL_HOLDOUT_SQL = f"""
WITH {PLAYS}, {TEMPORAL_SPLIT}
SELECT obs_id, username, play_no, is_validation FROM temporal_split
"""
