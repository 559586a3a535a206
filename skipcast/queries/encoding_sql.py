"""DuckDB reference SQL for the encoding queries."""

from skipcast.queries.common_sql import (
    ARTIST,
    FIRST_ID_FOLDS,
    PLAYS,
    PRIOR,
    TEMPORAL_SPLIT,
    build_unpivot_sql,
)
from skipcast.schema import CATEGORY_COLUMNS

TEXT_COLUMNS = ("username", *CATEGORY_COLUMNS)


def build_oof_rate_sql(column: str, fold: str) -> str:
    """Build a window expression for the smoothed out-of-fold skip rate of ``column``."""
    category_window = f"(PARTITION BY {column})"
    fold_window = f"(PARTITION BY {column}, {fold})"
    oof_skips = f"sum(target) OVER {category_window} - coalesce(sum(target) OVER {fold_window}, 0)"
    oof_plays = (
        f"count(target) OVER {category_window} - count(target) OVER {fold_window}"
    )
    rate = f"({oof_skips} + 50 * {PRIOR}) / ({oof_plays} + 50)"
    return f"coalesce(CASE WHEN {column} IS NOT NULL THEN {rate} END, {PRIOR}) AS {column}_te"


def _build_ordinal_codes_sql(columns: tuple[str, ...], vocabulary_source: str) -> str:
    codes = ", ".join(f"coalesce({name}_codes.code, -1) AS {name}" for name in columns)
    joins = "\n".join(
        f"""LEFT JOIN (
            SELECT category, (row_number() OVER (ORDER BY category) - 1)::INT AS code
            FROM (SELECT DISTINCT {name} AS category FROM {vocabulary_source})
            WHERE category IS NOT NULL
        ) AS {name}_codes ON {name}_codes.category = plays.{name}""" for name in columns
    )
    return f"WITH {PLAYS} SELECT obs_id, is_test, {codes} FROM plays {joins}"


LABEL_BALANCE_SQL = """
SELECT count(*) AS plays, count(*) FILTER (reason_end = 'fwdbtn') AS skips,
       plays - skips AS non_skips, skips / greatest(plays, 1) AS prior,
       non_skips / greatest(skips, 1) AS scale_pos_weight
FROM train_plays
"""

FREQUENCIES_SQL = f"""
WITH {PLAYS}
SELECT obs_id, is_test,
       count(track_uri) FILTER (is_test = 0) OVER (PARTITION BY track_uri) AS track_freq_all,
       count(username) FILTER (is_test = 0) OVER (PARTITION BY username) AS user_activity_all
FROM plays
"""

USER_SKIP_RATIO_SQL = f"""
WITH {PLAYS}
SELECT obs_id, is_test,
       coalesce(avg(target) FILTER (username IS NOT NULL) OVER (PARTITION BY username), {PRIOR})
           AS user_skip_ratio
FROM plays
"""

ARTIST_STATS_SQL = f"""
WITH {PLAYS}, {TEMPORAL_SPLIT},
fitting AS (FROM temporal_split WHERE is_validation = 0)
SELECT obs_id, is_test, coalesce(artist_plays, 0) AS cnt,
       coalesce(artist_rate, (SELECT avg(target) FROM fitting), 0) AS fwdr
FROM plays LEFT JOIN (
    SELECT {ARTIST}, count(*) AS artist_plays, avg(target) AS artist_rate FROM fitting GROUP BY ALL
) USING ({ARTIST})
"""

GIVEN_FOLD_ENCODINGS_SQL = f"""
WITH {PLAYS}, {FIRST_ID_FOLDS}
SELECT obs_id, is_test, fold,
       {build_oof_rate_sql("platform", "fold")}, {build_oof_rate_sql(ARTIST, "fold")},
       {build_oof_rate_sql("track_uri", "fold")}, {build_oof_rate_sql("ip_addr", "fold")}
FROM folded
"""

TARGET_ENCODING_LOOKUP_SQL = f"""
WITH {PLAYS}
SELECT column_name, category, count(*) AS plays, sum(target)::BIGINT AS skips, {PRIOR} AS prior,
       (sum(target) + 50 * {PRIOR}) / (count(*) + 50) AS encoding
FROM ({build_unpivot_sql("plays", ("platform", ARTIST))})
WHERE is_test = 0 AND category IS NOT NULL
GROUP BY column_name, category
"""

TRAINING_CODES_SQL = _build_ordinal_codes_sql(CATEGORY_COLUMNS, "train_plays")
ALL_CODES_SQL = _build_ordinal_codes_sql(TEXT_COLUMNS, "logs")

VOCABULARIES_SQL = f"""
WITH {PLAYS}
SELECT column_name, category,
       (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT AS code,
       count(*) AS plays, sum(target)::BIGINT AS skips
FROM ({build_unpivot_sql("plays", CATEGORY_COLUMNS)})
WHERE is_test = 0 AND category IS NOT NULL
GROUP BY column_name, category
"""

USER_GROUP_IDS_SQL = """
SELECT obs_id, username, dense_rank() OVER (ORDER BY first_id) - 1 AS group_id
FROM (SELECT *, min(obs_id) OVER (PARTITION BY username) AS first_id FROM train_plays)
"""

UNSEEN_CATEGORIES_SQL = f"""
WITH {PLAYS},
marked AS (
    SELECT *, min(is_test) OVER (PARTITION BY column_name, category) = 1 AS is_unseen
    FROM ({build_unpivot_sql("plays", TEXT_COLUMNS)})
)
SELECT column_name,
       count(DISTINCT category) FILTER (is_test = 0) AS train_values,
       count(DISTINCT category) FILTER (is_test = 1) AS test_values,
       count(DISTINCT category) FILTER (is_unseen) AS unseen_values,
       count(category) FILTER (is_unseen) AS unseen_plays,
       count(*) FILTER (is_test = 1 AND category IS NULL) AS null_plays,
       (unseen_plays + null_plays) / nullif(sum(is_test), 0) AS fallback_share
FROM (SELECT unnest({list(TEXT_COLUMNS)}) AS column_name) LEFT JOIN marked USING (column_name)
GROUP BY column_name
"""
