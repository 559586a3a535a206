"""Common table expressions and SQL fragments shared across queries."""

TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?"
)
PARSED_TIMES = rf"""
    CASE WHEN regexp_full_match(ts, '{TIMESTAMP_PATTERN}') AND ts NOT LIKE '0000%' THEN
        TRY_CAST(regexp_replace(ts, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
        - to_minutes(CASE WHEN regexp_matches(ts, '[+-]\d\d:\d\d$')
                          THEN TRY_CAST(ts[-6:-4] AS INT) * 60 + TRY_CAST(ts[-6] || ts[-2:] AS INT)
                          ELSE 0 END)
    END AS ts,
    make_timestamp(
        CASE WHEN offline_timestamp BETWEEN -9223372036 AND 9223372036 THEN offline_timestamp END
        * 1000000
    ) AS offline_timestamp"""
TARGET = (
    "CASE WHEN is_test = 0 THEN (reason_end IS NOT DISTINCT FROM 'fwdbtn')::INT END"
)
PRIOR = "(SELECT coalesce(avg(target), 0) FROM plays)"
TIME_ORDER = "ts NULLS LAST, is_test, obs_id"
ARTIST = "master_metadata_album_artist_name"

PLAYS = f"""
logs AS (
    SELECT *, 0 AS is_test FROM train_plays
    UNION ALL BY NAME SELECT *, 1 AS is_test FROM test_plays
),
plays AS (SELECT * REPLACE ({PARSED_TIMES}), {TARGET} AS target FROM logs)"""

TEMPORAL_SPLIT = f"""
temporal_split AS (
    SELECT *,
           row_number() OVER (PARTITION BY username ORDER BY {TIME_ORDER}) AS play_no,
           (5 * (play_no - 1) >= 4 * (count(*) OVER (PARTITION BY username) - 1))::INT
               AS is_validation
    FROM plays WHERE reason_end IS NOT NULL
)"""

FIRST_ID_FOLDS = """
folded AS (
    SELECT *, CASE WHEN is_test = 0 THEN
        ((min(obs_id) OVER (PARTITION BY is_test, username) % 5 + 5) % 5)::INT
    END AS fold
    FROM plays
)"""


def build_history_sql(plays_table: str, order: str = TIME_ORDER) -> str:
    """Build SQL for all history features of ``plays_table``, sorting each user by ``order``."""

    def seconds_since_previous(window: str) -> str:
        return f"(epoch_us(ts) - epoch_us(lag(ts) OVER {window})) / 1e6"

    def build_recency_sql(key: str) -> str:
        window = f"(PARTITION BY username, {key} ORDER BY {order})"
        return f"ln(1 + greatest(coalesce({seconds_since_previous(window)}, 0), 0))"

    return f"""
    WITH gaps AS (
        SELECT *,
               row_number() OVER in_time AS user_order,
               {seconds_since_previous("in_time")} AS gap,
               coalesce(gap, -1) AS user_dt_prev,
               coalesce((epoch_us(lead(ts) OVER in_time) - epoch_us(ts)) / 1e6, -1) AS user_dt_next,
               (user_dt_prev > 1800)::INT AS new_session
        FROM {plays_table}
        WINDOW in_time AS (PARTITION BY username ORDER BY {TIME_ORDER})
    ), running AS (
        SELECT *,
               coalesce({ARTIST} <> lag({ARTIST}) OVER so_far, true)::INT AS artist_change,
               coalesce(track_uri <> lag(track_uri) OVER so_far, true)::INT AS track_changed,
               (sum(new_session) OVER so_far)::INT AS session_id,
               count(target) OVER earlier AS earlier_labelled,
               coalesce(sum(target) OVER earlier / nullif(earlier_labelled, 0), {PRIOR})
                   AS user_skip_cummean,
               coalesce(lag(target) OVER so_far, 0) AS prev_target,
               coalesce(avg(target) OVER recent, 0) AS user_skip_roll5,
               {build_recency_sql(ARTIST)} AS user_artist_recency,
               {build_recency_sql("track_uri")} AS user_track_recency
        FROM gaps
        WINDOW so_far AS (PARTITION BY username ORDER BY {order}),
               earlier AS (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
               recent AS (so_far ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
    )
    SELECT *,
           new_session * track_changed AS not_skip_session_change,
           (row_number() OVER (PARTITION BY username, session_id ORDER BY {order}) - 1)::INT
               AS pos_in_session,
           (count(*) OVER (PARTITION BY username, session_id))::INT AS session_len
    FROM running"""


def build_auc_sql(scores_table: str, group_key: str) -> str:
    """Build SQL for the class counts and rank-sum AUC of ``scores_table`` per ``group_key``."""
    return f"""
    SELECT {group_key},
           count(*) AS plays,
           sum(target)::BIGINT AS skips,
           sum(1 - target)::BIGINT AS non_skips,
           avg(score) AS mean_score,
           (sum(target * mid_rank) - skips * (skips + 1) / 2) / nullif(skips * non_skips, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_key} ORDER BY score)
                  + (count(*) OVER (PARTITION BY {group_key}, score) - 1) / 2 AS mid_rank
        FROM {scores_table}
    )
    GROUP BY {group_key}"""


def build_unpivot_sql(plays_table: str, columns: tuple[str, ...]) -> str:
    """Build SQL that unpivots ``columns`` into one name/value row per play and column."""
    return "\n    UNION ALL ".join(
        f"SELECT is_test, target, '{name}' AS column_name, {name} AS category FROM {plays_table}"
        for name in columns
    )
