"""DuckDB reference SQL for the enrichment queries."""

from skipcast.operators.enrichment import AUDIO_CODES, AUDIO_MEASURES
from skipcast.queries.common_sql import ARTIST, PLAYS


def _build_dedupe_sql(table: str, key: str) -> str:
    return f"(FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY src_order) = 1)"


def _nan_to_null(column: str) -> str:
    return f"CASE WHEN NOT isnan({column}) THEN {column} END"


def _build_coverage_sql(table: str, play_key: str, table_key: str) -> str:
    return f"""
    SELECT '{table}' AS side_table, is_test,
           count(obs_id) - count({play_key}) AS null_key_plays,
           count(known_key) AS matched_plays,
           count({play_key}) - count(known_key) AS unmatched_plays,
           count(DISTINCT {play_key}) - count(DISTINCT known_key) AS unmatched_keys
    FROM (VALUES (0), (1)) AS both_logs (is_test)
    LEFT JOIN plays USING (is_test)
    LEFT JOIN (SELECT DISTINCT {table_key} AS known_key FROM {table}) ON known_key = {play_key}
    GROUP BY is_test"""


_PLAYS_AND_TRACKS = f"""
plays LEFT JOIN {_build_dedupe_sql("track_features", "track_uri")} AS track
ON plays.track_uri IS NOT DISTINCT FROM track.track_uri"""

_ARTIST_COLUMNS = """
artist.popularity AS af_artist_popularity, followers AS af_artist_followers,
genres_count AS af_artist_genres_count, coalesce(artist.main_genre, '') AS af_artist_main_genre"""

FIRST_TRACK_ROWS_SQL = """
SELECT *, count(*) OVER (PARTITION BY track_uri) AS copies
FROM track_features
QUALIFY src_order = min(src_order) OVER (PARTITION BY track_uri)
"""

TRACK_ATTRIBUTES_SQL = f"""
WITH {PLAYS}
SELECT obs_id, is_test, {", ".join(f"{_nan_to_null(m)} AS af_{m}" for m in AUDIO_MEASURES)},
       duration_ms AS af_duration_ms, key AS af_key, mode AS af_mode,
       time_signature AS af_time_signature, popularity AS af_track_popularity,
       release_year AS af_release_year, coalesce(explicit::INT, 0) AS af_explicit,
       coalesce(main_genre, '') AS af_main_genre, artist_id AS af_artist_id
FROM {_PLAYS_AND_TRACKS}
"""

ARTISTS_BY_ID_SQL = f"""
WITH {PLAYS}
SELECT obs_id, is_test, track.artist_id AS af_artist_id, {_ARTIST_COLUMNS}
FROM {_PLAYS_AND_TRACKS}
LEFT JOIN {_build_dedupe_sql("artist_features", "artist_id")} AS artist
ON track.artist_id IS NOT DISTINCT FROM artist.artist_id
"""

ARTISTS_BY_NAME_SQL = f"""
WITH {PLAYS}
SELECT obs_id, is_test, {_ARTIST_COLUMNS}
FROM plays LEFT JOIN {_build_dedupe_sql("artist_features", "artist_name")} AS artist
ON {ARTIST} IS NOT DISTINCT FROM artist_name
"""

_AUDIO_COLUMNS = [
    *(
        f"({_nan_to_null(name)})::FLOAT AS {name}"
        for name in (*AUDIO_MEASURES, "loudness")
    ),
    *(
        f"CASE WHEN src_order IS NOT NULL THEN coalesce({name}, 0)::SMALLINT END AS {name}"
        for name in AUDIO_CODES
    ),
]
AUDIO_ATTRIBUTES_SQL = f"""
WITH {PLAYS}
SELECT obs_id, is_test, {", ".join(_AUDIO_COLUMNS)}
FROM plays LEFT JOIN {_build_dedupe_sql("audio_features", "track_uri")} AS audio
ON plays.track_uri IS NOT DISTINCT FROM audio.track_uri
"""

DERIVED_TRACK_FEATURES_SQL = f"""
WITH {PLAYS},
aged AS (
    SELECT obs_id, is_test, tempo, duration_ms,
           CASE WHEN ts IS NOT NULL AND release_year BETWEEN 1678 AND 2261
                THEN greatest(ts::DATE - make_date(release_year, 7, 1), 0)::DOUBLE
           END AS age
    FROM {_PLAYS_AND_TRACKS}
)
SELECT obs_id, is_test, coalesce(age, (SELECT median(age) FROM aged)) AS af_track_age_days,
       CASE WHEN tempo > 0 AND tempo <= 300
            THEN (tempo > 80)::INT + (tempo > 110)::INT + (tempo > 140)::INT
       END AS af_tempo_bin,
       duration_ms / 60000 AS af_duration_min
FROM aged
"""

SIDE_TABLE_COVERAGE_SQL = f"""
WITH {PLAYS}
{_build_coverage_sql("track_features", "track_uri", "track_uri")}
UNION ALL {_build_coverage_sql("audio_features", "track_uri", "track_uri")}
UNION ALL {_build_coverage_sql("artist_features", ARTIST, "artist_name")}
"""

LOG_SCALE_COUNTS_SQL = r"""
SELECT src_order,
       ln(1 + greatest(coalesce(followers, 0), 0)::DOUBLE) AS followers_log,
       ln(1 + CASE WHEN isfinite(number) AND number > 0 THEN number ELSE 0 END) AS listeners_log
FROM (
    SELECT *, CASE WHEN regexp_full_match(listeners, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                   THEN TRY_CAST(listeners AS DOUBLE) END AS number
    FROM artist_features
)
"""
