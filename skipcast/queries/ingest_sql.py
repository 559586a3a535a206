"""DuckDB reference SQL for the ingest queries."""

from skipcast.queries.common_sql import PARSED_TIMES, PLAYS, TIME_ORDER
from skipcast.schema import LOG_TYPES

_FIELD_PATTERN = r'"(?:[^"]|"")*"|[^\t"][^\t]*|'
_LOG_COLUMNS = ", ".join(LOG_TYPES)


def _cast_field(name: str, data_type: str) -> str:
    field = f"fields[list_position(header, '{name}')]"
    casts = {
        "string": f"nullif({field}, '')",
        "bigint": f"TRY_CAST(regexp_extract({field}, '^-?[0-9]+$') AS BIGINT)",
        "boolean": f"CASE lower({field}) WHEN 'true' THEN true WHEN 'false' THEN false END",
    }
    return f"{casts[data_type]} AS {name}"


PARSED_LINES = rf"""
split_lines AS (
    SELECT *, CASE WHEN line_text <> ''
                    AND regexp_full_match(line_text, '(?:{_FIELD_PATTERN})(?:\t(?:{_FIELD_PATTERN}))*') THEN
        list_transform(
            regexp_extract_all(line_text || chr(9), '({_FIELD_PATTERN})\t', 1),
            lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
        )
    END AS fields
    FROM (SELECT DISTINCT * FROM play_lines)
),
headers AS (SELECT file_name, fields AS header FROM split_lines WHERE line_no = 1),
parsed_lines AS (
    SELECT file_name, line_no, ends_with(file_name, 'test_data.txt')::INT AS is_test,
           {", ".join(_cast_field(*column) for column in LOG_TYPES.items())},
           CASE WHEN coalesce(line_text, '') = '' THEN 'blank_lines'
                WHEN fields IS NULL THEN 'broken_quoting'
                WHEN len(fields) > coalesce(len(header), 0) THEN 'too_many_fields'
                WHEN obs_id IS NULL THEN 'bad_ids'
           END AS reason,
           line_text
    FROM split_lines LEFT JOIN headers USING (file_name)
    WHERE line_no > 1
),
accepted_lines AS (SELECT * EXCLUDE (reason, line_text) FROM parsed_lines WHERE reason IS NULL)"""

DELIVERED_PLAYS_SQL = f"WITH {PARSED_LINES} SELECT * FROM accepted_lines"

REJECTED_LINES_SQL = f"""
WITH {PARSED_LINES}
SELECT file_name, line_no, reason, line_text FROM parsed_lines WHERE reason IS NOT NULL
"""

FILE_STATUS_SQL = f"""
WITH {PARSED_LINES}
SELECT file_name,
       count(line_no) AS data_lines,
       count(*) FILTER (reason = 'blank_lines') AS blank_lines,
       count(*) FILTER (reason = 'broken_quoting') AS broken_quoting,
       count(*) FILTER (reason = 'too_many_fields') AS too_many_fields,
       count(*) FILTER (reason = 'bad_ids') AS bad_ids,
       count(line_no) FILTER (reason IS NULL) AS accepted,
       missing_columns,
       missing_columns = '' AND accepted + blank_lines = data_lines AS passes
FROM (
    SELECT file_name, coalesce(array_to_string(list_filter(
        {sorted(LOG_TYPES)},
        lambda c: NOT coalesce(list_contains(header, c), false)
                  AND NOT (c = 'reason_end' AND ends_with(file_name, 'test_data.txt'))
    ), ','), '') AS missing_columns
    FROM (SELECT DISTINCT file_name FROM play_lines) LEFT JOIN headers USING (file_name)
) LEFT JOIN parsed_lines USING (file_name)
GROUP BY file_name, missing_columns
"""

INVALID_VALUES_SQL = f"""
WITH {PARSED_LINES},
checked AS (
    SELECT file_name, line_no, column_name,
           nullif(fields[list_position(header, column_name)], '') AS field_text
    FROM split_lines JOIN headers USING (file_name),
         unnest(['obs_id', 'ts', 'shuffle', 'offline', 'incognito_mode']) AS names (column_name)
    WHERE line_no > 1 AND len(fields) <= len(header) AND list_contains(header, column_name)
),
timed AS (
    SELECT * REPLACE ({PARSED_TIMES})
    FROM (SELECT *, field_text AS ts, 0::BIGINT AS offline_timestamp FROM checked)
)
SELECT file_name, line_no, column_name, field_text
FROM timed
WHERE CASE WHEN column_name = 'obs_id'
               THEN TRY_CAST(regexp_extract(field_text, '^-?[0-9]+$') AS BIGINT) IS NULL
           WHEN field_text IS NULL
                OR field_text IN ('NaN', 'nan', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None')
               THEN false
           WHEN column_name = 'ts' THEN ts IS NULL
           ELSE lower(field_text) NOT IN ('true', 'false') END
"""

DATA_QUALITY_SQL = f"""
WITH {PLAYS},
compared AS (
    SELECT plays.*, logs.ts AS ts_text, logs.offline_timestamp AS offline_seconds,
           count(*) OVER (PARTITION BY obs_id) AS logs_with_id,
           max(plays.ts) OVER (PARTITION BY is_test, plays.username ORDER BY obs_id) AS latest
    FROM plays JOIN logs USING (obs_id, is_test)
)
SELECT is_test,
       count(obs_id) AS plays,
       count(obs_id) - count(username) AS null_users,
       count(obs_id) - count(ts_text) AS null_ts,
       count(ts_text) - count(ts) AS invalid_ts,
       count(offline_seconds) - count(offline_timestamp) AS invalid_offline,
       count(obs_id) - count(reason_end) AS null_outcomes,
       count(*) FILTER (logs_with_id = 2) AS shared_ids,
       count(*) FILTER (ts < latest) AS late_plays
FROM (VALUES (0), (1)) AS both_logs (is_test) LEFT JOIN compared USING (is_test)
GROUP BY is_test
"""

PLAY_TIMES_SQL = (
    f"WITH {PLAYS} SELECT obs_id, is_test, ts, offline_timestamp FROM plays"
)

LABELLED_PLAYS_SQL = f"""
WITH {PLAYS}
SELECT obs_id, is_test, target, * EXCLUDE (obs_id, is_test, target, reason_end) FROM plays
"""

ORDERED_LOG_SQL = f"""
SELECT *,
       row_number() OVER (ORDER BY username NULLS LAST, {TIME_ORDER}) AS history_position,
       row_number() OVER (ORDER BY obs_id, is_test) AS id_position
FROM ({LABELLED_PLAYS_SQL})
"""

LABEL_STATUS_SQL = f"""
WITH {PLAYS}
SELECT obs_id, is_test, (reason_end IS NULL)::INT AS unlabelled,
       (reason_end = 'fwdbtn')::INT AS target
FROM logs
"""

USER_RATE_PREDICTIONS_SQL = f"""
WITH {PLAYS}
SELECT obs_id, coalesce(rate, (SELECT avg(target) FROM plays), 0) AS pred_proba
FROM test_plays
LEFT JOIN (SELECT username, avg(target) AS rate FROM plays GROUP BY username) USING (username)
"""

MERGED_LOG_SQL = f"""
WITH {PARSED_LINES}
SELECT {_LOG_COLUMNS}, file_name AS source_file
FROM (FROM accepted_lines WHERE is_test = 0 UNION ALL BY NAME FROM train_plays)
QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY file_name DESC NULLS LAST, line_no DESC) = 1
"""
