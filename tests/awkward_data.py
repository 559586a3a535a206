"""A small synthetic dataset of edge cases for the tests.

It covers key skew (one user has a third of the plays), ids shared by both logs, tied and missing
timestamps, and strings that differ only in case, whitespace or Unicode normalization form.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from skipcast.operators.enrichment import AUDIO_CODES, AUDIO_MEASURES
from skipcast.queries import dataset
from skipcast.schema import LOG_TYPES, OUTCOME

TEXTS = [
    *(None, "", " ", "a", "A", "a ", "NA", "nan", "null", "007", "\u00e9", "e\u0301"),
    *(
        "\uff5e",
        "\U0001f3b5",
        'say "hi"',
        '"',
        "a,b",
        "a\tb",
        "back\\",
        "two\nlines",
        "#one",
    ),
]
EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        "soon",
        "2023-02-29T00:00:00Z",
        "2024-01-01T24:00:00",
        "2024-01-01T00:00:60Z",
    ),
    *(
        "2024-01-01t00:00:00z",
        " 2024-01-01 00:00:00",
        "2024-01-01 00:00:00\n",
        "2024-01-01",
    ),
    *(
        "2024-01-01T00:00:00+18:01",
        "2024-01-01T00:00:00.1234567Z",
        "2024-02-29T23:30:00-18:00",
    ),
    *(
        "2024-01-01T05:45:00+05:45",
        "2024-01-01T00:00:00-00:30",
        "1969-12-31 23:59:59.999999",
    ),
    *("1500-03-01 00:00:00", "2300-01-01T00:00:00.5Z", "2024-01-01T00:30:00.000001Z"),
]
EPOCH_SECONDS = [None, 0, -1, 1_700_000_000, 1_700_000_000_000, 9_223_372_036, -(2**63)]
OUTCOMES = [
    "fwdbtn",
    "fwdbtn",
    "fwdbtn",
    "trackdone",
    "endplay",
    None,
    "",
    "FWDBTN",
    "fwdbtn ",
]
NUMBERS = [
    None,
    math.nan,
    math.inf,
    -1.0,
    0.0,
    0.25,
    80.0,
    80.1,
    110.0,
    140.0,
    300.0,
    301.0,
]
COUNT_TEXTS = [
    *(
        None,
        "",
        "12",
        " 12 ",
        "+1.5",
        ".5",
        "5.",
        "1.20e+04",
        "1e999",
        "-5",
        "1,204",
        "inf",
    ),
    *("NaN", "Infinity", "0x10", "12d", "\t3", "1_000"),
]
DELIVERED_FILES = {
    "1/train_data.txt": [
        "username\tobs_id\textra\treason_end\tshuffle\tts\tusername\toffline_timestamp",
        "a\t1\tx\tfwdbtn\tTRUE\t2024-01-01 00:00:00\tignored\t5",
        '"tab\there"\t"2"\t\t""\tfAlSe\tlater\t\t-9223372036854775808',
        '"say ""hi"""\t-3\t\tNA\t1\t\t\t9223372036854775808',
        'mid"quote\t0004',
        *("", None, "\t", "a\t 5", "a\t+5", "a\t5.0", "a\t5\n", "username\tobs_id"),
        *('"unclosed\t6', '"closed"early\t7', 'a\t8\t"', "a\t9\t\t\t\t\t\t\t"),
        '"' + 'long ""title"" ' * 5_000 + '"\t10',
    ],
    "2/train_data.txt": [
        '"obs_id"\treason_end',
        "1\ttrackdone",
        "1\tendplay",
        "7000\tfwdbtn",
    ],
    "2/test_data.txt": [
        "\t".join(name for name in LOG_TYPES if name != OUTCOME),
        "1\tb",
        "",
    ],
    "3/train_data.txt": ['"obs_id\tusername', "11", ""],
    "4/train_data.txt": ["\t".join(LOG_TYPES)],
    "5/train_data.txt": ["obs_id\tusername", *(f"{i}\tbulk" for i in range(100, 220))],
}

_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "boolean": pa.bool_()}


def tables(seed: int = 7) -> dict[str, pa.Table]:
    """Generate all six tables, keyed by name."""
    rng = random.Random(seed)
    integers = [None, -1, 0, 4, 60_001]
    years = [None, 0, 99, 1677, 1678, 2023, 2024, 2261, 2262, 20240101]
    measure_specs = dict.fromkeys(AUDIO_MEASURES, (NUMBERS, pa.float64()))
    string_spec = (TEXTS[:-3], pa.string())
    int_spec = (integers, pa.int32())
    return {
        dataset.TRAIN: _generate_log(rng, ids=range(-20, 280), texts=TEXTS[:-2]),
        dataset.TEST: _generate_log(rng, ids=range(240, 330), texts=TEXTS).drop_columns(
            OUTCOME
        ),
        dataset.LINES: _generate_lines(rng),
        dataset.TRACKS: _generate_side_table(
            rng,
            track_uri=(TEXTS, pa.string()),
            **measure_specs,
            **dict.fromkeys(("duration_ms", *AUDIO_CODES, "popularity"), int_spec),
            release_year=(years, pa.int32()),
            explicit=([None, True, False], pa.bool_()),
            main_genre=string_spec,
            artist_id=string_spec,
        ),
        dataset.ARTISTS: _generate_side_table(
            rng,
            artist_id=string_spec,
            artist_name=(TEXTS, pa.string()),
            popularity=int_spec,
            followers=([None, -1, 0, 7, 2**40], pa.int64()),
            genres_count=int_spec,
            main_genre=string_spec,
            listeners=(COUNT_TEXTS, pa.string()),
        ),
        dataset.AUDIO: _generate_side_table(
            rng,
            track_uri=string_spec,
            **measure_specs,
            loudness=(NUMBERS, pa.float64()),
            **dict.fromkeys(AUDIO_CODES, (integers[:-1], pa.int16())),
        ),
    }


def write(folder: Path, tables_by_name: dict[str, pa.Table]) -> str:
    """Write the tables to ``folder`` as Parquet and return its path."""
    for name, table in tables_by_name.items():
        pq.write_table(table, dataset.path(str(folder), name))
    return str(folder)


def _generate_log(rng: random.Random, ids: range, texts: list[str | None]) -> pa.Table:
    def generate_timestamp() -> str | None:
        if rng.random() < 0.25:
            return rng.choice(EDGE_CASE_TIMESTAMPS)
        seconds = 900 * rng.randrange(120) + rng.choice([0, 0, 1])
        return f"{datetime(2024, 1, 1) + timedelta(seconds=seconds):%Y-%m-%dT%H:%M:%SZ}"

    column_overrides = {
        "obs_id": rng.sample(ids, len(ids)),
        "username": [
            "shared" if rng.random() < 1 / 3 else rng.choice(texts) for _ in ids
        ],
        "ts": [generate_timestamp() for _ in ids],
        "offline_timestamp": rng.choices(EPOCH_SECONDS, k=len(ids)),
        OUTCOME: rng.choices(OUTCOMES, k=len(ids)),
    }
    columns = {}
    for name, data_type in LOG_TYPES.items():
        pool = texts if data_type == "string" else [None, True, False]
        values = column_overrides.get(name) or rng.choices(pool, k=len(ids))
        columns[name] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(columns)


def _generate_lines(rng: random.Random) -> pa.Table:
    rows = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in DELIVERED_FILES.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    rows.append({"file_name": "6/header_lost.txt", "line_no": 2, "line_text": "12"})
    rows += rows[::3]
    rng.shuffle(rows)
    return pa.Table.from_pylist(rows)


def _generate_side_table(
    rng: random.Random, **column_specs: tuple[list, pa.DataType]
) -> pa.Table:
    source_order = rng.sample(range(-10, 200), 40)
    columns = {
        name: pa.array(rng.choices(pool, k=len(source_order)), data_type)
        for name, (pool, data_type) in column_specs.items()
    }
    return pa.table({"src_order": source_order, **columns})
