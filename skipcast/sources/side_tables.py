"""Readers for the optional track, artist and audio tables."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from skipcast.operators.enrichment import AUDIO_CODES, AUDIO_MEASURES
from skipcast.runtime import files
from skipcast.schema import SOURCE_ORDER, TRACK
from skipcast.sources.file_order import FILE_PATH, add_row_numbers
from skipcast.sources.logs import cast_columns, strip_key_prefixes

TEXT_EXTENSIONS = (".csv", ".txt")
PARQUET_EXTENSIONS = (".parquet", ".pq")

# Data types of the known columns in text files. Keys remain strings even if they look numeric.
SIDE_TABLE_TYPES = {
    **dict.fromkeys((TRACK, "artist_id", "artist_name", "main_genre"), "string"),
    **dict.fromkeys((*AUDIO_MEASURES, "loudness"), "double"),
    **dict.fromkeys((*AUDIO_CODES, "duration_ms", "popularity", "release_year"), "int"),
    "genres_count": "int",
    "followers": "bigint",
    "explicit": "boolean",
}

# Match any number of complete fields followed by an unterminated quoted field.
_QUOTED_TEXT_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_TEXT_PATTERN}\z'
)


@dataclass(frozen=True)
class SideTables:
    """The side tables for a job, each of which is optional."""

    tracks: DataFrame | None = None
    artists: DataFrame | None = None
    audio: DataFrame | None = None


NO_SIDE_TABLES = SideTables()


def read_optional_table(spark: SparkSession, path: str | None) -> DataFrame | None:
    """Read a side table from a file or a folder of part files, choosing the format by extension.

    Return None if the path is unset, does not exist or has an unsupported extension. If the table
    has no ``src_order`` column, add it as a 1-based row number.
    """
    extension = posixpath.splitext((path or "").rstrip("/"))[1].lower()
    if extension not in TEXT_EXTENSIONS + PARQUET_EXTENSIONS or not files.exists(
        spark, path
    ):
        return None
    is_text = extension in TEXT_EXTENSIONS
    df = _scan_text(spark, path) if is_text else spark.read.parquet(path)
    if SOURCE_ORDER not in df.columns:
        df = add_row_numbers(df, SOURCE_ORDER, per_file=False).drop(FILE_PATH)
    df = strip_key_prefixes(df)
    return cast_columns(df, SIDE_TABLE_TYPES) if is_text else df


def _scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Read known CSV columns as strings, to be cast later, and infer the types of the rest.

    ``multiLine`` stops Spark from splitting a file across tasks, so it is enabled only if a field
    contains a line break.
    """
    multiline = (
        not spark.read.text(path)
        .filter(F.col("value").rlike(_UNCLOSED_QUOTE_PATTERN))
        .isEmpty()
    )
    options = {
        "header": True,
        "escape": '"',
        "multiLine": multiline,
        "enforceSchema": False,
    }
    raw_df = spark.read.csv(path, **options)
    if SIDE_TABLE_TYPES.keys() >= set(raw_df.columns):
        return raw_df
    inferred = spark.read.csv(path, inferSchema=True, **options).schema
    fields = [
        StructField(f.name, StringType()) if f.name in SIDE_TABLE_TYPES else f
        for f in inferred
    ]
    return spark.read.csv(path, StructType(fields), **options)
