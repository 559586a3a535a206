"""Readers for the training and test logs."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skipcast.functions.fields import parse_field, split_fields
from skipcast.functions.numbers import lenient_cast
from skipcast.runtime.storage import stage
from skipcast.schema import EPISODE, ID, LOG_TYPES, TRACK

CATALOG_PREFIX = "table:"

_TEXT_LOG_PATTERN = re.compile(r"\.(txt|tsv)(\.(gz|bz2|zst))?/*\Z", re.IGNORECASE)
_STRICT_CSV_OPTIONS = {"mode": "FAILFAST", "unescapedQuoteHandling": "RAISE_ERROR"}


def read_event_log(
    spark: SparkSession, location: str, multiline: bool = False
) -> DataFrame:
    """Read a log and cast its known columns by name, leaving timestamps unparsed.

    ``location`` is ``table:<name>`` for a catalog table, a path ending in ``.txt`` or ``.tsv``
    for TSV with a header, or any other path for Parquet. TSV input is staged as Parquet once,
    because the jobs make several passes over a few columns each. ``multiline`` allows line
    breaks in quoted fields, but each file must then be read by a single task.

    A line with malformed quoting, too many fields or no valid id fails the read, because its
    outcome cannot be trusted; ``deliveries`` quarantines such lines instead. Blank lines are
    skipped. Lines with too few fields are padded with nulls, except with ``multiline``, where
    they fail because they may be fragments of a malformed record.
    """
    if location.startswith(CATALOG_PREFIX):
        return _normalize_schema(
            spark.read.table(location.removeprefix(CATALOG_PREFIX))
        )
    if not _TEXT_LOG_PATTERN.search(location):
        return _normalize_schema(spark.read.parquet(location))

    reader = spark.read.options(sep="\t", header=True, escape='"', multiLine=multiline)
    raw_df = reader.csv(location, enforceSchema=False, **_STRICT_CSV_OPTIONS)
    log_df = _normalize_schema(
        raw_df if multiline else _read_validated_lines(spark, location, raw_df.columns)
    )
    invalid_id_error = F.raise_error(f"A line of {location} has no valid {ID}")
    return stage(log_df.withColumn(ID, F.coalesce(ID, invalid_id_error)), "log")


def cast_columns(
    df: DataFrame, column_types: Mapping[str, str] = LOG_TYPES, strict: bool = False
) -> DataFrame:
    """Cast the columns in ``column_types``, skipping those that are already timestamps.

    Values that cannot be cast become null. With ``strict``, a failed cast or a missing column
    raises an error instead.
    """
    current_types = dict(df.dtypes)
    if strict and (
        missing_cols := [name for name in column_types if name not in current_types]
    ):
        raise ValueError(f"The table lacks the columns {', '.join(missing_cols)}")
    casts = {}
    for name, data_type in column_types.items():
        if current_types.get(name, data_type) in (
            data_type,
            "timestamp",
            "timestamp_ntz",
        ):
            continue
        casts[name] = lenient_cast(F.col(name), data_type)
        if strict:
            cast_error = F.raise_error(f"A value of {name} is no {data_type}")
            casts[name] = F.coalesce(casts[name], F.when(F.isnotnull(name), cast_error))
    return df.withColumns(casts)


def strip_key_prefixes(df: DataFrame) -> DataFrame:
    """Strip the service prefix from track and episode key columns, e.g. ``<service>_track_uri``."""
    renames = {}
    for key in {TRACK, EPISODE}.difference(df.columns):
        candidates = [name for name in df.columns if name.endswith(f"_{key}")]
        if len(candidates) == 1:
            renames[candidates[0]] = key
    return df.withColumnsRenamed(renames)


def _read_validated_lines(
    spark: SparkSession, location: str, columns: Sequence[str]
) -> DataFrame:
    """Parse non-header lines into string columns, failing on malformed lines. Spark's CSV reader
    would silently accept an unclosed quote."""
    line = F.col("value")
    lines = spark.read.text(location).filter(line != "")
    data_lines = lines.filter(line != lines.first().value)
    # Use a generator (explode) so each line is split once rather than once per column.
    split_df = data_lines.select(
        line, F.explode(F.array(split_fields(line))).alias("fields")
    )
    error_reason = F.when(F.isnull("fields"), "broken quoting").when(
        F.array_size("fields") > len(columns), "too many fields"
    )
    message = F.concat(
        F.lit(f"A line of {location} has "), error_reason, F.lit(": "), line
    )
    fields = F.when(error_reason.isNull(), F.col("fields")).otherwise(
        F.raise_error(message)
    )
    values = (parse_field(F.get("fields", i), "string") for i in range(len(columns)))
    return split_df.select(fields.alias("fields")).select(*values).toDF(*columns)


def _normalize_schema(df: DataFrame) -> DataFrame:
    return cast_columns(strip_key_prefixes(df))
