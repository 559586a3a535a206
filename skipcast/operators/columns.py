"""Row-level transformations: parsing, calendar features and column selection."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skipcast.functions.numbers import checked_int, flag_to_int
from skipcast.functions.times import (
    day_of_week,
    from_epoch_seconds,
    hour_of_day,
    parse_timestamp,
)
from skipcast.schema import FLAG_COLUMNS, ID, IS_TEST, OFFLINE_TIME, TARGET, TIME, USER

CALENDAR_FEATURES = ("hour", "dow", "is_weekend")
NON_FEATURE_COLUMNS = (ID, IS_TEST, TARGET, USER)

_SATURDAY = 5


def parse_times(plays: DataFrame) -> DataFrame:
    """Parse time strings and offline epoch seconds as timestamps. Invalid values become null."""
    dtypes = dict(plays.dtypes)
    parsed = {}
    for name in (TIME, OFFLINE_TIME):
        if dtypes.get(name, "timestamp") == "timestamp":
            continue
        if name == TIME or dtypes[name] == "timestamp_ntz":
            parsed[name] = parse_timestamp(F.col(name).cast("string"))
        else:
            parsed[name] = from_epoch_seconds(F.col(name).try_cast("bigint"))
    return plays.withColumns(parsed)


def calendar_features(plays: DataFrame) -> DataFrame:
    """Add the UTC hour, day of week and weekend flag. All are null if the timestamp is missing."""
    timestamp = (
        F.col(TIME) if TIME in plays.columns else F.lit(None).cast("timestamp_ltz")
    )
    weekday = day_of_week(timestamp)
    return plays.withColumns(
        {
            "hour": hour_of_day(timestamp),
            "dow": weekday,
            "is_weekend": (weekday >= _SATURDAY).cast("int"),
        }
    )


def flags_to_int(plays: DataFrame, flags: Iterable[str] = FLAG_COLUMNS) -> DataFrame:
    """Convert playback flags to 0 or 1. Null values and missing columns default to 0."""
    existing_cols = plays.columns
    return plays.withColumns(
        {
            flag: flag_to_int(F.col(flag)) if flag in existing_cols else F.lit(0)
            for flag in flags
        }
    )


def select_features(
    plays: DataFrame, requested_cols: Iterable[str], exclude: Collection[str] = ()
) -> DataFrame:
    """Select the requested columns in order, skipping missing, excluded and duplicate names."""
    available = set(plays.columns).difference(exclude)
    return plays.select(
        *(name for name in dict.fromkeys(requested_cols) if name in available)
    )


def order_features(
    plays: DataFrame,
    requested_cols: Iterable[str],
    exclude: Collection[str] = NON_FEATURE_COLUMNS,
) -> tuple[list[str], list[str]]:
    """Split the available requested features into numeric columns and string columns to encode."""
    dtypes = select_features(plays, requested_cols, exclude).dtypes
    string_cols = [name for name, data_type in dtypes if data_type == "string"]
    return [name for name, _ in dtypes if name not in string_cols], string_cols


def feature_array(features: Sequence[str]) -> Column:
    """Combine the features into an array of doubles, preserving nulls."""
    return F.array(*(F.col(name).cast("double") for name in features))


def downcast_numerics(df: DataFrame, exclude: Collection[str] = (ID,)) -> DataFrame:
    """Downcast 64-bit numeric columns not in ``exclude`` to 32 bits, failing on integer overflow."""
    casts = {}
    for name, data_type in df.dtypes:
        if name in exclude:
            continue
        value = F.col(name)
        if data_type == "double":
            casts[name] = value.cast("float")
        elif data_type == "bigint":
            casts[name] = checked_int(value, name)
    return df.withColumns(casts)
