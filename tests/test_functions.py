"""Tests for column functions and row-level operators."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skipcast.functions import fields, keys, numbers, times
from skipcast.operators import columns
from skipcast.runtime.session import create_small_table
from tests.support import column, settings


@pytest.fixture
def apply(spark):
    def evaluate(function, data_type, values):
        df = create_small_table(
            spark, enumerate(values), f"obs_id int, value {data_type}"
        )
        return column(df.withColumn("result", function(F.col("value"))), "result")

    return evaluate


def test_parses_timestamp_strings_as_utc(apply):
    midnight = 1_704_067_200_000_000
    cases = {
        "2024-01-01 00:00:00": midnight,
        "2024-01-01T00:00:00.5Z": midnight + 500_000,
        "2023-12-31T21:00:00-03:00": midnight,
        "2024-01-01T18:00:00+18:00": midnight,
        "2024-01-01T18:00:00+18:01": None,
        "2024-02-30T00:00:00Z": None,
        "0000-01-01T00:00:00Z": None,
        "2024-01-01": None,
        "x": None,
    }
    micros = apply(
        lambda text: F.unix_micros(times.parse_timestamp(text)), "string", cases
    )
    assert micros == list(cases.values())


def test_milliseconds_are_not_parsed_as_epoch_seconds(apply):
    values = [1_700_000_000, 1_700_000_000_000, -9_223_372_036, 9_223_372_037, None]
    seconds = apply(
        lambda value: F.unix_seconds(times.from_epoch_seconds(value)), "bigint", values
    )
    assert seconds == [1_700_000_000, None, -9_223_372_036, None, None]


def test_calendar_features_use_utc(ten_plays):
    calendar_df = columns.calendar_features(ten_plays)
    assert column(calendar_df, "hour") == [23, 0, 0, 0, 0, 0, 10, 10, 12, 13]
    assert column(calendar_df, "dow") == [4, 5, 5, 5, 1, 1, 6, 6, 0, 0]
    assert column(calendar_df, "is_weekend") == [0, 1, 1, 1, 0, 0, 1, 1, 0, 0]


def test_age_is_measured_from_middle_of_release_year(apply):
    new_year = times.parse_timestamp(F.lit("2024-01-01 23:59:59"))
    ages = apply(
        lambda year: times.age_days(year, new_year), "int", [2023, 2024, None, 0, 9999]
    )
    assert ages == [184, 0, None, None, None]


def test_bins_are_closed_on_the_right(apply):
    values = [0.0, 80.0, 80.1, 110.0, 140.0, 300.0, 301.0, math.nan, None]
    bins = apply(
        lambda value: numbers.bin_values(value, (0, 80, 110, 140, 300)),
        "double",
        values,
    )
    assert bins == [None, 0, 1, 1, 2, 3, None, None, None]


def test_clip_preserves_nulls(apply):
    clipped = apply(lambda value: numbers.clip(value, 0, 10), "int", [-1, 5, 11, None])
    assert clipped == [0, 5, 10, None]


def test_safe_log1p_parses_only_finite_decimal_numbers(apply):
    texts = ["x", "-5", None, "inf", "1e999", "1,204", "1d", " 1 ", "1.2e+01"]
    expected = [0] * 7 + [math.log(2), math.log(13)]
    assert apply(numbers.safe_log1p, "string", texts) == pytest.approx(expected)
    assert apply(numbers.safe_log1p, "double", [math.inf, math.nan, 0.0]) == [0, 0, 0]


def test_null_keys_map_to_sentinel(apply):
    assert apply(keys.group_key, "int", [7, None]) == ["7", "nan"]


def test_split_fields_follows_quoting_rules(apply):
    cases = {
        "a\t\tb\t": ["a", "", "b", ""],
        '"a\tb"\t"c""d"\t""': ["a\tb", 'c"d', ""],
        'a"b\tc"': ['a"b', 'c"'],
        '"a"b': None,
        '"a""': None,
        'a\t"': None,
    }
    assert apply(fields.split_fields, "string", cases) == list(cases.values())


def test_order_features_puts_numeric_columns_first(ten_plays):
    plays = columns.calendar_features(ten_plays)
    requested_cols = [
        "track_uri",
        "obs_id",
        "dow",
        "unknown",
        "username",
        "hour",
        "dow",
        "target",
    ]
    assert columns.order_features(plays, requested_cols) == (
        ["dow", "hour"],
        ["track_uri"],
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_downcast_raises_on_overflow(spark, ansi):
    rows = [(2**40, 2**31 - 1, 0.1), (1, None, None), (2, 2**31, 0.1)]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = create_small_table(spark, rows, "obs_id bigint, plays bigint, rate double")
        downcast_df = columns.downcast_numerics(df.filter("obs_id <> 2"))
        assert downcast_df.dtypes == [
            ("obs_id", "bigint"),
            ("plays", "int"),
            ("rate", "float"),
        ]
        assert column(downcast_df, "plays") == [None, 2**31 - 1]
        with pytest.raises(PySparkException, match="plays does not fit"):
            columns.downcast_numerics(df).collect()
