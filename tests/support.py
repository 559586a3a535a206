"""Helpers for comparing results."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skipcast.queries import dataset
from skipcast.runtime import limits

FAST_BOOSTING_PARAMS = {"rounds": 10}
FAST_FOREST_PARAMS = {"trees": 40, "max_depth": 10}


def data_folder(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(sql: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run SQL in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in dataset.TABLES:
            path = dataset.path(data_dir, name)
            pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.read_parquet(pattern).create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.schema.names:
        if not actual[name].equals(expected[name]):
            pairs = zip(
                actual[name].to_pylist(), expected[name].to_pylist(), strict=True
            )
            for i, (value, expected_value) in enumerate(pairs):
                assert _is_close(value, expected_value), (
                    name,
                    value,
                    expected_value,
                    actual.slice(i, 1).to_pylist(),
                )


def column(df: DataFrame, name: str, order: str = "obs_id") -> list:
    """Collect the values of column ``name``, sorted by the ``order`` column."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order])]


def shuffle_raises_scores(scores: pd.DataFrame, data_dir: str) -> bool:
    """Return whether shuffle-mode test plays (skipped more often) score higher on average."""
    plays = scores.merge(
        pd.read_parquet(dataset.path(data_dir, dataset.TEST)), on="obs_id"
    )
    means = plays.groupby(plays.shuffle.eq(True)).pred_proba.mean()
    return means[True] > means[False]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def force_large_data_strategies(spark: SparkSession, group_rows: int = 24):
    """Force large-data strategies: split skewed groups and disable broadcast joins."""
    return settings(
        spark,
        {
            limits.GROUP_ROWS_SETTING: group_rows,
            limits.BROADCAST_BYTES_SETTING: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    )


def _normalize_table(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns, sort_keys = {}, []
    for name, values in zip(table.schema.names, table.columns, strict=True):
        if pa.types.is_timestamp(values.type):
            values = values.cast(pa.timestamp("us"))
        if pa.types.is_list(values.type):
            values = values.cast(pa.list_(values.type.value_type))
        elif not pa.types.is_floating(values.type):
            sort_keys.append((name, "ascending"))
        columns[name] = values
    return pa.table(columns).sort_by(sort_keys)


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-12)
    return actual == expected
