"""Helpers for building small report tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skipcast.runtime.session import create_small_table


def union_with_key(key_col: str, tables: Mapping[int | str, DataFrame]) -> DataFrame:
    """Union tables with the same schema, prepending each table's key as column ``key_col``."""
    keyed_tables = (
        table.select(F.lit(key).alias(key_col), "*") for key, table in tables.items()
    )
    return reduce(DataFrame.unionByName, keyed_tables)


def fill_missing_keys(
    report: DataFrame, key: str, values: Sequence[int | str]
) -> DataFrame:
    """Return one row per key in ``values``, filling missing bigint counts with 0."""
    types = dict(report.dtypes)
    keys_df = create_small_table(
        report.sparkSession, zip(values), f"{key} {types[key]}"
    )
    count_cols = [name for name, data_type in types.items() if data_type == "bigint"]
    return keys_df.join(report, key, "left").fillna(0, count_cols)
