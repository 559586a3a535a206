"""Single-pass approximate statistics for sizing a job before it runs."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skipcast.operators.category_stats import CATEGORY, COLUMN_NAME, melt
from skipcast.operators.reports import fill_missing_keys

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the row count.
QUANTILE_ACCURACY = 10_000

# The relative standard error of a distinct count.
_DISTINCT_COUNT_ERROR = 0.01
_MAX_SKETCHES = 4_096


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count, because a single task merges all per-partition sketches."""
    return df.coalesce(_MAX_SKETCHES)


def approx_quantiles(
    df: DataFrame, column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return one row per percentile: ``pct``, exact non-null ``count``, approximate ``value``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    sketch_df = limit_sketch_partitions(df).agg(
        F.count(column).alias("count"),
        F.percentile_approx(column, probabilities, QUANTILE_ACCURACY).alias("values"),
    )
    return sketch_df.select(
        F.posexplode(F.lit(list(percentiles))).alias("i", "pct"), "*"
    ).select("pct", "count", F.get("values", "i").alias("value"))


def approx_vocabulary_sizes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its exact non-null count and approximate distinct count.

    The estimate depends only on the set of values, not on row order or duplicates.
    """
    counts_df = (
        melt(limit_sketch_partitions(df), columns)
        .filter(F.isnotnull(CATEGORY))
        .groupBy(COLUMN_NAME)
        .agg(
            F.count("*").alias("filled"),
            F.approx_count_distinct(CATEGORY, _DISTINCT_COUNT_ERROR).alias(
                "distinct_values"
            ),
        )
    )
    return fill_missing_keys(counts_df, COLUMN_NAME, columns)


def approx_frequent_categories(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.002
) -> DataFrame:
    """Return all categories in at least ``min_support`` of the rows, and none below half that.

    The frequent-items sketch has an error of at most 3.5 / tracked items of the row count, here
    under a quarter of ``min_support``, so a threshold at three quarters meets both guarantees.
    """
    max_items_tracked = math.ceil(16 / min_support)
    top_k = math.ceil(2 / min_support) + 1
    sketches_df = (
        melt(limit_sketch_partitions(df), columns)
        .groupBy(COLUMN_NAME)
        .agg(
            F.count("*").alias("total_plays"),
            F.expr(f"approx_top_k({CATEGORY}, {top_k}, {max_items_tracked})").alias(
                "top"
            ),
        )
    )
    candidates_df = sketches_df.select(
        COLUMN_NAME, F.inline("top").alias(CATEGORY, "plays"), "total_plays"
    )
    is_frequent = F.col("plays") >= 0.75 * min_support * F.col("total_plays")
    return candidates_df.filter(F.isnotnull(CATEGORY) & is_frequent)
