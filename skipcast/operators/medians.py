"""Exact medians for columns of any cardinality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skipcast.operators.ordered_groups import scan_table
from skipcast.operators.scans import Scan


def exact_median(df: DataFrame, column: str) -> float | None:
    """Return the exact median of the non-null values, or None if there are none.

    Spark's built-in ``median`` collects all distinct values in one task. This counts each value
    and finds the middle with a distributed cumulative sum. An even count averages the middle two.
    """
    counts = (
        df.groupBy(F.col(column).alias("value")).count().filter(F.isnotnull("value"))
    )
    count = F.col("count")
    below = F.col("below")
    total = F.col("total")

    def compute_cumulative_counts(scan: Scan) -> dict[str, Column]:
        return {"below": scan.sum_before(count), "total": scan.total(count)}

    cumulative_counts = scan_table(counts, [], ["value"], compute_cumulative_counts)
    median_rows = cumulative_counts.filter(
        (2 * below <= total) & (2 * (below + count) >= total)
    )
    return median_rows.agg(F.avg("value")).first()[0]


def impute_median(df: DataFrame, column: str, median: float | None) -> DataFrame:
    """Fill nulls in ``column`` with a fitted ``exact_median``; nulls remain if it is None."""
    return df.withColumn(
        column, F.coalesce(F.col(column).cast("double"), F.lit(median))
    )
