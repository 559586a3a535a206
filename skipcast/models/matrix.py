"""Assemble a feature table into feature vectors for MLlib training."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from threading import Semaphore
from typing import TypeVar

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skipcast.operators.labels import balancing_weight, split_labelled
from skipcast.runtime import limits
from skipcast.runtime.session import run_concurrently
from skipcast.runtime.storage import materialize_with_metrics, release_unused_shuffles
from skipcast.schema import PLAY_KEY, TARGET

T = TypeVar("T")

VECTOR = "_features"

# MLlib trees reject missing values. A sentinel below all real values lets one split isolate them.
MISSING = -1e30

# Target range of rows per partition. Each tree level runs a Spark job, so smaller partitions are
# dominated by scheduling overhead, while larger ones cause memory pressure.
_PARTITION_ROWS = (62_500, 1_000_000)
# Partitions stay at the minimum size until this partition count is reached, then grow.
_GROWING_PARTITIONS = 64

# A fit leaves cores idle between tree levels. This many concurrent fits keep them busy.
_MAX_CONCURRENT_FITS = 3
# Approximate bytes a fit caches per play (label, margins and residual) and per binned feature.
_PLAY_BYTES, _FEATURE_BYTES = 220, 4
# Fraction of executor cache available to concurrent fits. Sorts and joins need the rest.
_CACHE_FRACTION = 0.6


def with_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a feature vector column, replacing null and non-finite values with ``MISSING``."""
    # Use one expression per feature to get codegen; a lambda over an array would be interpreted.
    double_cols = (F.col(name).cast("double") for name in features)
    values = F.array(
        *(F.when(F.abs(col) < math.inf, col).otherwise(MISSING) for col in double_cols)
    )
    metadata = {"ml_attr": {"num_attrs": len(features)}}
    return df.select("*", array_to_vector(values).alias(VECTOR, metadata=metadata))


def run_fits(
    spark: SparkSession, fits: Sequence[Callable[[], T]], table_rows: int
) -> list[T]:
    """Run fits concurrently if a single fit would leave cores idle, otherwise sequentially.

    Each tree level leaves shuffle files behind, so unused shuffles are released before a large fit.
    """
    if _is_small(spark, table_rows):
        return run_concurrently(spark, fits)
    return _FitLimiter(1).run(spark, fits)


class _FitLimiter:
    """Limits the number of concurrent fits across all calling threads."""

    def __init__(self, max_concurrency: int):
        self._at_once = max_concurrency
        self._free = Semaphore(max_concurrency)

    def run(self, spark: SparkSession, fits: Sequence[Callable[[], T]]) -> list[T]:
        def run_after_cleanup(fit: Callable[[], T]) -> T:
            with self._free:
                release_unused_shuffles(spark)
                return fit()

        return run_concurrently(
            spark, [partial(run_after_cleanup, fit) for fit in fits], self._at_once
        )


def _is_small(spark: SparkSession, table_rows: int) -> bool:
    return _num_partitions(table_rows) <= spark.sparkContext.defaultParallelism


def _max_concurrent_fits(
    spark: SparkSession, table_rows: int, num_features: int
) -> int:
    bytes_per_fit = max(table_rows, 1) * (_PLAY_BYTES + num_features * _FEATURE_BYTES)
    max_cached_fits = int(
        _CACHE_FRACTION * limits.cache_capacity_bytes(spark) / bytes_per_fit
    )
    return max(
        1,
        min(
            max_cached_fits, _MAX_CONCURRENT_FITS, spark.sparkContext.defaultParallelism
        ),
    )


def _num_partitions(table_rows: int) -> int:
    max_partitions, min_partitions = (
        math.ceil(table_rows / size) for size in _PARTITION_ROWS
    )
    return max(2, min_partitions, min(max_partitions, _GROWING_PARTITIONS))


@dataclass(frozen=True)
class FeatureMatrix:
    """Feature vectors, materialized once and shared across models for training and scoring.

    MLlib samples rows per partition, so partitioning and sort order depend only on play ids and the
    row count. A given seed then produces the same model on any input partitioning and any cluster.
    """

    features: tuple[str, ...]
    labelled: DataFrame
    unlabelled: DataFrame
    balancing_weight: float
    table_rows: int
    turns: _FitLimiter

    @classmethod
    def of(
        cls,
        table: DataFrame,
        features: Sequence[str],
        keep: Sequence[str] = (),
        table_rows: int | None = None,
    ) -> FeatureMatrix:
        """Assemble ``features`` into vectors, keeping the play key, target and ``keep`` columns.

        Triggers a row count unless ``table_rows`` is provided.
        """
        table_rows = table.count() if table_rows is None else table_rows
        partitioned = (
            table.select(*dict.fromkeys([*PLAY_KEY, TARGET, *keep, *features]))
            .repartition(_num_partitions(table_rows), *PLAY_KEY)
            .sortWithinPartitions(*PLAY_KEY)
        )
        df = with_vector(partitioned, features).select(*PLAY_KEY, TARGET, *keep, VECTOR)
        df, metrics = materialize_with_metrics(
            df, plays=F.count(TARGET), weight=balancing_weight()
        )
        if not metrics["plays"]:
            raise ValueError("There are no labelled plays to learn from")
        return cls(
            tuple(features),
            *split_labelled(df),
            balancing_weight=metrics["weight"] or 1.0,
            table_rows=table_rows,
            turns=_FitLimiter(
                _max_concurrent_fits(table.sparkSession, table_rows, len(features))
            ),
        )

    @property
    def all_rows(self) -> DataFrame:
        """The union of labelled and unlabelled plays."""
        return self.labelled.unionByName(self.unlabelled)

    def run_fits(self, fits: Sequence[Callable[[], T]]) -> list[T]:
        """Run individual fits on this matrix, with concurrency limited by executor memory.

        Concurrent calls share the limit, so calling this from within a fit can deadlock.
        """
        spark = self.labelled.sparkSession
        if _is_small(spark, self.table_rows):
            return run_concurrently(spark, fits)
        return self.turns.run(spark, fits)
