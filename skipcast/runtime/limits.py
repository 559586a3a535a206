"""Size thresholds for tasks and broadcasts.

These thresholds only select the execution strategy. They never affect results.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

GROUP_ROWS_SETTING = "spark.skipcast.maxGroupRows"
BROADCAST_BYTES_SETTING = "spark.skipcast.maxBroadcastBytes"

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Sorting this many rows in one task is cheaper than splitting them.
SMALL_GROUP_ROWS = 200_000
# Groups above this row count are split even if they are a small fraction of the table.
LARGE_GROUP_ROWS = 4_000_000
# Caps the number of skewed groups, which also bounds the size of their metadata tables.
MAX_HOT_GROUPS = 25_000
# Once a sort reaches this many partitions, partition size grows instead of partition count.
MAX_SORT_PARTITIONS = 20_000


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def max_hash_join_bytes(spark: SparkSession) -> int:
    """Return the maximum table size at which each shuffle partition may be held in memory."""
    return 2 * max_broadcast_bytes(spark) * _num_shuffle_partitions(spark)


def group_rows(spark: SparkSession, table_rows: int = 0) -> int:
    """Return the row count above which a group is treated as skewed."""
    configured_limit = spark.conf.get(GROUP_ROWS_SETTING, None)
    if configured_limit:
        limit = int(configured_limit)
    else:
        half_partition_rows = table_rows // (2 * _num_shuffle_partitions(spark))
        limit = min(max(half_partition_rows, SMALL_GROUP_ROWS), LARGE_GROUP_ROWS)
    return max(limit, table_rows // MAX_HOT_GROUPS, 1)


def num_sort_partitions(spark: SparkSession, table_rows: int) -> int | None:
    """Return a partition count that keeps sort tasks small, or None if one per core is enough."""
    num_cores = spark.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(table_rows / (SMALL_GROUP_ROWS * num_cores))
    max_partitions = max(MAX_SORT_PARTITIONS, _num_shuffle_partitions(spark))
    return (
        min(tasks_per_core * num_cores, max_partitions) if tasks_per_core > 1 else None
    )


def max_shuffle_rows(spark: SparkSession) -> int:
    """Return the maximum rows per shuffle for work that can be split into batches."""
    return LARGE_GROUP_ROWS * _num_shuffle_partitions(spark)


def cache_capacity_bytes(spark: SparkSession) -> int:
    """Return a lower bound on the running executors' total memory for caching."""
    memory_status = spark._jsc.sc().getExecutorMemoryStatus()
    block_managers = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        memory_status
    )
    capacities = sorted(
        total_and_free._1() for total_and_free in block_managers.values()
    )
    # On a cluster one entry belongs to the driver, so drop the largest to get a lower bound.
    return sum(capacities[:-1] or capacities)


def _num_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
