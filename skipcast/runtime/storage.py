"""Shared storage for intermediate results.

All intermediate results are written under ``spark.checkpoint.dir``, so they survive the loss of
an executor.
"""

from __future__ import annotations

import gc
import json
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from skipcast.runtime import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Thread-local property that isolates the staged tables of concurrent jobs in one session.
_STAGING_PROPERTY = "skipcast.stagingFolder"

_folder_lock = threading.Lock()


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate results, setting the checkpoint directory if needed.

    ``spark.checkpoint.dir`` is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    with _folder_lock:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not folder:
            if not sc.master.startswith("local"):
                raise ValueError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="skipcast-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path in shared storage without creating it."""
    return f"{ensure_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint. Best for aggregates and final results."""
    ensure_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and collect numeric aggregate metrics in the same pass.

    Metrics are read from the executed plan. An ``Observation`` would wait for a listener event that
    a busy cluster may drop, and would leave the session unusable for some MLlib models.
    """
    name = f"totals_{uuid.uuid4().hex}"
    observed_df = rows.observe(
        name, *(metric.alias(alias) for alias, metric in metrics.items())
    )
    checkpointed_df = materialize(observed_df)
    return checkpointed_df, json.loads(
        observed_df._jdf.queryExecution().observedMetrics().apply(name).json()
    )


def stage(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` as Parquet. Best when several passes each read part of the play data."""
    spark = rows.sparkSession
    parent = spark.sparkContext.getLocalProperty(
        _STAGING_PROPERTY
    ) or ensure_shared_folder(spark)
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def release_unused_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection so Spark can delete unreferenced shuffle files.

    Spark only detects them during driver GC, which rarely runs when the driver has a large heap.
    Unreferenced checkpoints are also deleted if checkpoint cleanup is enabled.
    """
    gc.collect()
    spark._jvm.java.lang.System.gc()


@contextmanager
def discarding_staged(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that ``stage`` wrote within the block.

    DataFrames built inside the block must not be used after it.
    """
    sc = spark.sparkContext
    previous_folder = sc.getLocalProperty(_STAGING_PROPERTY)
    with files.temporary_folder(spark, ensure_shared_folder(spark)) as folder:
        sc.setLocalProperty(_STAGING_PROPERTY, folder)
        try:
            yield
        finally:
            sc.setLocalProperty(_STAGING_PROPERTY, previous_folder)
