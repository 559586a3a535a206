"""Writers and readers for tables, prediction files and small manifests.

Each writer overwrites its own previous output, including partial output from an interrupted run.
A marker file identifies that output. Any other non-empty location is rejected, even another Spark
table, so a mistyped path cannot overwrite unrelated data.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from skipcast.runtime import files
from skipcast.runtime.session import create_small_table
from skipcast.schema import ID, SCORE

MARKER_FILE = "_SKIPCAST"

_OUTPUT_PREFIXES = ("part-", "_SUCCESS", "_temporary", "spark-staging", MARKER_FILE)


def write_table(rows: DataFrame, path: str, **options: object) -> DataFrame:
    """Write ``rows`` as Parquet with the given writer options and return the stored table."""
    with _guard_overwrite(rows.sparkSession, path):
        rows.write.options(**options).parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_predictions(scored: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``obs_id,pred_proba`` as comma-separated text with a header, in id order.

    The folder's parts follow each other in name order. With ``single_file`` it has one part
    only, for tools that need that; one task then writes it all.
    """
    df = scored.select(ID, SCORE)
    df = df.repartition(1).sortWithinPartitions(ID) if single_file else df.orderBy(ID)
    with _guard_overwrite(scored.sparkSession, path):
        df.write.csv(path, header=True, mode="overwrite")


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read predictions written by ``write_predictions``."""
    return spark.read.csv(
        path, f"{ID} bigint, {SCORE} double", header=True, mode="FAILFAST"
    )


def write_manifest(spark: SparkSession, content: dict[str, Any], path: str) -> None:
    """Write a small dictionary of settings as a single line of JSON."""
    manifest_df = create_small_table(spark, [(json.dumps(content),)], "value string")
    with _guard_overwrite(spark, path):
        manifest_df.write.mode("overwrite").text(path)


def read_manifest(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a manifest written by ``write_manifest``."""
    return json.loads(spark.read.text(path).first()[0])


@contextmanager
def _guard_overwrite(spark: SparkSession, path: str) -> Iterator[None]:
    """Check that ``path`` is safe to overwrite and mark it as skipcast output.

    Spark clears the folder first, so the marker is created next to it and moved in after the write.
    If the write is interrupted, the pending marker remains and allows the next run to overwrite.
    """
    parent, name = posixpath.split(path.rstrip("/"))
    pending_marker = posixpath.join(parent, f"{MARKER_FILE}-{name}")
    entries = files.list_names(spark, path)
    has_marker = MARKER_FILE in entries or files.exists(spark, pending_marker)
    for entry in entries:
        if not (has_marker and entry.removeprefix(".").startswith(_OUTPUT_PREFIXES)):
            raise FileExistsError(
                f"Will not replace {path}: {entry} is not earlier output"
            )
    files.create_empty_file(spark, pending_marker)
    yield
    files.rename(spark, pending_marker, f"{path}/{MARKER_FILE}")
