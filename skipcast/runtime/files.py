"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return a folder's sorted entry names, a file's own name, or ``[]`` for a missing path."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = _resolve_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Write an empty file."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path).close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file within the same file system."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.rename(hadoop_path, _resolve_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder under ``parent`` and delete it on exit."""
    folder = f"{parent}/temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)
