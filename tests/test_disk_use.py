"""Tests that large model fits run sequentially and free the disk space used by earlier fits."""

import time
import weakref
from dataclasses import replace
from pathlib import Path

import pytest

from skipcast.models.matrix import FeatureMatrix


@pytest.fixture
def one_core(spark, monkeypatch):
    """Set default parallelism to 1 so that any fit saturates the cluster."""
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)


def test_large_fit_cleans_up_shuffle_files_from_previous_fit(
    spark, ten_plays, one_core
):
    disk_block_manager = spark._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(path) for path in disk_block_manager.localDirsString()]
    written_files = []

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    def run_shuffle():
        existing_files = list_shuffle_files()
        df = spark.range(100).repartition(2)
        df.toArrow()
        written_files.extend(list_shuffle_files() - existing_files)
        # Objects that survive a GC, as in a long fit, are not reclaimed until the next full GC.
        spark._jvm.java.lang.System.gc()

    def count_remaining_files():
        deadline = time.monotonic() + 3
        while any(map(Path.exists, written_files)) and time.monotonic() < deadline:
            time.sleep(0.1)
        return sum(map(Path.exists, written_files))

    results = FeatureMatrix.of(ten_plays, ["obs_id"]).run_fits(
        [run_shuffle, count_remaining_files, count_remaining_files]
    )
    assert written_files and results[-1] == 0
