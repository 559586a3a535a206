"""Check that large fits run concurrently to use idle cores, within executor memory limits."""

import threading
import time
from functools import partial

import pytest
from skipcast.models.matrix import FeatureMatrix
from skipcast.runtime.session import run_concurrently


@pytest.fixture
def plays(spark, monkeypatch):
    """Enough plays for a single fit to have more partitions than the two available cores."""
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    return spark.range(130_000).selectExpr(
        "id AS obs_id",
        "0 AS is_test",
        "int(id % 7 > id % 11) AS target",
        "int(id % 2) AS fold",
        "id % 7 AS signal",
    )


def test_large_fits_run_concurrently_under_shared_limit(spark, plays):
    matrix = FeatureMatrix.of(plays, ["signal"])
    barrier = threading.Barrier(2)
    active_fits = []
    active_counts = []

    def fit():
        active_fits.append(None)
        barrier.wait(timeout=30)
        time.sleep(0.5)
        active_counts.append(len(active_fits))
        active_fits.pop()

    matrix.run_fits([fit, fit])
    run_concurrently(spark, [partial(matrix.run_fits, [fit, fit])] * 2)
    assert len(active_counts) == 6 and max(active_counts) == 2
