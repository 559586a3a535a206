"""Fixtures shared by all tests."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from skipcast.operators.columns import parse_times
from skipcast.queries import dataset
from skipcast.runtime.session import build_session, create_small_table
from skipcast.schema import ARTIST_NAME
from tests import awkward_data
from tests.support import data_folder


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone far from UTC to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny_folder() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return awkward_data.write(tmp_path_factory.mktemp("awkward"), awkward_data.tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    tables = {name: table.slice(0, 0) for name, table in awkward_data.tables().items()}
    return awkward_data.write(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="session")
def untrained_folder(tmp_path_factory) -> str:
    tables = awkward_data.tables()
    tables[dataset.TRAIN] = tables[dataset.TRAIN].slice(0, 0)
    return awkward_data.write(tmp_path_factory.mktemp("untrained"), tables)


@pytest.fixture(scope="session")
def ten_plays(spark) -> DataFrame:
    """Ten plays for verifying features by hand. Four of the seven labelled plays are skips."""
    rows = [
        (1, "a", "2024-01-05 23:50:00", "t1", "A", 1, 0),
        (2, "a", "2024-01-06 00:20:00", "t1", "A", 0, 0),
        (3, "a", "2024-01-06 00:50:01", "t2", "A", 1, 0),
        (4, "a", "2024-01-06 00:50:01", None, None, 0, 0),
        (5, "a", "2024-01-09 00:50:01", None, None, None, 1),
        (6, "a", "2024-01-09 00:51:01", "t1", "A", None, 1),
        (7, "b", "2024-01-07 10:10:00", "t2", "A", 1, 0),
        (8, "b", "2024-01-07 10:00:00", "t3", "B", 1, 0),
        (9, "c", "2024-01-08 12:00:00", "t9", "Z", None, 1),
        (10, "d", "2024-01-08 13:00:00", "t3", "B", 0, 0),
    ]
    schema = (
        f"obs_id bigint, username string, ts string, track_uri string, {ARTIST_NAME} string, "
        "target int, is_test int"
    )
    return parse_times(create_small_table(spark, rows, schema))
