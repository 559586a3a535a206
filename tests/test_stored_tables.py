"""Tests for persisted tables and the batch jobs that update them."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from skipcast.operators.history import add_history
from skipcast.plans.history_store import STORED_FEATURES, HistoryStore
from skipcast.queries import dataset
from skipcast.runtime import files
from skipcast.runtime.session import create_small_table
from skipcast.sources.tables import (
    DELETED,
    AppendTable,
    KeyedTable,
    build_pushdown_filter,
)
from tests.support import assert_same_table


@pytest.fixture
def changes(spark):
    def make_changes(**values):
        rows = [(None if k == "null" else k, v, v is None) for k, v in values.items()]
        return create_small_table(
            spark, rows, f"key string, value int, {DELETED} boolean"
        )

    return make_changes


def test_upsert_inserts_updates_and_deletes_rows(spark, tmp_path, changes):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=3)
    table.upsert(changes(a=1, b=2, null=3))
    table.upsert(changes(a=None, null=4, c=5))
    table.upsert(changes(c=6))
    assert dict(table.read().collect()) == {"b": 2, None: 4, "c": 6}
    assert table.obsolete_folders() == []

    table.upsert(changes(a=7, null=None))
    table.upsert(changes(b=8))
    assert dict(table.read().collect()) == {"a": 7, "b": 8, "c": 6}
    assert len(table.obsolete_folders()) == 4


def test_small_changes_are_compacted_without_rewriting_snapshot(
    spark, tmp_path, changes
):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)
    initial_df = spark.range(20_000).selectExpr(
        "concat('k', id) AS key", "int(id) AS value"
    )
    for batch_df in (initial_df, changes(k1=None, a=-1), changes(a=-2), changes(k2=-3)):
        table.upsert(batch_df)
    assert len(list(tmp_path.glob("snapshot/*/*"))) == 1
    assert dict(table.read().filter("value < 3").collect()) == {
        "a": -2,
        "k0": 0,
        "k2": -3,
    }


@pytest.mark.parametrize("count", [0, 25, 600])
def test_pushdown_filter_matches_all_input_keys(spark, count):
    keys_df = spark.range(count).select(
        F.nullif(F.col("id") * 7, F.lit(0)).alias("key")
    )
    assert keys_df.filter(build_pushdown_filter(keys_df, "key")).count() == count


def test_append_does_not_list_old_batch_directories(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    for version in (0, 1, 5_000):
        table.append(spark.range(1), version)
    with patch.object(files, "list_names", wraps=files.list_names) as list_names_spy:
        table.append(spark.range(1), 5_001)
    oldest_dir = str(min((tmp_path / "changes").iterdir()))
    assert oldest_dir not in [call.args[1] for call in list_names_spy.call_args_list]
    assert table.read().count() == 4


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(
    spark, tmp_path, changes
):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(changes(a=1))
    failing_expr = F.when(F.col("key") == "b", F.raise_error("stopped")).otherwise(
        F.col("value")
    )
    with pytest.raises(Exception, match="stopped"):
        table.upsert(changes(a=2, b=3).repartition(2).withColumn("value", failing_expr))
    assert dict(table.read().collect()) == {"a": 1}
    table.upsert(changes(a=2, b=3))
    assert dict(table.read().collect()) == {"a": 2, "b": 3}


def test_append_is_idempotent_per_version(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    for version in (0, 1, 1, 0):
        table.append(spark.range(version, version + 1), version)
    assert sorted(table.read().collect()) == [(0,), (1,)]
    assert table.read(since=1).collect() == [(1,)]


def test_incremental_history_matches_rebuild_after_corrections(
    spark, awkward_folder, tmp_path
):
    plays = dataset.plays(spark, awkward_folder).select(
        "obs_id", "is_test", "username", "ts"
    )
    bucket = F.pmod(F.xxhash64("obs_id"), F.lit(10))
    incorrect_df = plays.filter(bucket == 0).withColumns(
        {
            "username": F.lit("shared"),
            "ts": F.timestamp_seconds(F.unix_seconds("ts") + 1_000),
        }
    )
    store = HistoryStore(spark, str(tmp_path))
    for batch_df in (plays.filter(bucket > 3), incorrect_df, plays.filter(bucket <= 3)):
        store.add(batch_df)
    version = store.table.version()
    store.add(plays)
    assert store.table.version() == version
    assert_same_table(store.read(), add_history(plays, STORED_FEATURES))


def test_history_update_writes_only_changed_rows(spark, ten_plays, tmp_path):
    store = HistoryStore(spark, str(tmp_path))
    store.add(ten_plays.filter("obs_id <> 6"))
    store.add(ten_plays.filter("obs_id = 6"))
    written_df = spark.read.parquet(str(max(tmp_path.glob("changes/*/*"))))
    assert sorted(row.obs_id for row in written_df.collect()) == [5, 6]
