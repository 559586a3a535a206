"""Check that feature tables need few log scans and incremental updates read only affected data."""

from contextlib import nullcontext
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from skipcast.operators.history import add_history
from skipcast.plans import feature_sets, feature_tables
from skipcast.plans.history_store import STORED_FEATURES, HistoryStore
from skipcast.queries import dataset, ingest
from skipcast.queries.feature_tables import session_feature_table
from skipcast.streaming.user_state import UserStateJob
from tests.scan_counts import count_rows_read
from tests.support import force_large_data_strategies, assert_same_table

STORED_PLAYS = 100_000


def generate_plays(spark, start, stop, num_users):
    row_id = F.col("id")
    return spark.range(start, stop, numPartitions=2).select(
        row_id.alias("obs_id"),
        F.lit(0).alias("is_test"),
        F.md5((row_id % num_users).cast("string")).alias("username"),
        F.timestamp_seconds(F.pmod(F.xxhash64(row_id), F.lit(100_000))).alias("ts"),
    )


@pytest.mark.parametrize(("large", "passes"), [(False, 4), (True, 7)])
def test_session_feature_table_scan_count_is_bounded(
    spark, tiny_folder, tmp_path, large, passes
):
    build = partial(session_feature_table, spark, tiny_folder)
    with force_large_data_strategies(spark) if large else nullcontext():
        assert (
            1_250
            <= count_rows_read(spark, tiny_folder, build, tmp_path / "log")
            <= passes * 1_250
        )


def test_feature_sets_share_history_and_match_separate_builds(spark, tiny_folder):
    plays = dataset.plays(spark, tiny_folder)
    sets = [feature_sets.GROUPED_CV, feature_sets.RECENCY, feature_sets.COMPACT]
    with patch.object(
        feature_tables, "add_history", wraps=add_history
    ) as add_history_spy:
        tables = feature_tables.build_feature_tables(plays, sets)
    assert add_history_spy.call_count == 1
    for feature_set, shared in zip(sets[::2], tables[::2], strict=True):
        standalone = feature_tables.build_features(plays, feature_set)
        assert shared.features == standalone.features
        assert_same_table(shared.rows.select(standalone.rows.columns), standalone.rows)


def test_input_lines_are_parsed_once(spark, tiny_folder, tmp_path):
    line_count = dataset.table(spark, tiny_folder, dataset.LINES).count()
    load = partial(ingest.read_play_files, spark, tiny_folder)
    # One of the two scans only extracts the headers.
    assert count_rows_read(spark, tiny_folder, load, tmp_path / "log") <= 2 * line_count


def test_incremental_history_update_reads_few_rows_and_matches_rebuild(spark, tmp_path):
    folder = str(tmp_path / "store")
    store = HistoryStore(spark, folder)
    store.add(generate_plays(spark, 10, STORED_PLAYS, 2_000))
    update = partial(store.add, generate_plays(spark, 0, 10, 2_000))
    assert (
        0 < count_rows_read(spark, folder, update, tmp_path / "log") < STORED_PLAYS / 5
    )
    rebuilt_df = add_history(
        generate_plays(spark, 0, STORED_PLAYS, 2_000), STORED_FEATURES
    )
    assert_same_table(store.read(), rebuilt_df)


def test_small_batch_reads_few_user_state_rows(spark, tmp_path):
    def make_batch(num_plays):
        extra_columns = {"track_uri": F.lit("t"), "target": F.lit(1)}
        return generate_plays(spark, 0, num_plays, STORED_PLAYS).withColumns(
            extra_columns
        )

    job = UserStateJob(spark, str(tmp_path / "store"))
    job.process(make_batch(STORED_PLAYS), 0)
    rows_read = count_rows_read(
        spark, job.folder, partial(job.process, make_batch(10), 1), tmp_path / "log"
    )
    assert 0 < rows_read < STORED_PLAYS / 5
    assert job.result().filter("plays = 2").count() == 10
