"""Tests that each feature table column matches its standalone reference SQL query."""

from contextlib import nullcontext

import pyarrow as pa
import pytest

from skipcast.plans import feature_sets
from skipcast.plans.feature_tables import FittedLookups, apply_features, build_features
from skipcast.queries import (
    dataset,
    encoding_sql,
    enrichment_sql,
    feature_tables,
    history_sql,
)
from skipcast.schema import ARTIST_NAME, PLATFORM, TRACK
from tests.brute_force import out_of_fold_rates
from tests.support import (
    force_large_data_strategies,
    assert_same_table,
    get_physical_plan,
    run_sql,
)

COMMON_SQL = [
    history_sql.ORDER_AND_GAPS_SQL,
    history_sql.CALENDAR_AND_FLAGS_SQL,
    history_sql.CHANGE_FLAGS_SQL,
    encoding_sql.FREQUENCIES_SQL,
]
GROUPED_SQL = [
    *COMMON_SQL,
    encoding_sql.USER_SKIP_RATIO_SQL,
    encoding_sql.ALL_CODES_SQL,
]
SESSION = [
    *COMMON_SQL,
    history_sql.SESSION_SKIP_HISTORY_SQL,
    encoding_sql.TRAINING_CODES_SQL,
]
RECENCY = [*SESSION, history_sql.RECENCY_SQL, enrichment_sql.AUDIO_ATTRIBUTES_SQL]
ENRICHED = [
    *SESSION,
    enrichment_sql.TRACK_ATTRIBUTES_SQL,
    enrichment_sql.ARTISTS_BY_ID_SQL,
    enrichment_sql.DERIVED_TRACK_FEATURES_SQL,
]
RATES = {
    "track_skip_ratio": (TRACK, "row_fold", 0, True),
    "platform_te": (PLATFORM, "user_fold", 50, False),
    f"{ARTIST_NAME}_te": (ARTIST_NAME, "user_fold", 50, False),
}


@pytest.mark.parametrize(
    ("query", "statements", "columns", "large"),
    [
        (feature_tables.grouped_cv_feature_table, GROUPED_SQL, 4 + 32, False),
        (feature_tables.session_feature_table, SESSION, 6 + 38, False),
        (feature_tables.enriched_feature_table, ENRICHED, 6 + 62, False),
        (feature_tables.enriched_feature_table, ENRICHED, 6 + 62, True),
        (feature_tables.recency_feature_table, RECENCY, 6 + 52, True),
    ],
    ids=[
        "grouped",
        "session",
        "enriched",
        "enriched as if large",
        "recency as if large",
    ],
)
def test_columns_match_reference_sql(
    spark, awkward_folder, query, statements, columns, large
):
    with force_large_data_strategies(spark) if large else nullcontext():
        features_df = query(spark, awkward_folder)
    actual = features_df.toArrow()
    assert actual.shape == (390, columns)
    for statement in statements:
        expected = run_sql(statement, awkward_folder)
        numeric_cols = [
            field.name for field in expected.schema if field.type != "string"
        ]
        expected = expected.select(numeric_cols)
        if query is feature_tables.enriched_feature_table:
            dtypes = {
                dtype for _, dtype in features_df.drop("obs_id", "username").dtypes
            }
            assert dtypes == {"int", "float"}
            arrow_types = {name: actual[name].type for name in numeric_cols}
            expected = expected.cast(pa.schema(arrow_types), safe=False)
        assert_same_table(actual.select(numeric_cols), expected)

    sort_keys = ["obs_id", "is_test"]
    plays = dataset.plays(spark, awkward_folder).orderBy(sort_keys).collect()
    rows = features_df.orderBy(sort_keys).collect()
    for name in RATES.keys() & features_df.columns:
        key, fold, *options = RATES[name]
        samples = [
            (play[key], row[fold], row.target)
            for play, row in zip(plays, rows, strict=True)
        ]
        assert [row[name] for row in rows] == pytest.approx(
            out_of_fold_rates(samples, *options)
        )


def test_compact_table_matches_session_table_downcast_to_32_bits(spark, tiny_folder):
    compact_df = feature_tables.compact_feature_table(spark, tiny_folder)
    session_df = feature_tables.session_feature_table(spark, tiny_folder)
    assert len(compact_df.columns) == 6 + 27
    assert {dtype for _, dtype in compact_df.drop("obs_id", "username").dtypes} == {
        "int",
        "float",
    }
    assert_same_table(compact_df, session_df.to(compact_df.schema))


def test_saved_lookups_reproduce_test_set_features(spark, awkward_folder, tmp_path):
    inputs = dataset.get_job_inputs(awkward_folder)
    plays = inputs.plays(spark)
    side_tables = inputs.sides(spark)
    fitted = build_features(
        plays, feature_sets.ENRICHED, side_tables, history_order="id"
    )
    fitted.lookups.save(spark, str(tmp_path))
    lookups = FittedLookups.load(spark, str(tmp_path))
    applied = apply_features(
        plays, feature_sets.ENRICHED, lookups, side_tables, history_order="id"
    )
    assert applied.features == fitted.features
    assert_same_table(
        applied.rows, fitted.rows.filter("is_test = 1").select(applied.rows.columns)
    )


def test_handles_missing_columns_and_side_tables(spark, tiny_folder):
    plays = dataset.plays(spark, tiny_folder).drop(
        "username", "ts", TRACK, PLATFORM, "shuffle"
    )
    table = build_features(plays, feature_sets.RECENCY)
    assert set(feature_sets.RECENCY.log_features) - set(table.features) == {
        TRACK,
        PLATFORM,
        "platform_te",
    }
    grouped = table.rows.groupBy(
        "track_skip_ratio", "user_activity_all", "shuffle", "hour"
    )
    assert grouped.count().collect() == [(0.0, 0, 0, None, 1_250)]


@pytest.mark.parametrize("name", ["enriched", "recency"])
def test_plays_are_shuffled_once_with_small_lookups(spark, tiny_folder, name):
    inputs = dataset.get_job_inputs(tiny_folder)
    plays = inputs.plays(spark)
    side_tables = inputs.sides(spark)
    table = build_features(plays, feature_sets.FEATURE_SETS[name], side_tables)
    assert get_physical_plan(table.rows).count("Exchange hashpartitioning") == 1
