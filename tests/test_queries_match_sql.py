"""Check that every deterministic query returns the same result as its reference SQL."""

import pytest

from skipcast.queries import (
    encoding,
    encoding_sql,
    enrichment,
    enrichment_sql,
    evaluation,
    evaluation_sql,
    feature_tables,
    feature_tables_sql,
    history,
    history_sql,
    ingest,
    ingest_sql,
    splits,
    splits_sql,
    streams,
    streams_sql,
)
from tests.support import force_large_data_strategies, assert_same_table, run_sql

SQL_BY_QUERY = {
    ingest.read_play_files: ingest_sql.DELIVERED_PLAYS_SQL,
    ingest.rejected_play_lines: ingest_sql.REJECTED_LINES_SQL,
    ingest.validate_play_files: ingest_sql.FILE_STATUS_SQL,
    ingest.misfit_play_values: ingest_sql.INVALID_VALUES_SQL,
    ingest.ordered_play_log: ingest_sql.ORDERED_LOG_SQL,
    ingest.validate_play_log: ingest_sql.DATA_QUALITY_SQL,
    ingest.parse_play_times: ingest_sql.PLAY_TIMES_SQL,
    ingest.stack_and_label: ingest_sql.LABELLED_PLAYS_SQL,
    ingest.split_by_outcome: ingest_sql.LABEL_STATUS_SQL,
    ingest.write_predictions: ingest_sql.USER_RATE_PREDICTIONS_SQL,
    ingest.merge_play_files: ingest_sql.MERGED_LOG_SQL,
    feature_tables.holdout_feature_table: feature_tables_sql.HOLDOUT_FEATURES_SQL,
    feature_tables.assemble_feature_matrix: feature_tables_sql.FEATURE_MATRIX_SQL,
    history.session_skip_history: history_sql.SESSION_SKIP_HISTORY_SQL,
    history.play_order_and_gaps: history_sql.ORDER_AND_GAPS_SQL,
    history.capped_previous_gap: history_sql.CAPPED_GAP_SQL,
    history.calendar_and_flags: history_sql.CALENDAR_AND_FLAGS_SQL,
    history.change_flags: history_sql.CHANGE_FLAGS_SQL,
    history.play_sessions: history_sql.PLAY_SESSIONS_SQL,
    history.session_summary: history_sql.SESSION_SUMMARY_SQL,
    history.running_skip_rate: history_sql.RUNNING_SKIP_RATE_SQL,
    history.recent_skips: history_sql.RECENT_SKIPS_SQL,
    history.artist_track_recency: history_sql.RECENCY_SQL,
    history.skip_moving_average: history_sql.SKIP_MOVING_AVERAGE_SQL,
    history.history_in_id_order: history_sql.HISTORY_IN_ID_ORDER_SQL,
    history.incremental_history_features: history_sql.GAPS_AND_SESSIONS_SQL,
    encoding.label_balance: encoding_sql.LABEL_BALANCE_SQL,
    encoding.frequency_encode: encoding_sql.FREQUENCIES_SQL,
    encoding.user_mean_encode: encoding_sql.USER_SKIP_RATIO_SQL,
    encoding.attach_artist_stats: encoding_sql.ARTIST_STATS_SQL,
    encoding.target_encode_given_folds: encoding_sql.GIVEN_FOLD_ENCODINGS_SQL,
    encoding.fit_target_encodings: encoding_sql.TARGET_ENCODING_LOOKUP_SQL,
    encoding.ordinal_encode_train: encoding_sql.TRAINING_CODES_SQL,
    encoding.ordinal_encode_all: encoding_sql.ALL_CODES_SQL,
    encoding.category_vocabularies: encoding_sql.VOCABULARIES_SQL,
    encoding.user_group_ids: encoding_sql.USER_GROUP_IDS_SQL,
    encoding.unseen_category_report: encoding_sql.UNSEEN_CATEGORIES_SQL,
    enrichment.first_track_rows: enrichment_sql.FIRST_TRACK_ROWS_SQL,
    enrichment.enrich_tracks: enrichment_sql.TRACK_ATTRIBUTES_SQL,
    enrichment.enrich_artists_by_id: enrichment_sql.ARTISTS_BY_ID_SQL,
    enrichment.enrich_artists_by_name: enrichment_sql.ARTISTS_BY_NAME_SQL,
    enrichment.enrich_audio: enrichment_sql.AUDIO_ATTRIBUTES_SQL,
    enrichment.derived_track_features: enrichment_sql.DERIVED_TRACK_FEATURES_SQL,
    enrichment.enrichment_coverage: enrichment_sql.SIDE_TABLE_COVERAGE_SQL,
    enrichment.log_scale_counts: enrichment_sql.LOG_SCALE_COUNTS_SQL,
    splits.temporal_holdout: splits_sql.TEMPORAL_HOLDOUT_SQL,
    evaluation.feature_auc: evaluation_sql.FEATURE_AUC_SQL,
    evaluation.holdout_auc: evaluation_sql.HOLDOUT_AUC_SQL,
    evaluation.rate_model_cv_scores: evaluation_sql.RATE_MODEL_SCORES_SQL,
    evaluation.cv_auc_summary: evaluation_sql.FOLD_AUC_SUMMARY_SQL,
    evaluation.auc_by_user: evaluation_sql.AUC_BY_USER_SQL,
    evaluation.score_calibration: evaluation_sql.CALIBRATION_SQL,
    streams.stream_ingest_play_files: streams_sql.INGESTED_PLAYS_SQL,
    streams.stream_sessions: streams_sql.SESSION_SPANS_SQL,
    streams.stream_user_state: streams_sql.USER_STATES_SQL,
    streams.stream_encoder_stats: streams_sql.CATEGORY_COUNTS_SQL,
    streams.stream_encode_plays: streams_sql.ENCODED_TEST_PLAYS_SQL,
}

# Together, these queries cover every operator that switches strategy on large or skewed data.
SIZE_DEPENDENT_QUERIES = [
    ingest.read_play_files,
    ingest.ordered_play_log,
    ingest.validate_play_log,
    feature_tables.holdout_feature_table,
    history.session_skip_history,
    history.session_summary,
    history.change_flags,
    history.artist_track_recency,
    history.skip_moving_average,
    history.history_in_id_order,
    history.incremental_history_features,
    encoding.target_encode_given_folds,
    encoding.ordinal_encode_train,
    encoding.user_group_ids,
    enrichment.enrich_artists_by_id,
    enrichment.derived_track_features,
    evaluation.cv_auc_summary,
    evaluation.auc_by_user,
    streams.stream_sessions,
    streams.stream_encode_plays,
]

# These queries divide by a count, compute a median or must return rows even for empty input.
EMPTY_CASE_QUERIES = [
    ingest.validate_play_files,
    ingest.validate_play_log,
    ingest.write_predictions,
    history.capped_previous_gap,
    encoding.label_balance,
    encoding.unseen_category_report,
    enrichment.enrichment_coverage,
    enrichment.derived_track_features,
    evaluation.feature_auc,
    evaluation.holdout_auc,
    evaluation.rate_model_cv_scores,
    evaluation.cv_auc_summary,
    streams.stream_ingest_play_files,
    streams.stream_sessions,
    streams.stream_encoder_stats,
]

# These queries must return fallback values for every test play when there is no training data.
TRAIN_FITTED_QUERIES = [
    ingest.write_predictions,
    feature_tables.holdout_feature_table,
    history.incremental_history_features,
    encoding.ordinal_encode_train,
    encoding.target_encode_given_folds,
    evaluation.rate_model_cv_scores,
    streams.stream_encode_plays,
]


def assert_query_matches_sql(spark, query, folder):
    assert_same_table(query(spark, folder), run_sql(SQL_BY_QUERY[query], folder))


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_sql_on_sample_tables(spark, query, tiny_folder):
    assert_query_matches_sql(spark, query, tiny_folder)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_sql_on_edge_case_tables(spark, query, awkward_folder):
    assert_query_matches_sql(spark, query, awkward_folder)


@pytest.mark.parametrize("query", SIZE_DEPENDENT_QUERIES)
def test_matches_sql_with_large_data_strategies(spark, query, awkward_folder):
    with force_large_data_strategies(spark):
        assert_query_matches_sql(spark, query, awkward_folder)


@pytest.mark.parametrize("query", EMPTY_CASE_QUERIES)
def test_matches_sql_on_empty_tables(spark, query, empty_folder):
    assert_query_matches_sql(spark, query, empty_folder)


@pytest.mark.parametrize("query", TRAIN_FITTED_QUERIES)
def test_matches_sql_without_training_data(spark, query, untrained_folder):
    assert_query_matches_sql(spark, query, untrained_folder)
