"""Tests that streaming results match batch results regardless of batching, order or restarts."""

import os
import random
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skipcast.operators.columns import parse_times
from skipcast.operators.labels import as_test_plays
from skipcast.queries import dataset, ingest_sql, streams_sql
from skipcast.streaming.category_counts import CategoryCountsJob
from skipcast.streaming.ingest import IngestJob
from skipcast.streaming.job import read_stream
from skipcast.streaming.scoring import EncodingJob, ScoringJob
from skipcast.streaming.sessions import SessionsJob
from skipcast.streaming.user_state import UserStateJob
from tests.support import assert_same_table, column, run_sql


def shuffled_parts(folder, table_name):
    table = pq.read_table(dataset.path(folder, table_name))
    indices = random.Random(8).sample(range(table.num_rows), table.num_rows)
    return [table.take(indices[start::3]) for start in range(3)]


@pytest.fixture
def run_with_a_crash(spark, tmp_path):
    """Return a runner that feeds a job three micro-batches and injects a failure.

    The job fails after writing the second batch, before Spark commits it to the checkpoint.
    The third batch is a backfill: its file is 30 days older than the others.
    """
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run(job_type, batches, before_start=lambda job: None):
        for batch_id, batch in enumerate(batches):
            pq.write_table(batch, input_dir / f"{batch_id}.parquet")
            if batch_id == 2:
                os.utime(
                    input_dir / f"{batch_id}.parquet",
                    2 * (time.time() - 30 * 24 * 3_600,),
                )
            job = job_type(spark, str(tmp_path / "job"))
            before_start(job)
            stream = read_stream(spark, str(input_dir), files_per_batch=1)
            if batch_id == 1:
                job.process = crash_after(job.process)
                with pytest.raises(StreamingQueryException, match="made-up crash"):
                    job.catch_up(stream)
            else:
                job.catch_up(stream)
        return job

    return run


def crash_after(process):
    def process_then_fail(batch_df, batch_id):
        process(batch_df, batch_id)
        raise RuntimeError("made-up crash")

    return process_then_fail


@pytest.mark.parametrize(
    ("job_type", "statement"),
    [
        (SessionsJob, streams_sql.SESSION_SPANS_SQL),
        (UserStateJob, streams_sql.USER_STATES_SQL),
        (CategoryCountsJob, streams_sql.CATEGORY_COUNTS_SQL),
    ],
    ids=["sessions", "user state", "category counts"],
)
def test_state_matches_batch_result(
    run_with_a_crash, awkward_folder, job_type, statement
):
    job = run_with_a_crash(job_type, shuffled_parts(awkward_folder, dataset.TRAIN))
    assert_same_table(job.result(), run_sql(statement, awkward_folder))


def test_late_arriving_play_merges_sessions_across_midnight(run_with_a_crash):
    def make_plays(*times):
        return pa.Table.from_pylist(
            [{"username": "a", "ts": t, "reason_end": ""} for t in times]
        )

    batches = [
        make_plays("2024-01-01 12:00:00", "2024-01-02 23:50:00"),
        make_plays("2024-01-03 00:50:00"),
        make_plays("2024-01-03 00:20:00"),
    ]
    sessions_df = run_with_a_crash(SessionsJob, batches).result()
    assert column(sessions_df, "session_len", order="session_start") == [1, 3]


def test_ingest_deduplicates_lines_and_reuses_headers_from_earlier_batches(
    run_with_a_crash, awkward_folder
):
    lines = pq.read_table(dataset.path(awkward_folder, dataset.LINES))
    line_no = pc.field("line_no")
    overlapping = [
        line_no <= 3,
        (line_no >= 3) & (line_no <= 9),
        (line_no == 1) | (line_no >= 6),
    ]
    job = run_with_a_crash(
        IngestJob, [lines.filter(condition) for condition in overlapping]
    )
    assert_same_table(
        job.result(), run_sql(streams_sql.INGESTED_PLAYS_SQL, awkward_folder)
    )
    assert_same_table(
        job.quarantine.read(), run_sql(ingest_sql.REJECTED_LINES_SQL, awkward_folder)
    )


def test_encoding_lookups_are_not_refit_on_restart(
    spark, run_with_a_crash, awkward_folder
):
    train_df = dataset.load_training_log(spark, awkward_folder)
    tracks_df = dataset.table(spark, awkward_folder, dataset.TRACKS)
    training_sets = iter([train_df, train_df.limit(5), train_df.limit(5)])
    job = run_with_a_crash(
        EncodingJob,
        shuffled_parts(awkward_folder, dataset.TEST),
        lambda job: job.fit_once(next(training_sets), tracks_df),
    )
    assert_same_table(
        job.result(), run_sql(streams_sql.ENCODED_TEST_PLAYS_SQL, awkward_folder)
    )


def test_streaming_scores_match_batch_scores(spark, run_with_a_crash, awkward_folder):
    train_df, test_df = dataset.get_job_inputs(awkward_folder).logs(spark)
    seeds = iter(range(3))
    job = run_with_a_crash(
        ScoringJob,
        shuffled_parts(awkward_folder, dataset.TEST),
        lambda job: job.fit_once(train_df, {"rounds": 2, "seed": next(seeds)}),
    )
    expected = job.model.score(as_test_plays(parse_times(test_df))).select(
        "obs_id", "pred_proba"
    )
    assert_same_table(job.result(), expected)
    assert job.result().filter("pred_proba BETWEEN 0 AND 1").count() == 90
