"""Test readers and writers. The malformed input files are synthetic."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from skipcast.queries import ingest
from skipcast.runtime import files, storage
from skipcast.runtime.session import run_concurrently, create_small_table
from skipcast.sources import outputs
from skipcast.sources.logs import cast_columns, read_event_log
from skipcast.sources.side_tables import read_optional_table
from tests.support import assert_same_table, column, settings

SMALL_BLOCKS_CONF = {
    "spark.sql.files.maxPartitionBytes": 2_000,
    "spark.sql.files.openCostInBytes": 0,
}


def write(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def test_text_log_is_read_by_column_name(spark, tmp_path):
    path = write(
        tmp_path / "train_data.txt",
        "shuffle\tconn_country\tobs_id\tservice_track_uri\toffline_timestamp",
        'True\tNA\t5000000000\t"a\tb ""c"""\t1700000000.0',
        "maybe\t\t2\t\tsoon",
    )
    df = read_event_log(spark, path)
    assert df.columns == [
        "shuffle",
        "conn_country",
        "obs_id",
        "track_uri",
        "offline_timestamp",
    ]
    assert sorted(df.collect(), key=lambda row: row.obs_id) == [
        (None, None, 2, None, None),
        (True, "NA", 5_000_000_000, 'a\tb "c"', 1_700_000_000),
    ]


def test_text_log_supports_multiline_quoted_fields(spark, tmp_path):
    path = write(tmp_path / "log.tsv", "obs_id\tusername", '1\t"two\nlines"')
    assert read_event_log(spark, path, multiline=True).collect() == [(1, "two\nlines")]


@pytest.mark.parametrize("bad_id", ["x", "1.9", "NaN", "9223372036854775808"])
def test_text_log_requires_valid_ids(spark, tmp_path, bad_id):
    with pytest.raises(Exception, match="no valid obs_id"):
        read_event_log(
            spark, write(tmp_path / "log.tsv", "obs_id\tusername", f"{bad_id}\ta")
        )


def test_invalid_booleans_become_null_and_ids_keep_precision(spark, tmp_path):
    lines = [
        "1\tNaN",
        "2\tnan",
        "3\t7",
        "4\t0.5",
        "",
        "5",
        "6\t0.0",
        "9007199254740993.0\t1.0",
    ]
    df = read_event_log(spark, write(tmp_path / "log.tsv", "obs_id\tshuffle", *lines))
    assert dict(df.collect()) == {
        **dict.fromkeys(range(1, 6)),
        6: False,
        2**53 + 1: True,
    }


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize(
    ("line", "fault"),
    [("2\ta\tb\tfwdbtn", "too many fields"), ('2\t"a\tfwdbtn', "broken quoting")],
)
def test_read_fails_on_malformed_line(spark, tmp_path, line, fault, multiline):
    path = write(
        tmp_path / "log.tsv", "obs_id\tusername\treason_end", "1\ta\tx", line, "3\ta\tx"
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD" if multiline else fault):
        read_event_log(spark, path, multiline)


@pytest.mark.parametrize(
    ("text", "kind"), [("1.9", "bigint"), ("NaN", "boolean"), ("7", "boolean")]
)
def test_strict_cast_rejects_invalid_values(spark, text, kind):
    df = create_small_table(spark, [(text,)], "value string")
    with pytest.raises(Exception, match=f"value is no {kind}"):
        cast_columns(df, {"value": kind}, strict=True).collect()


def test_reads_log_from_catalog_table(spark):
    create_small_table(spark, [("7",)], "obs_id string").createOrReplaceTempView(
        "some_plays"
    )
    assert read_event_log(spark, "table:some_plays").collect() == [(7,)]


def test_strict_cast_rejects_invalid_values_and_missing_columns(spark):
    df = create_small_table(spark, [("1",), (None,), ("x",)], "plays string")
    cast_df = cast_columns(df.limit(2), {"plays": "int"}, strict=True)
    assert cast_df.collect() == [(1,), (None,)]
    with pytest.raises(Exception, match="plays is no int"):
        cast_columns(df, {"plays": "int"}, strict=True).collect()
    with pytest.raises(ValueError, match="lacks the columns skips"):
        cast_columns(df, {"skips": "int"}, strict=True)


def test_optional_table_is_none_for_missing_or_unsupported_files(spark, tmp_path):
    unsupported_path = write(tmp_path / "audio.json", "{}")
    for path in (None, "", str(tmp_path / "missing.csv"), unsupported_path):
        assert read_optional_table(spark, path) is None


def test_optional_table_preserves_string_keys_and_parses_numbers(spark, tmp_path):
    path = write(
        tmp_path / "tracks.CSV",
        "track_uri,release_year,explicit,tempo,rank,main_genre",
        '007,2019.0,1,nan,3,"pop,\nrock"',
        "008,,False,99.5,4,",
    )
    df = read_optional_table(spark, path)
    assert column(df, "tempo", order="src_order")[1] == 99.5
    assert sorted(df.drop("tempo").collect()) == [
        ("007", 2019, True, 3, "pop,\nrock", 1),
        ("008", None, False, 4, None, 2),
    ]


def test_source_order_is_preserved_across_input_splits(spark, tmp_path):
    for part in (1, 0):
        numbers = range(1_500 * part + 1, 1_500 * part + 1_501)
        write(
            tmp_path / "artists.csv" / f"part-{part}", "followers", *map(str, numbers)
        )
    with settings(spark, SMALL_BLOCKS_CONF):
        df = read_optional_table(spark, str(tmp_path / "artists.csv"))
    assert df.select(F.spark_partition_id()).distinct().count() > 2
    assert column(df, "followers", order="src_order") == list(range(1, 3_001))
    assert df.filter("src_order <> followers").isEmpty()


@pytest.mark.parametrize(
    ("by_id", "position"), [(False, "history_position"), (True, "id_position")]
)
def test_ordered_log_is_sorted_across_part_files(
    spark, awkward_folder, by_id, position
):
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        parts = sorted(
            ingest.ordered_play_log(spark, awkward_folder, by_id).inputFiles()
        )
    stored_positions = [
        pos for part in parts for pos in pq.read_table(part)[position].to_pylist()
    ]
    assert len(parts) > 1 and stored_positions == list(range(1, 391))


@pytest.mark.parametrize("single_file", [False, True])
def test_predictions_are_sorted_and_overwrite_previous_output(
    spark, tmp_path, single_file
):
    scores = spark.range(500).select(
        F.col("id").alias("obs_id"), F.rand(1).alias("pred_proba")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        outputs.write_predictions(scores.withColumn("obs_id", F.lit(-1)), str(tmp_path))
        outputs.write_predictions(scores.repartition(5), str(tmp_path), single_file)
    parts = [part.read_text().splitlines() for part in sorted(tmp_path.glob("part-*"))]
    assert (len(parts) == 1) == single_file
    assert {part[0] for part in parts} == {"obs_id,pred_proba"}
    assert [int(line.split(",")[0]) for part in parts for line in part[1:]] == list(
        range(500)
    )
    assert_same_table(outputs.read_predictions(spark, str(tmp_path)), scores)


def test_writers_reject_location_with_unrelated_files(spark, tmp_path):
    notes_path = write(tmp_path / "notes.txt", "keep me")
    for location in (str(tmp_path), notes_path):
        with pytest.raises(FileExistsError):
            outputs.write_table(spark.range(1), location)
    assert Path(notes_path).read_text() == "keep me\n"


def test_writers_reject_unrelated_table_but_overwrite_own_partial_output(
    spark, tmp_path
):
    unrelated_path = str(tmp_path / "foreign")
    output_path = str(tmp_path / "own")
    spark.range(5).write.parquet(unrelated_path)
    with pytest.raises(FileExistsError):
        outputs.write_table(spark.range(1), unrelated_path)
    assert spark.read.parquet(unrelated_path).count() == 5

    with pytest.raises(Exception, match="stopped"):
        outputs.write_table(
            spark.range(1).filter("raise_error('stopped') IS NULL"), output_path
        )
    write(Path(output_path, "part-0.parquet"), "half a file")
    assert outputs.write_table(spark.range(2), output_path).count() == 2


def test_intermediate_tables_are_staged_in_shared_folder(spark):
    staged_df = storage.stage(spark.range(3), "numbers")
    folder = spark.conf.get(
        storage.CHECKPOINT_SETTING, None
    ) or storage.ensure_shared_folder(spark)
    assert staged_df.count() == 3
    assert all(urlparse(folder).path in path for path in staged_df.inputFiles())


@pytest.mark.parametrize(("size", "total"), [(0, None), (100, 4_950)])
def test_metrics_are_collected_during_materialization(spark, size, total):
    df = spark.range(size).distinct()
    materialized_df, metrics = storage.materialize_with_metrics(
        df, count=F.count("*"), total=F.sum("id")
    )
    assert metrics == {"count": size, "total": total}
    assert materialized_df.count() == size


def test_only_tables_staged_inside_context_are_discarded(spark):
    before_df = storage.stage(spark.range(3), "numbers")
    with storage.discarding_staged(spark):
        (scoped_files,) = run_concurrently(
            spark, [lambda: storage.stage(before_df, "numbers").inputFiles()]
        )
    after_df = storage.stage(spark.range(3), "numbers")
    assert not any(files.exists(spark, path) for path in scoped_files)
    assert before_df.count() == after_df.count() == 3


def test_cluster_requires_configured_checkpoint_dir():
    # Stub a cluster session with no checkpoint directory configured.
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=storage.CHECKPOINT_SETTING):
        storage.ensure_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
