"""End-to-end CLI tests, from tab-separated logs to output files."""

import pandas as pd
import pytest

from skipcast import cli
from skipcast.queries import dataset

SMALL_MODEL_ARGS = "--set rounds=1 --set max_depth=2"


@pytest.fixture(scope="module")
def delivery(tiny_folder, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("delivery")
    for table, filename in (
        (dataset.TRAIN, "train_data.txt"),
        (dataset.TEST, "test_data.txt"),
    ):
        plays = pd.read_parquet(dataset.path(tiny_folder, table))
        plays.to_csv(input_dir / filename, sep="\t", index=False)
    return input_dir


@pytest.fixture
def run(spark, delivery, tiny_folder, tmp_path):
    placeholders = {
        "logs": f"--train {delivery}/train_data.txt --test {delivery}/test_data.txt",
        "delivery": delivery,
        "tables": tiny_folder,
        "work": tmp_path,
    }
    return lambda command: cli.main(command.format(**placeholders).split())


@pytest.mark.parametrize(
    "commands",
    [
        ["baseline {logs} --set trees=3 --set features_per_split=sqrt"],
        [
            f"cross-validate {{logs}} --recipe recency --audio none.csv --history-order id {SMALL_MODEL_ARGS}"
        ],
        [
            f"train {{logs}} --model {{work}}/model {SMALL_MODEL_ARGS}",
            "score {logs} --model {work}/model",
        ],
        [
            f"learning-curve {{logs}} --model {{work}}/model --output {{work}}/out {SMALL_MODEL_ARGS}",
            "score {logs} --multiline --model {work}/model",
        ],
    ],
    ids=["baseline", "cross-validate", "train and score", "learning curve and score"],
)
def test_predictions_cover_all_test_plays(run, delivery, tmp_path, commands):
    *setup_commands, final_command = commands
    for command in [
        *setup_commands,
        final_command + " --output {work}/out --single-file",
    ]:
        run(command)
    (part_file,) = (tmp_path / "out" / "predictions").glob("part-*")
    test_ids = pd.read_csv(delivery / "test_data.txt", sep="\t").obs_id
    assert test_ids.isin(pd.read_csv(part_file).obs_id).all()


@pytest.mark.parametrize(
    ("command", "rows"),
    [
        ("features {logs} --recipe compact --output {work}/plays", 1_250),
        ("load --source {delivery} --output {work}", 1_250),
        ("merge --source {delivery} --output {work}/log --export {work}/plays", 1_000),
        (
            "update-history --source {delivery}/test_data.txt --test-plays"
            " --output {work}/store --export {work}/plays",
            250,
        ),
        (
            "stream-encode --train {delivery}/train_data.txt --source {tables}/test_plays.parquet"
            " --output {work}/job --export {work}/plays",
            250,
        ),
    ],
    ids=lambda value: str(value).split()[0],
)
def test_tables_are_written(run, tmp_path, command, rows):
    run(command)
    assert len(pd.read_parquet(tmp_path / "plays", columns=["obs_id"])) == rows


@pytest.mark.parametrize(
    ("command", "heading"),
    [
        ("check {logs}", "late_plays"),
        ("drift {logs} --output {work}", "distance"),
        (
            f"compare-settings {{logs}} --output {{work}} {SMALL_MODEL_ARGS}",
            "is_chosen",
        ),
    ],
    ids=lambda value: value.split()[0],
)
def test_reports_are_logged(run, caplog, command, heading):
    run(command)
    assert heading in caplog.text


def test_rejects_malformed_override(run):
    with pytest.raises(SystemExit):
        run("baseline {logs} --output {work} --set trees")
