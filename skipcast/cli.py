"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from skipcast.operators.columns import parse_times
from skipcast.operators.history import (
    HISTORY_ORDERS,
    add_global_positions,
    order_events,
)
from skipcast.operators.labels import as_test_plays, as_training_plays
from skipcast.operators.monitoring import feature_drift
from skipcast.operators.validation import validate_logs
from skipcast.plans import experiments
from skipcast.plans.baseline_job import run_baseline
from skipcast.plans.cross_validated_job import RECIPES, Recipe, run_cross_validated
from skipcast.plans.feature_tables import FeatureTable, build_features
from skipcast.plans.history_store import HistoryStore
from skipcast.plans.holdout_job import MODEL_KINDS, run_holdout
from skipcast.plans.job_io import Inputs, log_report, publish, publish_report
from skipcast.plans.resumable import ResumableCrossValidation
from skipcast.plans.retraining import run_retraining
from skipcast.plans.saved_model import run_scoring, run_training
from skipcast.plans.training_log import TrainingLog
from skipcast.runtime.session import build_session
from skipcast.runtime.storage import discarding_staged
from skipcast.sources.deliveries import Delivery, read_lines
from skipcast.sources.logs import read_event_log
from skipcast.sources.outputs import write_table
from skipcast.sources.side_tables import SideTables, read_optional_table
from skipcast.streaming.category_counts import CategoryCountsJob
from skipcast.streaming.ingest import IngestJob
from skipcast.streaming.job import StreamingJob, read_stream
from skipcast.streaming.scoring import EncodingJob, ScoringJob
from skipcast.streaming.sessions import SessionsJob
from skipcast.streaming.user_state import UserStateJob

_STREAMING_JOBS = {
    "ingest": IngestJob,
    "sessions": SessionsJob,
    "user-state": UserStateJob,
    "category-counts": CategoryCountsJob,
}


def check(spark: SparkSession, args: Namespace) -> None:
    """Count plays with parsing, ordering or labelling problems."""
    log_report("logs", validate_logs(*_inputs(args).logs(spark), strict=args.strict))


def features(spark: SparkSession, args: Namespace) -> None:
    """Build and store the feature table of a recipe."""
    write_table(_build_feature_table(spark, args).rows, args.output)


def drift(spark: SparkSession, args: Namespace) -> None:
    """Measure the drift of each recipe feature between the training and test logs."""
    table = _build_feature_table(spark, args)
    publish_report("drift", feature_drift(table.rows, table.features), args.output)


def baseline(spark: SparkSession, args: Namespace) -> None:
    """Predict skips with a small random forest trained on a fifth of the training log."""
    run_baseline(
        spark, _inputs(args), args.output, dict(args.set), single_file=args.single_file
    )


def holdout(spark: SparkSession, args: Namespace) -> None:
    """Predict skips with a single model, validated on the latest plays and on unseen listeners."""
    options = {"kind": args.kind, "single_file": args.single_file}
    run_holdout(spark, _inputs(args), args.output, dict(args.set), **options)


def cross_validate(spark: SparkSession, args: Namespace) -> None:
    """Predict skips with boosted models cross-validated by listener."""
    options = {
        "recipe": _resolve_recipe(args),
        "seeds": args.seeds,
        "single_file": args.single_file,
    }
    run_cross_validated(spark, _inputs(args), args.output, **options)


def resume(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a cross-validation run that checkpoints completed folds."""
    job = ResumableCrossValidation(
        spark, _inputs(args), args.output, _resolve_recipe(args)
    )
    job.run(args.max_folds)
    if len(job.finished_folds()) == job.recipe.folds:
        publish(
            job.test_scores(), {"folds": job.metrics()}, args.output, args.single_file
        )


def train(spark: SparkSession, args: Namespace) -> None:
    """Cross-validate a recipe and save its models and lookups."""
    run_training(
        spark, _inputs(args), args.model, recipe=_resolve_recipe(args), seeds=args.seeds
    )


def score(spark: SparkSession, args: Namespace) -> None:
    """Predict skips with a saved model, without refitting."""
    run_scoring(
        spark, _inputs(args), args.model, args.output, single_file=args.single_file
    )


def learning_curve(spark: SparkSession, args: Namespace) -> None:
    """Track a model's AUC by tree count and save it with the best number of trees."""
    plays, side_tables = _load_plays_and_side_tables(spark, args)
    curve, model = experiments.learning_curve(plays, _resolve_recipe(args), side_tables)
    model.save(spark, args.model)
    publish_report("curve", curve, args.output)


def compare_features(spark: SparkSession, args: Namespace) -> None:
    """Cross-validate the five feature sets with one recipe's folds and settings."""
    plays, side_tables = _load_plays_and_side_tables(spark, args)
    report = experiments.compare_feature_sets(plays, side_tables, _resolve_recipe(args))
    publish_report("feature_sets", report, args.output)


def compare_settings(spark: SparkSession, args: Namespace) -> None:
    """Cross-validate the three boosting presets on one recipe's features, and mark the best."""
    plays, side_tables = _load_plays_and_side_tables(spark, args)
    report = experiments.compare_settings(plays, _resolve_recipe(args), side_tables)
    publish_report("settings", report, args.output)


def backtest(spark: SparkSession, args: Namespace) -> None:
    """Estimate a recipe's test AUC from training plays with masked outcomes."""
    plays, side_tables = _load_plays_and_side_tables(spark, args)
    publish_report(
        "backtest",
        experiments.backtest(plays, _resolve_recipe(args), side_tables),
        args.output,
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Parse delivered logs into plays, quarantined rows, invalid values and a per-file report."""
    delivery = Delivery.of(read_lines(spark, args.source))
    if args.strict:
        delivery.require_clean()
    delivery.write(args.output)
    write_table(delivery.validate(), f"{args.output}/files")
    write_table(delivery.misfits(), f"{args.output}/misfits")


def retrain(spark: SparkSession, args: Namespace) -> None:
    """Apply delivered files to both logs, refit the holdout model in full and predict skips."""
    run_retraining(
        spark, _inputs(args), args.source, args.output, single_file=args.single_file
    )


def order(spark: SparkSession, args: Namespace) -> None:
    """Write both logs sorted by listener and time or by id, with positions in both orderings."""
    plays = add_global_positions(_inputs(args).plays(spark))
    by_time = args.history_order == "time"
    write_table(
        order_events(plays) if by_time else plays.orderBy("id_position"), args.output
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert delivered training files into the stored training log."""
    log = TrainingLog(spark, args.output)
    if args.start_from:
        log.start_from(read_event_log(spark, args.start_from))
    log.merge(read_lines(spark, args.source))
    if args.export:
        write_table(log.read(), args.export)


def update_history(spark: SparkSession, args: Namespace) -> None:
    """Add a log's plays to the stored order, gap and session features."""
    tag_plays = as_test_plays if args.test_plays else as_training_plays
    store = HistoryStore(spark, args.output)
    store.add(tag_plays(parse_times(read_event_log(spark, args.source))))
    if args.export:
        write_table(store.read(), args.export)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep plays, sessions, listener states or category counts current."""
    _run_streaming_job(_STREAMING_JOBS[args.job](spark, args.output), args)


def stream_encode(spark: SparkSession, args: Namespace) -> None:
    """Encode plays as they arrive, with lookups fitted on the first start."""
    job = EncodingJob(spark, args.output)
    job.fit_once(
        read_event_log(spark, args.train), read_optional_table(spark, args.tracks)
    )
    _run_streaming_job(job, args)


def stream_score(spark: SparkSession, args: Namespace) -> None:
    """Score plays as they arrive, with a model fitted on the first start."""
    job = ScoringJob(spark, args.output)
    job.fit_once(read_event_log(spark, args.train), dict(args.set))
    _run_streaming_job(job, args)


def _run_streaming_job(job: StreamingJob, args: Namespace) -> None:
    job.start(read_stream(job.spark, args.source), args.every).awaitTermination()
    if args.export:
        write_table(job.result(), args.export)


def _inputs(args: Namespace) -> Inputs:
    side_table_paths = (vars(args).get(name) for name in ("tracks", "artists", "audio"))
    return Inputs(args.train, args.test, *side_table_paths, multiline=args.multiline)


def _load_plays_and_side_tables(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, SideTables]:
    inputs = _inputs(args)
    return inputs.plays(spark), inputs.sides(spark)


def _build_feature_table(spark: SparkSession, args: Namespace) -> FeatureTable:
    plays, side_tables = _load_plays_and_side_tables(spark, args)
    return build_features(
        plays, RECIPES[args.recipe].features, side_tables, args.history_order
    )


def _resolve_recipe(args: Namespace) -> Recipe:
    return RECIPES[args.recipe].tuned(dict(args.set), history_order=args.history_order)


def _setting(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


_OPTIONS = {
    "job": {"choices": _STREAMING_JOBS},
    "--train": {
        "required": True,
        "help": "training log: Parquet, .txt, .tsv or table:NAME",
    },
    "--test": {"required": True, "help": "log of the plays to score"},
    "--multiline": {
        "action": "store_true",
        "help": "quoted fields of text logs hold line breaks",
    },
    "--tracks": {"help": "optional track table: .csv, .txt, .parquet or .pq"},
    "--artists": {"help": "optional artist table"},
    "--audio": {"help": "optional audio table"},
    "--source": {"required": True, "help": "where the new files are"},
    "--start-from": {"help": "log that the stored log starts from, if it is new"},
    "--output": {"required": True, "help": "folder for the results"},
    "--export": {"help": "also write the resulting table here, as plain Parquet"},
    "--model": {"required": True, "help": "folder of the saved model"},
    "--recipe": {"choices": RECIPES, "default": "compact"},
    "--kind": {"choices": MODEL_KINDS, "default": "boosting"},
    "--history-order": {"choices": HISTORY_ORDERS, "default": "time"},
    "--set": {
        "type": _setting,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "override a model setting, such as rounds=100",
    },
    "--seeds": {
        "type": int,
        "nargs": "+",
        "default": (),
        "help": "average over these seeds",
    },
    "--max-folds": {"type": int, "help": "stop after fitting this many folds"},
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
    "--single-file": {
        "action": "store_true",
        "help": "write the predictions as one part",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on invalid input instead of reporting",
    },
    "--test-plays": {"action": "store_true", "help": "the source holds test plays"},
}
_LOG_OPTIONS = "--train --test --multiline"
_FEATURE_OPTIONS = f"{_LOG_OPTIONS} --tracks --artists --audio --recipe --history-order"
_STORAGE_OPTIONS = "--source --output --export"
_COMMAND_OPTIONS = {
    check: f"{_LOG_OPTIONS} --strict",
    features: f"{_FEATURE_OPTIONS} --output",
    drift: f"{_FEATURE_OPTIONS} --output",
    baseline: f"{_LOG_OPTIONS} --output --set --single-file",
    holdout: f"{_LOG_OPTIONS} --output --kind --set --single-file",
    cross_validate: f"{_FEATURE_OPTIONS} --output --set --seeds --single-file",
    resume: f"{_FEATURE_OPTIONS} --output --set --max-folds --single-file",
    train: f"{_FEATURE_OPTIONS} --model --set --seeds",
    score: f"{_LOG_OPTIONS} --tracks --artists --audio --model --output --single-file",
    learning_curve: f"{_FEATURE_OPTIONS} --output --model --set",
    compare_features: f"{_FEATURE_OPTIONS} --output --set",
    compare_settings: f"{_FEATURE_OPTIONS} --output --set",
    backtest: f"{_FEATURE_OPTIONS} --output --set",
    load: "--source --output --strict",
    retrain: f"{_LOG_OPTIONS} --source --output --single-file",
    order: f"{_LOG_OPTIONS} --history-order --output",
    merge: f"{_STORAGE_OPTIONS} --start-from",
    update_history: f"{_STORAGE_OPTIONS} --test-plays",
    stream: f"job {_STORAGE_OPTIONS} --every",
    stream_encode: f"--train --tracks {_STORAGE_OPTIONS} --every",
    stream_score: f"--train --set {_STORAGE_OPTIONS} --every",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="skipcast", description="Predict skips from play logs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMAND_OPTIONS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand, logging its reports."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("skipcast").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with discarding_staged(spark):
        args.command(spark, args)
