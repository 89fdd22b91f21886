"""Command-line interface with one subcommand per job. The exit code is 0 on success and 1 on failure."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from wakeline.errors import InputError
from wakeline.forest.training import ForestSettings
from wakeline.operators.deviation_rules import Z_SCORE_THRESHOLD
from wakeline.operators.evaluation import (
    build_day_labels,
    evaluate_flags,
    tune_threshold,
)
from wakeline.operators.features import feature_vectors
from wakeline.plans import detection, etl
from wakeline.plans.end_to_end import run_detection
from wakeline.plans.exploration import run_grain_comparison
from wakeline.plans.layout import AGGREGATED, MONTHLY_SCORES, VESSEL_DAYS
from wakeline.plans.monitoring import update_quality_history
from wakeline.plans.retraining import run_monthly_retraining
from wakeline.plans.training import get_model_registry, open_vessel_days, run_training
from wakeline.plans.tuning import run_tuning
from wakeline.queries.catalog import all_queries
from wakeline.session import get_session
from wakeline.sources.export import publish_export
from wakeline.sources.publishing import publish_table
from wakeline.sources.scratch import materialise
from wakeline.sources.storage import join_path
from wakeline.sources.tables import read_parquet
from wakeline.streaming.jobs import STREAM_JOBS, StreamJobConfig
from wakeline.streaming.running import await_all

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], None]

_DEFAULTS = ForestSettings()
_ARGUMENTS = {
    "input": {"help": "a CSV file, a folder of them, or a path ending in .parquet"},
    "uploads": {"help": "a CSV file or a folder of them"},
    "output": {"help": "the folder to write"},
    "base": {"help": "the deployment's base folder"},
    "labels": {
        "help": "Parquet table of analysts' verdicts: mmsi, track_day, is_anomaly"
    },
    "tables": {"help": "the folder that holds the input tables"},
    "inbox": {"help": "the folder to watch"},
    "job": {"choices": list(STREAM_JOBS)},
    "name": {
        "choices": list(all_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--single-file": {
        "action": "store_true",
        "help": "write one plain CSV file instead of parts (small fleets only)",
    },
    "--grid-size": {
        "type": float,
        "default": 1.0,
        "help": "cell size in degrees (default %(default)s)",
    },
    "--sample-size": {
        "type": int,
        "help": "work on a uniform sample of this many reports instead of all",
    },
    "--trees": {
        "type": int,
        "default": _DEFAULTS.num_trees,
        "help": "default %(default)s",
    },
    "--samples-per-tree": {
        "type": int,
        "default": _DEFAULTS.num_samples_per_tree,
        "help": "default %(default)s",
    },
    "--seed": {"type": int, "default": _DEFAULTS.seed, "help": "default %(default)s"},
    "--standardise": {
        "action": "store_true",
        "help": "put all features on one scale first",
    },
    "--k": {
        "type": float,
        "default": Z_SCORE_THRESHOLD,
        "help": "flag scores this many deviations above the mean",
    },
    "--table": {
        "help": "read the vessel-days that rollup or merge-vessel-days keeps there, instead of the export"
    },
    "--labels": {
        "help": "measure the model against these verdicts and keep the metrics in its record"
    },
    "--deploy": {"action": "store_true", "help": "make the best model the current one"},
    "--base": {"help": "the deployment whose current model is used"},
    "--archive": {"help": "the archived reports that the job starts from"},
    "--interval": {
        "help": "keep running with this trigger, such as '1 minute'; otherwise take what has landed"
    },
    "--batch-bytes": {
        "type": int,
        "help": "take a backlog in batches of about this many bytes, oldest file first",
    },
    "--output": {
        "help": "write the result there as Parquet instead of printing its first rows"
    },
}
_FOREST = ("--trees", "--samples-per-tree", "--seed")


def _run_etl(spark: SparkSession, options: argparse.Namespace) -> None:
    """Roll raw CSV files up per vessel and day, and publish the export with its manifest."""
    etl.run_vessel_day_etl(spark, options.uploads, options.output, options.single_file)


def _run_recover(spark: SparkSession, options: argparse.Namespace) -> None:
    """Save the reports of files that were rejected for their layout, as Parquet."""
    log.info(
        "recovered %d reports",
        etl.run_recovery(spark, options.uploads, options.output).count(),
    )


def _run_explore(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compare the vessel, vessel-date and vessel-cell grains, and write a preview of each."""
    run_grain_comparison(
        spark, options.input, options.output, options.grid_size, options.sample_size
    ).show()


def _run_clean(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the processed position table."""
    etl.store_clean_positions(etl.load_reports(spark, options.input), options.base)


def _run_monitor(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring the daily quality history up to date, and print its latest alerts."""
    history = update_quality_history(
        etl.load_reports(spark, options.input), options.base
    )
    history.filter("volume_alert OR completeness_alert").orderBy(
        "day", ascending=False
    ).show()


def _run_rollup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Roll an archive up into the vessel-day table, and export that for training."""
    vessel_days, _ = etl.store_vessel_days(
        etl.load_reports(spark, options.input), join_path(options.base, VESSEL_DAYS)
    )
    publish_export(vessel_days, join_path(options.base, AGGREGATED))


def _run_train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train a forest on the export or a stored table, and make it the current model."""
    source = open_vessel_days(spark, options.base, options.table)
    labels = (
        build_day_labels(read_parquet(spark, options.labels))
        if options.labels
        else None
    )
    run_training(
        spark, options.base, _settings(options), options.standardise, source, labels
    )


def _run_score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score the export or a stored table with the current model, set its threshold and publish the anomalies."""
    vessel_days = (
        open_vessel_days(spark, options.base, options.table).rows
        if options.table
        else None
    )
    detection.run_scoring(spark, options.base, vessel_days)
    detection.run_flagging(spark, options.base, options.k, vessel_days)


def _run_detect(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run etl, train and score from raw/ in one go, carrying on after a stop."""
    run_detection(
        spark, options.base, _settings(options), options.standardise, options.k
    )


def _run_evaluate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Measure the published scores against analysts' verdicts, record that, and compare other thresholds."""
    flags = detection.read_flags(spark, options.base)
    labels = build_day_labels(read_parquet(spark, options.labels))
    metrics = materialise(evaluate_flags(flags, labels))
    get_model_registry(spark, options.base).record_metrics(metrics.first().asDict())
    metrics.show()
    tune_threshold(flags, labels).show()


def _run_tune(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compare forest settings against analysts' verdicts and save the best model."""
    registry = get_model_registry(spark, options.base)
    labels = build_day_labels(read_parquet(spark, options.labels))
    model_folder = registry.new_model_folder()
    source = open_vessel_days(spark, options.base, options.table)
    run_tuning(
        feature_vectors(source.rows), labels, model_folder, seed=options.seed
    ).show()
    log.info("the best model is in %s", model_folder)
    if options.deploy:
        registry.deploy(model_folder, input_data_source=source.data_path)


def _run_retrain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train the missing monthly models, and publish each day's score under the model of the month before."""
    source = open_vessel_days(spark, options.base, options.table)
    registry = get_model_registry(spark, options.base)
    scores = run_monthly_retraining(
        feature_vectors(source.rows),
        source.data_path,
        registry,
        _settings(options),
        options.k,
    )
    publish_table(scores, join_path(options.base, MONTHLY_SCORES))


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on a watched folder, resuming from its checkpoint."""
    config = StreamJobConfig(
        spark,
        options.inbox,
        options.output,
        options.interval,
        options.base,
        options.archive,
        options.batch_bytes,
    )
    await_all(STREAM_JOBS[options.job](config))


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one of the ready-made queries."""
    result = all_queries()[options.name](spark, options.tables)
    if options.output:
        publish_table(result, options.output)
    else:
        result.show()


_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "etl": (_run_etl, ["uploads", "output", "--single-file"]),
    "recover": (_run_recover, ["uploads", "output"]),
    "explore": (_run_explore, ["input", "output", "--grid-size", "--sample-size"]),
    "clean": (_run_clean, ["input", "base"]),
    "monitor": (_run_monitor, ["input", "base"]),
    "rollup": (_run_rollup, ["input", "base"]),
    "train": (_run_train, ["base", *_FOREST, "--standardise", "--table", "--labels"]),
    "score": (_run_score, ["base", "--k", "--table"]),
    "detect": (_run_detect, ["base", *_FOREST, "--standardise", "--k"]),
    "evaluate": (_run_evaluate, ["base", "labels"]),
    "tune": (_run_tune, ["base", "labels", "--seed", "--deploy", "--table"]),
    "retrain": (_run_retrain, ["base", *_FOREST, "--k", "--table"]),
    "stream": (
        _run_stream,
        [
            "job",
            "inbox",
            "output",
            "--base",
            "--archive",
            "--interval",
            "--batch-bytes",
        ],
    ),
    "query": (_run_query, ["name", "tables", "--output"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the subcommand given in ``argv``, log the outcome, and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wakeline").setLevel(logging.INFO)
    try:
        options.run(get_session(options.master), options)
    except InputError as error:
        log.error("%s failed: %s", options.command, error)
        return 1
    except Exception:
        log.exception("%s failed", options.command)
        return 1
    log.info("%s succeeded", options.command)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wakeline", description="Vessel-track analytics and anomaly detection."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or all local cores",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _settings(options: argparse.Namespace) -> ForestSettings:
    return ForestSettings(options.trees, options.samples_per_tree, options.seed)
