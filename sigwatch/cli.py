"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from sigwatch.functions.scores import FIXED_THRESHOLD
from sigwatch.jobs import corrections
from sigwatch.jobs.deliveries import engineer_delivery, ingest_delivery, score_delivery
from sigwatch.jobs.features import engineer_files
from sigwatch.jobs.scoring import score
from sigwatch.jobs.submission import make_submission
from sigwatch.jobs.training import Effort, train
from sigwatch.jobs.updating import update_detectors
from sigwatch.model.boosting import Budget
from sigwatch.model.registry import ModelRegistry
from sigwatch.plans.catalogue import all_queries
from sigwatch.schema import MissingColumnsError
from sigwatch.session import build_session
from sigwatch.sources.datasets import (
    FORMATS,
    read_as_logged,
    read_dataset,
    write_dataset,
)
from sigwatch.sources.deliveries import read_lines
from sigwatch.sources.scratch import scratch_scope
from sigwatch.streaming import detectors, features, signals
from sigwatch.streaming.arrivals import (
    FILES_PER_BATCH,
    observation_stream,
    score_stream,
)

# Streaming job name -> (start function, inputs passed before the output directory).
_LIVE_JOBS = {
    "clean": (features.start_cleaning, ["observations"]),
    "steps": (features.start_step_features, ["observations"]),
    "score": (features.start_scoring, ["observations", "detector"]),
    "baselines": (signals.start_satellite_baselines, ["observations"]),
    "health": (signals.start_signal_health, ["observations"]),
    "power-alerts": (signals.start_power_alerts, ["observations", "history"]),
    "incidents": (detectors.start_alert_incidents, ["scores"]),
    "quality": (detectors.start_detector_quality, ["scores", "labelled"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job and clean up its intermediate tables."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sigwatch").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        with scratch_scope(spark):
            args.run(spark, args)
    except (MissingColumnsError, FileNotFoundError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _run_features(spark: SparkSession, args: Namespace) -> None:
    """Compute features for the labelled and unlabelled logs independently."""
    inputs = {
        split: path
        for split, path in (("train", args.train), ("test", args.test))
        if path
    }
    engineer_files(spark, inputs, args.out, args.format, args.multiline)


def _run_train(spark: SparkSession, args: Namespace) -> None:
    """Tune, fit and save a detector from a labelled feature table."""
    train(spark, args.features, args.out, _build_tuning_config(args))


def _run_score(spark: SparkSession, args: Namespace) -> None:
    """Score a feature table with a saved detector and write the submission."""
    score(spark, args.features, args.detector, args.out, args.threshold)


def _run_submit(spark: SparkSession, args: Namespace) -> None:
    """Build the submission from the raw train and test logs, skipping completed stages."""
    make_submission(
        spark,
        args.train,
        args.test,
        args.out,
        _build_tuning_config(args),
        args.threshold,
        args.format,
        args.multiline,
    )


def _run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest CSV files with varying schemas into one typed table, or compute features per file."""
    (engineer_delivery if args.engineer else ingest_delivery)(
        read_lines(spark, args.files), args.out
    )


def _run_label(spark: SparkSession, args: Namespace) -> None:
    """Write one submission per delivered CSV file and saved detector, without training."""
    score_delivery(
        read_lines(spark, args.files),
        ModelRegistry.load(spark, args.detectors),
        args.out,
    )


def _run_update(spark: SparkSession, args: Namespace) -> None:
    """Continue training saved detectors on a labelled feature table and save a new version."""
    budget = Budget(args.max_trees, args.patience, args.bins)
    update_detectors(
        ModelRegistry.load(spark, args.detectors),
        read_dataset(spark, args.features),
        args.out,
        budget,
    )


def _run_store(spark: SparkSession, args: Namespace) -> None:
    """Create a log table that accepts corrections, and optionally its feature store."""
    corrections.store_log(
        read_as_logged(spark, args.source, multiline=args.multiline), args.log
    )
    if args.features:
        corrections.store_features(spark, args.log, args.features)


def _run_correct(spark: SparkSession, args: Namespace) -> None:
    """Merge updates into a log table, and optionally refresh its feature store."""
    updates = read_as_logged(
        spark, args.updates, ["row_id", "update_id"], args.multiline
    )
    if args.features:
        corrections.refresh(updates, args.log, args.features)
    else:
        corrections.merge_updates(updates, args.log)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a query on a directory of tables, and show or save its result."""
    options = {"effort": _build_tuning_config(args)} if "trials" in args else {}
    if "max_trees" in args:
        options["budget"] = Budget(args.max_trees, args.patience, args.bins)
    result = all_queries()[args.name](spark, args.data, **options)
    if args.out:
        write_dataset(result, args.out)
    else:
        result.show(truncate=False)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on incoming Parquet files."""
    readers = {
        "observations": lambda path: observation_stream(
            spark, path, args.files_per_batch
        ),
        "labelled": lambda path: observation_stream(
            spark, path, args.files_per_batch, labelled=True
        ),
        "scores": lambda path: score_stream(spark, path, args.files_per_batch),
        "history": lambda path: read_dataset(spark, path),
        "detector": str,
    }
    start_query, inputs = _LIVE_JOBS[args.job]
    start_query(
        *(readers[name](getattr(args, name)) for name in inputs),
        args.out,
        args.interval,
    ).awaitTermination()


def _build_tuning_config(args: Namespace) -> Effort:
    defaults = Effort()
    trial_budget = replace(
        defaults.trial, max_trees=args.trial_trees, max_bins=args.bins
    )
    return Effort(
        args.trials,
        trial_budget,
        replace(defaults.final, max_trees=args.final_trees, max_bins=args.bins),
    )


def _parse_threshold(text: str) -> float | None:
    if text != "tuned" and not 0 <= float(text) <= 1:
        raise ArgumentTypeError("must be 'tuned' or lie between 0 and 1")
    return None if text == "tuned" else float(text)


def _get_help_text(func: Callable) -> str:
    return func.__doc__.splitlines()[0].replace("%", "%%")


def _add_tuning_flags(parser: ArgumentParser) -> None:
    defaults = Effort()
    parser.add_argument("--trials", type=int, default=defaults.n_trials)
    parser.add_argument("--trial-trees", type=int, default=defaults.trial.max_trees)
    parser.add_argument("--final-trees", type=int, default=defaults.final.max_trees)
    parser.add_argument(
        "--bins",
        type=int,
        default=defaults.trial.max_bins,
        help="histogram bins per input",
    )


def _add_budget_flags(parser: ArgumentParser) -> None:
    defaults = Budget()
    parser.add_argument("--max-trees", type=int, default=defaults.max_trees)
    parser.add_argument(
        "--patience",
        type=int,
        default=defaults.patience,
        help="trees without a lower validation loss",
    )
    parser.add_argument(
        "--bins", type=int, default=defaults.max_bins, help="histogram bins per input"
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="sigwatch",
        description="Find counterfeit signals in navigation receiver logs.",
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *path_flags: str) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=_get_help_text(handler), description=_get_help_text(handler)
        )
        command_parser.set_defaults(run=handler)
        for flag in path_flags:
            command_parser.add_argument(f"--{flag}", required=True, metavar="PATH")
        return command_parser

    features_parser = add_command("features", _run_features, "out")
    features_parser.add_argument("--train", metavar="PATH")
    features_parser.add_argument("--test", metavar="PATH")
    train_parser = add_command("train", _run_train, "features", "out")
    score_parser = add_command("score", _run_score, "features", "detector", "out")
    submit_parser = add_command("submit", _run_submit, "train", "test", "out")
    for subparser in (features_parser, submit_parser):
        subparser.add_argument(
            "--format", choices=FORMATS, default="csv", help="of the feature tables"
        )
    for subparser in (train_parser, submit_parser):
        _add_tuning_flags(subparser)
    for subparser in (score_parser, submit_parser):
        subparser.add_argument(
            "--threshold",
            type=_parse_threshold,
            default=FIXED_THRESHOLD,
            help="a number, or 'tuned'",
        )

    add_command("ingest", _run_ingest, "files", "out").add_argument(
        "--engineer", action="store_true"
    )
    add_command("label", _run_label, "files", "detectors", "out")
    _add_budget_flags(
        add_command("update", _run_update, "features", "detectors", "out")
    )
    store_parser = add_command("store", _run_store, "source", "log")
    correct_parser = add_command("correct", _run_correct, "updates", "log")
    for subparser in (store_parser, correct_parser):
        subparser.add_argument("--features", metavar="PATH")
    for subparser in (features_parser, submit_parser, store_parser, correct_parser):
        subparser.add_argument(
            "--multiline",
            action="store_true",
            help="CSV fields may hold line breaks; one task per file",
        )

    query_subparsers = add_command("query", _run_query).add_subparsers(
        dest="name", required=True, metavar="name"
    )
    for name, query_func in all_queries().items():
        query_parser = query_subparsers.add_parser(
            name, help=_get_help_text(query_func)
        )
        query_parser.add_argument("--data", required=True, metavar="PATH")
        query_parser.add_argument("--out", metavar="PATH")
        for parameter, add_flags in (
            ("budget", _add_budget_flags),
            ("effort", _add_tuning_flags),
        ):
            if parameter in inspect.signature(query_func).parameters:
                add_flags(query_parser)

    job_subparsers = add_command("stream", _run_stream).add_subparsers(
        dest="job", required=True, metavar="job"
    )
    for name, (start_query, inputs) in _LIVE_JOBS.items():
        job_parser = job_subparsers.add_parser(name, help=_get_help_text(start_query))
        for flag in (*inputs, "out"):
            job_parser.add_argument(f"--{flag}", required=True, metavar="PATH")
        job_parser.add_argument(
            "--interval",
            help="such as '30 seconds'; without it, stop once the arrived files are done",
        )
        job_parser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    return parser
