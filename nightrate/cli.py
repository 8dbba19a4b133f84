"""Clean and validate listings, and train, release and apply nightly-price models.

The exit code is 0 on success, 1 when the data checks or the release gate fail, and 2 when an
argument is invalid or an input is missing. `gate-file` also returns 3 for a file without
predictions and 4 for an unknown file format.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from nightrate.jobs.index import discover_jobs
from nightrate.ml.registry import ModelRegistry
from nightrate.operators.checks import (
    all_passed,
    build_check_report,
    compute_check_metrics,
)
from nightrate.operators.registry import ALL_STAGES
from nightrate.plans.releasing import run_model_gate, run_prediction_file_gate
from nightrate.plans.stages import RunFailed, run_stages, summarize_stages
from nightrate.session import build_session
from nightrate.settings import STAGES, ForestSettings, Settings
from nightrate.sources.files import FORMATS, read_listings, write_files
from nightrate.storage.scratch import materialize
from nightrate.storage.workspace import Workspace

SUCCEEDED, REJECTED, UNUSABLE = 0, 1, 2

_LAUNCH_CONF = {
    # Spark's default heap is too small for a forest of the default size. Under spark-submit the
    # JVM is already running, so it keeps the heap size it was launched with.
    "spark.driver.memory": "4g",
    "spark.ui.showConsoleProgress": "false",
}

type _Command = Callable[[SparkSession, argparse.Namespace], int]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        return _list_jobs()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("nightrate").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        conf=_LAUNCH_CONF | dict(args.spark)
    )
    try:
        return args.command(spark, args)
    except (FileNotFoundError, LookupError, ValueError) as error:
        print(f"nightrate: {error}", file=sys.stderr)
        return UNUSABLE


def _run_pipeline_command(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run pipeline stages in order, from raw snapshot to model registration and release gate."""
    source = read_listings(spark, args.source) if args.source else None
    stop_words = args.stop_words.read_text("utf-8").split() if args.stop_words else None
    workspace = Workspace(spark, args.work_dir)
    try:
        results = run_stages(
            workspace, args.steps, source, _settings(args), stop_words=stop_words
        )
        exit_code = SUCCEEDED
    except RunFailed as error:
        print(f"nightrate: {error}", file=sys.stderr)
        results, exit_code = error.results, REJECTED
    summarize_stages(spark, results).show(truncate=False)
    return exit_code


def _check_command(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the six data quality checks on a listings dataset against a baseline."""
    settings = _settings(args)
    data = read_listings(spark, args.data)
    baseline = read_listings(spark, args.baseline)
    metrics = materialize(
        compute_check_metrics(data, baseline, settings.cleaning, settings.checks)
    )
    build_check_report(metrics, settings.checks).show(truncate=False)
    return SUCCEEDED if all_passed(metrics) else REJECTED


def _predict_command(spark: SparkSession, args: argparse.Namespace) -> int:
    """Score listings with a registered model and write each id with its predicted price."""
    model = ModelRegistry(Workspace(spark, args.work_dir)).load(args.model).model
    predictions = model.score(read_listings(spark, args.data))
    write_files(
        predictions.select("id", "status", "prediction"), args.output, args.format
    )
    return SUCCEEDED


def _gate_command(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the release gate for a registered model on the given listings."""
    registry = ModelRegistry(Workspace(spark, args.work_dir))
    test_df = read_listings(spark, args.data)
    report = run_model_gate(
        registry, args.model, test_df, _settings(args).gate, args.target
    )
    print(json.dumps(report.asDict()))
    return SUCCEEDED if report["passed"] else REJECTED


def _gate_file_command(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the release gate on an external system's predictions for the rows of a CSV file."""
    thresholds = _settings(args).gate
    result = run_prediction_file_gate(
        spark, args.data, args.predictions, args.target, thresholds
    )
    print(json.dumps(result.asDict()))
    return result["exit_code"]


def _promote_command(spark: SparkSession, args: argparse.Namespace) -> int:
    """Transition a model version to another registry stage."""
    ModelRegistry(Workspace(spark, args.work_dir)).transition(
        args.name,
        args.version,
        args.stage,
        args.archive_existing,
        args.alias,
        args.description,
    )
    return SUCCEEDED


def _export_command(spark: SparkSession, args: argparse.Namespace) -> int:
    """Export a stored dataset version from the workspace."""
    write_files(
        Workspace(spark, args.work_dir).read(args.tag), args.output, args.format
    )
    return SUCCEEDED


def _job_command(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a built-in job on a directory of tables, and show or write its result."""
    job = discover_jobs().get(args.name)
    if job is None:
        raise LookupError(f"there is no job {args.name!r}; `nightrate jobs` lists them")
    job_params = inspect.signature(job).parameters
    options = dict(args.option)
    if args.work_dir:
        options["work_dir"] = args.work_dir
    if args.config or args.rf_config or args.set:
        job_defaults = (
            job_params["settings"].default if "settings" in job_params else Settings()
        )
        options["settings"] = _settings(args, job_defaults)
    if unknown_options := options.keys() - job_params.keys():
        raise ValueError(
            f"{args.name} doesn't take {', '.join(sorted(unknown_options))}"
        )
    result = job(spark, args.data_dir, **options)
    if args.output:
        write_files(result, args.output, args.format)
    else:
        result.show()
    return SUCCEEDED


def _list_jobs() -> int:
    for name, job in discover_jobs().items():
        print(f"{name:27}{inspect.getdoc(job).splitlines()[0]}")
    return SUCCEEDED


def _settings(args: argparse.Namespace, defaults: Settings = Settings()) -> Settings:
    """Resolve settings in increasing precedence: defaults, `--config`, `--rf-config`, `--set`."""
    settings = (
        defaults.with_toml(args.config.read_text("utf-8")) if args.config else defaults
    )
    if args.rf_config:
        forest = ForestSettings.from_rf_config(
            json.loads(args.rf_config.read_text("utf-8"))
        )
        settings = replace(settings, forest=forest)
    return settings.override(dict(args.set))


def _parse_assignment(text: str) -> tuple[str, Any]:
    """Parse `NAME=VALUE`, decoding the value as JSON and falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    assignments = {
        "type": _parse_assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    settings, work, data, model, output, target = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    settings.add_argument("--config", type=Path, help="a TOML file of settings")
    settings.add_argument(
        "--rf-config", type=Path, help="a JSON file with n_estimators and so on"
    )
    settings.add_argument(
        "--set", **assignments, help="one setting, such as cleaning.min_price=50"
    )
    work.add_argument(
        "--work-dir", required=True, help="holds datasets, models and the registry"
    )
    data.add_argument(
        "--data", required=True, help="a CSV file or folder, or a *.parquet table"
    )
    model.add_argument(
        "--model", required=True, help="an address such as models:/NAME/Production"
    )
    output.add_argument(
        "--output", required=True, help="a folder that doesn't exist yet"
    )
    output.add_argument("--format", choices=FORMATS, default="csv")
    target.add_argument(
        "--target", default="price", help="the column with the true values"
    )

    parser = argparse.ArgumentParser("nightrate", description=__doc__)
    parser.add_argument("--spark", **assignments, help="a setting of the Spark session")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: _Command, *parents: argparse.ArgumentParser):
        summary = command.__doc__
        subparser = commands.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        return subparser

    run = add_command("run", _run_pipeline_command, work, settings)
    run.add_argument(
        "--source", help="the raw snapshot: a CSV file or folder, or *.parquet"
    )
    run.add_argument(
        "--steps", default="all", help=f"all (the first six) or of {','.join(STAGES)}"
    )
    run.add_argument(
        "--stop-words", type=Path, help="a text file of words to leave out of titles"
    )

    add_command("check", _check_command, data, settings).add_argument(
        "--baseline", required=True
    )

    add_command("predict", _predict_command, work, model, data, output)

    add_command("export", _export_command, work, output).add_argument(
        "tag", help="such as clean or clean:v3"
    )

    add_command("gate", _gate_command, work, model, data, target, settings)

    gate_file = add_command("gate-file", _gate_file_command, target, settings)
    gate_file.add_argument(
        "--data", required=True, help="the CSV file that was handed out"
    )
    gate_file.add_argument(
        "--predictions", required=True, help="the JSON or CSV file returned"
    )

    promote = add_command("promote", _promote_command, work)
    promote.add_argument("name")
    promote.add_argument("version", type=int)
    promote.add_argument("stage", choices=ALL_STAGES)
    promote.add_argument(
        "--archive-existing", action="store_true", help="clear the stage first"
    )
    promote.add_argument("--alias", help="a name that models:/NAME@ALIAS will lead to")
    promote.add_argument("--description", help="why the version was moved")

    job = add_command("job", _job_command, settings)
    job.add_argument("name")
    job.add_argument(
        "--data-dir", required=True, help="holds the input tables as NAME.parquet"
    )
    job.add_argument(
        "--work-dir", help="for jobs that store something; give it again to resume"
    )
    job.add_argument(
        "--option", **assignments, help="one of the job's own keyword arguments"
    )
    job.add_argument("--output", help="a folder that doesn't exist yet")
    job.add_argument("--format", choices=FORMATS, default="parquet")

    commands.add_parser("jobs", help="List the ready-made jobs.").set_defaults(
        command=None
    )
    return parser
