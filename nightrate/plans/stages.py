"""Main pipeline entry point: from a raw snapshot to a registered model and its gate result.

Stages share state only through the workspace, so each can be run on its own, run later, or rerun
with different settings. Each stage reads the versions specified in `Settings.inputs` (the latest by
default) and registers its outputs in the catalog as configured in `Settings.outputs`.

    download               source            -> dataset raw
    basic_cleaning         raw               -> dataset clean
    segregate              clean             -> datasets trainval and test
    data_check             clean, baseline   -> report data_check
    train_random_forest    trainval          -> a run with its model and metrics
    register_model         the latest run    -> a new model version, with its URI in the journal
    test_regression_model  that model, test  -> report gate
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from nightrate.ml.features import build_price_preprocessor
from nightrate.ml.registry import ModelRegistry, model_uri
from nightrate.ml.tracking import Provenance, Run
from nightrate.operators.checks import build_check_report, compute_check_metrics
from nightrate.operators.registry import STAGING
from nightrate.operators.splitting import hold_out_validation
from nightrate.operators.terms import StopWords
from nightrate.plans.cleaning import clean_version
from nightrate.plans.releasing import run_model_gate
from nightrate.plans.splitting import StagedSplit
from nightrate.plans.training import train_and_validate
from nightrate.session import records_to_df
from nightrate.settings import DEFAULT_STAGES, STAGES, Settings
from nightrate.storage.catalog import Catalog, DatasetVersion
from nightrate.storage.files import Folder
from nightrate.storage.scratch import scratch_scope
from nightrate.storage.workspace import Workspace

logger = logging.getLogger(__name__)

_SUMMARY_SCHEMA = (
    "stage string, stage_no int, ran boolean, call_no int, rows_in bigint, rows_out bigint, "
    "passed boolean, r2 double, mae double, model_uri string"
)


@dataclass(frozen=True)
class StageResult:
    """Result of one stage. `passed` is set only by the data check and release gate stages."""

    stage: str
    call_no: int
    rows_in: int | None = None
    rows_out: int | None = None
    passed: bool | None = None
    r2: float | None = None
    mae: float | None = None
    model_uri: str | None = None
    model_version: int | None = None


class RunFailed(Exception):
    """Raised when a data check or the release gate fails. `results` holds the results so far."""

    def __init__(self, message: str, results: list[StageResult]) -> None:
        super().__init__(message)
        self.results = results


def select_stages(steps: str) -> list[str]:
    """Parse `all` or a comma-separated list into stage names, in execution order."""
    requested = (
        DEFAULT_STAGES
        if steps == "all"
        else [name.strip() for name in steps.split(",")]
    )
    unknown = [name for name in requested if name not in STAGES]
    if unknown:
        raise ValueError(f"unknown stages {unknown}; choose from {', '.join(STAGES)}")
    return [stage for stage in STAGES if stage in requested]


def run_stages(
    workspace: Workspace,
    steps: str = "all",
    source: DataFrame | None = None,
    settings: Settings = Settings(),
    overrides: Mapping[str, Any] | None = None,
    stop_words: StopWords | None = None,
) -> list[StageResult]:
    """Run the selected stages in order. Raises `RunFailed` after a failed check or gate.

    `source` is the raw snapshot, required only by `download`. If `stop_words` is not given, titles
    are filtered with Spark's default English stop words.
    """
    selected_stages = select_stages(steps)
    runner = _StageRunner(
        workspace, steps, source, settings.override(overrides or {}), stop_words
    )
    journal = StageJournal(workspace)
    call_no = journal.last_call_no() + 1
    results: list[StageResult] = []
    for stage in selected_stages:
        if stage == "train_random_forest" and runner.checks_have_failed():
            raise RunFailed(
                "the cleaned data failed its checks; not training on it", results
            )
        with scratch_scope():
            outcome = getattr(runner, stage)()
        logger.info("%s: %s", stage, outcome)
        results.append(StageResult(stage, call_no, **outcome))
        journal.add(results[-1])
        if results[-1].passed is False:
            raise RunFailed(f"{stage} failed", results)
    return results


def summarize_stages(spark: SparkSession, results: Sequence[StageResult]) -> DataFrame:
    """Return one row for each of the seven stages, with its latest result if it has one."""
    latest = {result.stage: asdict(result) for result in results}
    rows = (
        {
            "stage": stage,
            "stage_no": stage_no,
            "ran": stage in latest,
            **latest.get(stage, {}),
        }
        for stage_no, stage in enumerate(STAGES, 1)
    )
    return records_to_df(spark, rows, _SUMMARY_SCHEMA)


class StageJournal:
    """Log of the stages completed in a workspace, across all pipeline invocations."""

    def __init__(self, workspace: Workspace) -> None:
        self._folder = Folder(workspace.spark, workspace.path("journal"))

    def entries(self) -> list[StageResult]:
        """Return all stage results, oldest first."""
        return list(self._newest_first())[::-1]

    def last_call_no(self) -> int:
        """Return the number of the last invocation that completed a stage, or 0 if there is none."""
        return next((entry.call_no for entry in self._newest_first()), 0)

    def add(self, result: StageResult) -> None:
        """Record the result of a completed stage."""
        self._folder.create_json(
            f"{len(self._folder.names()):08d}.json", asdict(result)
        )

    def last_registered(self, model_name: str) -> str | None:
        """Return the URI of the model's last version registered by `register_model`, if any."""
        for entry in self._newest_first():
            matches_model = entry.model_uri == model_uri(
                model_name, entry.model_version
            )
            if entry.stage == "register_model" and matches_model:
                return entry.model_uri
        return None

    def _newest_first(self) -> Iterator[StageResult]:
        return (
            StageResult(**self._folder.read_json(name))
            for name in self._folder.names()[::-1]
        )


class _StageRunner:
    """Implements each stage as a method that returns the fields of its `StageResult`."""

    def __init__(
        self,
        workspace: Workspace,
        steps: str,
        source: DataFrame | None,
        settings: Settings,
        stop_words: StopWords | None,
    ) -> None:
        self.workspace = workspace
        self.steps = steps
        self.source = source
        self.settings = settings
        self.stop_words = stop_words
        self.catalog = Catalog(workspace, settings.dataset_format)
        self.checks = workspace.report("data_check")
        self.registry = ModelRegistry(workspace)

    def download(self) -> dict[str, Any]:
        if self.source is None:
            raise ValueError("the download stage needs a source")
        n_rows = self.catalog.publish(
            self.settings.outputs.raw, self.source
        ).part.n_rows
        return {"rows_in": n_rows, "rows_out": n_rows}

    def basic_cleaning(self) -> dict[str, Any]:
        settings = self.settings
        cleaned_part = clean_version(
            self.catalog,
            settings.input_tag("raw"),
            settings.cleaning,
            settings.outputs.clean,
        ).part
        return {
            "rows_in": cleaned_part.details["rows_raw"],
            "rows_out": cleaned_part.n_rows,
        }

    def segregate(self) -> dict[str, Any]:
        staged_split = StagedSplit.of_version(
            self.catalog, self.settings.input_tag("clean"), self.settings
        )
        n_trainval, n_test = (version.part.n_rows for version in staged_split.publish())
        return {"rows_in": n_trainval + n_test, "rows_out": n_trainval}

    def data_check(self) -> dict[str, Any]:
        rules = self.settings.cleaning
        thresholds = self.settings.checks
        cleaned = self._input("clean")
        baseline = self._input("baseline")
        metrics_df = compute_check_metrics(
            cleaned.read(), baseline.read(), rules, thresholds
        )
        result = metrics_df.first().asDict()
        result_df = records_to_df(self.workspace.spark, [result], metrics_df.schema)
        report_df = build_check_report(result_df, thresholds)
        self.checks.publish(
            report_df, passed=result["passed"], data=cleaned.tag, baseline=baseline.tag
        )
        return {"rows_in": result["n_rows"], "passed": result["passed"]}

    def checks_have_failed(self) -> bool:
        """Return whether the parent of the trainval dataset failed its latest data check."""
        passed_by_tag = {
            part.details["data"]: part.details["passed"] for part in self.checks.parts()
        }
        return (
            passed_by_tag.get(self._input("trainval").part.details.get("parent_tag"))
            is False
        )

    def train_random_forest(self) -> dict[str, Any]:
        settings = self.settings
        stop_words = self.stop_words
        if stop_words is None:
            stop_words = StopWordsRemover.loadDefaultStopWords("english")
        trainval = self._input("trainval")
        previous_uri = StageJournal(self.workspace).last_registered(settings.model_name)
        provenance = Provenance(
            steps=self.steps,
            input_tag=settings.input_tag("trainval"),
            input_version=trainval.tag,
            stratify_by=settings.split.stratify_by or "none",
            handoff_json=previous_uri and json.dumps({"model_uri": previous_uri}),
        )
        val_metrics = train_and_validate(
            hold_out_validation(trainval.read(), settings.split),
            build_price_preprocessor(stop_words, settings.n_terms),
            Run(settings.model_name, settings.forest, provenance=provenance),
            self.registry.runs,
        ).validation
        return {
            "rows_in": trainval.part.n_rows,
            "rows_out": val_metrics["n_rows"],
            "r2": val_metrics["r2"],
            "mae": val_metrics["mae"],
        }

    def register_model(self) -> dict[str, Any]:
        version = self.registry.register(self.settings.model_name)
        return {
            "model_uri": model_uri(self.settings.model_name, version),
            "model_version": version,
        }

    def test_regression_model(self) -> dict[str, Any]:
        model_name = self.settings.model_name
        test = self._input("test")
        uri = StageJournal(self.workspace).last_registered(model_name) or model_uri(
            model_name, STAGING
        )
        report = run_model_gate(
            self.registry, uri, test.read(), self.settings.gate, test_tag=test.tag
        )
        gate_result = {
            field: report[field] for field in ("passed", "r2", "mae", "model_version")
        }
        return {"rows_in": report["n_rows"], "model_uri": uri, **gate_result}

    def _input(self, role: str) -> DatasetVersion:
        return self.catalog.resolve(self.settings.input_tag(role))
