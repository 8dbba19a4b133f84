"""Experiment tracking for a workspace: training runs, their artifacts and the metric log."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrate.functions.addresses import MODEL_FOLDER_PREFIX, RUN_URI_SCHEME
from nightrate.ml.price_model import PriceModel
from nightrate.schema import METRIC_LOG_SCHEMA, RUN_RECORDS_SCHEMA
from nightrate.session import records_to_df, run_concurrently
from nightrate.settings import ForestSettings
from nightrate.sources.files import write_files
from nightrate.storage.files import Folder
from nightrate.storage.workspace import Workspace


def new_run_id() -> str:
    """Generate a random run ID of 32 hexadecimal digits."""
    return uuid.uuid4().hex


@dataclass(frozen=True)
class Provenance:
    """A run's invocation parameters and input lineage, for the pipeline stages it ran through."""

    steps: str | None = None
    # The requested tag and the exact version it resolved to.
    input_tag: str | None = None
    input_version: str | None = None
    stratify_by: str | None = None
    handoff_json: str | None = None


@dataclass(frozen=True)
class Run:
    """A single model training run."""

    model_name: str
    forest: ForestSettings
    run_id: str = field(default_factory=new_run_id)
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    provenance: Provenance = Provenance()

    @property
    def model_folder(self) -> str:
        """The name of the folder where the run saves its model."""
        return f"{MODEL_FOLDER_PREFIX}{self.started_at:%Y%m%d_%H%M%S}"


class RunStore:
    """Stores runs and metrics as tables so `operators.runs` can analyse them like any run history."""

    def __init__(self, workspace: Workspace) -> None:
        self.workspace = workspace
        self.spark = workspace.spark
        self._runs = workspace.log("training_runs")
        self._metrics = workspace.log("run_metrics")

    def runs(self) -> DataFrame:
        """Return one row per finished run."""
        return self._runs.read(RUN_RECORDS_SCHEMA)

    def metrics(self) -> DataFrame:
        """Return the full metric history."""
        return self._metrics.read(METRIC_LOG_SCHEMA)

    def has_finished(self, run_id: str) -> bool:
        """Return whether the run is recorded, which implies that all its artifacts are saved."""
        return any(part.details["run_id"] == run_id for part in self._runs.parts())

    def save_model(
        self, run: Run, model: PriceModel, example_df: DataFrame | None = None
    ) -> None:
        """Save a run's model with its settings, feature importances and optional input example."""
        path = self._model_path(run)
        reports = {"importances": model.importances(self.spark).coalesce(1)}
        if example_df is not None:
            reports["input_example"] = example_df
        run_concurrently(
            self.spark,
            partial(model.save, path),
            *(
                partial(write_files, df, f"{path}/{name}", "json")
                for name, df in reports.items()
            ),
        )
        metadata = {"run_id": run.run_id, "rf_config": run.forest.as_rf_config()}
        Folder(self.spark, path).create_json("run.json", metadata)

    def finish(
        self, run: Run, metrics: Mapping[str, float | None] | None = None
    ) -> None:
        """Log a run's metrics and record it as finished, with its model artifact path if any."""
        if metrics:
            self.log_metrics(run.run_id, run.model_name, metrics)
        has_model = "run.json" in Folder(self.spark, self._model_path(run)).names()
        record = {
            "run_id": run.run_id,
            "model_name": run.model_name,
            "started_at": run.started_at,
            "run_status": "FINISHED",
            "rf_config": json.dumps(run.forest.as_rf_config()),
            "artifact_paths": [run.model_folder] if has_model else [],
            **asdict(run.provenance),
        }
        self._runs.append(
            records_to_df(self.spark, [record], RUN_RECORDS_SCHEMA), run_id=run.run_id
        )

    def load_model(self, source_uri: str) -> PriceModel:
        """Load the model at a URI of the form `runs:/RUN/FOLDER`."""
        return PriceModel.load(
            self.workspace.path("runs", source_uri.removeprefix(RUN_URI_SCHEME))
        )

    def log_metrics(
        self,
        run_id: str,
        model_name: str,
        metrics: Mapping[str, float | None],
        requested_version: str | None = None,
    ) -> None:
        """Append one run's metrics, skipping those whose value is None."""
        common_fields = {
            "run_id": run_id,
            "logged_at": datetime.now(UTC),
            "model_name": model_name,
            "requested_version": requested_version,
        }
        entries = (
            {**common_fields, "metric_name": name, "metric_value": value}
            for name, value in metrics.items()
            if value is not None
        )
        self._metrics.append(
            records_to_df(self.spark, entries, METRIC_LOG_SCHEMA).coalesce(1)
        )

    def log_version_metrics(
        self, metrics_df: DataFrame, metric_names: Sequence[str]
    ) -> None:
        """Append new or changed metrics for multiple model versions.

        Each version is logged under a run ID derived from its model name and version number. Values
        are compared with a tolerance because floating-point sums vary slightly between jobs.
        """
        version = F.col("model_version").cast("string")
        id_cols = [
            F.md5(F.concat_ws("/", "model_name", version)).alias("run_id"),
            "model_name",
            version.alias("requested_version"),
        ]
        entries_df = metrics_df.unpivot(
            id_cols, list(metric_names), "metric_name", "metric_value"
        )
        latest_df = (
            self.metrics()
            .groupBy("run_id", "metric_name")
            .agg(F.max_by("metric_value", "logged_at").alias("logged"))
        )
        value = F.col("metric_value")
        previous = F.col("logged")
        is_unchanged = (value == previous) | (
            F.abs(value - previous) <= 1e-9 * F.greatest(F.abs(previous), F.lit(1))
        )
        changed_df = entries_df.join(
            latest_df, ["run_id", "metric_name"], "left"
        ).filter(value.isNotNull() & (previous.isNull() | ~is_unchanged))
        timestamped_df = changed_df.withColumn("logged_at", F.current_timestamp())
        self._metrics.append(timestamped_df.select(*METRIC_LOG_SCHEMA.names))

    def _model_path(self, run: Run) -> str:
        return self.workspace.path("runs", run.run_id, run.model_folder)
