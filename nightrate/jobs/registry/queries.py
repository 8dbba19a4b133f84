"""Jobs that operate on run, model version and dataset version metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.functions.numbers import is_true
from nightrate.ml.registry import ModelRegistry
from nightrate.operators.catalog import resolve_tags, trace_lineage, trace_model_lineage
from nightrate.operators.gate import build_gate_records, gate_verdict
from nightrate.operators.metrics import METRIC_NAMES
from nightrate.operators.registry import (
    PRODUCTION,
    STAGING,
    UNSTAGED,
    get_passing_candidates,
    resolve_model_uris,
    with_gate_model_uri,
)
from nightrate.operators.runs import get_best_runs, get_latest_metrics, flatten_settings
from nightrate.schema import VERSION_KEY
from nightrate.settings import Settings
from nightrate.sources.files import read_table, repartition_if_needed, table_path
from nightrate.storage.files import Folder
from nightrate.storage.scratch import materialize
from nightrate.storage.workspace import Workspace


def register_model_versions(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Register each model's latest finished run as its next version, or report why it was skipped.

    The workspace registry is initialized from the one in `data_dir`. The job is idempotent.
    """
    registry = _open_registry(spark, data_dir, work_dir)
    return registry.register_latest(read_table(spark, data_dir, "training_runs"))


def stage_passing_versions(
    spark: SparkSession,
    data_dir: str,
    *,
    alias: str = "champion",
    work_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Promote each model's latest active version to Staging if it is unstaged and passes the gate.

    An unstaged version superseded by a newer one in Staging or Production is left unchanged.
    `alias` is reassigned to the promoted version, whose description records its passing metrics.
    Versions already in Staging remain there for comparison.
    """
    registry = _open_registry(spark, data_dir, work_dir)
    metric_log = read_table(spark, data_dir, "run_metrics")
    passing = get_passing_candidates(registry.versions(), metric_log, settings.gate)
    unstaged = passing.filter(F.col("stage") == UNSTAGED)
    return registry.move(unstaged, STAGING, archive_existing=False, alias=alias).select(
        *VERSION_KEY,
        "old_stage",
        F.col("stage").alias("new_stage"),
        is_true(F.array_contains("aliases", alias)).alias("has_alias"),
    )


def promote_model_versions(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Promote each model's latest version to Production if it passes the gate.

    The Production version it replaces is archived.
    """
    registry = _open_registry(spark, data_dir, work_dir)
    metric_log = read_table(spark, data_dir, "run_metrics")
    passing = get_passing_candidates(registry.versions(), metric_log, settings.gate)
    return registry.move(passing, PRODUCTION, archive_existing=True).select(
        *VERSION_KEY, "old_stage", F.col("stage").alias("new_stage")
    )


def resolve_gate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the version to gate for each run: the pinned version, falling back to Staging."""
    runs_with_uri = with_gate_model_uri(
        repartition_if_needed(read_table(spark, data_dir, "training_runs"))
    )
    resolved = resolve_model_uris(
        runs_with_uri, read_table(spark, data_dir, "model_versions")
    )
    return resolved.select(
        "run_id", "model_uri", "used_fallback", "model_version", "stage"
    )


def metrics_log_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Apply the gate to each run's latest logged metrics and write the `run_gate` report."""
    metrics = get_latest_metrics(
        read_table(spark, data_dir, "run_metrics"), METRIC_NAMES
    )
    runs = read_table(spark, data_dir, "training_runs").select("run_id")
    run_metrics = materialize(runs.join(metrics, "run_id", "left"))
    report = Workspace(spark, work_dir).report("run_gate")
    report.publish(build_gate_records(run_metrics, ["run_id"], settings.gate))
    return run_metrics.withColumn("verdict", gate_verdict(settings.gate))


def best_run_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each model's most accurate finished run for registration."""
    runs = read_table(spark, data_dir, "training_runs")
    return get_best_runs(runs, read_table(spark, data_dir, "run_metrics"))


def run_settings_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten semi-structured run records into a typed table for comparing settings."""
    return flatten_settings(
        repartition_if_needed(read_table(spark, data_dir, "training_runs"))
    )


def resolve_dataset_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each run's dataset tag, such as `name:latest`, to the exact version it read."""
    runs = read_table(spark, data_dir, "training_runs")
    return resolve_tags(runs, read_table(spark, data_dir, "dataset_versions"))


def dataset_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each dataset version's lineage to its root ancestor, at any depth."""
    return trace_lineage(read_table(spark, data_dir, "dataset_versions"))


def model_data_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each registered model version's lineage through its run to the raw source data.

    Use this to identify which models need retraining after a bad delivery.
    """
    return trace_model_lineage(
        read_table(spark, data_dir, "model_versions"),
        read_table(spark, data_dir, "training_runs"),
        read_table(spark, data_dir, "dataset_versions"),
    )


def _open_registry(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> ModelRegistry:
    registry = ModelRegistry(Workspace(spark, work_dir))
    versions = read_table(spark, data_dir, "model_versions")
    if Folder(spark, table_path(data_dir, "model_version_notes")).exists():
        notes = read_table(spark, data_dir, "model_version_notes")
        versions = versions.join(notes, list(VERSION_KEY), "left")
    registry.start_from(versions)
    return registry
