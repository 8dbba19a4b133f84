"""Publish deliveries as dataset versions and retrain on any version by tag."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrate.ml.registry import ModelRegistry
from nightrate.operators.catalog import trace_model_lineage
from nightrate.operators.terms import StopWords
from nightrate.plans.cleaning import clean_version
from nightrate.plans.landing import get_weekly_states
from nightrate.plans.splitting import StagedSplit
from nightrate.plans.stages import RunFailed, run_stages
from nightrate.schema import LISTING_COLUMNS, VERSION_KEY
from nightrate.session import map_concurrently
from nightrate.settings import STAGES, Inputs, Output, Settings
from nightrate.storage.catalog import Catalog, DatasetVersion
from nightrate.storage.scratch import materialize, scratch_scope
from nightrate.storage.workspace import Workspace

_STAGES_FROM_DATA_CHECK = ",".join(STAGES[STAGES.index("data_check") :])


def publish_deliveries(
    catalog: Catalog,
    snapshot_df: DataFrame,
    deliveries_df: DataFrame,
    settings: Settings,
) -> None:
    """Publish raw, clean, trainval and test versions for the snapshot, then for each week.

    Deliveries that already have a test version in the catalog are skipped.
    """
    outputs = settings.outputs
    published_dates = {
        p.details["drop_date"]
        for p in catalog.workspace.dataset(outputs.test.name).parts()
    }

    def publish_clean_versions() -> Iterator[str]:
        for raw_version in _publish_raw_versions(
            catalog, outputs.raw, snapshot_df, deliveries_df, published_dates
        ):
            latest_tag = f"{raw_version.name}:latest"
            yield clean_version(
                catalog, latest_tag, settings.cleaning, outputs.clean
            ).tag

    def stage_split(tag: str) -> StagedSplit:
        return StagedSplit.of_version(catalog, tag, settings)

    # Splits run while later weeks are being cleaned, but version numbers are assigned in order.
    staged_splits = map_concurrently(
        catalog.workspace.spark, stage_split, publish_clean_versions()
    )
    with scratch_scope(), closing(staged_splits):
        for staged_split in staged_splits:
            staged_split.publish()


def retrain_on_alias(
    workspace: Workspace,
    alias: str,
    baseline_tag: str,
    settings: Settings,
    stop_words: StopWords,
) -> dict[str, Any]:
    """Validate, train, register and gate using an alias's clean, trainval and test versions.

    Returns the data check results against `baseline_tag`, plus model metrics if the checks passed.
    """
    roles = ("clean", "trainval", "test")
    tags = {role: f"{getattr(settings.outputs, role).name}:{alias}" for role in roles}
    pinned_settings = replace(settings, inputs=Inputs(baseline=baseline_tag, **tags))
    try:
        results = run_stages(
            workspace,
            _STAGES_FROM_DATA_CHECK,
            settings=pinned_settings,
            stop_words=stop_words,
        )
    except RunFailed as exc:
        results = exc.results
    check_result = results[0]
    gate_result = results[-1]
    report_df = workspace.report("data_check").read()
    observed = dict(report_df.select("check_name", "observed").collect())
    summary = {
        "requested": alias,
        "data_version": Catalog(workspace).resolve(tags["clean"]).part.number,
        "n_clean": check_result.rows_in,
        "kl": observed["group_drift"],
        "row_ratio": observed["row_count"],
        "checks_passed": check_result.passed,
    }
    if not check_result.passed:
        return summary
    return summary | {
        "model_name": settings.model_name,
        "model_version": gate_result.model_version,
        "n_test": gate_result.rows_in,
        "r2": gate_result.r2,
        "mae": gate_result.mae,
        "gate_passed": gate_result.passed,
    }


def get_model_origins(workspace: Workspace) -> DataFrame:
    """Trace each model version to its `raw_tag` using the stored registry, runs and catalog."""
    registry = ModelRegistry(workspace)
    entries_df = materialize(Catalog(workspace).entries())
    lineage_df = trace_model_lineage(
        registry.versions(), registry.runs.runs(), entries_df
    )
    origins_df = entries_df.select(
        F.col("artifact_id").alias("origin_id"),
        F.concat_ws(":v", "dataset_name", "version_no").alias("raw_tag"),
    )
    return lineage_df.join(origins_df, "origin_id", "left").select(
        *VERSION_KEY, "raw_tag"
    )


def _publish_raw_versions(
    catalog: Catalog,
    output: Output,
    snapshot_df: DataFrame,
    deliveries_df: DataFrame,
    published_dates: set[str | None],
) -> Iterator[DatasetVersion]:
    """Publish deliveries not in `published_dates`, in date order. The snapshot's date is `None`."""
    if None not in published_dates:
        yield catalog.publish(output, snapshot_df, drop_date=None)
    drop_date = F.col("drop_date").cast("string")
    pending_df = deliveries_df.filter(~drop_date.isin(list(published_dates - {None})))
    staged_writes = catalog.draft_per_week(
        output, get_weekly_states(pending_df).select(*LISTING_COLUMNS, "drop_date")
    )
    for week in sorted(staged_writes):
        yield catalog.enter(output, staged_writes[week], None, drop_date=week)
